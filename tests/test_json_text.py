"""Test the JSON helpers against Python's JSON parser on generated documents."""

import json

from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.support.builders import make_df
from tests.support.compare import collect_rows
from tests.support.plain_briefs import get_leaf_values, parse_strict_object
from weekglass.functions import json_text

TEXTS = st.text(alphabet='ab"\\:,{}[]~$1.0- \né\U0001f600', max_size=6)
SCALARS = (
    st.none()
    | st.booleans()
    | st.integers(-(10**9), 10**9)
    | st.floats(-1e30, 1e30)
    | TEXTS
)
VALUES = st.recursive(
    SCALARS,
    lambda children: st.lists(children) | st.dictionaries(TEXTS, children),
    max_leaves=6,
)
BATCHES = st.lists(st.dictionaries(TEXTS, VALUES, max_size=4), min_size=20, max_size=30)
batch_test_settings = settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)


def evaluate_columns(spark, texts, **columns):
    return collect_rows(
        make_df(spark, "text string", [{"text": text} for text in texts]).withColumns(
            columns
        )
    )


@batch_test_settings
@given(BATCHES)
def test_mark_round_trips_and_all_leaves_are_extracted(spark, documents):
    texts = [
        json.dumps(document, indent=n % 2 or None, ensure_ascii=n % 3 > 0)
        for n, document in enumerate(documents)
    ]
    rows = evaluate_columns(
        spark,
        texts,
        restored=json_text.unmark(json_text.mark("text")),
        numbers=json_text.extract_json_numbers("text"),
        strings=json_text.extract_json_strings("text"),
    )
    for row in rows:
        values = get_leaf_values(json.loads(row["text"]))
        assert row["restored"] == row["text"]
        assert row["numbers"] == [
            value for value in values if type(value) in (int, float)
        ]
        assert row["strings"] == [value for value in values if type(value) is str]


@batch_test_settings
@given(BATCHES)
def test_accepts_only_a_single_complete_object(spark, documents):
    # Corrupt each document by truncating it, dropping one character, or appending a suffix of itself.
    valid_texts = [json.dumps(document) for document in documents]
    texts = [
        corrupted
        for text in valid_texts
        for offset in range(len(text) + 1)
        for corrupted in (
            text[:offset],
            text[:offset] + text[offset + 1 :],
            text + text[offset:],
        )
    ]
    for row in evaluate_columns(
        spark, [None, *texts], accepted=json_text.is_single_json_object("text")
    ):
        assert row["accepted"] is (parse_strict_object(row["text"]) is not None), row[
            "text"
        ]


def test_large_documents_do_not_overflow_regex_stack(spark):
    document = {
        "quoted": '"\\' * 100_000,
        "numbers": list(range(50_000)),
        **{f"k{n}": None for n in range(50_000)},
    }
    (row,) = evaluate_columns(
        spark, [json.dumps(document)], restored=json_text.unmark(json_text.mark("text"))
    )
    assert row["restored"] == row["text"]


def test_dropping_nulls_and_trailing_zeros_preserves_string_values(spark):
    text = r'{"a":100.00,"b":0.50,"c":"1.50,\"gone\":null","gone":null,"kept":null,"d":10.05}'
    normalized_col = json_text.strip_trailing_zeros(
        json_text.drop_null_members(F.col("text"), ["gone"])
    )
    (row,) = evaluate_columns(spark, [text], tidy=normalized_col)
    assert (
        row["tidy"]
        == r'{"a":100,"b":0.5,"c":"1.50,\"gone\":null","kept":null,"d":10.05}'
    )
