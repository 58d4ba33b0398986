"""Test that duplicate JSON keys resolve to their last value at every nesting depth. All replies are synthetic."""

import json
import random

from tests.support.builders import (
    make_brief_json,
    make_df,
    make_reply,
    make_archive_row,
    write_tables,
)
from tests.support.compare import collect_rows
from weekglass.functions.json_text import deduplicate_keys
from weekglass.operators.assistant import validate_answers
from weekglass.plans import briefs


def test_deduplicate_keys_matches_python_json_parser(spark):
    rng = random.Random(1)
    keys = ['"a"', '"\\u0061"', '"b"', '""', '"}\\""', '"[é]"']
    scalars = [
        "1.50",
        "-2e3",
        "true",
        "false",
        "null",
        '"~"',
        '"t"',
        '"{[\\"\\\\]"',
        '"12"',
    ]

    def generate_object(depth: int) -> str:
        pairs = (
            f"{rng.choice(keys)} : {generate_value(depth)}"
            for _ in range(rng.randrange(5))
        )
        return "{ " + ",\n".join(pairs) + " }"

    def generate_value(depth: int) -> str:
        kind = rng.randrange(4) if depth else 2
        if kind == 0:
            return generate_object(depth - 1)
        return f"[{generate_value(depth - 1)}, 1]" if kind == 1 else rng.choice(scalars)

    texts_df = make_df(
        spark, "text string", [{"text": generate_object(4)} for _ in range(300)]
    )
    for row in collect_rows(texts_df.withColumn("cleaned", deduplicate_keys("text"))):
        expected = json.loads(
            row["text"],
            object_pairs_hook=lambda pairs: list(dict(pairs).items()),
            parse_float=str,
        )
        assert (
            json.loads(row["cleaned"], object_pairs_hook=list, parse_float=str)
            == expected
        )


def test_malformed_json_does_not_raise_if_evaluated_before_filter(spark):
    texts_df = make_df(
        spark,
        "text string",
        [{"text": text} for text in (None, "", "}}]", '{"a":[1,', '{"a')],
    )
    assert (
        len(collect_rows(texts_df.select(deduplicate_keys("text").alias("cleaned"))))
        == 5
    )


def test_overwritten_values_are_excluded_from_output_and_allowed_numbers(
    spark, tmp_path
):
    nested_json = make_brief_json(risks="?").replace(
        '"?"', '[{"x":{"k":"77%","k":"ok"}}]'
    )
    replies = [make_reply(1, '{"a":1,"b":2,"a":3}'), make_reply(2, nested_json)]
    data_dir = write_tables(
        tmp_path,
        brief_replies=replies,
        saved_payloads=[make_archive_row(1, '{"x":[{"k":55,"k":66}]}')],
    )
    assert (
        briefs.reply_json_extract(spark, data_dir)
        .filter("reply_id = 1")
        .first()
        .object_json
        == '{"a":3,"b":2}'
    )
    assert (
        briefs.brief_texts(spark, data_dir).filter("path = 'risks[0]'").first().text
        == '{"k":"ok"}'
    )
    assert briefs.number_validate(spark, data_dir).first().passed
    assert briefs.allowed_numbers(spark, data_dir).collect() == [(1, 66)]


def test_overwritten_number_does_not_fail_answer_validation(spark):
    row = {
        "answer_text": '{"answer":"See.","evidence":{"a":"up 77%","a":"18,240"}}',
        "allowed": [18240.0],
    }
    (validated,) = collect_rows(
        validate_answers(
            make_df(spark, "answer_text string, allowed array<double>", [row])
        )
    )
    assert (validated["error"], validated["said"]["evidence"]) == (None, ["18,240"])
