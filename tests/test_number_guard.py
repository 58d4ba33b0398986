"""Test that numbers quoted in a reply are validated against the payload. All replies are synthetic."""

import random

import pytest
from pyspark.sql import functions as F

from tests.support.builders import (
    make_brief_json,
    make_payload,
    make_df,
    make_reply,
    make_archive_row,
    make_signal,
)
from tests.support.compare import collect_rows
from tests.support.plain_briefs import extract_numbers
from weekglass.functions.numbers import strip_dates, parse_numbers
from weekglass.operators.fallback import with_fallback_briefs
from weekglass.operators.replies import extract_texts
from weekglass.operators.validation import (
    find_invalid_numbers,
    extract_numeric_passages,
    review_replies,
    with_allowed_numbers,
)

# The payload contains 18240, 41370, -55.9, 26480, 30100, -12, 1.37, 1.6 and -14.4.
UNGROUNDED_NUMBER_CASES = {
    "Revenue was $18,240, down 55.9%.": [],
    "Down 56% to 18.2k, or 18k, or 0.018m.": [],
    "About 41,000, or 41,400, or 41,370.": [],
    "The sign is not judged: +55.9%.": [],
    "On 2020-11-09, 25 December and Dec 26 of 2021, with 3 actions for 10 days.": [],
    "Not 41,300, nor 42,000, nor 40,000.": ["41,300", "42,000", "40,000"],
    "Not 18.3k, 55.8% or 18240k.": ["18.3k", "55.8%", "18240k"],
    "That is 2.3x and $23,130 less, 5% of 11 shops.": ["2.3", "$23,130", "5%", "11"],
}


@pytest.fixture(scope="module")
def verdicts(spark):
    replies_df = make_df(
        spark,
        "brief_replies",
        [
            make_reply(n, make_brief_json(headline=text))
            for n, text in enumerate(UNGROUNDED_NUMBER_CASES)
        ],
    )
    allowed_df = with_allowed_numbers(
        make_df(spark, "saved_payloads", [make_archive_row(1, make_payload())])
    )
    return {
        row["brief"]["headline"]: row
        for row in collect_rows(review_replies(replies_df, allowed_df))
    }


@pytest.mark.parametrize(("text", "tokens"), UNGROUNDED_NUMBER_CASES.items())
def test_only_grounded_numbers_pass_validation(verdicts, text, tokens):
    assert [number["token"] for number in verdicts[text]["invalid"]] == tokens
    assert verdicts[text]["outcome"] == ("invented" if tokens else "passed")


def test_ungrounded_number_is_reported_with_path_and_context(verdicts):
    text = "Not 18.3k, 55.8% or 18240k."
    assert verdicts[text]["invalid"][1] == {
        "path": "headline",
        "token": "55.8%",
        "context": text,
    }


def test_every_number_in_long_text_is_checked_and_reported_with_context(spark):
    text = " ".join(f"Then shop {n}.25% \U0001f600 fell." for n in range(3_000, 33_000))
    allowed_df = with_allowed_numbers(
        make_df(spark, "saved_payloads", [make_archive_row(1, make_payload())])
    )
    (row,) = collect_rows(
        review_replies(
            make_df(
                spark, "brief_replies", [make_reply(1, make_brief_json(headline=text))]
            ),
            allowed_df,
        )
    )
    assert row["numbers_checked"] == len(row["invalid"]) == 30_000
    assert all(
        f"shop {number['token']} " in number["context"] for number in row["invalid"]
    )


def test_number_parsing_matches_reference_regex(spark):
    fragments = [
        *"0125,.-+$£% kKmM_xé− ",
        "000",
        "12",
        "20",
        "19",
        "2020-11-09",
        "th",
        " May",
        "dec ",
    ]
    rng = random.Random(3)
    texts = [{"text": "".join(rng.choices(fragments, k=12))} for _ in range(5000)]
    parsed_df = make_df(spark, "text string", texts).withColumn(
        "numbers", parse_numbers(strip_dates("text"))
    )
    for row in collect_rows(parsed_df):
        assert row["numbers"] == extract_numbers(row["text"]), row["text"]


def test_fallback_brief_passes_validation_and_preserves_payload_formatting(spark):
    risk = make_signal(
        current_value=12345678.9, dimension="campaign", dimension_value="Sale 25% off"
    )
    payloads_df = make_df(
        spark,
        "saved_payloads",
        [make_archive_row(1, make_payload(risks=[risk], notes=["41.5% unknown"]))],
    )
    invalid_numbers = find_invalid_numbers(
        extract_numeric_passages(extract_texts("fallback")), F.col("allowed")
    )
    (row,) = collect_rows(
        with_fallback_briefs(with_allowed_numbers(payloads_df)).withColumn(
            "unbacked", invalid_numbers
        )
    )
    assert row["unbacked"] == []
    assert row["fallback"]["actions"] == [
        {
            "action": "Investigate revenue in campaign Sale 25% off.",
            "why": "Flagged critical by the anomaly engine.",
            "owner": "Performance marketing",
            "priority": "high",
            "evidence": "Revenue 41370 to 12345678.9 (-55.9%).",
        }
    ]
