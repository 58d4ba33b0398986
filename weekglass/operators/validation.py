"""Numeric grounding validation: generated text may only quote figures that were computed.

A document's allowed numbers are stored in one array, so a text needs only a one-to-one join and is
validated within its row. This avoids shuffling pairs of quoted and allowed numbers.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekglass.functions.numbers import (
    extract_numeric_claims,
    is_grounded,
    extract_number_contexts,
    extract_allowed_numbers,
    strip_dates,
)
from weekglass.functions.once import bind, with_pushdown_barrier
from weekglass.operators.joins import join_hot_keys
from weekglass.operators.replies import extract_texts, with_normalised_briefs

PASSED = "passed"
INVENTED = "invented"
INVALID_NUMBERS_TYPE = "array<struct<path: string, token: string, context: string>>"


def with_allowed_numbers(payloads: DataFrame) -> DataFrame:
    """Add `allowed` to parseable payloads: the absolute values that a text about the payload may quote."""
    return payloads.withColumn("allowed", extract_allowed_numbers("payload_json"))


def extract_numeric_passages(texts: Column) -> Column:
    """Filter an array of (path, text) to passages containing digits, and add the `claims` to validate in each."""
    without_dates = F.transform(
        F.filter(texts, lambda passage: passage["text"].rlike(r"\d")),
        lambda passage: passage.withField("text", strip_dates(passage["text"])),
    )
    return F.transform(
        without_dates,
        lambda passage: passage.withField(
            "claims", extract_numeric_claims(passage["text"])
        ),
    )


def count_claims(passages: Column) -> Column:
    """Count the numeric claims in an array of passages."""
    return F.array_size(F.flatten(passages["claims"])).cast("bigint")


def find_invalid_numbers(passages: Column, allowed_numbers: Column) -> Column:
    """Return the ungrounded claims in `passages`, each with its path and surrounding text."""

    def find_in_passage(passage: Column) -> Column:
        ungrounded = F.filter(
            passage["claims"], lambda claim: ~is_grounded(claim, allowed_numbers)
        )
        return bind(ungrounded, lambda claims: _attach_context(claims, passage))

    return F.flatten(F.transform(passages, find_in_passage))


def _attach_context(claims: Column, passage: Column) -> Column:
    def build_records(contexts: Column) -> Column:
        return F.transform(
            claims,
            lambda claim: F.struct(
                passage["path"].alias("path"),
                claim["token"].alias("token"),
                F.get(contexts, claim["position"] - 1).alias("context"),
            ),
        )

    return bind(
        F.when(F.array_size(claims) > 0, extract_number_contexts(passage["text"])),
        build_records,
    )


def parse_draft_briefs(replies: DataFrame) -> DataFrame:
    """Add the payload-independent columns: json_status, brief, bad_fields and, for valid replies, passages."""
    passages = F.when(
        F.col("bad_fields") == "", extract_numeric_passages(extract_texts("brief"))
    )
    return (
        with_normalised_briefs(replies)
        .drop("as_written")
        .withColumn("passages", passages)
    )


def validate_draft(draft: Column, allowed_numbers: Column) -> Column:
    """Return (outcome, numbers_checked, invalid) for a draft. `allowed_numbers` is null if its payload is missing.

    The outcome is the first match among: the json_status if there is no JSON object, 'bad_schema',
    'no_payload', 'invented' and 'passed'. The other fields are populated only for the last two.
    """

    def build_result(invalid_numbers: Column) -> Column:
        outcome = (
            F.when(draft["json_status"] != "ok", draft["json_status"])
            .when(draft["bad_fields"] != "", "bad_schema")
            .when(allowed_numbers.isNull(), "no_payload")
            .when(F.array_size(invalid_numbers) > 0, INVENTED)
            .otherwise(PASSED)
        )
        checked_count = F.when(
            invalid_numbers.isNotNull(), count_claims(draft["passages"])
        )
        return F.struct(
            outcome.alias("outcome"),
            checked_count.alias("numbers_checked"),
            invalid_numbers.alias("invalid"),
        )

    return bind(
        F.when(
            allowed_numbers.isNotNull(),
            find_invalid_numbers(draft["passages"], allowed_numbers),
        ),
        build_result,
    )


def with_validation_results(drafts: DataFrame) -> DataFrame:
    """Add the validation result columns to drafts that already have an `allowed` column."""
    result = validate_draft(
        F.struct("json_status", "bad_fields", "passages"), F.col("allowed")
    )
    return with_pushdown_barrier(drafts, "verdict", result).select(
        *drafts.columns, "verdict.*"
    )


def review_replies(replies: DataFrame, allowed_numbers: DataFrame) -> DataFrame:
    """Add brief, bad_fields and validation results to each reply, joining `allowed_numbers` on payload_id."""
    drafts = join_hot_keys(
        parse_draft_briefs(replies),
        allowed_numbers.select("payload_id", "allowed"),
        "payload_id",
        "left",
    )
    return with_validation_results(drafts).drop("json_status", "passages", "allowed")
