"""Validation error messages for model replies, used in both retry prompts and failure records."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from weekglass.functions.text import look_up
from weekglass.operators.validation import INVENTED

_SCHEMA_ERROR_MESSAGE = "These sections don't have the required form: %s."
_OUTCOME_MESSAGES = {
    "out_of_tokens": "You ran out of tokens before the brief began. Think less and answer sooner.",
    "empty": "Your reply was empty.",
    "no_object": "Your reply held no JSON object.",
    "bad_json": "Your reply wasn't valid JSON. Use double quotes, and no comments or trailing commas.",
    "no_payload": "There is no readable payload to check the numbers against.",
}


def complaint_about(attempt: Column) -> Column:
    """Return the error message for an attempt's (outcome, bad_fields, invalid), or null if it passed validation."""
    return (
        F.when(
            attempt["outcome"] == INVENTED,
            format_invalid_numbers_feedback(attempt["invalid"]),
        )
        .when(
            attempt["outcome"] == "bad_schema",
            F.format_string(_SCHEMA_ERROR_MESSAGE, attempt["bad_fields"]),
        )
        .otherwise(look_up(attempt["outcome"], _OUTCOME_MESSAGES))
    )


def format_invalid_numbers_feedback(invalid_numbers: Column) -> Column:
    """Build a message listing each invalid number with its path and surrounding text."""

    def format_entry(number: Column) -> Column:
        return F.format_string(
            '%s in %s: "%s"', number["token"], number["path"], number["context"]
        )

    header = F.lit(
        "The data doesn't hold these numbers. Use ones that it does, or words:"
    )
    return F.concat_ws("\n", header, F.transform(invalid_numbers, format_entry))
