"""Extract numbers from free text and check whether they are grounded in computed metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from weekglass.functions.json_text import extract_json_numbers, extract_json_strings
from weekglass.functions.once import bind
from weekglass.functions.text import SPACE, WORD, look_up

# Date patterns, in the order they are stripped. Any word with a month prefix matches as a month, so
# "25 marketing" is treated as a date. Numbers from 1900 to 2099 are treated as years and never validated.
_DAY = r"\d{1,2}(?:st|nd|rd|th)?"
_MONTH = "(?:jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec)[a-z]*"
DATE_PATTERNS = (
    r"\d{4}-\d{2}-\d{2}",
    f"{_DAY}{SPACE}+{_MONTH}",
    f"{_MONTH}{SPACE}+{_DAY}",
    r"(?:19|20)\d{2}",
)

# A number token: sign, currency, digits with or without thousands separators, decimals, suffix.
NUMBER_PATTERN = (
    rf"(?=[-+$£€\d])(?<![{WORD}.])[-+]?[$£€]?(?:\d{{1,3}}(?:,\d{{3}})++|\d+)(?:\.\d+)?"
    rf"(?:{SPACE}*+(?:%|[kKmM](?!{WORD})))?"
)

SUFFIX_SCALES = {"k": 1_000, "m": 1_000_000}
MAX_EXEMPT_COUNT = 10
CONTEXT_CHARACTERS = 30
FLOAT_TOLERANCE = 1e-9


def strip_dates(text: Column | str) -> Column:
    """Normalize typographic minus signs and replace every date or year with a space."""
    text = F.regexp_replace(text, "[−–]", "-")
    for pattern in DATE_PATTERNS:
        text = F.regexp_replace(text, f"(?iu)(?<!{WORD}){pattern}(?!{WORD})", " ")
    return text


def extract_number_tokens(text_without_dates: Column) -> Column:
    """Extract the raw number tokens from a string, from left to right."""
    return F.regexp_extract_all(text_without_dates, F.lit(NUMBER_PATTERN), 0)


def token_value(token: Column) -> Column:
    """Parse a token's numeric value, ignoring its sign, currency and scale suffix."""
    return F.regexp_replace(token, r"[^\d.]", "").cast("double")


def parse_numbers(text_without_dates: Column) -> Column:
    """Parse a string's numbers into an array of (position, token, value, decimals, suffix); positions are 1-based."""
    return F.transform(
        extract_number_tokens(text_without_dates),
        lambda token, i: F.struct(
            (i + 1).alias("position"),
            token.alias("token"),
            token_value(token).alias("value"),
            F.length(F.regexp_extract(token, r"\.(\d+)", 1)).alias("decimals"),
            F.translate(F.regexp_extract(token, "[%kKmM]", 0), "KM", "km").alias(
                "suffix"
            ),
        ),
    )


def extract_number_contexts(text_without_dates: Column) -> Column:
    """Extract each number in a string together with its surrounding characters, in linear time."""
    width = CONTEXT_CHARACTERS
    # Lookarounds consume no input, so contexts may overlap other numbers. Java matches the shortest lookbehind.
    lookahead = f"(?=({NUMBER_PATTERN}.{{0,{width}}}))"
    lookbehind = f"(?<=(.{{{width},{2 * width}}}|^.{{0,{2 * width}}}))"
    pattern = F.lit(f"(?s){lookahead}{lookbehind}{NUMBER_PATTERN}")
    remainders, prefixes = (
        F.regexp_extract_all(text_without_dates, pattern, group) for group in (1, 2)
    )
    return F.zip_with(
        prefixes, remainders, lambda prefix, remainder: F.concat(prefix, remainder)
    )


def extract_numeric_claims(text_without_dates: Column) -> Column:
    """Extract the numbers that require validation: all except small plain counts, as in "2 weeks"."""
    return F.filter(
        parse_numbers(text_without_dates),
        lambda number: (number["value"] > MAX_EXEMPT_COUNT)
        | (number["decimals"] > 0)
        | (number["suffix"] != ""),
    )


def extract_allowed_numbers(json: Column | str) -> Column:
    """Extract the distinct absolute values in a JSON document, including numbers embedded in its strings."""
    # No date or number can span a pipe delimiter, so all strings can be concatenated and searched together.
    joined_text = strip_dates(
        F.array_join(
            F.filter(extract_json_strings(json), lambda text: text.rlike(r"\d")), "|"
        )
    )
    return F.array_union(
        F.transform(extract_json_numbers(json), F.abs),
        F.transform(extract_number_tokens(joined_text), token_value),
    )


def is_grounded(number: Column, allowed_values: Column) -> Column:
    """Check whether a parsed number matches one of `allowed_values`, within its implied rounding tolerance.

    14.7k matches anything within 50 of 14,700. A round number such as 33,000 matches anything within
    half of the largest power of ten, up to 1,000, that divides it.
    """
    value = number["value"]
    decimals = number["decimals"]
    scale = F.coalesce(look_up(number["suffix"], SUFFIX_SCALES), F.lit(1))
    may_be_rounded = (value >= 100) & (decimals == 0) & (scale == 1)
    rounding_unit = F.coalesce(
        *(
            F.when(may_be_rounded & (value % unit == 0), float(unit))
            for unit in (1_000, 100, 10)
        ),
        F.pow(10.0, -decimals),
    )

    def is_within_tolerance(params: Column) -> Column:
        return F.exists(
            allowed_values,
            lambda candidate: F.abs(candidate / params["scale"] - value)
            <= params["reach"],
        )

    is_exact_match = (scale == 1) & F.array_contains(allowed_values, value)
    return is_exact_match | bind(
        F.struct(
            scale.alias("scale"), (rounding_unit / 2 + FLOAT_TOLERANCE).alias("reach")
        ),
        is_within_tolerance,
    )
