"""String helpers for placeholders, whitespace and small constant lookups."""

from collections.abc import Iterable, Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholders that the export uses for unknown, withheld or deleted values.
NOT_SET = "(not set)"
REDACTED_VALUES = ("<Other>", "(data deleted)")
PLACEHOLDERS = ("", NOT_SET, *REDACTED_VALUES)

# Unicode character classes for Java regular expressions, where \s and \w match only ASCII.
SPACE = r"\p{IsWhite_Space}"
WORD = r"[\p{L}\p{N}_]"


def strip(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace in linear time."""
    return F.regexp_extract(text, rf"(?s)^{SPACE}*+(.*[^{SPACE}])", 1)


def is_null_or_placeholder(value: Column) -> Column:
    """Check whether a value is null or a placeholder, ignoring surrounding whitespace."""
    placeholder_pattern = "|".join(rf"\Q{text}\E" for text in PLACEHOLDERS)
    return value.isNull() | value.rlike(
        rf"^{SPACE}*+(?:{placeholder_pattern}){SPACE}*+\z"
    )


def contains_any(text: Column, substrings: Iterable[str]) -> Column:
    """Check whether a string contains at least one of the substrings."""
    return reduce(or_, (F.contains(text, F.lit(substring)) for substring in substrings))


def look_up(key: Column | str, mapping: Mapping[str, str | float]) -> Column:
    """Look up a key in a small constant mapping; null if it is missing."""
    return F.try_element_at(
        F.create_map(*(F.lit(part) for entry in mapping.items() for part in entry)), key
    )


def index_in(value: Column | str, ordered_values: Iterable[str]) -> Column:
    """Return the 0-based index of a value in a constant list; null if it is missing."""
    return look_up(value, {entry: i for i, entry in enumerate(ordered_values)})


def to_safe_folder_name(text: Column | str) -> Column:
    """Build a short, readable, filesystem-safe name. A hash suffix distinguishes inputs that differ only in case."""
    return F.concat(
        F.substring(F.regexp_replace(text, "[^A-Za-z0-9]+", "_"), 1, 60),
        F.lit("-"),
        F.hex(F.xxhash64(text)),
    )
