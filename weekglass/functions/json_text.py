"""Helpers for parsing JSON with an untrusted schema.

`from_json` is lenient in three ways that matter for validation: it ignores trailing content after the
first value, it reads the number 12 and the string "12" as the same string, and it reformats numbers
(12345678.9 becomes 1.23456789E7). `is_single_json_object` handles the first case.

For the other two, a document is *marked* before it is parsed: each string value is prefixed with `~`, and
each number is quoted. The first character of a member then identifies its type: `~` for a string, `{`
for an object and `[` for an array. Anything else is a number or a boolean in its original formatting.

Apart from `is_single_json_object`, these functions expect valid JSON, and those that search a document at any
depth expect it to have passed through `deduplicate_keys`.
"""

from collections.abc import Collection, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from weekglass.functions.once import bind

STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Atomic groups and possessive quantifiers keep matching linear and avoid stack overflows. The character
# classes inside them stay greedy, which Java runs as a tight loop.
_REST_OF_STRING = r'(?>[^"\\]*(?:\\.[^"\\]*)*+")'
_STRING = f'"{_REST_OF_STRING}'
_KEY = rf"{_STRING}\s*:"
_NUMBER = r"-?\d[\d.eE+-]*"
_PUNCTUATION_OR_KEYWORD = r"[ \t\r\n{}\[\]:,truefalsn]+"
_UP_TO_STRING_VALUE = rf'\G((?:[^"]+|{_KEY})*+)'
_UP_TO_NUMBER = rf"\G((?:{_PUNCTUATION_OR_KEYWORD}|{_STRING})*+)"
_UP_TO_QUOTED_NUMBER = rf'\G((?:[^"]+|{_KEY}|"~{_REST_OF_STRING})*+)'
_BRACKET_OR_RUN = rf'[{{}}\[\]]|(?:[^"{{}}\[\]]+|{_STRING})++'
_MEMBERS_SCHEMA = "map<string, string>"


def is_single_json_object(text: Column | str) -> Column:
    """Check whether a string is exactly one complete, strict JSON object; false for null.

    The string is parsed as the first element of an array, followed by its own hash as a sentinel. The sentinel
    is the second element only if the parser consumed the whole string with no trailing content.
    """
    sentinel = F.hex(F.xxhash64(text))
    wrapped_json = F.concat(
        F.lit("["), text, F.lit(',{"seal":"'), sentinel, F.lit('"}]')
    )
    entries = F.from_json(
        wrapped_json, "array<struct<seal: string>>", STRICT_JSON_OPTIONS
    )

    def is_fully_parsed(parsed: Column) -> Column:
        return (
            (F.array_size(parsed) == 2)
            & F.isnotnull(F.get(parsed, 0))
            & F.get(parsed, 1)["seal"].eqNullSafe(sentinel)
        )

    return bind(entries, is_fully_parsed)


def normalize_json_object(text: Column | str) -> Column:
    """Deduplicate the keys of a string that passes `is_single_json_object`; null for any other input."""
    return F.when(is_single_json_object(text), deduplicate_keys(text))


def mark_strings(json: Column | str) -> Column:
    """Prefix every string value with `~`, leaving keys unchanged."""
    return F.regexp_replace(
        json, f'{_UP_TO_STRING_VALUE}"({_REST_OF_STRING})', '$1"~$2'
    )


def quote_numbers(json: Column | str) -> Column:
    """Quote every number to preserve its original formatting."""
    return F.regexp_replace(json, f"{_UP_TO_NUMBER}({_NUMBER})", '$1"$2"')


def mark(json: Column | str) -> Column:
    """Mark a document by prefixing its string values and quoting its numbers."""
    return quote_numbers(mark_strings(json))


def unmark(marked_json: Column | str) -> Column:
    """Convert a marked object or array back to plain JSON."""
    with_numbers = F.regexp_replace(
        marked_json, f'{_UP_TO_QUOTED_NUMBER}"({_NUMBER})"', "$1$2"
    )
    return F.regexp_replace(
        with_numbers, f'{_UP_TO_STRING_VALUE}"~({_REST_OF_STRING})', '$1"$2'
    )


def is_object(member: Column | str) -> Column:
    """Check whether a marked member is an object."""
    return F.startswith(member, F.lit("{"))


def is_string(member: Column | str) -> Column:
    """Check whether a marked member is a string."""
    return F.startswith(member, F.lit("~"))


def as_string(member: Column | str) -> Column:
    """Return the decoded value of a marked string; null for any other type."""
    return F.when(is_string(member), F.substr(member, F.lit(2)))


def as_array(member: Column | str) -> Column:
    """Parse a marked array into its marked elements; null for any other type."""
    return F.when(
        F.startswith(member, F.lit("[")), F.from_json(member, "array<string>")
    )


def as_struct(member: Column | str, keys: Iterable[str]) -> Column:
    """Parse the given keys of a marked object into a struct; null for other types. Duplicates keep the last value."""
    return F.when(
        is_object(member),
        F.from_json(member, ", ".join(f"`{key}` string" for key in keys)),
    )


def as_text(member: Column) -> Column:
    """Convert any marked member to text: strings are decoded, and other types become compact JSON."""
    return F.coalesce(as_string(member), unmark(member), F.lit("null"))


def member_names(json: Column | str) -> Column:
    """Return the keys of an object in document order; null for any other type."""
    return F.json_object_keys(json)


def member_values(marked_json: Column | str) -> Column:
    """Return the marked values of an object in document order."""
    return F.map_values(F.from_json(marked_json, _MEMBERS_SCHEMA))


def deduplicate_keys(json: Column | str) -> Column:
    """Deduplicate keys at every depth of a plain document, keeping each key's first position and last value.

    Spark's variant parser rejects duplicate keys, so documents that it accepts skip the rebuild.
    """

    def consume_token(stack: Column, token: Column) -> Column:
        current = F.concat(F.get(stack, 0), token)
        ancestors = F.slice(stack, 2, F.size(stack))
        completed = F.when(
            token == "}", bind(current, _deduplicate_object_keys)
        ).otherwise(current)
        popped_stack = F.array_prepend(
            F.slice(ancestors, 2, F.size(ancestors)),
            F.concat(F.get(ancestors, 0), completed),
        )
        return (
            F.when(token.isin("{", "["), F.array_prepend(stack, token))
            .when(token.isin("}", "]"), popped_stack)
            .otherwise(F.array_prepend(ancestors, current))
        )

    tokens = F.regexp_extract_all(mark(json), F.lit(_BRACKET_OR_RUN), 0)
    deduplicated = unmark(
        F.aggregate(tokens, F.lit([""]).cast("array<string>"), consume_token)[0]
    )
    has_unique_keys = (
        F.try_parse_json(F.lit('{"a":0,"a":0}')).isNull()
        & F.try_parse_json(json).isNotNull()
    )
    return F.when(
        has_unique_keys, F.col(json) if isinstance(json, str) else json
    ).otherwise(deduplicated)


def _deduplicate_object_keys(marked_object: Column) -> Column:
    """Deduplicate the top-level keys of one object. Sorting by key makes duplicates adjacent."""

    def encode_string(text: Column) -> Column:
        return F.btrim(F.to_json(F.array(text)), F.lit("[]"))

    def build_member(first: Column, last: Column) -> Column:
        value = F.when(last["value"].rlike(r"^[{\[tf]"), last["value"]).otherwise(
            encode_string(last["value"])
        )
        return F.struct(
            first["place"],
            F.concat(encode_string(first["key"]), F.lit(":"), value).alias("text"),
        )

    def serialize_unique_members(sorted_entries: Column) -> Column:
        def get_boundaries(offset: int) -> Column:
            return F.filter(
                sorted_entries,
                lambda entry, i: ~entry["key"].eqNullSafe(
                    F.get(sorted_entries, i + offset)["key"]
                ),
            )

        return F.array_join(
            F.sort_array(
                F.zip_with(get_boundaries(-1), get_boundaries(1), build_member)
            )["text"],
            ",",
        )

    entries = F.transform(
        F.map_entries(F.from_json(marked_object, _MEMBERS_SCHEMA)),
        lambda entry, i: F.struct(
            entry["key"].alias("key"), i.alias("place"), entry["value"].alias("value")
        ),
    )
    return F.concat(
        F.lit("{"), bind(F.sort_array(entries), serialize_unique_members), F.lit("}")
    )


def extract_json_numbers(json: Column | str) -> Column:
    """Extract every number from a plain document, at any depth."""
    return F.regexp_extract_all(json, F.lit(f"{_UP_TO_NUMBER}({_NUMBER})"), 2).cast(
        "array<double>"
    )


def extract_json_strings(json: Column | str) -> Column:
    """Extract and decode every string value from a plain document, at any depth."""
    encoded = F.regexp_extract_all(json, F.lit(f"{_UP_TO_STRING_VALUE}({_STRING})"), 2)
    return F.from_json(
        F.concat(F.lit("["), F.array_join(encoded, ","), F.lit("]")), "array<string>"
    )


def drop_null_members(compact_json: Column, keys: Collection[str]) -> Column:
    """Drop the given keys where their value is null. None of them may be the first key in its object."""
    return (
        F.regexp_replace(compact_json, f',"(?:{"|".join(keys)})":null', "")
        if keys
        else compact_json
    )


def strip_trailing_zeros(json: Column) -> Column:
    """Strip trailing decimal zeros outside strings: 12.50 becomes 12.5 and 12.00 becomes 12."""
    return F.regexp_replace(json, rf"({_STRING})|\.0++\b|(\.\d*[1-9])0++\b", "$1$2")
