"""High-recall candidate generation: extract possible PII spans with their surrounding context."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekglass.functions.once import bind, with_pushdown_barrier

LEFT_CONTEXT, RIGHT_CONTEXT = 40, 16


def extract_digits(value: Column) -> Column:
    """Remove all characters except ASCII digits."""
    return F.regexp_replace(value, "[^0-9]", "")


def is_card_number(value: Column) -> Column:
    """Check whether `value` has 12 to 19 digits that pass the Luhn check."""

    def luhn_term(digit: Column, index: Column) -> Column:
        product = (F.ascii(digit) - ord("0")) * (index % 2 + 1)
        return F.when(product > 9, product - 9).otherwise(product)

    def is_valid(digits: Column) -> Column:
        terms = F.transform(F.split(F.reverse(digits), ""), luhn_term)
        checksum = F.aggregate(terms, F.lit(0), lambda acc, term: acc + term)
        return F.length(digits).between(12, 19) & (checksum % 10 == 0)

    return bind(extract_digits(value), is_valid)


def is_account_number(value: Column) -> Column:
    """Check the IBAN mod-97 checksum: the remainder must be 1 after moving the first four characters to the end."""

    def update_remainder(remainder: Column, char: Column) -> Column:
        char_value = F.conv(char, 36, 10).cast("int")
        return (remainder * F.when(char_value > 9, 100).otherwise(10) + char_value) % 97

    rotated = F.regexp_replace(F.replace(value, F.lit(" ")), "^(....)(.*)", "$2$1")
    return F.aggregate(F.split(rotated, ""), F.lit(0), update_remainder) == 1


def _is_ipv4_address(value: Column) -> Column:
    return F.forall(F.split(value, r"\."), lambda octet: octet.cast("double") <= 255)


def _is_phone_number(value: Column) -> Column:
    return F.length(extract_digits(value)).between(9, 15)


def _make_regex_validator(pattern: str) -> Callable[[Column], Column]:
    return lambda value: value.rlike(pattern)


@dataclass(frozen=True)
class CandidateGenerator:
    """Generates the leftmost non-overlapping matches of `pattern`, only for texts that match its `trigger`.

    The result of `valid` is used as a model feature. If `certain` is set, valid matches are treated as PII
    regardless of their score.
    """

    kind: str
    trigger: str
    pattern: str
    valid: Callable[[Column], Column] = _make_regex_validator("")
    certain: bool = False


# Cheap prefilters: a generator can only match a text that contains its trigger pattern.
TRIGGERS = {
    "at_sign": "@",
    "digit": "[0-9]",
    "assignment": "[=:]",
    "spelled_address": r"[\[({](?:at|AT)|dot |DOT ",
}

# Possessive quantifiers and matching only from the start of a character run prevent quadratic runtime
# and regex stack overflows. \G lets an address start where the previous match ended.
_EMAIL_LOCAL_CHAR = "[A-Za-z0-9._%+-]"
_SPELLED_AT = r" ?[\[({](?:at|AT)[\])}] ?"
_SPELLED_DOT = r"(?: ?[\[({](?:dot|DOT)[\])}] ?| (?:dot|DOT) )"
_UNICODE_EMAIL_LOCAL_CHAR = r"[\p{L}\p{N}._%+-]"
_INTERNATIONAL_EMAIL = rf"(?<!{_UNICODE_EMAIL_LOCAL_CHAR}){_UNICODE_EMAIL_LOCAL_CHAR}++@[\p{{L}}0-9-]++(?:\.[\p{{L}}0-9-]++)++"
_IPV6 = r"(?<![\w:])(?:\p{XDigit}{0,4}+:){2,7}+\p{XDigit}{1,4}+(?![\w:])"
_NATIONAL_PHONE = (
    r"[(0-9](?<![\w+(.-].)[0-9]{1,4}+\)?(?:[ ./-]?[0-9]{2,8}+){1,4}+(?!\w)"
)
_NORTH_AMERICAN_PHONE = r"(?=[+(0-9])(?<![\w+])(?:\+1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}\b"
_IBAN = r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?(?!\w)"
GENERATORS = (
    CandidateGenerator(
        "email",
        "at_sign",
        rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR})){_EMAIL_LOCAL_CHAR}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        certain=True,
    ),
    CandidateGenerator(
        "ip",
        "digit",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        _is_ipv4_address,
        certain=True,
    ),
    CandidateGenerator(
        "card", "digit", r"[0-9](?:[ -]?[0-9])++", is_card_number, certain=True
    ),
    CandidateGenerator(
        "phone", "digit", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone_number, certain=True
    ),
    CandidateGenerator("email", "at_sign", _INTERNATIONAL_EMAIL),
    CandidateGenerator(
        "email",
        "spelled_address",
        rf"(?<!{_EMAIL_LOCAL_CHAR}){_EMAIL_LOCAL_CHAR}++(?:{_SPELLED_AT}[\w-]++(?:(?:\.|{_SPELLED_DOT})[\w-]++)++"
        rf"| (?:at|AT) [\w-]++(?:{_SPELLED_DOT}[\w-]++)++)",
    ),
    CandidateGenerator(
        "ip", "assignment", _IPV6, _make_regex_validator("::|(?:[^:]*+:){7}")
    ),
    CandidateGenerator(
        "card",
        "digit",
        r"[0-9](?<!\w.)[0-9]{3}([ -]?)[0-9]{4}\1[0-9]{4}\1[0-9]{4}(?!\w)",
        is_card_number,
    ),
    CandidateGenerator("phone", "digit", _NATIONAL_PHONE, _is_phone_number),
    CandidateGenerator("phone", "digit", _NORTH_AMERICAN_PHONE),
    CandidateGenerator(
        "ssn",
        "digit",
        r"[0-9](?<![\w-].)[0-9]{2}[ -][0-9]{2}[ -][0-9]{4}(?![\w-])",
        _make_regex_validator("^(?!000|666|9)"),
    ),
    CandidateGenerator("iban", "digit", _IBAN, is_account_number),
    CandidateGenerator(
        "secret",
        "digit",
        r"(?<![\w+/-])(?=[\w+/-]{20})[A-Za-z_+/-]*+[0-9][\w+/-]*+={0,2}",
        _make_regex_validator("[A-Za-z]"),
    ),
    CandidateGenerator(
        "secret",
        "assignment",
        r"""[^\s"'=:,;](?<=[=:] ?["']?.)[^\s"',;]{5,}+""",
        _make_regex_validator("[^A-Za-z]"),
    ),
)
PII_KINDS = tuple(dict.fromkeys(generator.kind for generator in GENERATORS))


def generate_candidates(texts: DataFrame) -> DataFrame:
    """Return candidate spans for `texts` (key, text): key, generator, kind, start, end, value, left, right, valid, certain.

    Offsets are in code points and `end` is exclusive. They are computed as running sums of match and gap lengths,
    so each text is read once per generator regardless of its match count, and only candidates are shuffled.
    """
    trigger_flags = F.struct(
        *(
            F.col("text").rlike(pattern).alias(name)
            for name, pattern in TRIGGERS.items()
        )
    )
    match_arrays = (
        F.when(F.col("holds")[generator.trigger], _extract_matches(generator.pattern))
        for generator in GENERATORS
    )
    matches = (
        with_pushdown_barrier(texts, "holds", trigger_flags)
        .select(
            "key", F.posexplode(F.array(*match_arrays)).alias("generator", "matches")
        )
        .select("key", "generator", F.posexplode("matches").alias("number", "match"))
        .select("key", "generator", "number", "match.*")
        .distinct()
    )
    end_offset = F.sum(F.col("gap") + F.length("value")).over(
        Window.partitionBy("key", "generator").orderBy("number")
    )
    return (
        matches.withColumns(
            {
                "end": end_offset,
                "valid": _dispatch_by_generator(
                    lambda generator: generator.valid(F.col("value"))
                ),
            }
        )
        .withColumn("start", F.col("end") - F.length("value"))
        .withColumn("kind", _dispatch_by_generator(lambda generator: generator.kind))
        .withColumn(
            "certain",
            F.col("valid")
            & _dispatch_by_generator(lambda generator: generator.certain),
        )
        .drop("number", "gap")
    )


def _dispatch_by_generator(get_value: Callable[[CandidateGenerator], object]) -> Column:
    return F.coalesce(
        *(
            F.when(F.col("generator") == index, get_value(generator))
            for index, generator in enumerate(GENERATORS)
        )
    )


def _extract_matches(pattern: str) -> Column:
    def build_match_structs(values: Column, gaps: Column) -> Column:
        return F.transform(
            values,
            lambda value, index: F.struct(
                value.alias("value"),
                F.length(gaps[index]).alias("gap"),
                F.right(gaps[index], F.lit(LEFT_CONTEXT)).alias("left"),
                F.left(gaps[index + 1], F.lit(RIGHT_CONTEXT)).alias("right"),
            ),
        )

    def with_context(values: Column) -> Column:
        return F.when(
            F.size(values) > 0,
            bind(
                F.split("text", pattern), lambda gaps: build_match_structs(values, gaps)
            ),
        )

    return bind(F.regexp_extract_all("text", F.lit(pattern), 0), with_context)
