"""Feature extraction for PII candidates. Features describe format and context, never the actual digits."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekglass.functions.once import with_pushdown_barrier
from weekglass.llm.pii.candidates import GENERATORS

# English, German, French and Spanish keyword stems that indicate what kind of value follows.
CONTEXT_KEYWORDS = {
    "contact": "call|cell|contact|fax|mail|mobil|phone|reach|tel|write|anruf|handy|appel|tél|llam|móvil",
    "payment": "account|amex|bank|card|credit|debit|iban|mastercard|visa|karte|konto|carte|compte|cuenta|tarjeta",
    "identity": "social security|ssn|taxpayer",
    "network": "address|client|host|ip\\b|login",
    "credential": "api|auth|bearer|credential|key|passw|pwd|secret|token|kennwort|mot de passe|clave|contraseña",
    "reference": "article|code|invoice|isbn|item|order|part|ref|serial|sku|tracking|bestell|commande|factur|pedido",
    "software": "build|checksum|commit|digest|etag|hash|md5|release|revision|sha[0-9-]|uuid|version",
    "quantity": "amount|count|date|population|price|sum|time|total|year|betrag|datum|montant|fecha|precio",
}
# A keyword matches if at most two other words separate it from the value.
_CONTEXT_PATTERN_TEMPLATE = r"(?<!\p{L})(?:%s)\p{L}*+(?:\P{L}++\p{L}++){0,2}\P{L}*+$"

# Regexes applied to the candidate value to produce match counts and boolean format flags.
COUNT_PATTERNS = (
    "(?s).",
    "[0-9]",
    "[A-Z]",
    "[a-z]",
    " ",
    "-",
    r"\.",
    "[()]",
    ":",
    "/",
    r"[^\w ().:/-]",
    "[0-9]+",
)
FORMAT_PATTERNS = {
    "trunk_prefix": r"^\(?0",
    "north_american": r"^\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}$",
    "card_groups": r"^[0-9]{4}([ -]?)(?:[0-9]{4}\1[0-9]{4}\1[0-9]{4}|[0-9]{6}\1[0-9]{5})$",
    "hexadecimal": r"^\p{XDigit}++$",
    "date_or_years": r"^(?:19|20)[0-9]{2}[ ./-]|^[0-9]{2}[./-][0-9]{2}[./-](?:19|20)[0-9]{2}$",
    "key_prefix": r"^(?:AKIA|[a-z]{2,4}[_-])",
    "path": r"^/|[a-z]{3}[/-][a-z]{3}",
}


def with_features(candidates: DataFrame) -> DataFrame:
    """Add a `features` column containing an array of doubles."""
    return with_pushdown_barrier(
        candidates,
        "features",
        F.array(*(feature.cast("double") for feature in _build_feature_columns())),
    )


def _build_feature_columns() -> list[Column]:
    value = F.col("value")
    left = F.lower("left")
    right = F.col("right")
    return [
        *(F.col("generator") == index for index in range(len(GENERATORS))),
        F.col("valid"),
        *(F.regexp_count(value, F.lit(pattern)) for pattern in COUNT_PATTERNS),
        *(value.rlike(pattern) for pattern in FORMAT_PATTERNS.values()),
        *(
            left.rlike(_CONTEXT_PATTERN_TEMPLATE % stems)
            for stems in CONTEXT_KEYWORDS.values()
        ),
        left.rlike(r"[\p{L}\p{N}_][./-]?\z"),
        right.rlike(r"^[./-]?[\p{L}\p{N}_]"),
        left.rlike(r"[$€£] ?\z") | right.rlike(r"^ ?(?:[$€£]|EUR|USD)(?![$€£])"),
    ]
