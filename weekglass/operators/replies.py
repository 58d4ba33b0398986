"""Parse a language model's raw reply into a brief that follows the required schema.

Parsing tolerates minor format errors: text around the JSON, a wrapper object, a string in place of a list,
oversized lists, and non-standard names for owners and priorities. Numbers are never modified.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekglass.functions import json_text
from weekglass.functions.once import bind, with_pushdown_barrier
from weekglass.functions.text import contains_any, look_up, strip

# Sentinel values that a model client logs when a reply has no text.
EMPTY_MARKER = "__EMPTY__"
OUT_OF_TOKENS_MARKER = "__EMPTY_OUT_OF_TOKENS__"

# The brief schema: its sections in order, the maximum and minimum length of each list, and the fields
# of items that are objects. Lists with no minimum length are optional.
SECTIONS = (
    "headline",
    "executive_summary",
    "what_changed",
    "likely_drivers",
    "risks",
    "actions",
    "data_caveats",
)
MAX_ITEMS = {
    "executive_summary": 4,
    "what_changed": 5,
    "likely_drivers": 4,
    "risks": 4,
    "actions": 3,
    "data_caveats": 4,
}
MIN_ITEMS = {"executive_summary": 2, "what_changed": 1, "actions": 1}
ITEM_FIELDS = {
    "what_changed": ("title", "detail", "severity"),
    "actions": ("action", "why", "owner", "priority", "evidence"),
}

# The teams that may own an action, with the keywords that identify each. The first matching team is used.
TRACKING_OWNER = "Analytics & tracking"
OWNER_KEYWORDS = {
    TRACKING_OWNER: ("track", "analytic", "data"),
    "CRM & retention": ("crm", "retention", "loyal", "email"),
    "SEO & content": ("seo", "content"),
    "Merchandising": ("merch", "product"),
    "E-commerce & CRO": ("cro", "e-commerce", "ecommerce", "checkout"),
    "Performance marketing": ("paid", "performance", "media"),
}

# The canonical priorities and severities, with the accepted synonyms for each.
PRIORITY_SYNONYMS = {
    "high": ("critical", "urgent", "p1"),
    "medium": ("normal", "p2"),
    "low": ("p3", "minor"),
}
SEVERITY_SYNONYMS = {
    "critical": ("high", "severe", "major"),
    "warning": ("medium", "moderate"),
    "watch": ("low", "info", "minor", "neutral"),
    "positive": ("good", "upside", "opportunity", "gain"),
}
VOCABULARIES = {
    "owner": OWNER_KEYWORDS,
    "priority": PRIORITY_SYNONYMS,
    "severity": SEVERITY_SYNONYMS,
}


def extract_json_objects(df: DataFrame, reply_col: str) -> DataFrame:
    """Extract the JSON object from the text column `reply_col`.

    Adds json_status, which is 'ok' or the failure reason, and marked_object, the object in the marked
    form of `json_text`. Reasoning between <think> tags is removed first. The object spans from the
    first opening brace to the last closing brace, and is unwrapped if it only contains another object.
    """
    # An unclosed tag captures and restores the remaining text, which avoids rescanning it for each later tag.
    without_reasoning = F.regexp_replace(
        reply_col, "(?s)<think>.*?</think>|(<think>.*)", "$1"
    )
    answer_text = F.when(
        F.contains(reply_col, F.lit("<think>")), without_reasoning
    ).otherwise(F.col(reply_col))
    json_candidate = F.regexp_extract("spoken", r"(?s)^[^{]*+(\{.*\})", 1)
    status = (
        F.when(F.col(reply_col) == OUT_OF_TOKENS_MARKER, "out_of_tokens")
        .when(F.isnull(reply_col) | (F.col(reply_col) == EMPTY_MARKER), "empty")
        .when(F.isnotnull("outer"), "ok")
        .when(
            F.contains("spoken", F.lit("{")) & F.contains("spoken", F.lit("}")),
            "bad_json",
        )
        .otherwise("no_object")
    )
    extracted = (
        df.withColumn("spoken", answer_text)
        .withColumn("braced", json_candidate)
        .withColumn("outer", json_text.mark(json_text.normalize_json_object("braced")))
    )
    result = F.struct(
        status.alias("json_status"),
        _unwrap_object(F.col("outer")).alias("marked_object"),
    )
    return with_pushdown_barrier(extracted, "found", result).select(
        *df.columns, "found.*"
    )


def _unwrap_object(outer: Column) -> Column:
    only_value = F.when(
        F.array_size(json_text.member_names(outer)) == 1,
        F.get(json_text.member_values(outer), 0),
    )
    return bind(
        only_value,
        lambda value: F.when(json_text.is_object(value), value).otherwise(outer),
    )


def with_parsed_briefs(replies: DataFrame) -> DataFrame:
    """Add json_status and as_written: the brief parsed from raw_text, with its lists coerced and truncated.

    A section or field of the wrong type is null. The whole brief is null if there is no JSON object.
    """
    objects = extract_json_objects(replies, "raw_text").withColumns(
        {
            "members": json_text.as_struct("marked_object", SECTIONS),
            "names": json_text.member_names("marked_object"),
        }
    )
    brief = F.when(
        F.isnotnull("members"),
        F.struct(*(_parse_section(name).alias(name) for name in SECTIONS)),
    )
    return with_pushdown_barrier(objects, "as_written", brief).select(
        *replies.columns, "json_status", "as_written"
    )


def _parse_section(section: str) -> Column:
    member = F.col(f"members.{section}")
    if section not in MAX_ITEMS:
        return json_text.as_string(member)
    if section in ITEM_FIELDS:
        fields = ITEM_FIELDS[section]
        items = F.slice(json_text.as_array(member), 1, MAX_ITEMS[section])
        records = F.transform(items, lambda item: json_text.as_struct(item, fields))
        return F.transform(
            records,
            lambda item: F.struct(
                *(json_text.as_string(item[key]).alias(key) for key in fields)
            ),
        )
    items = (
        F.when(~F.array_contains("names", section), F.array())
        .when(json_text.is_string(member), F.array(member))
        .otherwise(json_text.as_array(member))
    )
    return F.transform(F.slice(items, 1, MAX_ITEMS[section]), _item_to_text)


def _item_to_text(item: Column) -> Column:
    joined_values = F.array_join(
        F.transform(json_text.member_values(item), json_text.as_text), " "
    )
    return F.when(json_text.is_object(item), joined_values).otherwise(
        json_text.as_text(item)
    )


def with_normalised_briefs(replies: DataFrame) -> DataFrame:
    """Add json_status, as_written, the normalised `brief`, and bad_fields: the sections that fail validation."""
    normalised = F.col("as_written")
    for section in ITEM_FIELDS:
        normalised = normalised.withField(section, _normalise_section(section))
    return with_pushdown_barrier(
        with_parsed_briefs(replies), "brief", normalised
    ).withColumn("bad_fields", _find_invalid_sections())


def _normalise_section(section: str) -> Column:
    def normalise_item(item: Column) -> Column:
        return F.struct(
            *(normalise_term(key, item[key]).alias(key) for key in ITEM_FIELDS[section])
        )

    return F.transform(f"as_written.{section}", normalise_item)


def normalise_term(field: str, value: Column) -> Column:
    """Map an owner, priority or severity to its canonical value. Other fields are returned unchanged."""
    if field == "owner":
        return F.coalesce(bind(F.lower(value), _match_owner_team), value)
    if field in VOCABULARIES:
        return bind(
            strip(F.lower(value)),
            lambda term: F.coalesce(
                look_up(term, _invert_synonyms(VOCABULARIES[field])), term
            ),
        )
    return value


def _match_owner_team(text: Column) -> Column:
    return F.coalesce(
        *(
            F.when(contains_any(text, keywords), team)
            for team, keywords in OWNER_KEYWORDS.items()
        )
    )


def _invert_synonyms(synonyms: Mapping[str, tuple[str, ...]]) -> dict[str, str]:
    return {
        synonym: term
        for term, term_synonyms in synonyms.items()
        for synonym in term_synonyms
    }


def _find_invalid_sections() -> Column:
    invalid_sections = (
        F.expr(f"if({_section_constraint(name)}, NULL, '{name}')")
        for name in sorted(SECTIONS)
    )
    return F.when(F.isnotnull("brief"), F.concat_ws(",", *invalid_sections))


def _section_constraint(section: str) -> str:
    """Return the SQL predicate that a section of `brief` must satisfy."""
    if section not in MIN_ITEMS:
        return f"brief.{section} IS NOT NULL"
    conditions = [f"size(brief.{section}) >= {MIN_ITEMS[section]}"]
    for key in ITEM_FIELDS.get(section, ()):
        predicate = (
            f"IN {tuple(VOCABULARIES[key])}" if key in VOCABULARIES else "IS NOT NULL"
        )
        conditions.append(f"forall(brief.{section}, item -> item.{key} {predicate})")
    return " AND ".join(conditions)


def extract_texts(brief_col: str, sections: tuple[str, ...] = SECTIONS) -> Column:
    """Flatten the strings in a brief column into an array of (path, text), with paths such as actions[0].why."""
    array_exprs = []
    for name in sections:
        if name in ITEM_FIELDS:
            field_exprs = ", ".join(
                f"struct('{name}[' || place || '].{key}' AS path, item.{key} AS text)"
                for key in ITEM_FIELDS[name]
            )
            array_exprs.append(
                f"flatten(transform({brief_col}.{name}, (item, place) -> array({field_exprs})))"
            )
        elif name in MAX_ITEMS:
            item_expr = f"struct('{name}[' || place || ']' AS path, item AS text)"
            array_exprs.append(
                f"transform({brief_col}.{name}, (item, place) -> {item_expr})"
            )
        else:
            array_exprs.append(
                f"array(struct('{name}' AS path, {brief_col}.{name} AS text))"
            )
    return F.expr(
        f"filter(flatten(array_compact(array({', '.join(array_exprs)}))), piece -> piece.text IS NOT NULL)"
    )


def list_normalised_terms(drafts: DataFrame) -> DataFrame:
    """List the original and normalised value of every owner, priority and severity from `with_normalised_briefs`."""
    sections = tuple(ITEM_FIELDS)
    pairs = F.arrays_zip(
        extract_texts("as_written", sections), extract_texts("brief", sections)
    )
    return (
        drafts.select("reply_id", F.inline(pairs).alias("before", "after"))
        .filter(F.substring_index("before.path", ".", -1).isin(*VOCABULARIES))
        .selectExpr(
            "reply_id", "before.path", "before.text AS given", "after.text AS repaired"
        )
    )
