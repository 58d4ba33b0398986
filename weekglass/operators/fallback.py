"""Template-based fallback brief, built only from payload values and used when the model repeatedly fails."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekglass.functions.json_text import quote_numbers
from weekglass.functions.text import look_up
from weekglass.operators.marts import TOTAL
from weekglass.operators.replies import ITEM_FIELDS, MAX_ITEMS, TRACKING_OWNER
from weekglass.sources.archive import build_payload_schema

MAX_CHANGES_LISTED = 4

# Owning team per metric. Unlisted metrics use the default owner.
DEFAULT_OWNER = "Performance marketing"
METRIC_OWNERS = {
    "aov": "Merchandising",
    "engagement_rate": "SEO & content",
    "conversion_rate": "E-commerce & CRO",
    "revenue_per_session": "E-commerce & CRO",
    "view_to_cart_rate": "E-commerce & CRO",
    "cart_to_checkout_rate": "E-commerce & CRO",
    "checkout_to_purchase_rate": "E-commerce & CRO",
}

# Text templates for the fallback brief.
SIGNAL_HEADLINE = "%s changed %s%% vs previous week in %s."
REVENUE_HEADLINE = "Revenue changed %s%% vs previous week."
REVENUE_SUMMARY = "Revenue %s vs %s (%s%%)."
TRAFFIC_SUMMARY = "Sessions %s (%s%%), conversion rate %s%%."
WHOLE_BUSINESS_LABEL = "the whole business"
CHANGE_DETAIL = "%s to %s (%s%%)."
NO_CHANGE = ("Stable week", "No material changes.", "watch")
INVESTIGATE_ACTION = "Investigate %s in %s."
FLAGGED_EVIDENCE = "Flagged %s by the anomaly engine."
NO_ACTION = (
    "No action needed beyond routine monitoring.",
    "No material risks detected.",
    DEFAULT_OWNER,
    "low",
)
REVENUE_EVIDENCE = "Revenue %s%%."


def with_fallback_briefs(payloads: DataFrame) -> DataFrame:
    """Add a `fallback` brief column to valid payloads.

    Numbers are parsed as strings to preserve their formatting, so the brief only contains numbers from the payload.
    """
    string_schema = build_payload_schema(
        "kpis",
        "anomalies",
        "data_quality",
        amount="string",
        percent="string",
        count="string",
    )
    parsed = payloads.withColumn(
        "spelled", F.from_json(quote_numbers("payload_json"), string_schema)
    )
    risks = F.col("spelled.anomalies.risks")
    opportunities = F.transform(
        "spelled.anomalies.opportunities",
        lambda signal: signal.withField("severity", F.lit("positive")),
    )
    signals = F.slice(F.concat(risks, opportunities), 1, MAX_CHANGES_LISTED)
    revenue = F.col("spelled.kpis.revenue")
    sessions = F.col("spelled.kpis.sessions")
    conversion_rate = F.col("spelled.kpis.conversion_rate.current")
    no_change = _build_section_item("what_changed", *map(F.lit, NO_CHANGE))
    no_action = _build_section_item(
        "actions",
        *map(F.lit, NO_ACTION),
        _format_template(REVENUE_EVIDENCE, revenue["change_pct"])
    )
    empty_array = F.array().cast("array<string>")
    sections = {
        "headline": F.coalesce(
            F.get(F.transform(signals, _format_headline), 0),
            _format_template(REVENUE_HEADLINE, revenue["change_pct"]),
        ),
        "executive_summary": F.array(
            _format_template(
                REVENUE_SUMMARY,
                revenue["current"],
                revenue["previous"],
                revenue["change_pct"],
            ),
            _format_template(
                TRAFFIC_SUMMARY,
                sessions["current"],
                sessions["change_pct"],
                conversion_rate,
            ),
        ),
        "what_changed": _default_if_empty(
            F.transform(signals, _build_change_item), no_change
        ),
        "likely_drivers": empty_array,
        "risks": empty_array,
        "actions": _default_if_empty(
            F.transform(F.slice(risks, 1, MAX_ITEMS["actions"]), _build_action_item),
            no_action,
        ),
        "data_caveats": F.coalesce(
            F.slice("spelled.data_quality.notes", 1, MAX_ITEMS["data_caveats"]),
            empty_array,
        ),
    }
    brief = F.struct(*(section.alias(name) for name, section in sections.items()))
    return parsed.select(*payloads.columns, brief.alias("fallback"))


def _format_template(template: str, *values: Column) -> Column:
    return F.format_string(
        template, *(F.coalesce(value, F.lit("None")) for value in values)
    )


def _build_section_item(section: str, *values: Column) -> Column:
    return F.struct(
        *(
            value.alias(name)
            for name, value in zip(ITEM_FIELDS[section], values, strict=True)
        )
    )


def _default_if_empty(items: Column, default_item: Column) -> Column:
    return F.when(F.array_size(items) > 0, items).otherwise(F.array(default_item))


def _place(signal: Column) -> Column:
    segment = _format_template("%s %s", signal["dimension"], signal["dimension_value"])
    return F.when(signal["dimension"] == TOTAL, WHOLE_BUSINESS_LABEL).otherwise(segment)


def _format_change_detail(signal: Column) -> Column:
    return _format_template(
        CHANGE_DETAIL,
        signal["previous_value"],
        signal["current_value"],
        signal["change_pct"],
    )


def _format_headline(signal: Column) -> Column:
    return _format_template(
        SIGNAL_HEADLINE, signal["metric_label"], signal["change_pct"], _place(signal)
    )


def _build_change_item(signal: Column) -> Column:
    title = _format_template("%s (%s)", signal["metric_label"], _place(signal))
    return _build_section_item(
        "what_changed", title, _format_change_detail(signal), signal["severity"]
    )


def _build_action_item(risk: Column) -> Column:
    metric_owner = F.coalesce(
        look_up(risk["metric"], METRIC_OWNERS), F.lit(DEFAULT_OWNER)
    )
    return _build_section_item(
        "actions",
        _format_template(
            INVESTIGATE_ACTION, F.lower(risk["metric_label"]), _place(risk)
        ),
        _format_template(FLAGGED_EVIDENCE, risk["severity"]),
        F.when(risk["check_tracking"], TRACKING_OWNER).otherwise(metric_owner),
        F.when(risk["severity"] == "critical", "high").otherwise("medium"),
        _format_template("%s %s", risk["metric_label"], _format_change_detail(risk)),
    )
