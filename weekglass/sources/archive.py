"""Weekly payload schema and helpers for reading a payload archive.

An archive has one row per payload, with columns payload_id, site_id, week_start and payload_json.
"""

from collections.abc import Collection
from datetime import date
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekglass.functions.json_text import (
    normalize_json_object,
    is_single_json_object,
    deduplicate_keys,
)
from weekglass.functions.once import with_pushdown_barrier
from weekglass.sources.spread import spread

WeekSelection = Literal["all", "latest"] | Collection[date]

_COMPARISONS_TYPE = """map<string, struct<
    current: {amount}, previous: {amount}, change_pct: {percent}, change_points: {amount}
>>"""
_SIGNALS_TYPE = """array<struct<
    severity: string, rule: string, dimension: string, dimension_value: string, metric: string,
    metric_label: string, current_value: {amount}, previous_value: {amount}, change_pct: {percent},
    change_abs: {amount}, z_score: {amount}, segment_revenue_delta: {amount}, segment_share_pct: {percent},
    sessions_change_pct: {percent}, total_change_pct: {percent}, gap_vs_total_pts: {percent},
    check_tracking: boolean
>>"""
_SEGMENTS_TYPE = """array<struct<
    name: string, revenue: {amount}, revenue_change_pct: {percent}, sessions: {count},
    sessions_change_pct: {percent}, transactions: {count}, transactions_change_pct: {percent},
    conversion_rate: {amount}, conversion_rate_change_pct: {percent}
>>"""
_MOVERS_TYPE = """array<struct<
    item_name: string, item_revenue_cur: {amount}, item_revenue_prev: {amount}, revenue_delta: {amount},
    views_cur: {count}, units_cur: {count}
>>"""
_POOR_CONVERTERS_TYPE = """array<struct<
    item_name: string, views_cur: {count}, adds_to_cart_cur: {count}, purchase_lines_cur: {count},
    view_to_purchase_pct: {amount}, check_tracking: boolean
>>"""
_CATEGORIES_TYPE = "array<struct<item_category: string, revenue_cur: {amount}, revenue_prev: {amount}>>"
_RFM_SEGMENTS_TYPE = """array<struct<
    segment: string, description: string, customers: {count}, customers_previous_week: {count},
    customers_change: {count}, revenue_to_date: {amount}, avg_spend: {amount}, avg_recency_days: {percent}
>>"""
_FIELD_COMPLETENESS_TYPE = """array<struct<
    table_name: string, field: string, rows_checked: {count}, unusable_rows: {count}, unusable_pct: {amount}
>>"""

SECTION_TYPES = {
    "run": """struct<
        week_start: string, week_end: string, previous_week_start: string, data_source: string,
        generated_at: string, note: string
    >""",
    "calendar_events": "struct<this_week: array<string>, previous_week: array<string>>",
    "kpis": _COMPARISONS_TYPE,
    "funnel": f"struct<steps: {_COMPARISONS_TYPE}, biggest_leak: struct<step: string, change_pct: {{percent}}>>",
    "anomalies": f"""struct<
        counts: struct<risks: map<string, {{count}}>, opportunities: map<string, {{count}}>>,
        risks: {_SIGNALS_TYPE}, opportunities: {_SIGNALS_TYPE}
    >""",
    "channels": _SEGMENTS_TYPE,
    "devices": _SEGMENTS_TYPE,
    "countries": _SEGMENTS_TYPE,
    "campaigns": _SEGMENTS_TYPE,
    "customers": f"""struct<
        this_week: {_COMPARISONS_TYPE}, rfm_high_value_threshold: {{amount}}, rfm_segments: {_RFM_SEGMENTS_TYPE}
    >""",
    "products": f"""struct<
        top_gainers: {_MOVERS_TYPE}, top_decliners: {_MOVERS_TYPE}, high_interest_low_conversion: {_POOR_CONVERTERS_TYPE},
        categories: {_CATEGORIES_TYPE}
    >""",
    "data_quality": f"struct<fields: {_FIELD_COMPLETENESS_TYPE}, notes: array<string>>",
}

# Maps each dimension to the payload section that lists its top segments.
SEGMENT_SECTIONS = {
    "channel": "channels",
    "device": "devices",
    "country": "countries",
    "campaign": "campaigns",
}

# Fields that are omitted from the JSON when null.
OPTIONAL_MEMBERS = {
    "kpis": ("change_points",),
    "funnel": ("change_points",),
    "anomalies": (
        "sessions_change_pct",
        "total_change_pct",
        "gap_vs_total_pts",
        "check_tracking",
    ),
    "customers": ("change_points",),
}


def build_payload_schema(
    *sections: str,
    amount: str = "double",
    percent: str = "double",
    count: str = "bigint",
) -> str:
    """Build the DDL schema for the given sections (all by default), with configurable numeric types."""
    ddl_template = ", ".join(
        f"{name} {SECTION_TYPES[name]}" for name in sections or SECTION_TYPES
    )
    return ddl_template.format(amount=amount, percent=percent, count=count)


def filter_valid_payloads(archive: DataFrame) -> DataFrame:
    """Keep payloads that are a single complete JSON object and deduplicate their keys.

    Malformed payloads are dropped rather than partially parsed.
    """
    valid_payloads = spread(archive).filter(is_single_json_object("payload_json"))
    return valid_payloads.withColumn("payload_json", deduplicate_keys("payload_json"))


def nullify_malformed_payloads(archive: DataFrame) -> DataFrame:
    """Keep all rows, normalising valid JSON as in `filter_valid_payloads` and setting malformed JSON to null."""
    return with_pushdown_barrier(
        spread(archive), "payload_json", normalize_json_object("payload_json")
    )


def with_sections(payloads: DataFrame, *sections: str) -> DataFrame:
    """Add one typed column per requested section. The parser skips all other sections."""
    parsed = payloads.withColumn(
        "document", F.from_json("payload_json", build_payload_schema(*sections))
    )
    return parsed.select(*payloads.columns, "document.*")


def get_latest_weeks(payloads: DataFrame) -> DataFrame:
    """Return the latest week_start for each site."""
    return payloads.groupBy("site_id").agg(F.max("week_start").alias("week_start"))


def select_weeks(archive: DataFrame, weeks: WeekSelection) -> DataFrame:
    """Select all weeks, each site's latest week with a valid payload, or the weeks starting on the given Mondays."""
    if weeks == "all":
        return archive
    if weeks == "latest":
        return archive.join(
            get_latest_weeks(filter_valid_payloads(archive)),
            ["site_id", "week_start"],
            "left_semi",
        )
    if isinstance(weeks, str):
        raise ValueError(
            f"weeks must be 'all', 'latest' or a list of dates, not {weeks!r}"
        )
    return archive.filter(F.col("week_start").isin(*weeks))
