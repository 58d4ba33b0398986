"""Data quality checks: field completeness, quality notes and revenue reconciliation."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekglass.functions.dates import truncate_to_week
from weekglass.functions.measures import money_sum
from weekglass.functions.text import PLACEHOLDERS, is_null_or_placeholder
from weekglass.operators.ranking import top_n_per_group

FIELD_COUNTS_SCHEMA = (
    "table_name string, field string, rows_checked bigint, unusable_rows bigint"
)
COMPLETENESS_SCHEMA = f"{FIELD_COUNTS_SCHEMA}, unusable_pct double"

SESSION_FIELDS = ("source", "medium", "campaign", "country", "device", "landing_page")
PRODUCT_FIELDS = ("item_name", "item_category")
SESSION_LEVEL_SOURCE = "session_level_source"
CAUTION_THRESHOLD_PCT = 20

# Templates for the data quality notes included in every report.
SOURCE_NOTE = "Session-level source is available for %.1f%% of sessions; the rest use the user's first-touch source."
CAUTION_NOTE = (
    "Treat %s breakdowns with caution: %.1f%% of %s rows are unknown or obfuscated."
)


def compute_field_completeness(
    sessions: DataFrame, product_days: DataFrame
) -> DataFrame:
    """Compute the count and percentage of null or placeholder rows per business field. Each table is read once."""
    return _with_unusable_pct(count_fields(sessions, product_days))


def merge_field_counts(counts: DataFrame) -> DataFrame:
    """Compute overall field completeness from per-partition `count_fields` results."""
    totals = (F.sum(name).alias(name) for name in ("rows_checked", "unusable_rows"))
    return _with_unusable_pct(counts.groupBy("table_name", "field").agg(*totals))


def count_fields(
    sessions: DataFrame, product_days: DataFrame, *group_cols: str
) -> DataFrame:
    """Count the checked and unusable rows for each business field, grouped by `group_cols`."""
    session_checks = {
        name: is_null_or_placeholder(F.col(name)) for name in SESSION_FIELDS
    }
    session_checks[SESSION_LEVEL_SOURCE] = F.col("source_scope") != "session"
    product_checks = {
        name: is_null_or_placeholder(F.col(name)) for name in PRODUCT_FIELDS
    }
    return _count_unusable(
        "sessions", sessions, session_checks, group_cols
    ).unionByName(_count_unusable("products", product_days, product_checks, group_cols))


def _count_unusable(
    table_name: str,
    df: DataFrame,
    checks: Mapping[str, Column],
    group_cols: Sequence[str],
) -> DataFrame:
    counts = df.groupBy(*group_cols).agg(
        F.count("*").alias("rows_checked"),
        *(F.count_if(is_unusable).alias(name) for name, is_unusable in checks.items()),
    )
    return (
        counts.filter("rows_checked > 0")
        .unpivot([*group_cols, "rows_checked"], list(checks), "field", "unusable_rows")
        .select(
            *group_cols,
            F.lit(table_name).alias("table_name"),
            "field",
            "rows_checked",
            "unusable_rows",
        )
    )


def _with_unusable_pct(counts: DataFrame) -> DataFrame:
    return counts.withColumn(
        "unusable_pct", F.expr("round(100 * unusable_rows / rows_checked, 1)")
    )


def build_quality_notes(completeness: DataFrame) -> DataFrame:
    """Build the data quality notes, least complete field first. Session-level source coverage is always included."""
    unusable_pct = F.col("unusable_pct")
    note = F.when(
        F.col("field") == SESSION_LEVEL_SOURCE,
        F.format_string(SOURCE_NOTE, 100 - unusable_pct),
    ).when(
        unusable_pct >= CAUTION_THRESHOLD_PCT,
        F.format_string(CAUTION_NOTE, "field", unusable_pct, "table_name"),
    )
    notes = completeness.withColumn("note", note).filter("note IS NOT NULL")
    field_count = len((*SESSION_FIELDS, SESSION_LEVEL_SOURCE, *PRODUCT_FIELDS))
    ranked_notes = top_n_per_group(
        notes, [], [unusable_pct.desc(), "field"], field_count
    )
    return ranked_notes.select(
        "table_name", "field", "position", "unusable_pct", "note"
    )


def reconcile_revenue(
    orders: DataFrame, sessions: DataFrame, product_days: DataFrame
) -> DataFrame:
    """Compare weekly order, session and product revenue. Sessionless and duplicate orders usually explain any gap."""
    revenue_sources = [
        _build_order_entries(orders),
        sessions.select(
            truncate_to_week("session_date").alias("week_start"),
            F.col("revenue").alias("session_revenue"),
        ),
        product_days.select(
            truncate_to_week("date").alias("week_start"),
            F.col("item_revenue").alias("product_revenue"),
        ),
    ]
    entries = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        revenue_sources,
    )
    revenue_cols = (
        "order_revenue",
        "session_revenue",
        "product_revenue",
        "sessionless_revenue",
    )
    return entries.groupBy("week_start").agg(
        F.zeroifnull(F.sum("orders")).alias("orders"),
        *(money_sum(name).alias(name) for name in revenue_cols),
        F.zeroifnull(F.sum("repeat_orders")).alias("repeat_orders"),
        money_sum("repeat_revenue").alias("repeat_revenue"),
    )


def _build_order_entries(orders: DataFrame) -> DataFrame:
    """Count every order with a valid ID as a duplicate, then offset each ID's first order with a negative entry.

    This needs only a min aggregate per ID, so a heavily skewed ID is never sorted in a single task.
    """
    has_valid_id = ~F.col("transaction_id").isin(*PLACEHOLDERS)
    revenue = F.col("revenue")
    order_entries = orders.select(
        truncate_to_week("transaction_date").alias("week_start"),
        F.lit(1).alias("orders"),
        revenue.alias("order_revenue"),
        F.when(F.isnull("session_key"), revenue).alias("sessionless_revenue"),
        F.when(has_valid_id, 1).alias("repeat_orders"),
        F.when(has_valid_id, revenue).alias("repeat_revenue"),
    )
    first_order_offsets = (
        orders.filter(has_valid_id)
        .groupBy("transaction_id")
        .agg(
            F.min(F.struct("transaction_ts", "transaction_date", "revenue")).alias(
                "original"
            )
        )
        .select(
            truncate_to_week("original.transaction_date").alias("week_start"),
            F.lit(-1).alias("repeat_orders"),
            F.negative("original.revenue").alias("repeat_revenue"),
        )
    )
    return order_entries.unionByName(first_order_offsets, allowMissingColumns=True)
