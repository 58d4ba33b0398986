"""Reporting marts: users, daily traffic, weekly segments and the daily product funnel."""

from collections.abc import Sequence
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekglass.functions.dates import parse_export_date, truncate_to_week, weekday_bit
from weekglass.functions.measures import round_to_cents, earliest_non_null, money_sum
from weekglass.functions.text import NOT_SET
from weekglass.sources.schemas import TRAFFIC_MEASURES_SCHEMA
from weekglass.sources.spread import repartition_by_input_size

USERS_SCHEMA = """
    user_pseudo_id string, first_seen date, last_seen date, sessions bigint, purchases bigint, revenue double,
    first_purchase_date date, last_purchase_date date, first_source string, first_medium string,
    first_device string, country string, new_in_window boolean
"""
DAILY_METRICS_SCHEMA = f"""
    date date, source string, medium string, campaign string, device string, country string, {TRAFFIC_MEASURES_SCHEMA}
"""
PRODUCT_DAYS_SCHEMA = """
    date date, item_id string, item_name string, item_category string, views bigint, adds_to_cart bigint,
    purchase_lines bigint, units bigint, item_revenue double
"""

TOTAL = "total"
ALL_TRAFFIC = "All traffic"
DIMENSIONS = (TOTAL, "channel", "device", "country", "campaign")
SEGMENT_KEY = ("dimension", "dimension_value")
PRODUCT_DAY_KEY = ("date", "item_id", "item_name", "item_category")
PRODUCT_MEASURES = ("views", "adds_to_cart", "purchase_lines", "units", "item_revenue")

# Measures that are additive across sessions. Funnel steps are counted independently, in any order.
_ADDITIVE_MEASURES = {
    "sessions": "count(*)",
    "engaged_sessions": "sum(engaged)",
    "sessions_with_product_view": "count_if(viewed_item)",
    "sessions_with_add_to_cart": "count_if(added_to_cart)",
    "sessions_with_checkout": "count_if(began_checkout)",
    "converting_sessions": "count_if(purchased)",
    "transactions": "sum(transactions)",
    "revenue": "sum(revenue)",
}


def build_users(sessions: DataFrame) -> DataFrame:
    """Build one profile per user with activity dates, purchases and first-touch attributes."""
    purchase_date = F.when(F.col("transactions") > 0, F.col("session_date"))
    first_touch_columns = {
        "first_source": "source",
        "first_medium": "medium",
        "first_device": "device",
        "country": "country",
    }
    return sessions.groupBy("user_pseudo_id").agg(
        F.min("session_date").alias("first_seen"),
        F.max("session_date").alias("last_seen"),
        F.count("*").alias("sessions"),
        F.sum("transactions").alias("purchases"),
        money_sum("revenue").alias("revenue"),
        F.min(purchase_date).alias("first_purchase_date"),
        F.max(purchase_date).alias("last_purchase_date"),
        *(
            earliest_non_null(column, "session_start_ts")["value"].alias(name)
            for name, column in first_touch_columns.items()
        ),
        (F.min("session_number") == 1).alias("new_in_window"),
    )


def build_daily_metrics(sessions: DataFrame) -> DataFrame:
    """Aggregate traffic, funnel and revenue metrics by day, source, medium, campaign, device and country."""
    keys = ("date", "source", "medium", "campaign", "device", "country")
    repartitioned = repartition_by_input_size(
        sessions.withColumn("date", F.col("session_date")), "date", "user_pseudo_id"
    )
    return _aggregate_traffic(repartitioned, keys).drop("days_in_data")


def build_weekly_segments(
    sessions: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """The long weekly table: one row per week for the whole business and for each of its segments.

    Sessions are shuffled by week and user before they are copied for each dimension. So the copies never
    leave their task, and it counts a bounded share of the users.
    """
    repartitioned = repartition_by_input_size(
        with_week_start(sessions, "session_date"), "week_start", "user_pseudo_id"
    )
    return _aggregate_traffic(
        explode_segments(repartitioned, dimensions), ("week_start", *SEGMENT_KEY)
    )


def with_week_start(rows: DataFrame, day: str) -> DataFrame:
    """Add a week_start column derived from the date column `day`."""
    return rows.withColumn("week_start", truncate_to_week(day))


def is_total() -> Column:
    """Whether a row of the weekly table stands for the whole business."""
    return F.col("dimension") == TOTAL


def channel() -> Column:
    """Combine a session's source and medium into a channel label."""
    return F.expr(
        "concat(coalesce(source, '(none)'), ' / ', coalesce(medium, '(none)'))"
    )


def explode_segments(
    sessions: DataFrame, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """Explode each session into one row per dimension with its segment value, so all aggregate in one pass."""
    labels = {TOTAL: F.lit(ALL_TRAFFIC), "channel": channel()}
    pairs = [
        (F.lit(name), labels.get(name, F.coalesce(name, F.lit(NOT_SET))))
        for name in dimensions
    ]
    return sessions.select(
        "*", F.stack(F.lit(len(pairs)), *chain(*pairs)).alias(*SEGMENT_KEY)
    )


def _aggregate_traffic(sessions: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate the standard measures per group, with exact distinct counts of users and of days within a week.

    Pre-aggregating by user distributes even the largest group across the cluster and replaces three distinct
    counts with plain ones, avoiding the Expand step in which Spark would replicate every row.
    """
    per_user = sessions.groupBy(*keys, "user_pseudo_id").agg(
        F.bit_or(weekday_bit("session_date")).alias("weekdays"),
        F.expr("bool_or(session_number = 1) AS is_new"),
        *(
            F.expr(f"{measure} AS {name}")
            for name, measure in _ADDITIVE_MEASURES.items()
        ),
    )
    totals = per_user.groupBy(*keys).agg(
        F.expr("bigint(bit_count(bit_or(weekdays))) AS days_in_data"),
        F.expr("count(user_pseudo_id) AS users"),
        F.expr("count(user_pseudo_id) FILTER (WHERE is_new) AS new_users"),
        *(F.sum(name).alias(name) for name in _ADDITIVE_MEASURES),
    )
    return totals.withColumn("revenue", round_to_cents("revenue"))


def build_product_days(events: DataFrame) -> DataFrame:
    """Build the daily product funnel: views, cart additions, purchase lines, units and revenue."""
    return add_product_days(item_lines(events)).withColumn(
        "item_revenue", round_to_cents("item_revenue")
    )


def item_lines(events: DataFrame) -> DataFrame:
    """Explode funnel events into one row per item, with the columns of the daily product table."""
    funnel_events = events.filter(
        "event_name IN ('view_item', 'add_to_cart', 'purchase')"
    )
    return funnel_events.select(
        parse_export_date("event_date").alias("date"), "event_name", F.inline("items")
    ).selectExpr(
        *PRODUCT_DAY_KEY,
        "int(event_name = 'view_item') AS views",
        "int(event_name = 'add_to_cart') AS adds_to_cart",
        "int(event_name = 'purchase') AS purchase_lines",
        "if(event_name = 'purchase', coalesce(quantity, 0), 0) AS units",
        "if(event_name = 'purchase', coalesce(item_revenue, price * quantity, 0), 0) AS item_revenue",
    )


def add_product_days(parts: DataFrame) -> DataFrame:
    """Sum line items or partial aggregates by day and product. Revenue is not rounded."""
    return parts.groupBy(*PRODUCT_DAY_KEY).agg(
        *(F.sum(name).alias(name) for name in PRODUCT_MEASURES)
    )
