"""Compute metrics for new and returning purchasers and for acquisition cohorts.

Orders and sessions are pre-aggregated by user and week, so each user's window partition holds one row per
week, however active that user is.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekglass.functions.dates import truncate_to_week
from weekglass.functions.measures import round_to_cents, money_sum, percent_of
from weekglass.operators.joins import join_weeks
from weekglass.operators.kpis import compare_values, metrics_to_array

RETURNING_SHARE = "returning_revenue_share_pct"
PURCHASER_TOTALS = (
    "purchasers",
    "orders",
    "revenue",
    "new_purchasers",
    "returning_purchasers",
    "revenue_from_new",
    "revenue_from_returning",
)
PURCHASER_MEASURES = (*PURCHASER_TOTALS, RETURNING_SHARE)


def aggregate_weekly_purchases(orders: DataFrame) -> DataFrame:
    """Aggregate order count, revenue and last order date by user and purchase week."""
    return orders.groupBy(
        "user_pseudo_id", truncate_to_week("transaction_date").alias("week_start")
    ).agg(
        F.count("*").alias("orders"),
        F.sum("revenue").alias("revenue"),
        F.max("transaction_date").alias("last_order"),
    )


def compute_purchaser_mix(orders: DataFrame) -> DataFrame:
    """Split weekly purchasers and revenue into new (the week of the user's first order) and returning.

    Orders without a user ID count as returning revenue but are excluded from purchaser counts.
    """
    first_week = F.min("week_start").over(Window.partitionBy("user_pseudo_id"))
    has_user_id = F.isnotnull("user_pseudo_id")
    is_new = F.col("is_new")
    revenue = F.col("revenue")
    return (
        aggregate_weekly_purchases(orders)
        .withColumn("is_new", has_user_id & (F.col("week_start") == first_week))
        .groupBy("week_start")
        .agg(
            F.count_if(has_user_id).alias("purchasers"),
            F.sum("orders").alias("orders"),
            money_sum(revenue).alias("revenue"),
            F.count_if(is_new).alias("new_purchasers"),
            F.count_if(has_user_id & ~is_new).alias("returning_purchasers"),
            money_sum(F.when(is_new, revenue)).alias("revenue_from_new"),
            money_sum(F.when(~is_new, revenue)).alias("revenue_from_returning"),
        )
        .withColumn(RETURNING_SHARE, percent_of("revenue_from_returning", "revenue"))
    )


def compare_purchasers(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compare each reported week's purchaser mix with the previous week, returning one row per measure."""
    weeks = join_weeks(
        calendar.filter("complete"), compute_purchaser_mix(orders), "left"
    ).fillna(0, list(PURCHASER_TOTALS))
    values = metrics_to_array(PURCHASER_MEASURES)
    previous = F.lag(values).over(Window.partitionBy("complete").orderBy("week_start"))
    week_pairs = weeks.withColumns({"current": values, "previous": previous}).filter(
        "reported"
    )
    return compare_values(week_pairs, ["week_start"], PURCHASER_MEASURES)


def compute_cohort_retention(sessions: DataFrame) -> DataFrame:
    """Compute weekly retention, buyers, revenue and cumulative revenue per user for cohorts by first-seen week."""
    active_weeks = (
        sessions.filter("user_pseudo_id IS NOT NULL")
        .groupBy("user_pseudo_id", truncate_to_week("session_date").alias("week_start"))
        .agg(F.bool_or("purchased").alias("bought"), F.sum("revenue").alias("revenue"))
        .withColumn(
            "cohort_week",
            F.min("week_start").over(Window.partitionBy("user_pseudo_id")),
        )
    )
    weeks_since = F.expr("int(datediff(week_start, cohort_week) div 7) AS weeks_since")
    cohort_activity = active_weeks.groupBy("cohort_week", weeks_since).agg(
        F.count("*").alias("active_users"),
        F.count_if("bought").alias("buyers"),
        F.sum("revenue").alias("takings"),
    )
    cohort_window = Window.partitionBy("cohort_week").orderBy("weeks_since")
    cohort_users = F.first("active_users").over(cohort_window)
    return cohort_activity.select(
        "cohort_week",
        "weeks_since",
        cohort_users.alias("cohort_users"),
        "active_users",
        "buyers",
        percent_of("active_users", cohort_users).alias("retention_pct"),
        round_to_cents("takings").alias("revenue"),
        (F.sum("takings").over(cohort_window) / cohort_users).alias("value_per_user"),
    )
