"""Estimate distinct users over any date range from compact daily sketches.

Distinct counts are not additive across days, but theta sketches can be merged. They are exact for small
segments, and their estimate doesn't depend on the order in which users or sketches arrive.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekglass.functions.dates import truncate_to_week
from weekglass.operators.marts import SEGMENT_KEY, explode_segments

DAILY_SKETCHES_SCHEMA = "session_date date, dimension string, dimension_value string, sessions bigint, users binary"

# A sketch keeps at most 2^13 hashes, which is 64 KiB, for a standard error of 1.1%.
SKETCH_BITS = 13
ROLLING_WINDOW_WEEKS = 4


def build_daily_sketches(sessions: DataFrame) -> DataFrame:
    """Return the exact session count and a theta sketch of users for each day and segment."""
    # Prefix the ID because sketches skip empty strings, and an empty string is a valid user ID.
    user_key = F.concat(F.lit("#"), "user_pseudo_id")
    return (
        explode_segments(sessions)
        .groupBy("session_date", *SEGMENT_KEY)
        .agg(
            F.count("*").alias("sessions"),
            F.theta_sketch_agg(user_key, SKETCH_BITS).alias("users"),
        )
    )


def estimate_weekly_users(daily_sketches: DataFrame) -> DataFrame:
    """Estimate each segment's distinct users per week and over the four-week rolling window ending that week."""
    weekly_sketches = daily_sketches.groupBy(
        truncate_to_week("session_date").alias("active_week"), *SEGMENT_KEY
    ).agg(
        F.sum("sessions").alias("sessions"),
        F.theta_union_agg("users", SKETCH_BITS).alias("users"),
    )
    exploded_sketches = weekly_sketches.withColumn(
        "weeks_later", F.explode(F.lit(list(range(ROLLING_WINDOW_WEEKS))))
    )
    is_current_week = F.col("weeks_later") == 0
    return (
        exploded_sketches.groupBy(
            F.date_add("active_week", F.col("weeks_later") * 7).alias("week_start"),
            *SEGMENT_KEY
        )
        .agg(
            F.max(F.when(is_current_week, F.col("sessions"))).alias("sessions"),
            F.max(F.when(is_current_week, F.theta_sketch_estimate("users"))).alias(
                "users_week"
            ),
            F.theta_sketch_estimate(F.theta_union_agg("users", SKETCH_BITS)).alias(
                "users_4_weeks"
            ),
        )
        .filter("sessions IS NOT NULL")
    )
