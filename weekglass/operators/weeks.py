"""The reporting calendar.

A week is *complete* if it has data on all seven days. It is compared with its *previous* week, the
nearest earlier complete one, and it is *reported* if it is complete and has a previous week. These tables
have one row per week, so window and broadcast sizes are bounded by the number of weeks.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from weekglass.functions.dates import truncate_to_week, weekday_bit
from weekglass.operators.joins import join_weeks
from weekglass.operators.marts import is_total
from weekglass.operators.ranking import collect_sorted_list

DAYS_IN_WEEK = 7
WEEK_DAYS_SCHEMA = "week_start date, days_in_data bigint"


def build_session_calendar(sessions: DataFrame) -> DataFrame:
    """Build a calendar of all weeks that have sessions, with complete weeks indexed in order."""
    day_count = F.bit_count(F.bit_or(weekday_bit("session_date"))).cast("bigint")
    return build_calendar(
        sessions.groupBy(truncate_to_week("session_date").alias("week_start")).agg(
            day_count.alias("days_in_data")
        )
    )


def days_per_week(weekly_metrics: DataFrame) -> DataFrame:
    """Return days_in_data for each week of a weekly table."""
    return weekly_metrics.filter(is_total()).select("week_start", "days_in_data")


def build_calendar(weeks: DataFrame) -> DataFrame:
    """Build the reporting calendar from each week's days_in_data."""
    is_complete = F.col("complete")
    week_window = Window.partitionBy(is_complete).orderBy("week_start")
    return (
        weeks.withColumn("complete", F.col("days_in_data") >= DAYS_IN_WEEK)
        .withColumns(
            {
                "week_index": F.when(is_complete, F.row_number().over(week_window) - 1),
                "previous_week_start": F.when(
                    is_complete, F.lag("week_start").over(week_window)
                ),
            }
        )
        .withColumn("reported", F.isnotnull("previous_week_start"))
    )


def assign_to_report_weeks(df: DataFrame, calendar: DataFrame) -> DataFrame:
    """Assign each weekly row to the reports for its own week and the next complete week.

    week_start becomes the report week and `is_current` distinguishes current from previous rows, so a single
    aggregation can compare them without an outer self-join.
    """
    week_mapping = calendar.filter("reported").selectExpr(
        "week_start AS report_week",
        "stack(2, week_start, true, previous_week_start, false) AS (used_week, is_current)",
    )
    assigned = join_weeks(df, week_mapping.withColumnRenamed("used_week", "week_start"))
    return assigned.drop("week_start").withColumnRenamed("report_week", "week_start")


def with_occasions(calendar: DataFrame, retail_calendar: DataFrame) -> DataFrame:
    """Return each reported week with arrays of the retail occasions in that week and its previous week."""
    label = F.concat_ws(": ", "calendar_date", "occasion")
    occasions = retail_calendar.groupBy(truncate_to_week("calendar_date")).agg(
        collect_sorted_list(label, "calendar_date")
    )
    return (
        calendar.filter("reported")
        .join(
            F.broadcast(occasions.toDF("week_start", "this_week")), "week_start", "left"
        )
        .join(
            F.broadcast(occasions.toDF("previous_week_start", "previous_week")),
            "previous_week_start",
            "left",
        )
        .selectExpr(
            "week_start",
            "previous_week_start",
            "coalesce(this_week, array()) AS this_week",
            "coalesce(previous_week, array()) AS previous_week",
        )
    )


def filter_calendar(calendar: DataFrame, weeks: Collection[date]) -> DataFrame:
    """Filter the calendar to the given reported weeks and their previous weeks. Only the former stay reported."""
    is_selected = F.col("reported") & F.col("week_start").isin(*weeks)
    is_comparison_week = F.lead(is_selected).over(
        Window.partitionBy("complete").orderBy("week_start")
    )
    flagged = calendar.withColumns(
        {"needed": is_selected | is_comparison_week, "reported": is_selected}
    )
    return flagged.filter("needed").drop("needed")
