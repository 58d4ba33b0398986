"""Data quality checks on event tracking, for investigating "check tracking" signals."""

from itertools import pairwise

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekglass.functions.dates import parse_export_date, truncate_to_week
from weekglass.functions.events import is_event, purchase_revenue
from weekglass.functions.measures import money_sum, percent_of
from weekglass.operators.sessions import SESSION_KEY_COLUMNS, select_session_events
from weekglass.sources.scratch import checkpoint

FUNNEL_EVENTS = ("view_item", "add_to_cart", "begin_checkout", "purchase")

BASELINE_WINDOW_DAYS = 14
MIN_BASELINE_DAYS = 3
OUTAGE_THRESHOLD_PCT = 20

# Arrival delay buckets and their upper bounds in microseconds.
_MICROS_PER_HOUR = 3_600_000_000
DELAY_THRESHOLDS_MICROS = {
    "on_time": _MICROS_PER_HOUR,
    "within_a_day": 24 * _MICROS_PER_HOUR,
    "within_three_days": 72 * _MICROS_PER_HOUR,
}


def check_funnel_integrity(events: DataFrame) -> DataFrame:
    """Count the sessions that reached each funnel step per week, and how many did so out of order.

    The weekly rates count each step independently, so a step that stops firing only shows up as an unusual rate.
    Here it shows up as sessions that `skipped` it, or that first reached the next step `too_early`.
    """
    first_timestamps = (
        F.min(F.when(is_event(name), F.col("event_ts"))).alias(name)
        for name in FUNNEL_EVENTS
    )
    sessions = (
        select_session_events(events)
        .groupBy(*SESSION_KEY_COLUMNS)
        .agg(F.min("event_date").alias("day"), *first_timestamps)
    )
    steps = [
        F.struct(
            F.lit(step).alias("step"),
            F.col(step).alias("reached_at"),
            F.col(previous_step).alias("ready_at"),
        )
        for previous_step, step in pairwise(FUNNEL_EVENTS)
    ]
    return (
        sessions.select(
            truncate_to_week("day").alias("week_start"), F.inline(F.array(*steps))
        )
        .filter("reached_at IS NOT NULL")
        .groupBy("week_start", "step")
        .agg(
            F.count("*").alias("sessions"),
            F.expr("count_if(ready_at IS NULL) AS skipped"),
            F.expr("count_if(reached_at < ready_at) AS too_early"),
        )
        .withColumn(
            "in_order_pct",
            percent_of(F.expr("sessions - skipped - too_early"), "sessions"),
        )
    )


def detect_outages(events: DataFrame) -> DataFrame:
    """Find the days on which an event's count fell below 20% of its baseline, with no minimum volume.

    The baseline is the median of the last 14 non-outage days, so a long outage never lowers it. It is
    available from an event's fourth day onwards. Days with no occurrences count as zero, so a missing
    shard is reported as an outage for every daily event.
    """
    daily_counts = checkpoint(
        events.groupBy("event_name", parse_export_date("event_date").alias("day")).agg(
            F.count("*").alias("events")
        )
    )
    histories = daily_counts.groupBy("event_name").agg(
        F.min("day").alias("first_day"),
        F.map_from_entries(F.collect_list(F.struct("day", "events"))).alias("counts"),
    )

    def update_state(state: Column, day: Column) -> Column:
        count = F.zeroifnull(F.col("counts")[day])
        baseline = _baseline_median(state["healthy"])
        outage = F.struct(
            day.alias("day"), count.alias("events"), baseline.alias("usual_events")
        )
        healthy_state = state.withField(
            "healthy",
            F.slice(F.array_prepend(state["healthy"], count), 1, BASELINE_WINDOW_DAYS),
        )
        outage_state = state.withField(
            "outages", F.array_append(state["outages"], outage)
        )
        return F.when(
            count * 100 < baseline * OUTAGE_THRESHOLD_PCT, outage_state
        ).otherwise(healthy_state)

    initial_state = F.struct(F.array(), F.array()).cast(
        "struct<healthy: array<bigint>, outages: array<struct<day: date, events: bigint, usual_events: double>>>"
    )
    histories_with_days = histories.withColumn(
        "days", F.sequence("first_day", daily_counts.agg(F.max("day")).scalar())
    )
    return histories_with_days.select(
        "event_name",
        F.inline(F.aggregate("days", initial_state, update_state)["outages"]),
    )


def _baseline_median(counts: Column) -> Column:
    sorted_counts = F.sort_array(counts)
    size = F.size(counts)
    lower, upper = (
        F.get(sorted_counts, ((size - offset) / 2).cast("int")) for offset in (1, 0)
    )
    return F.when(size >= MIN_BASELINE_DAYS, (lower + upper) / 2)


def summarise_arrival_delays(events: DataFrame) -> DataFrame:
    """Aggregate events and revenue by week and arrival delay bucket, to show whether a week needs restating."""
    delay = F.zeroifnull("event_server_timestamp_offset")
    delay_bucket = F.coalesce(
        *(
            F.when(delay <= bound, name)
            for name, bound in DELAY_THRESHOLDS_MICROS.items()
        ),
        F.lit("later"),
    )
    bucket_totals = events.groupBy(
        truncate_to_week(parse_export_date("event_date")).alias("week_start"),
        delay_bucket.alias("delay"),
    ).agg(F.count("*").alias("events"), money_sum(purchase_revenue()).alias("revenue"))
    weekly_total = F.sum("events").over(Window.partitionBy("week_start"))
    return bucket_totals.withColumn("events_pct", percent_of("events", weekly_total))
