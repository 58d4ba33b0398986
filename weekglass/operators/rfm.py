"""Customer segmentation by recency, frequency and monetary value (RFM).

A *snapshot* holds a customer's cumulative RFM metrics up to the `as_of` date. A customer is *high value*
if their spend is at or above the 75th percentile of all customers' spend on that date.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekglass.functions.dates import week_end, truncate_to_week
from weekglass.functions.measures import round_to_cents, money_sum
from weekglass.functions.text import index_in
from weekglass.operators.customers import aggregate_weekly_purchases
from weekglass.operators.joins import join_weeks
from weekglass.operators.quantiles import exact_quantile
from weekglass.sources.scratch import checkpoint

HIGH_VALUE_QUANTILE = 0.75

# Segment rules in priority order. A customer is assigned to the first match.
SEGMENT_RULES = {
    "champions": "frequency >= 2 AND recency_days <= 30 AND monetary >= high_value_threshold",
    "loyal": "frequency >= 2 AND recency_days <= 60",
    "at_risk_high_value": "recency_days > 45 AND monetary >= high_value_threshold",
    "new_high_value": "frequency = 1 AND recency_days <= 30 AND monetary >= high_value_threshold",
    "new": "frequency = 1 AND recency_days <= 30",
    "dormant": "recency_days > 60",
    "one_time_lapsing": "true",
}
SEGMENT_DESCRIPTIONS = {
    "champions": "High spenders who have ordered again within 30 days",
    "loyal": "Ordered more than once, most recently within 60 days",
    "at_risk_high_value": "High spenders whose last order is more than 45 days old",
    "new_high_value": "One large order, placed within 30 days",
    "new": "One order, placed within 30 days",
    "dormant": "Last order more than 60 days old",
    "one_time_lapsing": "One order, between 31 and 60 days old",
}


def compute_rfm_as_of(orders: DataFrame, as_of: date | Column) -> DataFrame:
    """Compute each customer's RFM snapshot as of the given date."""
    return (
        orders.withColumn("as_of", F.lit(as_of))
        .filter("user_pseudo_id IS NOT NULL AND transaction_date <= as_of")
        .groupBy("user_pseudo_id")
        .agg(
            F.max("as_of").alias("as_of"),
            F.min(F.datediff("as_of", "transaction_date")).alias("recency_days"),
            F.count("*").alias("frequency"),
            money_sum("revenue").alias("monetary"),
        )
    )


def compute_weekly_rfm(orders: DataFrame, weeks: DataFrame) -> DataFrame:
    """Compute each customer's RFM snapshot as of the Sunday of each given week.

    The order history is scanned once to build running totals per customer and purchase week. Each total is
    valid until the customer's next purchase, and is exploded across those weeks without a shuffle.
    """
    return _explode_snapshots(
        checkpoint(_build_validity_intervals(orders, weeks).drop("week_start"))
    )


def _build_validity_intervals(orders: DataFrame, weeks: DataFrame) -> DataFrame:
    """Build running totals per customer and purchase week, with the Sundays they are valid for in `days`."""
    customer_window = Window.partitionBy("user_pseudo_id").orderBy("week_start")
    running_totals = aggregate_weekly_purchases(
        orders.filter("user_pseudo_id IS NOT NULL")
    ).select(
        "user_pseudo_id",
        "week_start",
        "last_order",
        F.sum("orders").over(customer_window).alias("frequency"),
        round_to_cents(F.sum("revenue").over(customer_window)).alias("monetary"),
        F.lead("week_start").over(customer_window).alias("next_purchase_week"),
        weeks.agg(F.sort_array(F.collect_set(week_end("week_start"))))
        .scalar()
        .alias("sundays"),
    )
    valid_dates = F.expr(
        "filter(sundays, day -> day >= last_order AND coalesce(day < next_purchase_week, true))"
    )
    return running_totals.withColumn("days", valid_dates).drop(
        "sundays", "next_purchase_week"
    )


def _explode_snapshots(intervals: DataFrame) -> DataFrame:
    exploded = intervals.withColumn("day", F.explode("days"))
    return exploded.withColumn("standing", _rfm_struct(F.col("day"))).select(
        "user_pseudo_id", "standing.*"
    )


def _rfm_struct(as_of: Column) -> Column:
    return F.struct(
        as_of.alias("as_of"),
        F.datediff(as_of, "last_order").alias("recency_days"),
        "frequency",
        "monetary",
    )


def assign_segments(snapshots: DataFrame) -> DataFrame:
    """Add the per-date high_value_threshold and a segment to each snapshot. Scans `snapshots` three times."""
    return _with_segments(snapshots, _compute_thresholds(snapshots))


def _compute_thresholds(snapshots: DataFrame) -> DataFrame:
    thresholds = exact_quantile(snapshots, "as_of", "monetary", HIGH_VALUE_QUANTILE)
    return thresholds.withColumnRenamed("quantile", "high_value_threshold")


def _with_segments(snapshots: DataFrame, thresholds: DataFrame) -> DataFrame:
    cases = " ".join(
        f"WHEN {rule} THEN '{segment}'" for segment, rule in SEGMENT_RULES.items()
    )
    return snapshots.join(F.broadcast(thresholds), "as_of", "left").withColumn(
        "segment", F.expr(f"CASE {cases} END")
    )


def segment_customers_as_of(orders: DataFrame, as_of: date | Column) -> DataFrame:
    """Return each customer's RFM metrics and segment as of the given date."""
    customers = assign_segments(checkpoint(compute_rfm_as_of(orders, as_of)))
    return customers.select(
        "user_pseudo_id", "as_of", "recency_days", "frequency", "monetary", "segment"
    )


def segment_customers_weekly(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each customer's RFM metrics and segment at the end of each complete week."""
    return assign_segments(
        compute_weekly_rfm(orders, calendar.filter("complete"))
    ).withColumn("week_start", truncate_to_week("as_of"))


def summarise_segments(customers: DataFrame) -> DataFrame:
    """Aggregate the output of `segment_customers_weekly` by week and segment, zero-filling empty segments."""
    measures = {
        "customers": F.count("*"),
        "revenue": money_sum("monetary"),
        "avg_recency_days": F.avg("recency_days"),
        "avg_orders": F.avg("frequency"),
        "avg_spend": F.avg("monetary"),
    }
    week_keys = ("week_start", "high_value_threshold")
    segment_stats = customers.groupBy(*week_keys, "segment").agg(
        F.struct(*(measure.alias(name) for name, measure in measures.items())).alias(
            "measures"
        )
    )
    return (
        segment_stats.groupBy(*week_keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("segment", "measures"))).alias(
                "filled"
            )
        )
        .withColumn("segment", F.explode(F.lit(list(SEGMENT_RULES))))
        .selectExpr(
            "week_start",
            "segment",
            *(f"zeroifnull(filled[segment].{name}) AS {name}" for name in measures),
            "high_value_threshold",
        )
    )


def compute_segment_movement(segments: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute each segment's change in customer count per reported week, and flag the largest absolute change."""
    previous_count = F.lag("customers", default=0).over(
        Window.partitionBy("segment").orderBy("week_start")
    )
    rank_window = Window.partitionBy("week_start").orderBy(
        F.abs("customers_change").desc(), index_in("segment", SEGMENT_RULES)
    )
    changes = segments.select(
        "week_start",
        "segment",
        "customers",
        previous_count.alias("customers_previous_week"),
        (F.col("customers") - previous_count).alias("customers_change"),
        F.col("revenue").alias("revenue_to_date"),
        "avg_spend",
        "avg_recency_days",
        "high_value_threshold",
    )
    reported = join_weeks(changes, calendar.filter("reported"), "left_semi")
    return reported.withColumn("biggest_mover", F.row_number().over(rank_window) == 1)


def count_segment_transitions(orders: DataFrame, calendar: DataFrame) -> DataFrame:
    """Count customers per segment transition between complete weeks. New customers transition from 'none'.

    Each snapshot is paired with its predecessor during the explode, so customer-week rows are never shuffled.
    """
    customer_window = Window.partitionBy("user_pseudo_id").orderBy("week_start")
    intervals = _build_validity_intervals(orders, calendar.filter("complete")).filter(
        "size(days) > 0"
    )
    intervals = checkpoint(
        intervals.withColumn(
            "before", F.lag(_rfm_struct(F.array_max("days"))).over(customer_window)
        )
    )
    thresholds = checkpoint(_compute_thresholds(_explode_snapshots(intervals)))
    previous_snapshot = F.when(
        F.col("place") > 0, _rfm_struct(F.get("days", F.col("place") - 1))
    ).otherwise(F.col("before"))
    snapshot_pairs = intervals.select(
        "*", F.posexplode("days").alias("place", "day")
    ).select(previous_snapshot.alias("before"), _rfm_struct(F.col("day")).alias("now"))
    previous_segments = _with_segments(
        snapshot_pairs.select("before.*", "now"), thresholds
    ).selectExpr(
        "if(as_of IS NULL, 'none', segment) AS from_segment",
        "now.monetary - zeroifnull(monetary) AS spent",
        "now",
    )
    transitions = _with_segments(
        previous_segments.select("from_segment", "spent", "now.*"), thresholds
    ).withColumns(
        {"week_start": truncate_to_week("as_of"), "to_segment": F.col("segment")}
    )
    return (
        join_weeks(transitions, calendar.filter("reported"), "left_semi")
        .groupBy("week_start", "from_segment", "to_segment")
        .agg(F.count("*").alias("customers"), money_sum("spent").alias("revenue_added"))
    )


def estimate_thresholds(orders: DataFrame, accuracy: int = 1_000) -> DataFrame:
    """Estimate the high-value threshold of each week with orders in one pass, with rank error <= 1 / accuracy."""
    snapshots = compute_weekly_rfm(
        orders, orders.select(truncate_to_week("transaction_date").alias("week_start"))
    )
    return snapshots.groupBy(truncate_to_week("as_of").alias("week_start")).agg(
        F.count("*").alias("customers"),
        F.percentile_approx("monetary", HIGH_VALUE_QUANTILE, accuracy).alias(
            "threshold"
        ),
    )
