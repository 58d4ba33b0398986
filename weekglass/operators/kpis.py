"""Rates and week-over-week comparisons of weekly metrics across multiple properties.

`weekly` is the long-format weekly table with a property_id column. Complete weeks are determined per
property. Windows run over a single property's total rows, so each partition has one row per week.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from weekglass.functions.dates import run_id
from weekglass.functions.measures import percent_change
from weekglass.functions.text import look_up, index_in
from weekglass.operators.marts import SEGMENT_KEY, is_total
from weekglass.operators.ranking import top_n_per_group
from weekglass.operators.weeks import DAYS_IN_WEEK

PROPERTY_WEEK_KEY = ["property_id", "week_start"]

# The standard rates as (numerator, denominator, factor). Funnel rates may exceed 100.
RATES = {
    "conversion_rate": ("converting_sessions", "sessions", 100),
    "engagement_rate": ("engaged_sessions", "sessions", 100),
    "view_to_cart_rate": (
        "sessions_with_add_to_cart",
        "sessions_with_product_view",
        100,
    ),
    "cart_to_checkout_rate": (
        "sessions_with_checkout",
        "sessions_with_add_to_cart",
        100,
    ),
    "checkout_to_purchase_rate": ("converting_sessions", "sessions_with_checkout", 100),
    "aov": ("revenue", "transactions", 1),
    "revenue_per_session": ("revenue", "sessions", 1),
    "new_user_share": ("new_users", "users", 100),
}
VOLUME_METRICS = ("revenue", "transactions", "sessions", "users", "new_users")
HEADLINE_KPIS = (
    *VOLUME_METRICS,
    "conversion_rate",
    "aov",
    "revenue_per_session",
    "engagement_rate",
    "new_user_share",
)

# Funnel steps in order, with their display labels.
FUNNEL_STEPS = {
    "view_to_cart_rate": "Product view -> add to cart",
    "cart_to_checkout_rate": "Add to cart -> checkout",
    "checkout_to_purchase_rate": "Checkout -> purchase",
}

# Maximum number of segments reported per dimension, and the dimensions ranked by revenue.
MAX_SEGMENTS_BY_DIMENSION = {"channel": 8, "device": 5, "country": 8, "campaign": 6}
REVENUE_RANKED_DIMENSIONS = ("channel", "device")
SEGMENT_METRICS = ("revenue", "sessions", "transactions", "conversion_rate")

REVENUE_FACTORS = {
    "traffic": "sessions",
    "order_rate": "transactions / sessions",
    "order_value": "aov",
}
SNAPSHOT_MIN_SESSIONS = 100
TREND_METRICS = (
    "revenue",
    "sessions",
    "conversion_rate",
    "aov",
    "cart_to_checkout_rate",
    "view_to_cart_rate",
)
COMPARISON_COLUMNS = ("current_value", "previous_value", "change_pct", "change_points")


def with_default_property_id(weekly: DataFrame) -> DataFrame:
    """Add a constant property_id so that a single-property weekly table fits the multi-property schema."""
    return weekly.withColumn("property_id", F.lit(0))


def with_rates(weekly: DataFrame) -> DataFrame:
    """Add the standard rates. A rate is null unless its denominator is positive."""
    return weekly.selectExpr(
        "*",
        *(
            f"if({denominator} > 0, {numerator} / {denominator} * {factor}, NULL) AS {name}"
            for name, (numerator, denominator, factor) in RATES.items()
        ),
    )


def metrics_to_array(metrics: Sequence[str]) -> Column:
    """Pack metric columns into an array of doubles so that a single window function covers all of them."""
    return F.array(*metrics).cast("array<double>")


def property_weeks() -> WindowSpec:
    """Return the window for total rows, partitioned by property and ordered by week."""
    return Window.partitionBy("property_id").orderBy("week_start")


def get_complete_week_totals(weekly: DataFrame) -> DataFrame:
    """Return the total rows of complete weeks, with rates, a zero-based week_index and previous_week_start."""
    totals = weekly.filter(is_total() & (F.col("days_in_data") >= DAYS_IN_WEEK))
    return with_rates(totals).withColumns(
        {
            "week_index": F.row_number().over(property_weeks()) - 1,
            "previous_week_start": F.lag("week_start").over(property_weeks()),
        }
    )


def get_reported_weeks(weekly: DataFrame) -> DataFrame:
    """Return each property's complete weeks that have an earlier complete week to compare against."""
    return (
        get_complete_week_totals(weekly)
        .filter("week_index > 0")
        .select(*PROPERTY_WEEK_KEY, "previous_week_start")
    )


def compare_values(
    df: DataFrame, keys: Sequence[str], metrics: Sequence[str]
) -> DataFrame:
    """Explode the `current` and `previous` arrays into one row per metric, with its percent change.

    Rate and share metrics also get their change in percentage points.
    """
    current = F.col("current_value")
    previous = F.col("previous_value")
    pairs = F.arrays_zip(F.lit(list(metrics)), "current", "previous")
    return df.select(
        *keys, F.inline(pairs).alias("metric", "current_value", "previous_value")
    ).withColumns(
        {
            "change_pct": percent_change(current, previous),
            "change_points": F.when(
                F.col("metric").rlike("rate|share"), current - previous
            ),
        }
    )


def compare_kpis(
    weekly: DataFrame, metrics: Sequence[str] = HEADLINE_KPIS
) -> DataFrame:
    """Compare each reported week's totals with the previous complete week, returning one row per metric."""
    values = metrics_to_array(metrics)
    pairs = get_complete_week_totals(weekly).withColumns(
        {"current": values, "previous": F.lag(values).over(property_weeks())}
    )
    return compare_values(
        pairs.filter("week_index > 0"),
        [*PROPERTY_WEEK_KEY, "previous_week_start"],
        metrics,
    )


def compare_funnel(weekly: DataFrame) -> DataFrame:
    """Compare funnel steps week over week. `biggest_leak` flags the step with the largest decline after rounding."""
    steps = with_funnel_steps(compare_kpis(weekly, list(FUNNEL_STEPS)))
    return steps.select(*PROPERTY_WEEK_KEY, "step", *COMPARISON_COLUMNS, "biggest_leak")


def with_funnel_steps(comparisons: DataFrame) -> DataFrame:
    """Add the funnel `step` label (null for non-funnel metrics) and the `biggest_leak` flag to metric comparisons."""
    step = look_up("metric", FUNNEL_STEPS)
    rounded_change = F.when(step.isNotNull(), F.round("change_pct", 1))
    decline_window = Window.partitionBy(*PROPERTY_WEEK_KEY).orderBy(
        rounded_change.asc_nulls_last(), index_in("metric", FUNNEL_STEPS)
    )
    is_biggest_leak = (F.row_number().over(decline_window) == 1) & (
        F.zeroifnull(rounded_change) < 0
    )
    return comparisons.withColumns({"step": step, "biggest_leak": is_biggest_leak})


def build_revenue_bridge(weekly: DataFrame) -> DataFrame:
    """Decompose each reported week's revenue change into traffic, order rate and order value effects.

    Revenue is the product of the three factors. Each effect is a Shapley value (the marginal contribution
    averaged over all permutations), so the effects sum to the change. Both weeks need sessions and transactions.
    """
    factors = F.expr(
        f"if(sessions > 0 AND transactions > 0, array({', '.join(REVENUE_FACTORS.values())}), NULL)"
    )
    pairs = get_complete_week_totals(weekly).withColumns(
        {
            "new": factors,
            "old": F.lag(factors).over(property_weeks()),
            "previous_revenue": F.lag("revenue").over(property_weeks()),
        }
    )
    effects = []
    for i, name in enumerate(REVENUE_FACTORS):
        j, k = (i + 1) % 3, (i + 2) % 3
        same_week_terms = f"old[{j}] * old[{k}] + new[{j}] * new[{k}]"
        cross_terms = f"old[{j}] * new[{k}] + new[{j}] * old[{k}]"
        effects.append(
            f"(new[{i}] - old[{i}]) * (({same_week_terms}) / 3 + ({cross_terms}) / 6) AS {name}_effect"
        )
    comparable = pairs.filter("new IS NOT NULL AND old IS NOT NULL")
    return comparable.selectExpr(
        *PROPERTY_WEEK_KEY, "previous_revenue", *effects, "revenue"
    )


def get_top_segments(weekly: DataFrame) -> DataFrame:
    """Return the top channels, devices, countries and campaigns per reported week, with week-over-week changes.

    The top-N filter runs before the joins, so a property with high-cardinality dimensions costs one scan.
    """
    segments = with_rates(weekly.filter(~is_total())).select(
        *PROPERTY_WEEK_KEY, *SEGMENT_KEY, *SEGMENT_METRICS
    )
    rank_metric = F.when(
        F.col("dimension").isin(*REVENUE_RANKED_DIMENSIONS), F.col("revenue")
    ).otherwise(F.col("sessions"))
    top_segments = top_n_per_group(
        segments,
        [*PROPERTY_WEEK_KEY, "dimension"],
        [rank_metric.desc(), "dimension_value"],
        max(MAX_SEGMENTS_BY_DIMENSION.values()),
    )
    previous_segments = segments.select(
        "property_id",
        F.col("week_start").alias("previous_week_start"),
        *SEGMENT_KEY,
        F.struct(*SEGMENT_METRICS).alias("previous"),
    )
    return (
        top_segments.filter(
            F.col("position") <= look_up("dimension", MAX_SEGMENTS_BY_DIMENSION)
        )
        .join(get_reported_weeks(weekly), PROPERTY_WEEK_KEY)
        .join(
            previous_segments,
            ["property_id", "previous_week_start", *SEGMENT_KEY],
            "left",
        )
        .select(
            *PROPERTY_WEEK_KEY,
            *SEGMENT_KEY,
            "position",
            *SEGMENT_METRICS,
            *(
                percent_change(F.col(name), F.col(f"previous.{name}")).alias(
                    f"{name}_change_pct"
                )
                for name in SEGMENT_METRICS
            ),
        )
    )


def snapshots(weekly: DataFrame) -> DataFrame:
    """Return non-null metrics in long format for segments that meet the session threshold in reported weeks."""
    eligible_segments = weekly.filter(F.col("sessions") >= SNAPSHOT_MIN_SESSIONS).join(
        get_reported_weeks(weekly), PROPERTY_WEEK_KEY, "left_semi"
    )
    return (
        with_rates(eligible_segments)
        .unpivot(
            [*PROPERTY_WEEK_KEY, *SEGMENT_KEY],
            [*VOLUME_METRICS, *RATES],
            "metric",
            "value",
        )
        .filter("value IS NOT NULL")
        .select(
            *PROPERTY_WEEK_KEY,
            *SEGMENT_KEY,
            "metric",
            run_id("week_start").alias("run_id"),
            "value",
        )
    )


def compute_trends(
    stored_snapshots: DataFrame, metrics: Sequence[str] = TREND_METRICS
) -> DataFrame:
    """Return property-level weekly time series for the given metrics, each normalised by its peak value."""
    series_window = Window.partitionBy("property_id", "metric")
    peak = F.coalesce(F.nullifzero(F.max("value").over(series_window)), F.lit(1.0))
    return stored_snapshots.filter(is_total() & F.col("metric").isin(*metrics)).select(
        "property_id",
        "metric",
        "week_start",
        F.row_number().over(series_window.orderBy("week_start")).alias("position"),
        "value",
        (F.col("value") / peak).alias("share_of_peak"),
    )
