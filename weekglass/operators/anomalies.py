"""Detect weekly risks and opportunities for all properties and weeks in a single query plan.

compute_changes -> filter_candidates -> classify_signals -> rank_signals
"""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekglass.functions.measures import percent_change
from weekglass.functions.once import with_pushdown_barrier
from weekglass.functions.text import (
    NOT_SET,
    REDACTED_VALUES,
    contains_any,
    look_up,
    index_in,
)
from weekglass.operators.baselines import compute_changes
from weekglass.operators.kpis import (
    PROPERTY_WEEK_KEY,
    RATES,
    property_weeks,
    get_reported_weeks,
)
from weekglass.operators.marts import SEGMENT_KEY, is_total
from weekglass.operators.rules import DIVERGENCE_RULE, DEFAULT_RULES, DetectionRules
from weekglass.operators.running import with_running_totals

SEVERITIES = ("critical", "warning", "watch")
UNNAMED_SEGMENTS = ("", NOT_SET, "(none) / (none)")
MAX_SIGNALS_BY_DIRECTION = {"down": 8, "up": 5}

SIGNAL_KEY = (*PROPERTY_WEEK_KEY, *SEGMENT_KEY, "metric")
SIGNAL_DETAIL_COLUMNS = (
    "severity",
    "rule",
    "direction",
    "signal_rank",
    "direction_rank",
    "current_value",
    "previous_value",
    "change_pct",
    "z_score",
    "segment_revenue_delta",
    "check_tracking",
)


def detect(weekly: DataFrame, rules: DetectionRules = DEFAULT_RULES) -> DataFrame:
    """Return the ranked, capped signals for each property and reported week."""
    return rank_signals(
        classify_signals(
            filter_candidates(compute_changes(weekly, rules), rules), rules
        ),
        rules,
    )


def filter_candidates(
    changes: DataFrame, rules: DetectionRules = DEFAULT_RULES
) -> DataFrame:
    """Filter out noise: placeholder segments, low volume or share, and changes that only track the total."""
    dimension_value = F.col("dimension_value")
    gap = F.col("gap_vs_total_pts")
    return changes.filter(
        ~dimension_value.isin(*UNNAMED_SEGMENTS)
        & ~contains_any(dimension_value, REDACTED_VALUES)
        & F.col("enough_volume")
        # Implied by the next predicate, but Spark can push this one down below the metric unpivot.
        & (F.col("larger_share_pct") >= rules.min_share)
        & (F.col("segment_share_pct") >= rules.min_share)
        & F.isnotnull("change_pct")
        & (is_divergence() | gap.isNull() | (F.abs(gap) >= rules.min_gap_to_total))
    )


def classify_signals(
    candidates: DataFrame, rules: DetectionRules = DEFAULT_RULES
) -> DataFrame:
    """Filter to material changes and assign each a severity, rule, direction and tracking flag.

    Severity is capped at 'watch' if a change only reverts an unusual week or leaves the metric on the
    opposite side of its baseline. Without a baseline, severity depends only on the size of the change.
    """
    change = F.col("change_pct")
    z_score = F.col("z_score")
    previous_z_score = F.col("z_prev")
    magnitude = F.abs(change)
    divergence = is_divergence()
    rule = F.col("rule")
    meets_divergence_thresholds = (
        (F.col("previous_value") > 0)
        & (F.col("sessions_change_pct") >= rules.divergence_traffic_growth)
        & (change <= rules.divergence_revenue_growth)
    )
    is_reverting = (F.signum(z_score) != F.signum(change)) | (
        (F.abs(previous_z_score) >= rules.unusual_previous_score)
        & (F.signum(previous_z_score) != F.signum(change))
    )

    def meets_thresholds(min_change: float, min_score: float) -> Column:
        return (magnitude >= min_change) & (
            z_score.isNull() | (F.abs(z_score) >= min_score)
        )

    # The generator also splits the whole-stage codegen method, which is otherwise too large to JIT-compile.
    classified = with_pushdown_barrier(
        candidates.filter(
            F.when(divergence, meets_divergence_thresholds).otherwise(
                magnitude >= rules.watch_change
            )
        ),
        "rule",
        F.when(divergence, "divergence")
        .when(is_reverting, "reverting_to_baseline")
        .when(
            meets_thresholds(rules.critical_change, rules.critical_score),
            "large_change",
        )
        .when(
            meets_thresholds(rules.warning_change, rules.warning_score),
            "notable_change",
        )
        .otherwise("moderate_change"),
    )
    is_warning = (rule == "notable_change") | (
        divergence & (change <= rules.divergence_warning_change)
    )
    non_divergence_columns = (
        "baseline_mean",
        "z_score",
        "z_prev",
        "total_change_pct",
        "gap_vs_total_pts",
    )
    return classified.withColumns(
        {
            "severity": F.when(rule == "large_change", "critical")
            .when(is_warning, "warning")
            .otherwise("watch"),
            "direction": F.when(~divergence & (change > 0), "up").otherwise("down"),
            "check_tracking": is_total()
            & F.col("metric").isin(*RATES)
            & (magnitude >= rules.tracking_change),
            "sessions_change_pct": F.when(divergence, F.col("sessions_change_pct")),
            **{
                name: F.when(~divergence, F.col(name))
                for name in non_divergence_columns
            },
        }
    )


def rank_signals(
    signals: DataFrame, rules: DetectionRules = DEFAULT_RULES
) -> DataFrame:
    """Keep the top signals per segment and rank them within each week, overall and by direction.

    Ranks are range-partitioned running counts, so a skewed week is distributed across many tasks.
    """
    priority_order = [
        index_in("severity", SEVERITIES),
        is_total().desc(),
        F.abs("segment_revenue_delta").desc(),
        F.abs("change_pct").desc(),
        *SEGMENT_KEY,
        "metric_order",
    ]
    segment_rank = F.row_number().over(
        Window.partitionBy(*PROPERTY_WEEK_KEY, *SEGMENT_KEY).orderBy(*priority_order)
    )
    segment_limit = F.when(is_total(), rules.signals_for_total).otherwise(
        rules.signals_per_segment
    )
    top_signals = signals.withColumn("segment_rank", segment_rank).filter(
        F.col("segment_rank") <= segment_limit
    )
    is_risk = F.col("direction") == "down"
    counts = {"signal_rank": F.lit(1), "risks": is_risk.cast("int")}
    direction_rank = F.when(is_risk, F.col("risks")).otherwise(
        F.col("signal_rank") - F.col("risks")
    )
    return (
        with_running_totals(
            top_signals, counts, priority_order, within=PROPERTY_WEEK_KEY
        )
        .withColumns(
            {
                "signal_rank": F.col("signal_rank").cast("int"),
                "direction_rank": direction_rank.cast("int"),
            }
        )
        .withColumn(
            "in_payload",
            F.col("direction_rank") <= look_up("direction", MAX_SIGNALS_BY_DIRECTION),
        )
        .drop(
            "segment_rank", "risks", "metric_order", "enough_volume", "larger_share_pct"
        )
    )


def count_signals(weekly: DataFrame, signals: DataFrame) -> DataFrame:
    """Count risks and opportunities by severity for each reported week, including weeks with no signals."""
    counts = {
        f"{name}_{severity}": F.count_if(
            (F.col("direction") == direction) & (F.col("severity") == severity)
        )
        for name, direction in (("risks", "down"), ("upside", "up"))
        for severity in SEVERITIES
    }
    weekly_counts = signals.groupBy(*PROPERTY_WEEK_KEY).agg(
        *(count.alias(name) for name, count in counts.items())
    )
    return (
        get_reported_weeks(weekly)
        .select(*PROPERTY_WEEK_KEY)
        .join(weekly_counts, PROPERTY_WEEK_KEY, "left")
        .fillna(0, list(counts))
    )


def detect_streaks(
    weekly: DataFrame, rules: DetectionRules = DEFAULT_RULES
) -> DataFrame:
    """Find material same-direction changes over two or more consecutive complete weeks, with their cumulative change.

    A gradual decline never exceeds 'watch' in a single week, so the signal caps may exclude it every week.
    """
    series_key = ("property_id", *SEGMENT_KEY, "metric", "direction")
    signals = classify_signals(
        filter_candidates(compute_changes(weekly, rules), rules), rules
    ).filter(~is_divergence())
    streak_id = F.col("week_index") - F.row_number().over(
        Window.partitionBy(*series_key).orderBy("week_index")
    )
    streak_change = percent_change(
        F.max_by("current_value", "week_index"),
        F.min_by("previous_value", "week_index"),
    )
    return (
        signals.withColumn("streak", streak_id)
        .groupBy(*series_key, "streak")
        .agg(
            F.min("week_start").alias("first_week"),
            F.max("week_start").alias("last_week"),
            F.count("*").alias("weeks"),
            streak_change.alias("change_pct"),
        )
        .filter("weeks >= 2")
        .drop("streak")
    )


def filter_signal_history(
    signals: DataFrame,
    severities: Collection[str] = ("critical", "warning"),
    direction: str | None = "down",
    dimensions: Collection[str] | None = None,
) -> DataFrame:
    """Return matching signals, numbered across each property's full history. None disables a filter."""
    matches = signals.filter(F.col("severity").isin(*severities))
    if direction is not None:
        matches = matches.filter(F.col("direction") == direction)
    if dimensions is not None:
        matches = matches.filter(F.col("dimension").isin(*dimensions))
    # Compute weekly offsets first to avoid putting a property's full history in one window partition.
    prior_count = F.sum("count").over(property_weeks()) - F.col("count")
    offsets = (
        matches.groupBy(*PROPERTY_WEEK_KEY)
        .count()
        .select(*PROPERTY_WEEK_KEY, prior_count.alias("earlier"))
    )
    rank_in_week = F.row_number().over(
        Window.partitionBy(*PROPERTY_WEEK_KEY).orderBy("signal_rank")
    )
    position = (F.col("earlier") + rank_in_week).cast("int")
    return matches.join(offsets, PROPERTY_WEEK_KEY).select(
        *SIGNAL_KEY,
        position.alias("position"),
        "severity",
        "previous_value",
        "current_value",
        "change_pct",
    )


def is_divergence() -> Column:
    """Return whether a row belongs to the revenue-versus-traffic divergence check."""
    return F.col("metric") == DIVERGENCE_RULE
