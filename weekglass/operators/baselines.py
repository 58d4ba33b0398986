"""How each segment's metrics changed, against its previous week, its own baseline and the whole business.

Segment rows are shuffled to meet their week's total and again to line up each segment's weeks, with
all metrics in one list. They are unfolded into one row per metric only after that.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekglass.functions.measures import percent_change
from weekglass.operators.kpis import (
    PROPERTY_WEEK_KEY,
    get_complete_week_totals,
    property_weeks,
    metrics_to_array,
    with_rates,
)
from weekglass.operators.marts import SEGMENT_KEY, is_total
from weekglass.operators.rules import DIVERGENCE_RULE, DEFAULT_RULES, DetectionRules

MIN_BASELINE_VALUES = 3


def compute_changes(
    weekly: DataFrame, rules: DetectionRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per check for each segment present in both a reported week and the previous week.

    Each row has the segment's change, the property-wide change, the segment's share and its baseline z-scores.
    """
    baseline_columns = [f"value_{lag}" for lag in range(rules.baseline_weeks, 0, -1)]
    current = F.col("current_value")
    previous = F.col("value_1")
    change = percent_change(current, previous)
    changes = _unpivot_metrics(
        _build_segment_histories(weekly, rules), rules
    ).withColumns(
        {
            "previous_value": previous,
            "change_abs": current - previous,
            "change_pct": change,
            "gap_vs_total_pts": F.when(~is_total(), change - F.col("total_change_pct")),
            "baseline_n": F.expr(_non_null_count_sql(baseline_columns)),
            "baseline_mean": F.expr(_mean_sql(baseline_columns)),
            "older_mean": F.expr(_mean_sql(baseline_columns[:-1])),
        }
    )
    return changes.withColumns(
        {
            "z_score": _z_score("current_value", "baseline_mean", baseline_columns),
            "z_prev": _z_score("previous_value", "older_mean", baseline_columns[:-1]),
        }
    ).drop(*baseline_columns, "older_mean")


def _unpivot_metrics(histories: DataFrame, rules: DetectionRules) -> DataFrame:
    """Unpivot to one row per check, with lagged values in value_1 (the previous week), value_2 and so on."""
    check_metadata = {
        "metrics": F.lit([check.metric for check in rules.checks]),
        "labels": F.lit([check.label for check in rules.checks]),
        "by_revenue": F.lit([check.share_of == "revenue" for check in rules.checks]),
    }
    return (
        histories.selectExpr("*", "posexplode(values) AS (metric_order, current_value)")
        .withColumns(check_metadata)
        .selectExpr(
            *PROPERTY_WEEK_KEY,
            *SEGMENT_KEY,
            "week_index",
            "metric_order",
            "metrics[metric_order] AS metric",
            "labels[metric_order] AS metric_label",
            "current_value",
            *(
                f"values_{lag}[metric_order] AS value_{lag}"
                for lag in range(1, rules.baseline_weeks + 1)
            ),
            "total_changes[metric_order] AS total_change_pct",
            "this.enough[metric_order] AND last.enough[metric_order] AS enough_volume",
            "if(by_revenue[metric_order], revenue_share_pct, sessions_share_pct) AS segment_share_pct",
            "greatest(revenue_share_pct, sessions_share_pct) AS larger_share_pct",
            "round(this.revenue, 2) AS segment_revenue_current",
            "round(this.revenue - last.revenue, 2) AS segment_revenue_delta",
            "sessions_change_pct",
        )
    )


def _build_segment_histories(weekly: DataFrame, rules: DetectionRules) -> DataFrame:
    """Return each segment's current and lagged `values`, with current (`this`) and prior-week (`last`) volume stats."""
    values = metrics_to_array(
        [
            "revenue" if check.metric == DIVERGENCE_RULE else check.metric
            for check in rules.checks
        ]
    )
    totals = get_complete_week_totals(weekly).select(
        *PROPERTY_WEEK_KEY,
        "week_index",
        F.zip_with(values, F.lag(values).over(property_weeks()), percent_change).alias(
            "total_changes"
        ),
        F.expr("greatest(revenue, 1) AS total_revenue"),
        F.expr("greatest(sessions, 1) AS total_sessions"),
    )
    volume_checks_sql = ", ".join(
        f"{check.volume} >= {check.min_volume}" for check in rules.checks
    )
    volume_stats = F.expr(f"""struct(
            array({volume_checks_sql}) AS enough, revenue, sessions,
            revenue / total_revenue * 100 AS revenue_share, sessions / total_sessions * 100 AS sessions_share
        ) AS this""")
    segment_weeks = (
        with_rates(weekly)
        .join(totals, PROPERTY_WEEK_KEY)
        .select(
            *PROPERTY_WEEK_KEY,
            *SEGMENT_KEY,
            "week_index",
            "total_changes",
            values.alias("values"),
            volume_stats,
        )
    )

    # A segment may have missing weeks, so a lagged row only counts if it is within the lookback period.
    segment_window = Window.partitionBy("property_id", *SEGMENT_KEY).orderBy(
        "week_index"
    )

    def lag_within_weeks(column: str, lag: int, max_weeks: int) -> Column:
        weeks_back = F.col("week_index") - F.lag("week_index", lag).over(segment_window)
        return F.when(weeks_back <= max_weeks, F.lag(column, lag).over(segment_window))

    lookback = rules.baseline_weeks
    lagged_values = {
        f"values_{lag}": lag_within_weeks("values", lag, lookback)
        for lag in range(1, lookback + 1)
    }
    shares = {
        f"{name}_pct": F.when(is_total(), 100.0).otherwise(
            F.greatest(f"this.{name}", f"last.{name}")
        )
        for name in ("revenue_share", "sessions_share")
    }
    return (
        segment_weeks.withColumns(
            {"last": lag_within_weeks("this", 1, 1), **lagged_values}
        )
        .filter("last IS NOT NULL")
        .withColumns(
            {
                **shares,
                "sessions_change_pct": percent_change(
                    F.col("this.sessions"), F.col("last.sessions")
                ),
            }
        )
    )


def _non_null_count_sql(columns: Sequence[str]) -> str:
    return " + ".join(["0", *(f"int({name} IS NOT NULL)" for name in columns)])


def _mean_sql(columns: Sequence[str]) -> str:
    sum_sql = " + ".join(["0", *(f"coalesce({name}, 0)" for name in columns)])
    return f"try_divide({sum_sql}, {_non_null_count_sql(columns)})"


def _z_score(value: str, mean: str, baseline_columns: Sequence[str]) -> Column:
    """Compute a value's z-score against the non-null baseline columns, using the sample standard deviation.

    A constant baseline is detected by comparing its values, since its computed deviation may not be exactly 0.
    """
    if len(baseline_columns) < MIN_BASELINE_VALUES:
        return F.lit(None).cast("double")
    count_sql = _non_null_count_sql(baseline_columns)
    columns_sql = ", ".join(baseline_columns)
    sum_squares_sql = " + ".join(
        f"coalesce(({name} - {mean}) * ({name} - {mean}), 0)"
        for name in baseline_columns
    )
    return F.expr(
        f"""CASE WHEN {count_sql} >= {MIN_BASELINE_VALUES} AND least({columns_sql}) < greatest({columns_sql})
            THEN try_divide({value} - {mean}, sqrt(try_divide({sum_squares_sql}, {count_sql} - 1))) END"""
    )
