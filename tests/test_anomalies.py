"""Tests for the individual anomaly detection rules."""

from collections import Counter
from dataclasses import replace

import pytest

from tests.support.builders import make_weekly_metrics, make_df, nth_monday
from tests.support.compare import collect_rows
from weekglass.operators.anomalies import (
    filter_signal_history,
    detect,
    classify_signals,
)
from weekglass.operators.baselines import compute_changes
from weekglass.operators.rules import DEFAULT_RULES

# Maps (change_pct, z_score, z_prev) to the expected (severity, rule), or None if no signal is expected.
SEVERITY_CASES = {
    (25.0, 2.0, None): ("critical", "large_change"),
    (30.0, None, None): ("critical", "large_change"),
    (30.0, 1.9, None): ("warning", "notable_change"),
    (15.0, 1.5, None): ("warning", "notable_change"),
    (30.0, 1.4, None): ("watch", "moderate_change"),
    (10.0, 0.1, None): ("watch", "moderate_change"),
    (9.9, 5.0, None): None,
    (-30.0, 2.0, None): ("watch", "reverting_to_baseline"),
    (30.0, 0.0, None): ("watch", "reverting_to_baseline"),
    (-30.0, -3.0, 2.0): ("watch", "reverting_to_baseline"),
    (-30.0, -3.0, 1.9): ("critical", "large_change"),
    (-30.0, -3.0, -4.0): ("critical", "large_change"),
}
MOBILE = ("device", "mobile")
TINY = ("device", "watch")
HIDDEN = ("channel", "<Other> / cpc")
FOLLOWER_SEGMENT = ("country", "Follower")


@pytest.fixture(scope="module")
def grades(spark):
    null_columns = [
        "previous_value",
        "sessions_change_pct",
        "baseline_mean",
        "total_change_pct",
        "gap_vs_total_pts",
    ]
    columns = ["change_pct", "z_score", "z_prev", *null_columns]
    schema = "dimension string, metric string, " + ", ".join(
        f"{column} double" for column in columns
    )
    rows = [
        {
            "dimension": "total",
            "metric": "aov",
            **dict(zip(columns, case, strict=False)),
        }
        for case in SEVERITY_CASES
    ]
    classified_rows = collect_rows(classify_signals(make_df(spark, schema, rows)))
    return {
        tuple(row[column] for column in columns[:3]): (row["severity"], row["rule"])
        for row in classified_rows
    }


@pytest.mark.parametrize(("case", "expected"), SEVERITY_CASES.items())
def test_severity_depends_on_change_pct_and_z_scores(grades, case, expected):
    assert grades.get(case) == expected


def test_baseline_uses_four_complete_weeks_without_filling_gaps(spark):
    revenue_by_week = {0: 1e6, 1: 10.0, 2: 20.0, 4: 30.0, 5: 60.0, 6: 90.0}
    rows = [
        make_weekly_metrics(week, revenue=revenue)
        for week, revenue in revenue_by_week.items()
    ] + [make_weekly_metrics(3, days_in_data=6)]
    rows += [
        make_weekly_metrics(week, MOBILE, revenue=revenue_by_week[week])
        for week in (0, 1, 5, 6)
    ]
    rows += [
        make_weekly_metrics(week, FOLLOWER_SEGMENT, revenue=0.1 if week < 6 else 5.0)
        for week in (2, 4, 5, 6)
    ]
    changes_df = compute_changes(make_df(spark, "property_weeks", rows))
    latest = {
        row["dimension"]: row
        for row in collect_rows(
            changes_df.filter(f"metric = 'revenue' AND week_start = '{nth_monday(6)}'")
        )
    }
    assert (
        latest["total"]["baseline_n"],
        latest["total"]["baseline_mean"],
        latest["total"]["z_prev"],
    ) == (4, 30.0, 4.0)
    assert (
        latest["device"]["baseline_n"],
        latest["device"]["baseline_mean"],
        latest["device"]["z_score"],
    ) == (2, 35.0, None)
    assert (latest["country"]["baseline_n"], latest["country"]["z_score"]) == (3, None)


@pytest.fixture(scope="module")
def season(spark):
    """Build stable weekly metrics with a spike in week 4, a drop in week 10 and low mobile add-to-carts in week 15."""
    rows = []
    for week in range(16):
        scale = {4: 1.8, 10: 0.5}.get(week, 1 + week % 3 / 100)
        mobile_overrides = {"sessions_with_add_to_cart": 400} if week == 15 else {}
        rows += [
            make_weekly_metrics(week, scale=scale),
            make_weekly_metrics(week, FOLLOWER_SEGMENT, scale=scale / 2),
            make_weekly_metrics(week, MOBILE, scale=scale * 0.4, **mobile_overrides),
            make_weekly_metrics(
                week, TINY, scale=0.01 * (1 + week % 2), transactions=50
            ),
            make_weekly_metrics(week, HIDDEN, scale=0.2 * (1 + week % 2)),
        ]
    return make_df(spark, "property_weeks", rows)


@pytest.fixture(scope="module")
def signals(season):
    return detect(season).checkpoint()


def collect_week_signals(signals_df, week):
    return collect_rows(
        signals_df.filter(signals_df.week_start == nth_monday(week)).orderBy(
            "signal_rank"
        )
    )


def test_spike_and_drop_are_critical_but_reversion_to_baseline_is_not(signals):
    assert {
        (row["severity"], row["direction"]) for row in collect_week_signals(signals, 4)
    } == {("critical", "up")}
    assert {
        (row["severity"], row["rule"]) for row in collect_week_signals(signals, 5)
    } == {("watch", "reverting_to_baseline")}
    assert {
        (row["severity"], row["direction"]) for row in collect_week_signals(signals, 10)
    } == {("critical", "down")}


def test_flags_only_large_non_placeholder_segments_that_diverge_from_total(signals):
    segment_signals = collect_rows(signals.filter("dimension != 'total'"))
    assert {(row["week_start"], row["dimension_value"]) for row in segment_signals} == {
        (nth_monday(15), "mobile")
    }
    assert ("view_to_cart_rate", "down") in {
        (row["metric"], row["direction"]) for row in segment_signals
    }


def test_filters_signal_history_by_severity_direction_and_dimension(signals):
    (row,) = collect_rows(
        filter_signal_history(signals, ["critical"], "up", ["device"])
    )
    assert (row["metric"], row["position"]) == ("cart_to_checkout_rate", 1)


def test_thresholds_and_signal_limits_are_configurable(season):
    rules = replace(
        DEFAULT_RULES,
        min_gap_to_total=0,
        signals_for_total=3,
        signals_per_segment=1,
        baseline_weeks=2,
    )
    spike_signals = collect_week_signals(detect(season, rules), 4)
    assert Counter(row["dimension"] for row in spike_signals) == {
        "total": 3,
        "country": 1,
        "device": 1,
    }
    assert [row["signal_rank"] for row in spike_signals] == [1, 2, 3, 4, 5]
