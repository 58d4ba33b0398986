"""Test RFM customer segmentation and the quantiles used for its thresholds."""

import random
from bisect import bisect_left, bisect_right
from datetime import date

import numpy as np
import pytest

from tests.support.builders import make_df, nth_monday
from tests.support.compare import collect_rows, run_sql
from weekglass.operators.quantiles import exact_quantile
from weekglass.operators.rfm import assign_segments
from weekglass.plans.customers import approx_spend_thresholds, rfm_users
from weekglass.plans.statements import build_statement

# Maps (frequency, recency_days, monetary) to the expected segment, given a high-value threshold of 100.
SEGMENT_CASES = {
    (2, 30, 100.0): "champions",
    (2, 30, 99.0): "loyal",
    (2, 60, 100.0): "loyal",
    (2, 61, 100.0): "at_risk_high_value",
    (1, 46, 100.0): "at_risk_high_value",
    (1, 30, 100.0): "new_high_value",
    (1, 30, 99.0): "new",
    (2, 61, 99.0): "dormant",
    (1, 31, 50.0): "one_time_lapsing",
    (1, 45, 100.0): "one_time_lapsing",
}


def test_assigns_first_matching_segment(spark):
    rfm_rows = [(nth_monday(0), *case) for case in SEGMENT_CASES]
    rows = collect_rows(
        assign_segments(
            spark.createDataFrame(
                rfm_rows,
                "as_of date, frequency long, recency_days int, monetary double",
            )
        )
    )
    assert {
        (row["frequency"], row["recency_days"], row["monetary"]): row["segment"]
        for row in rows
    } == SEGMENT_CASES


def test_rfm_excludes_orders_after_as_of_date(spark, sample_dir):
    as_of = date(2020, 11, 18)
    orders = [
        row
        for row in run_sql(sample_dir, build_statement("fct_transactions"))
        if row["user_pseudo_id"] is not None
    ]
    customers = collect_rows(rfm_users(spark, sample_dir, as_of=as_of))
    assert sum(row["frequency"] for row in customers) == sum(
        row["transaction_date"] <= as_of for row in orders
    )


@pytest.mark.parametrize("fraction", [0.0, 0.5, 0.75, 0.9, 1.0])
def test_exact_quantile_matches_numpy(spark, fraction):
    rng = random.Random(5)
    groups = [
        [rng.lognormvariate(3, 2) for _ in range(size)]
        for size in (1, 2, 50, 51, 52, 53, 77, 400, 5000)
    ]
    groups += [[7.0] * 900 + [rng.random() for _ in range(300)], [-1.0] * 60]
    rows = [
        {"day": nth_monday(n), "value": value}
        for n, group in enumerate(groups)
        for value in [*group, None]
    ]
    values_df = make_df(spark, "day date, value double", rows).repartition(7)
    actual = {
        row["day"]: row["quantile"]
        for row in collect_rows(
            exact_quantile(values_df, "day", "value", fraction, accuracy=50)
        )
    }
    assert actual == pytest.approx(
        {nth_monday(n): np.quantile(group, fraction) for n, group in enumerate(groups)},
        rel=1e-12,
    )


def test_approx_thresholds_are_within_one_percent_rank_error(spark, data_dir):
    rfm_rows = run_sql(data_dir, build_statement("sunday_segments"))
    estimates = collect_rows(approx_spend_thresholds(spark, data_dir))
    assert {row["week_start"] for row in estimates} == {
        row["week_start"] for row in rfm_rows
    }
    for estimate in estimates:
        spends = sorted(
            row["monetary"]
            for row in rfm_rows
            if row["week_start"] == estimate["week_start"]
        )
        assert estimate["customers"] == len(spends)
        assert bisect_left(spends, estimate["threshold"]) <= 0.76 * len(spends) + 1
        assert bisect_right(spends, estimate["threshold"]) >= 0.74 * len(spends) - 1
