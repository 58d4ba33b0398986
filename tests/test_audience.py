"""Test identity resolution, attribution and reach against brute-force reference results."""

import random
from datetime import UTC, datetime, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import plain_events
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows, collect_rows
from weekglass.operators import attribution, reach
from weekglass.operators.graph import connected_components
from weekglass.operators.sequences import with_prior_session_aggregates, running_sum
from weekglass.operators.sessions import SESSIONS_SCHEMA
from weekglass.operators.sparse import selected_inverse
from weekglass.plans.audience import approx_weekly_users

START = datetime(2020, 11, 2, tzinfo=UTC)


def test_connected_components_of_chain_star_and_random_graphs(spark):
    rng = random.Random(2)
    edges = [(n, n + 1) for n in range(100)] + [(200, n) for n in range(201, 300)] * 2
    edges += [tuple(rng.sample(range(400, 500), 2)) for _ in range(60)]
    edges_df = make_df(
        spark,
        "one string, other string",
        [{"one": str(src), "other": str(dst)} for src, dst in edges],
    )
    components_df = (
        connected_components(edges_df)
        .groupBy("component")
        .agg(F.collect_list("node").alias("nodes"))
    )
    expected = {
        tuple(sorted(group))
        for group in plain_events.find_connected_components(edges).values()
    }
    assert sorted(
        tuple(sorted(map(int, row["nodes"]))) for row in collect_rows(components_df)
    ) == sorted(expected)
    assert all(
        row["component"] == min(row["nodes"]) for row in collect_rows(components_df)
    )


def test_prior_session_count_spans_hours_and_excludes_tied_timestamps(spark):
    rng = random.Random(4)
    rows = [
        {
            "user_pseudo_id": rng.choice("aab"),
            "session_start_ts": START + timedelta(minutes=20 * rng.randrange(30)),
        }
        for _ in range(90)
    ]
    actual = collect_rows(
        with_prior_session_aggregates(
            make_df(spark, SESSIONS_SCHEMA, rows), {"earlier": running_sum(F.lit(1))}
        )
    )
    assert len(actual) == len(rows)
    for row in actual:
        user_starts = [
            other["session_start_ts"]
            for other in rows
            if other["user_pseudo_id"] == row["user_pseudo_id"]
        ]
        assert row["earlier"] == sum(
            start < row["session_start_ts"] for start in user_starts
        )


def build_journey_steps(spark, histories):
    """Build journey steps from one ordered string of channels per user; uppercase marks a session with a purchase."""
    rows = [
        {
            "user_pseudo_id": str(user),
            "session_key": f"{user}-{n}",
            "session_start_ts": START + timedelta(minutes=50 * (n // 2)),
            "source": channel.lower(),
            "medium": "m",
            "purchased": channel.isupper(),
        }
        for user, history in enumerate(histories)
        for n, channel in enumerate(history)
    ]
    return attribution.journey_steps(make_df(spark, SESSIONS_SCHEMA, rows))


@pytest.mark.parametrize("block_size", [2, 512])
def test_removal_effects_match_reference_markov_chain(spark, block_size):
    histories = ["aaBcA", "abac", "D", "cB", *"ab" * 40]
    journeys = [
        ("aab", "won"),
        ("ca", "won"),
        ("abac", "lost"),
        ("d", "won"),
        ("cb", "won"),
    ]
    journeys += [(channel, "lost") for channel in "ab" * 40]
    expected = plain_events.compute_removal_effects(
        [
            [*(f"{channel} / m" for channel in path), outcome]
            for path, outcome in journeys
        ]
    )
    assert_same_rows(
        attribution.removal_effects(build_journey_steps(spark, histories), block_size),
        expected,
    )


def test_removal_effects_scale_to_thousands_of_channels(spark):
    """Each of n rare channels is entered once from a hub and transitions back to it; half of all journeys convert."""
    n = 4500
    steps_df = spark.range(n).selectExpr(
        "string(id) AS user_pseudo_id",
        "0 AS journey",
        """stack(3, NULL, 'hub', false, 'hub', string(id), false, string(id), 'hub', id % 2 = 0)
           AS (came_from, channel, purchased)""",
    )
    conversion_without = {
        row["channel"]: row["conversion_without"]
        for row in collect_rows(attribution.removal_effects(steps_df))
    }
    assert conversion_without == pytest.approx(
        {"hub": 0} | dict.fromkeys(map(str, range(n)), n / 2 / (n + 1)), abs=1e-12
    )


def test_selected_inverse_matches_dense_inverse(spark):
    rng = np.random.default_rng(1)
    dense = -rng.random((40, 40)) * (rng.random((40, 40)) < 0.06)
    np.fill_diagonal(dense, 0.1 - dense.sum(axis=0))
    entries = [
        {"row": row, "col": col, "value": dense[row, col]}
        for row, col in np.argwhere(dense).tolist()
    ]
    inverse_rows = collect_rows(
        selected_inverse(
            make_df(spark, "row bigint, col bigint, value double", entries),
            block_size=12,
        )
    )
    actual = {(row["row"], row["col"]): row["value"] for row in inverse_rows}
    expected = np.linalg.inv(dense)
    assert len(actual) == len(inverse_rows) < dense.size / 2
    for index in map(tuple, np.argwhere(dense.T).tolist()):
        assert actual.get(index, 0) == pytest.approx(expected[index], abs=1e-10)


def test_removal_effects_are_zero_without_purchases(spark):
    rows = collect_rows(
        attribution.removal_effects(build_journey_steps(spark, ["ab", "b"]))
    )
    metrics = [
        (row["conversion_all"], row["conversion_without"], row["removal_effect"])
        for row in rows
    ]
    assert metrics == [(0, 0, 0)] * 2


def test_large_segments_have_accurate_user_estimates_and_bounded_sketch_size(spark):
    sessions_df = spark.range(160_000).selectExpr(
        "string(id % 120000) AS user_pseudo_id",
        "date_add(date'2020-11-02', int(id div 80000) * 7) AS session_date",
        *(
            f"'x' AS {name}"
            for name in ("source", "medium", "device", "country", "campaign")
        ),
    )
    sketches_df = (
        reach.build_daily_sketches(sessions_df)
        .filter("dimension = 'total'")
        .checkpoint()
    )
    second_week = collect_rows(
        reach.estimate_weekly_users(sketches_df).orderBy("week_start")
    )[1]
    assert (second_week["users_week"], second_week["users_4_weeks"]) == pytest.approx(
        (80_000, 120_000), rel=0.05
    )
    assert max(len(row["users"]) for row in collect_rows(sketches_df)) < 66_000
