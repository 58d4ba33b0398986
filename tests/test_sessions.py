"""Tests for sessionization and JSON Lines event ingestion, using synthetic data."""

import json
from datetime import date

import pytest

from tests.support.builders import make_event, make_df
from tests.support.compare import assert_same_rows, collect_rows
from weekglass.jobs.ingest import ShardLoader
from weekglass.operators.sessions import build_sessions, summarise_events
from weekglass.sources.inputs import read_events
from weekglass.sources.shards import parse_lines

FIRST_TOUCH = {"source": "first", "medium": "referral", "name": "launch"}
EVENTS = [
    make_event(
        user="mixed",
        second=9,
        params=[("source", "later"), ("page_location", "/b")],
        traffic_source=FIRST_TOUCH,
    ),
    make_event(
        user="mixed",
        second=5,
        params=[("source", "zeta"), ("page_location", "/a"), ("session_engaged", 1)],
    ),
    make_event(
        "scroll",
        user="mixed",
        second=5,
        params=[("source", "alpha"), ("engagement_time_msec", 1500)],
    ),
    make_event(
        "session_start", user="mixed", params=[("page_location", "/not-a-view")]
    ),
    make_event(
        user="untagged",
        traffic_source=FIRST_TOUCH,
        params=[("source", None), ("source", "second entry")],
    ),
    make_event("purchase", user="buyer", day=1, revenue=10.0),
    make_event("purchase", user="buyer", day=1, revenue=10.0),
    make_event("purchase", user="buyer", day=2),
    make_event("Purchase", user="buyer", day=2, revenue=99.0),
    make_event(user=None, session=1),
    make_event(user=None, session=2),
    make_event(user="no session", session=None),
]


@pytest.fixture(scope="module")
def sessions(spark):
    return {
        row["session_key"]: row
        for row in collect_rows(build_sessions(make_df(spark, "web_events", EVENTS)))
    }


def test_null_users_share_one_session_and_null_session_ids_are_dropped(sessions):
    assert set(sessions) == {"mixed-1", "untagged-1", "buyer-1", None}
    assert sessions[None]["events"] == 2


def test_traffic_fields_use_earliest_value_with_first_touch_fallback(sessions):
    fields = ("source", "medium", "campaign", "source_scope", "landing_page")
    assert [sessions["mixed-1"][name] for name in fields] == [
        "alpha",
        "referral",
        "launch",
        "session",
        "/a",
    ]
    assert [sessions["untagged-1"][name] for name in fields] == [
        "first",
        "referral",
        "launch",
        "first_touch",
        None,
    ]


def test_session_counts_duplicate_purchases_and_uses_first_event_date(sessions):
    buyer = sessions["buyer-1"]
    assert (buyer["transactions"], buyer["revenue"], buyer["session_date"]) == (
        3,
        20.0,
        date(2020, 11, 3),
    )


def test_engagement_is_read_from_either_param_value_field(sessions):
    assert (
        sessions["mixed-1"]["engaged"],
        sessions["mixed-1"]["engagement_seconds"],
    ) == (1, 1.5)
    assert (
        sessions["buyer-1"]["engaged"],
        sessions["buyer-1"]["engagement_seconds"],
    ) == (0, 0.0)


def test_read_events_rejects_invalid_date_format(spark, sample_dir):
    with pytest.raises(ValueError, match="yyyyMMdd"):
        read_events(spark, sample_dir, first_day="2020-11-02")


def lines(spark, shard, *raw_lines):
    return make_df(
        spark,
        "event_lines",
        [
            {"line_id": i, "shard": shard, "raw_line": line}
            for i, line in enumerate(raw_lines)
        ],
    )


def test_fields_of_the_wrong_type_load_as_null(spark):
    raw_line = json.dumps(
        make_event(
            user=7,
            geo={"country": "~7", "city": True},
            device=[],
            items=[5, {"price": "1", "quantity": 2}],
        )
    )
    (row,) = collect_rows(
        parse_lines(
            lines(
                spark,
                "a",
                raw_line.replace(
                    '"purchase_revenue": null', '"purchase_revenue": 1e999'
                ),
            )
        )
    )
    event = row["event"]
    assert row["outcome"] == "loaded"
    assert (event["user_pseudo_id"], event["device"], event["geo"]) == (
        None,
        None,
        {"country": "~7", "city": None},
    )
    assert event["ecommerce"]["purchase_revenue"] is None
    assert [(item["price"], item["quantity"]) for item in event["items"]] == [
        (None, None),
        (None, 2),
    ]


def test_shard_load_round_trips_and_is_idempotent(spark, tmp_path):
    loader = ShardLoader(spark, str(tmp_path))
    raw_lines = [json.dumps(row) for row in EVENTS]
    loader.load(lines(spark, "monday", *raw_lines[:6], "{cut"))
    loader.load(lines(spark, "Monday", *raw_lines[6:]))
    loader.load(lines(spark, "monday", *raw_lines[:6], "{cut"))
    assert_same_rows(
        read_events(spark, str(tmp_path)), make_df(spark, "web_events", EVENTS)
    )
    (quarantined,) = collect_rows(loader.quarantine.read())
    assert (
        quarantined["line_id"],
        quarantined["raw_line"],
        quarantined["outcome"],
    ) == (6, "{cut", "malformed")


def test_reloading_shard_overwrites_its_previous_rows(spark, tmp_path):
    loader = ShardLoader(spark, str(tmp_path))
    loader.load(
        lines(spark, "a", json.dumps(make_event(day=0)), "{cut").union(
            lines(spark, "b", json.dumps(make_event(day=0)))
        )
    )
    loader.load(lines(spark, "a", json.dumps(make_event(day=1))))
    assert sorted(
        (row["shard"], row["event_date"]) for row in collect_rows(loader.events.read())
    ) == [
        ("a", "20201103"),
        ("b", "20201102"),
    ]
    assert loader.quarantine.read().isEmpty()


def test_earliest_values_are_aggregated_without_min_struct(spark, capsys):
    cases = [
        [(-1, "z"), (0, "a")],
        [(0, ""), (0, "a"), (-5, None)],
        [(255, "z"), (256, "a")],
        [(7, "\uffff"), (7, "\U0001f600")],
        [(None, "z"), (-(2**55), "a")],
        [(-(2**55), "z"), (2**55, "a")],
    ]
    rows = [
        make_event(
            session=session_id, event_timestamp=timestamp, params=[("source", source)]
        )
        for session_id, candidates in enumerate(cases)
        for timestamp, source in reversed(candidates)
    ]
    summaries = summarise_events(make_df(spark, "web_events", rows))
    actual = (
        summaries.orderBy("session_id")
        .selectExpr("unix_micros(source.at)", "source.value", "medium")
        .collect()
    )
    assert actual == [(*candidates[0], None) for candidates in cases]
    summaries.explain()
    assert "min(struct(" not in capsys.readouterr().out
