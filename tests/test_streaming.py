"""Tests that incremental and streaming results match batch results for the same synthetic data."""

from datetime import timedelta

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.support.builders import (
    make_arrow_table,
    make_brief_json,
    make_payload,
    make_event,
    make_weekly_metrics,
    make_df,
    nth_monday,
    make_reply,
    make_archive_row,
)
from tests.support.compare import assert_same_rows, read_table, collect_rows
from tests.support.expected import expected_rows
from weekglass.jobs.incremental import ProductStore, SessionStore
from weekglass.operators.anomalies import SIGNAL_DETAIL_COLUMNS, SIGNAL_KEY, detect
from weekglass.operators.marts import build_product_days, build_weekly_segments
from weekglass.operators.sessions import build_orders, build_sessions
from weekglass.sources.store import Table
from weekglass.streaming import events, replies, signals
from weekglass.streaming.feeds import read_feed

WEEK_SECONDS = int(timedelta(weeks=1).total_seconds())
PURCHASE_EVENT = make_event(
    "purchase", day=7, revenue=5.0, items=[{"item_id": None, "item_revenue": 0.004}]
)
ON_TIME_EVENTS = [
    PURCHASE_EVENT,
    make_event(user="other", session=3 * WEEK_SECONDS, day=21),
    make_event(user=None, session=5, day=21),
]
LATE_EVENTS = [
    PURCHASE_EVENT,
    make_event(day=6, params=[("source", "mail"), ("page_location", "/first")]),
    make_event(user="new", session=2, day=0),
]


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a function that writes any given rows to the inbox, then starts a stream and waits for it to finish."""
    inbox = tmp_path / "inbox"
    inbox.mkdir()

    def run(start_query, table, rows=()):
        if rows:
            pq.write_table(
                make_arrow_table(table, rows),
                inbox / f"{len(list(inbox.iterdir()))}.parquet",
            )
        start_query(
            read_feed(spark, table, str(inbox), files_per_batch=1), str(tmp_path)
        ).awaitTermination()

    return run


@pytest.fixture
def deliver_with_a_crash(deliver, monkeypatch):
    """Like `deliver`, but fail after the first write, before the batch is committed, and then restart the stream."""
    original_upsert = Table.upsert_partitions

    def upsert_then_fail(table, df):
        original_upsert(table, df)
        raise ConnectionError("lost the cluster")

    def run(start_query, table, rows):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(Table, "upsert_partitions", upsert_then_fail)
            deliver(start_query, table, rows)
        deliver(start_query, table)

    return run


def test_late_events_move_session_and_rewrite_only_affected_weeks(spark, tmp_path):
    store = SessionStore(spark, str(tmp_path))
    assert store.merge(make_df(spark, "web_events", ON_TIME_EVENTS), 1) == [
        nth_monday(1),
        nth_monday(3),
    ]
    unaffected_files = store.weekly.read_partitions([nth_monday(3)]).inputFiles()
    for _ in range(2):
        assert store.merge(make_df(spark, "web_events", LATE_EVENTS), 2) == [
            nth_monday(0),
            nth_monday(1),
        ]
    assert_same_rows(
        store.weekly.read(),
        build_weekly_segments(
            build_sessions(make_df(spark, "web_events", ON_TIME_EVENTS + LATE_EVENTS))
        ),
    )
    assert store.weekly.read_partitions([nth_monday(1)]).isEmpty()
    assert (
        store.weekly.read_partitions([nth_monday(3)]).inputFiles() == unaffected_files
    )


def test_session_stream_recovers_from_crash(
    spark, tmp_path, deliver, deliver_with_a_crash
):
    deliver(events.keep_sessions, "web_events", ON_TIME_EVENTS)
    deliver_with_a_crash(events.keep_sessions, "web_events", LATE_EVENTS)
    expected = build_sessions(
        make_df(spark, "web_events", ON_TIME_EVENTS + LATE_EVENTS)
    )
    assert_same_rows(SessionStore(spark, str(tmp_path)).read_sessions(), expected)


def test_streamed_product_revenue_is_rounded_only_after_final_aggregation(
    spark, tmp_path, deliver, deliver_with_a_crash
):
    deliver(events.keep_product_days, "web_events", ON_TIME_EVENTS)
    deliver(events.keep_product_days, "web_events", [make_event()])
    deliver_with_a_crash(events.keep_product_days, "web_events", LATE_EVENTS)
    actual = collect_rows(ProductStore(spark, str(tmp_path)).read())
    assert_same_rows(
        actual,
        build_product_days(make_df(spark, "web_events", ON_TIME_EVENTS + LATE_EVENTS)),
    )
    assert [row["item_revenue"] for row in actual] == [0.01]


def test_order_stream_preserves_duplicate_purchases(spark, tmp_path, deliver):
    for rows in (ON_TIME_EVENTS, [], LATE_EVENTS):
        deliver(events.append_orders, "web_events", rows)
    assert_same_rows(
        events.order_table(spark, str(tmp_path)).read(),
        build_orders(make_df(spark, "web_events", [PURCHASE_EVENT, PURCHASE_EVENT])),
    )


@pytest.mark.parametrize("lost", [("commits",), ("commits", "_spark_metadata")])
def test_order_stream_recovers_from_crash_before_or_after_sink_commit(
    spark, tmp_path, deliver, lost
):
    deliver(events.append_orders, "web_events", ON_TIME_EVENTS)
    deliver(events.append_orders, "web_events", LATE_EVENTS)
    # Simulate a crash after the second batch wrote its data files but before it wrote these log entries.
    for log_dir in lost:
        for entry in (
            *tmp_path.rglob(f"{log_dir}/1"),
            *tmp_path.rglob(f"{log_dir}/.1.crc"),
        ):
            entry.unlink()
    deliver(events.append_orders, "web_events")
    assert (tmp_path / "progress/transactions/commits/1").exists()
    assert events.order_table(spark, str(tmp_path)).read().count() == 2


@pytest.mark.parametrize(
    ("table", "start", "read", "batch_query"),
    [
        (
            "web_events",
            events.keep_sessions,
            lambda *args: SessionStore(*args).read_sessions(),
            "stg_sessions",
        ),
        (
            "web_events",
            events.keep_product_days,
            lambda *args: ProductStore(*args).read(),
            "mart_product_daily",
        ),
        (
            "web_events",
            events.append_orders,
            lambda *args: events.order_table(*args).read(),
            "fct_transactions",
        ),
        (
            "property_weeks",
            signals.keep_signals,
            lambda *args: signals.SignalStore(*args).read(),
            "detect_anomalies",
        ),
    ],
)
def test_out_of_order_stream_matches_batch_result(
    spark, data_dir, tmp_path, deliver, table, start, read, batch_query
):
    rows = read_table(data_dir, table)
    expected = expected_rows(batch_query, data_dir)
    for batch_rows in (rows[::2] + rows[1::4], rows[3::4]):
        deliver(start, table, batch_rows)
    assert_same_rows(read(spark, str(tmp_path)).select(*expected[0]), expected)


def test_single_row_update_rewrites_only_its_property_and_dependent_weeks(
    spark, tmp_path
):
    rows = [
        make_weekly_metrics(week, property_id=property_id, scale=1 + week % 3)
        for week in range(12)
        for property_id in range(5)
    ]
    store = signals.SignalStore(spark, str(tmp_path))
    store.merge(make_df(spark, "property_weeks", rows), 1)
    mtimes = {file: file.stat().st_mtime_ns for file in tmp_path.rglob("*.parquet")}
    rows[15] = make_weekly_metrics(3, property_id=0, days_in_data=6)
    store.merge(make_df(spark, "property_weeks", [rows[15]]), 2)

    assert mtimes == {file: file.stat().st_mtime_ns for file in mtimes}
    updated_partitions = [
        path.parts[-3:-1] for path in tmp_path.glob("live_signals/*/*/delivery=2")
    ]
    assert sorted(week for _, week in updated_partitions) == [
        f"week_start={nth_monday(week)}" for week in range(3, 8)
    ]
    assert len({bucket for bucket, _ in updated_partitions}) == 1
    expected = detect(make_df(spark, "property_weeks", rows))
    assert_same_rows(
        *(
            df.select(*SIGNAL_KEY, *SIGNAL_DETAIL_COLUMNS)
            for df in (store.read(), expected)
        )
    )


def test_single_event_rewrites_only_its_session(spark, tmp_path):
    store = SessionStore(spark, str(tmp_path))
    store.merge_sessions(
        make_df(
            spark,
            "web_events",
            [make_event(session=session_id) for session_id in range(100)],
        ),
        1,
    )
    store.merge_sessions(make_df(spark, "web_events", [make_event(session=7)]), 2)
    (partition_dir,) = tmp_path.glob("live_sessions/*/delivery=2")
    assert pq.read_table(
        partition_dir, columns=["session_id", "events"]
    ).to_pylist() == [{"session_id": 7, "events": 2}]


def test_late_week_retracts_stale_signals(
    spark, tmp_path, deliver, deliver_with_a_crash
):
    on_time_rows = [
        make_weekly_metrics(0),
        make_weekly_metrics(2, scale=2),
        make_weekly_metrics(0, property_id=2),
        make_weekly_metrics(1, property_id=2, scale=0.5),
    ]
    late_rows = [make_weekly_metrics(1, scale=2)]
    store = signals.SignalStore(spark, str(tmp_path))
    deliver(signals.keep_signals, "property_weeks", on_time_rows)
    assert not store.read().filter(f"week_start = '{nth_monday(2)}'").isEmpty()
    deliver_with_a_crash(signals.keep_signals, "property_weeks", late_rows)
    assert store.read().filter(f"week_start = '{nth_monday(2)}'").isEmpty()
    expected = detect(make_df(spark, "property_weeks", on_time_rows + late_rows))
    assert_same_rows(
        *(
            df.select(*SIGNAL_KEY, *SIGNAL_DETAIL_COLUMNS)
            for df in (store.read(), expected)
        )
    )


def test_corrected_metrics_overwrite_previous_values(spark, tmp_path):
    store = signals.SignalStore(spark, str(tmp_path))
    store.merge(
        make_df(
            spark,
            "property_weeks",
            [make_weekly_metrics(0), make_weekly_metrics(1, scale=0.5)],
        ),
        1,
    )
    store.merge(
        make_df(spark, "property_weeks", [make_weekly_metrics(1, users=9600)]), 2
    )
    assert [
        (row["metric"], row["change_pct"]) for row in collect_rows(store.read())
    ] == [("users", 20)]


def test_replies_are_deduplicated_within_and_across_batches(
    spark, tmp_path, deliver, deliver_with_a_crash
):
    archive = make_df(spark, "saved_payloads", [make_archive_row(1, make_payload())])
    valid_reply = make_reply(1, make_brief_json())
    hallucinated_reply = make_reply(
        2, make_brief_json(headline="Up 77% or 88%."), day=30
    )

    def start_query(stream_df, target):
        return replies.validate_replies(stream_df, archive, target)

    deliver(
        start_query, "brief_replies", [valid_reply, valid_reply, hallucinated_reply]
    )
    deliver_with_a_crash(
        start_query,
        "brief_replies",
        [
            valid_reply,
            hallucinated_reply,
            make_reply(3, make_brief_json()),
            make_reply(4, make_brief_json(), 2),
            make_reply(5, "{}"),
        ],
    )
    store = replies.ReplyStore(spark, str(tmp_path))
    counts_by_outcome = {
        row["outcome"]: (row["reply_date"].day, row["replies"], row["invented_numbers"])
        for row in collect_rows(store.tally())
    }
    assert counts_by_outcome == {
        "passed": (16, 2, 0),
        "invented": (16, 1, 2),
        "no_payload": (16, 1, 0),
        "bad_schema": (16, 1, 0),
    }
    assert sorted(row["reply_id"] for row in collect_rows(store.passed.read())) == [
        1,
        3,
    ]
    assert sorted(row["reply_id"] for row in collect_rows(store.quarantine.read())) == [
        2,
        4,
        5,
    ]
