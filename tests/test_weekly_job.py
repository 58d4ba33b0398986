"""End-to-end tests for the weekly job, from events to history tables and payloads."""

import json
import re
import shutil
from datetime import date
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from tests.support.builders import make_event, nth_monday, write_tables
from tests.support.compare import assert_same_rows, collect_rows
from weekglass.cli import main
from weekglass.jobs.chat import Model
from weekglass.jobs.history import History
from weekglass.jobs.newsletter import Newsletter
from weekglass.jobs.warehouse import Warehouse
from weekglass.jobs.weekly import (
    WeeklyAnalysis,
    get_complete_weeks,
    filter_tables_for_weeks,
)
from weekglass.operators import marts
from weekglass.operators.rules import DetectionRules
from weekglass.plans.briefs import weekly_headline
from weekglass.plans.weekly import weekly_payload
from weekglass.sources.inputs import read_events

ONE_DECIMAL_COLUMNS = (
    "change_pct",
    "gap_vs_total_pts",
    "segment_share_pct",
    "avg_recency_days",
)


def make_shop(folder, orders_per_day):
    """Write source tables with the given daily order count for each week. Orders have revenue 10 and no product data."""
    events = [
        make_event("purchase", user=f"{day}-{n}", day=day, revenue=10.0)
        for day in range(7 * len(orders_per_day))
        for n in range(orders_per_day[day // 7])
    ]
    return write_tables(
        folder,
        web_events=events,
        retail_calendar=[{"calendar_date": nth_monday(1), "occasion": "Fair"}],
    )


def get_runs_by_week(analysis):
    columns = ("mode", "revenue", "n_critical", "anomaly_rows", "snapshot_rows")
    return {
        row["week_start"]: tuple(row[name] for name in columns)
        for row in collect_rows(analysis.history.read_runs())
    }


def read_normalized_payloads(history):
    """Return the stored payloads with the `data_source` and `generated_at` fields removed."""
    normalized_json = F.regexp_replace(
        "payload_json", '"(data_source|generated_at)":"[^"]*"', ""
    )
    return collect_rows(
        history.payloads.read().select(normalized_json.alias("payload"))
    )


@pytest.fixture(scope="module")
def replayed(spark, tmp_path_factory):
    base_dir = tmp_path_factory.mktemp("replay")
    WeeklyAnalysis(
        spark, make_shop(base_dir / "source", [40, 20, 20]), str(base_dir / "target")
    ).run("replay")
    return base_dir / "target"


@pytest.fixture
def analysis(spark, replayed, tmp_path):
    """Return an analysis over a copy of the replayed history, with corrected source data and one additional week."""
    return WeeklyAnalysis(
        spark,
        make_shop(tmp_path / "source", [5, 5, 5, 5]),
        str(shutil.copytree(replayed, tmp_path / "target")),
    )


def test_replay_stores_every_reported_week(analysis):
    assert get_runs_by_week(analysis) == {
        nth_monday(1): ("replay", 1400, 2, 2, 50),
        nth_monday(2): ("replay", 1400, 0, 0, 50),
    }
    summary = collect_rows(analysis.history.read_summary().orderBy("week_start"))
    assert [(row["events"], row["headline"]) for row in summary] == [
        ("2020-11-09: Fair", "CRITICAL RISK: Revenue -50.0% vs previous week"),
        ("", "Stable week: revenue +0.0% vs previous week"),
    ]


def test_payload_without_anomalies_preserves_empty_sections_and_nulls(analysis):
    (row,) = collect_rows(analysis.history.payloads.read_partitions([nth_monday(2)]))
    payload = json.loads(row["payload_json"])
    assert payload["anomalies"] == {
        "counts": {"risks": {}, "opportunities": {}},
        "risks": [],
        "opportunities": [],
    }
    assert list(payload["products"].values()) == [[], [], [], []]
    assert payload["funnel"]["biggest_leak"] is None
    assert payload["funnel"]["steps"]["Checkout -> purchase"] == {
        "current": None,
        "previous": None,
        "change_pct": None,
    }
    assert (
        '"revenue":{"current":1400,"previous":1400,"change_pct":0}'
        in row["payload_json"]
    )


def test_published_payloads_can_be_read_as_an_archive(spark, analysis, tmp_path):
    for site_id in (1, 2, 1):
        analysis.history.publish(site_id, str(tmp_path))
    headlines = weekly_headline(spark, str(tmp_path)).select("week_start", "headline")
    assert_same_rows(
        headlines,
        2 * collect_rows(analysis.history.runs.read().select("week_start", "headline")),
    )


def test_restated_week_overwrites_old_rows_after_failed_attempt(analysis, monkeypatch):
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(History, "store_snapshots", lambda *_: 1 / 0)
        analysis.run("single", [nth_monday(1)], refresh=True)
    outcome = analysis.run("single", [nth_monday(0), nth_monday(1), date(2020, 11, 10)])
    assert outcome == ([nth_monday(1)], [nth_monday(0), date(2020, 11, 10)])
    assert get_runs_by_week(analysis) == {
        nth_monday(1): ("single", 350, 0, 0, 0),
        nth_monday(2): ("replay", 1400, 0, 0, 50),
    }


def test_latest_mode_reuses_stored_tables_and_updates_one_week(analysis):
    runs_before = get_runs_by_week(analysis)
    payloads_before = read_normalized_payloads(analysis.history)
    assert analysis.run("latest").analysed == [nth_monday(2)]
    assert_same_rows(read_normalized_payloads(analysis.history), payloads_before)
    assert get_runs_by_week(analysis) == {
        **runs_before,
        nth_monday(2): ("latest", *runs_before[nth_monday(2)][1:]),
    }


def test_latest_week_reads_only_required_partitions(
    spark, sample_dir, tmp_path, capsys
):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.build(read_events(spark, sample_dir), weekly_only=True)
    assert not warehouse.users.exists()
    complete_weeks = get_complete_weeks(warehouse.tables())
    filtered_tables = filter_tables_for_weeks(
        warehouse.tables(), complete_weeks, complete_weeks[-1:], DetectionRules()
    )
    for df, weeks in (
        (filtered_tables.weekly, complete_weeks[-5:]),
        (filtered_tables.product_days, complete_weeks[-2:]),
    ):
        df.explain("formatted")
        (filters,) = re.findall("PartitionFilters: .*", capsys.readouterr().out)
        assert re.findall(r"\d{4}-\d\d-\d\d", filters) == list(map(str, weeks))


def test_newsletter_respects_date_range_and_emails_latest_week(
    spark, replayed, tmp_path
):
    newsletter = Newsletter(spark, str(replayed.parent / "source"), str(tmp_path))
    empty_reply_model = Model("silent", lambda messages: ("", 0, 0))
    newsletter.run(empty_reply_model, "team@example.com", last_day="20201115")
    (week,), (email,) = collect_rows(newsletter.overview()), collect_rows(
        newsletter.outbox.read()
    )
    assert [week[name] for name in ("week_start", "status", "attempts")] == [
        nth_monday(1),
        "fallback",
        3,
    ]
    assert week["share_of_peak"] == 1
    assert (email["recipient"], email["subject"]) == (
        "team@example.com",
        "Marketing brief: week of 2020-11-09",
    )
    assert (
        "<h1>Revenue changed -50% vs previous week in the whole business.</h1>"
        in email["html"]
    )


def test_history_from_live_tables_matches_full_rebuild(spark, replayed, tmp_path):
    source = str(replayed.parent / "source")
    inbox = str(tmp_path / "inbox")
    target = str(tmp_path / "target")
    for batch_filter in ("event_date >= '20201111'", "event_date < '20201111'"):
        read_events(spark, source).filter(batch_filter).write.mode("append").parquet(
            inbox
        )
        main(["stream", "warehouse", "--inbox", inbox, "--target", target])
    main(["weekly", "all", "--live", "--source", source, "--target", target])
    live = History(spark, target)
    rebuilt = History(spark, str(replayed))
    assert_same_rows(read_normalized_payloads(live), read_normalized_payloads(rebuilt))
    assert_same_rows(live.read_summary(), rebuilt.read_summary())


def test_replay_clears_existing_history(analysis):
    analysis.run("replay", weeks=[])
    history = analysis.history
    assert all(table.read().isEmpty() for table in vars(history).values())


def test_incomplete_build_is_not_reused(spark, analysis, monkeypatch, tmp_path):
    assert analysis.warehouse.is_built()
    monkeypatch.setattr(marts, "build_product_days", lambda _: 1 / 0)
    with pytest.raises(ZeroDivisionError):
        analysis.run("latest", refresh=True)
    assert not Warehouse(spark, str(tmp_path / "target")).is_built()


@pytest.mark.parametrize(
    ("mode", "weeks"), [("single", None), ("latest", [nth_monday(1)]), ("daily", None)]
)
def test_rejects_invalid_mode_and_weeks_combinations(analysis, mode, weeks):
    with pytest.raises(ValueError, match="mode"):
        analysis.run(mode, weeks)


def apply_payload_rounding(row, *excluded_columns):
    """Round a query row's floats to payload precision, dropping key, position and excluded columns."""

    def round_value(name, value):
        precision = Decimal("0.1" if name.endswith(ONE_DECIMAL_COLUMNS) else "0.01")
        return (
            float(Decimal(repr(value)).quantize(precision, ROUND_HALF_UP))
            if isinstance(value, float)
            else value
        )

    columns_to_drop = (
        "property_id",
        "week_start",
        "previous_week_start",
        "position",
        *excluded_columns,
    )
    return {
        name: round_value(name, value)
        for name, value in row.items()
        if name not in columns_to_drop
    }
