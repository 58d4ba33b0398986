"""Test that the CLI passes its options through to the jobs. All test data is synthetic."""

import json

import pytest

from tests.support.builders import (
    make_brief_json,
    make_payload,
    make_event,
    nth_monday,
    make_reply,
    make_archive_row,
    write_tables,
)
from tests.support.compare import collect_rows
from weekglass.cli import main, parse_arguments
from weekglass.jobs.briefs import AuditTrail, ModelEvaluation
from weekglass.jobs.warehouse import Warehouse


def test_loads_shards_and_builds_tables_for_date_range(spark, tmp_path, capsys):
    inbox = tmp_path / "inbox"
    data_dir = str(tmp_path / "data")
    target = str(tmp_path / "tables")
    inbox.mkdir()
    for day in range(3):
        purchase = make_event("purchase", session=day, day=day, revenue=10.0**day)
        (inbox / f"events_{purchase['event_date']}.json").write_text(
            f"{json.dumps(purchase)}\nnot json\n"
        )
    main(["load-shards", "--inbox", str(inbox), "--target", data_dir])
    assert capsys.readouterr().out.count("|malformed|") == 3
    main(
        [
            "build-models",
            "--source",
            data_dir,
            "--target",
            target,
            "--first-day",
            "20201103",
        ]
    )
    revenue = {
        row["table_name"]: row["revenue"]
        for row in collect_rows(Warehouse(spark, target).report())
    }
    assert (
        revenue["stg_sessions"],
        revenue["mart_weekly_dimensions"],
        revenue["mart_product_daily"],
    ) == (110, 550, 0)


@pytest.fixture
def folders(spark, tmp_path):
    payloads = [
        make_archive_row(1, make_payload(), week=1),
        make_archive_row(2, make_payload(), week=2),
        make_archive_row(3, "{cut", week=3),
    ]
    text_by_model = {
        "careful": make_brief_json(),
        "careless": make_brief_json(headline="Up 77%."),
    }
    replies = [
        make_reply(
            100 * payload_id + 10 * n + attempt,
            text,
            payload_id,
            model,
            attempt=attempt,
        )
        for payload_id in (1, 2)
        for n, (model, text) in enumerate(text_by_model.items())
        for attempt in (1, 2, 3)
    ]
    source = write_tables(
        tmp_path / "data", saved_payloads=payloads, brief_replies=replies
    )
    return ["--source", source, "--target", str(tmp_path)]


def test_briefs_filters_by_model_and_latest_parseable_week(spark, folders, tmp_path):
    main(["briefs", *folders, "--models", "careless", "--weeks", "latest"])
    (record,) = collect_rows(AuditTrail(spark, str(tmp_path)).records.read())
    assert (record["model"], record["week_start"], record["status"]) == (
        "careless",
        nth_monday(2),
        "fallback",
    )


def test_evaluate_scores_listed_weeks_and_records_primary_model(
    spark, folders, tmp_path
):
    main(["evaluate", *folders, "--weeks", f"{nth_monday(1)},{nth_monday(3)}"])
    evaluation = ModelEvaluation(spark, str(tmp_path))
    assert {row["payload_id"] for row in collect_rows(evaluation.scores.read())} == {1}
    assert collect_rows(evaluation.primary_model.read()) == [{"model": "careful"}]


def test_query_writes_result_to_parquet(spark, folders, tmp_path):
    main(["query", "invented_numbers", *folders[:2], "--out", str(tmp_path / "out")])
    rows = collect_rows(spark.read.parquet(str(tmp_path / "out")))
    assert [(row["path"], row["token"], row["context"]) for row in rows] == [
        ("headline", "77%", "Up 77%.")
    ] * 6


def test_rejects_non_date_week_argument():
    with pytest.raises(SystemExit):
        parse_arguments(["weekly", "last-week", "--source", "a", "--target", "b"])
