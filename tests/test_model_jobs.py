"""Test the jobs that call a language model, using scripted stubs. All conversations are synthetic."""

import json
import os
import threading

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from tests.support.builders import (
    make_action,
    make_brief_json,
    make_payload,
    make_df,
    make_archive_row,
    make_signal,
)
from tests.support.compare import assert_same_rows, collect_rows
from weekglass.jobs.assistant import get_answer_log, answer_with_model
from weekglass.jobs.briefs import (
    AuditTrail,
    BriefStore,
    ModelEvaluation,
    read_logged_runs,
)
from weekglass.jobs.chat import Model, opening, iter_adaptive_waves
from weekglass.jobs.drafting import request_briefs
from weekglass.jobs.failures import FailureLog
from weekglass.operators.briefs import BRIEF_SCHEMA
from weekglass.operators.reports import render_reports
from weekglass.sources.store import Table

MODEL_NAME = "vendor/model:free"
VALID_BRIEF = make_brief_json(
    headline="<b>Revenue</b> fell 55.9%.",
    actions=[make_action(owner="the data team", priority="URGENT")],
)
HALLUCINATED_BRIEF = make_brief_json(headline="Revenue fell 3.5x.")

# Model replies per payload ID, keyed by the feedback substring that triggers them ("" is the initial reply).
SCRIPTED_REPLIES = {
    1: {"": VALID_BRIEF},
    2: {
        "": "Sorry.",
        "held no JSON object": HALLUCINATED_BRIEF,
        '3.5 in headline: "Revenue fell 3.5x."': VALID_BRIEF,
    },
    3: {
        "": make_brief_json(actions=[]),
        "required form: actions": HALLUCINATED_BRIEF,
        "3.5 in": "__EMPTY_OUT_OF_TOKENS__",
    },
    4: {},
    5: {"": HALLUCINATED_BRIEF},
}


@pytest.fixture(scope="module")
def archive(spark):
    payloads = [
        make_archive_row(
            key, make_payload(risks=[make_signal()], notes=[str(key)]), week=key
        )
        for key in SCRIPTED_REPLIES
    ]
    return make_df(spark, "saved_payloads", [*payloads, make_archive_row(9, "{cut")])


@pytest.fixture(scope="module")
def target(tmp_path_factory):
    return str(tmp_path_factory.mktemp("drafts"))


@pytest.fixture(scope="module")
def runs(archive, target):
    scripts = dict(SCRIPTED_REPLIES)

    def chat(messages):
        script = scripts[
            int(json.loads(messages[1]["content"])["data_quality"]["notes"][0])
        ]
        triggers = (
            [
                trigger
                for trigger in script
                if trigger and trigger in messages[-1]["content"]
            ]
            if len(messages) > 2
            else [""]
        )
        return script[triggers[0]], len(messages), 1

    return request_briefs(
        archive, Model(MODEL_NAME, chat, parallel_calls=2), target
    ).checkpoint()


def test_retries_with_feedback_end_in_validated_fallback_or_error_status(runs):
    outcomes = {
        row["payload_id"]: (row["status"], row["attempts"], row["prompt_tokens"])
        for row in collect_rows(runs)
    }
    assert outcomes == {
        1: ("validated", 1, 2),
        2: ("validated", 3, 12),
        3: ("fallback", 3, 12),
        4: ("error", 0, 0),
        5: ("error", 1, 2),
    }


def test_resumed_run_retries_only_failed_calls_and_logs_each_reply_once(
    spark, archive, target, runs
):
    resumed_df = request_briefs(
        archive, Model(MODEL_NAME, lambda _, text=VALID_BRIEF: (text, 0, 0), 2), target
    ).checkpoint()
    assert_same_rows(
        resumed_df.filter("payload_id <= 3"), runs.filter("payload_id <= 3")
    )
    retried = collect_rows(resumed_df.filter("payload_id > 3").orderBy("payload_id"))
    assert [(row["status"], row["attempts"]) for row in retried] == [
        ("validated", 1),
        ("validated", 2),
    ]
    archive.write.parquet(f"{target}/saved_payloads.parquet")
    assert_same_rows(read_logged_runs(spark, target), resumed_df)


def test_brief_store_records_attempt_outcomes_and_failed_runs(spark, runs, tmp_path):
    store = BriefStore(spark, str(tmp_path))
    store.store(runs)
    store.store(runs.filter("payload_id = 1"))
    assert sorted(
        row["payload_id"]
        for row in collect_rows(store.failures.read().filter("needs_rerun"))
    ) == [4, 5]
    files = sorted(
        tmp_path.glob("briefs/week_start=*/model_folder=vendor_model_free-*/*.json")
    )
    first, _, third = (json.loads(file.read_text()) for file in files)
    assert first["brief"]["actions"] == [
        make_action(owner="Analytics & tracking", priority="high")
    ]
    assert [attempt["outcome"] for attempt in third["attempt_log"]] == [
        "bad_schema",
        "invented",
        "out_of_tokens",
    ]


def test_failures_stay_unresolved_until_same_model_completes_rerun(
    spark, runs, tmp_path
):
    log = FailureLog(spark, str(tmp_path))
    success_df = runs.filter("payload_id = 1").withColumn("payload_id", F.lit(4))
    for batch_df in (runs, success_df.replace(MODEL_NAME, "other", "model"), runs):
        log.record(batch_df)
    unresolved_runs = collect_rows(
        log.read().filter("needs_rerun").orderBy("payload_id")
    )
    assert [(row["payload_id"], row["reason"]) for row in unresolved_runs] == [
        (4, "stopped"),
        (5, "stopped"),
    ]
    validation_error, call_error = unresolved_runs[1]["messages"]
    assert "3.5 in headline" in validation_error and call_error.startswith("IndexError")
    log.record(success_df.withColumn("run_no", F.lit(3)))
    actual = (
        log.read()
        .orderBy("payload_id")
        .select("payload_id", "resolved_by", "needs_rerun")
        .collect()
    )
    assert actual == [(3, None, False), (4, 3, False), (5, None, True)]


def test_only_in_flight_wave_is_retried_after_worker_crash(spark, tmp_path):
    counter_path = tmp_path / "calls.txt"

    def chat(messages):
        with counter_path.open("a") as file:
            file.write(".")
        if counter_path.stat().st_size == 40:
            os._exit(1)
        return "fine", 1, 1

    conversations_df = spark.range(40).withColumn(
        "messages", opening("", F.col("id").cast("string"))
    )
    model = Model(MODEL_NAME, chat, parallel_calls=1, calls_per_wave=5)
    with pytest.raises(Py4JJavaError):
        model.ask(conversations_df, str(tmp_path), "id")
    saved_calls = spark.read.parquet(str(tmp_path / "model_calls")).count()
    assert (
        model.ask(conversations_df, str(tmp_path), "id")
        .filter("raw_text = 'fine'")
        .count()
        == 40
    )
    assert saved_calls >= 30 and counter_path.stat().st_size == 40 + (40 - saved_calls)


def test_fast_model_is_called_once_per_conversation_in_few_waves(
    spark, tmp_path, monkeypatch
):
    appended_tables = []
    original_append = Table.append
    monkeypatch.setattr(
        Table,
        "append",
        lambda table, df: (
            appended_tables.append(table.name),
            original_append(table, df),
        ),
    )
    conversations_df = spark.range(200).withColumn(
        "messages", opening("", F.col("id").cast("string"))
    )
    echo_model = Model(
        MODEL_NAME, lambda messages: (messages[1]["content"], 1, 1), parallel_calls=1
    )
    replies_df = echo_model.ask(conversations_df, str(tmp_path), "id")
    assert sorted(replies_df.select("id", "raw_text").collect()) == [
        (key, str(key)) for key in range(200)
    ]
    assert spark.read.parquet(str(tmp_path / "model_calls")).count() == 200
    assert appended_tables.count("model_calls") <= 10


def test_request_briefs_batches_payloads_into_few_waves(spark, tmp_path):
    payloads_df = make_df(
        spark,
        "saved_payloads",
        [make_archive_row(key, make_payload(), site_id=key) for key in range(80)],
    )
    model = Model(
        MODEL_NAME, lambda _, text=VALID_BRIEF: (text, 0, 0), parallel_calls=1
    )
    assert (
        request_briefs(payloads_df, model, str(tmp_path))
        .filter("status = 'validated'")
        .count()
        == 80
    )
    assert len(list(tmp_path.glob("model_calls/*.parquet"))) <= 8


def test_wave_size_adapts_to_model_latency():
    def simulate_wave_sizes(seconds_per_batch):
        now, waves = [0], []
        for wave in iter_adaptive_waves(len(seconds_per_batch), 64, lambda: now[0]):
            now[0] += sum(seconds_per_batch[batch] for batch in wave)
            waves.append(wave)
        assert [batch for wave in waves for batch in wave] == list(
            range(len(seconds_per_batch))
        )
        return [len(wave) for wave in waves]

    assert simulate_wave_sizes([40] * 3) == [1, 1, 1]
    assert simulate_wave_sizes([0] * 140) == [1, 8, 64, 64, 3]
    assert simulate_wave_sizes([0] + [30] * 10) == [1, 8, 1, 1]


def test_calls_within_a_task_run_concurrently(spark, tmp_path):
    def chat(messages, shared_state={}):
        shared_state.setdefault("barrier", threading.Barrier(4)).wait(timeout=20)
        return "fine", 1, 1

    conversations_df = spark.range(4).withColumn("messages", opening("", F.lit("")))
    assert (
        Model(MODEL_NAME, chat, 4)
        .ask(conversations_df, str(tmp_path), "id")
        .filter("failure IS NULL")
        .count()
        == 4
    )


def test_report_shows_revenue_relative_to_all_time_peak(spark, runs):
    revenue_by_week = dict.fromkeys(range(-28, 1), 10) | {-28: 72960}
    history_rows = [
        make_archive_row(100 + week, make_payload(revenue=(revenue, 1, 1)), week=week)
        for week, revenue in revenue_by_week.items()
    ]
    archive = make_df(
        spark, "saved_payloads", [*history_rows, make_archive_row(1, make_payload())]
    )
    for history_weeks, expected_bars in ((None, 30), (4, 4)):
        (page,) = collect_rows(
            render_reports(runs.filter("payload_id = 1"), archive, history_weeks)
        )
        assert (page["share_of_peak"], page["html"].count("<meter")) == (
            0.25,
            expected_bars,
        )
        assert '<meter value="0.250">' in page["html"]


def test_publishes_only_primary_model_briefs(spark, runs, tmp_path):
    store = BriefStore(spark, str(tmp_path))
    evaluation = ModelEvaluation(spark, str(tmp_path))
    store.store(runs)
    store.store(runs.replace(MODEL_NAME, "other", "model"))
    assert store.published().isEmpty()
    evaluation.store_scores(runs)
    evaluation.choose_primary()
    columns = ("payload_id", "model", "brief")
    assert_same_rows(
        store.published().select(*columns),
        runs.filter("status != 'error'").select(*columns),
    )


def test_audit_trail_keeps_latest_completed_run_regardless_of_load_order(
    spark, runs, tmp_path
):
    audit_trail = AuditTrail(spark, str(tmp_path))
    reruns_df = runs.filter("payload_id < 3").withColumn("run_no", runs.run_no + 1)
    failed_df = reruns_df.filter("payload_id = 1").replace("validated", "error")
    for batch_df in (reruns_df.filter("payload_id = 2"), runs, runs, failed_df):
        audit_trail.apply(batch_df)
    stored_runs = [
        (row["payload_id"], row["run_no"])
        for row in collect_rows(audit_trail.records.read())
    ]
    assert sorted(stored_runs) == [(1, 1), (2, 2), (3, 1)]


def test_reports_render_metrics_and_escape_model_output(spark, runs, archive, tmp_path):
    reports_df = BriefStore(spark, str(tmp_path)).store_reports(runs, archive)
    pages = {row["payload_id"]: row["html"] for row in collect_rows(reports_df)}
    assert set(pages) == {1, 2, 3}
    assert "<h1>&lt;b&gt;Revenue&lt;/b&gt; fell 55.9%.</h1>" in pages[1]
    assert "<td>Revenue</td><td>$18,240</td><td>$41,370</td><td>-55.9%</td>" in pages[1]
    assert '<th>2020-11-09</th><td>$18,240</td><td><meter value="1.000">' in pages[1]
    assert [pages[week].count("<meter") for week in (1, 2, 3)] == [5, 5, 5]
    assert "<h2>Risks</h2>" not in pages[1]
    assert MODEL_NAME in pages[1]
    assert "by rule" in pages[3]


def test_assistant_plans_tool_calls_retrieves_data_answers_and_retries(
    spark, archive, tmp_path
):
    def chat(messages):
        question = messages[1]["content"]
        assert (
            "Saved weeks: 2020-11-09 to 2020-12-07. Week on screen: 2020-12-07."
            in question
        )
        if "unlucky" in question:
            raise TimeoutError("no reply")
        if '"calls"' in messages[0]["content"]:
            return (
                '{"calls": [{"tool": "get_week_kpis", "args": {"week": "2020-11-18"}}]}',
                1,
                1,
            )
        is_corrected = (
            len(messages) > 2
            and "77%" in messages[-1]["content"]
            and "stubborn" not in question
        )
        is_grounded = '"current_value":18240' in question and (
            "careful" in question or is_corrected
        )
        return (
            json.dumps(
                {
                    "answer": "It was 18,240." if is_grounded else "Up 77%.",
                    "evidence": ["a", ["b"]],
                }
            ),
            1,
            1,
        )

    site_questions = [
        (1, "careful"),
        (1, "hasty"),
        (1, "stubborn"),
        (7, "careful"),
        (1, "unlucky"),
    ]
    turns = [
        {"turn_id": n, "site_id": site_id, "question": text}
        for n, (site_id, text) in enumerate(site_questions)
    ]
    questions_df = make_df(
        spark,
        "turn_id long, site_id long, selected_week string, question string",
        turns,
    )
    empty_briefs_df = make_df(
        spark, f"payload_id long, status string, brief {BRIEF_SCHEMA}", []
    )
    rows = collect_rows(
        answer_with_model(
            questions_df,
            archive,
            empty_briefs_df,
            Model(MODEL_NAME, chat, 2),
            str(tmp_path),
        ).orderBy("turn_id")
    )
    assert [(row["status"], row["attempts"], row["answer"]) for row in rows] == [
        ("answered", 1, "It was 18,240."),
        ("answered", 2, "It was 18,240."),
        ("data_only", 2, None),
        ("no_data", 0, None),
        ("data_only", 2, None),
    ]
    validation_error = "unverified numbers: 77%"
    expected_errors = [
        (None, None),
        (validation_error, None),
        (validation_error, validation_error),
        (None, None),
        ("call failed", "call failed"),
    ]
    assert [
        (row["first_error"], row["second_error"]) for row in rows
    ] == expected_errors
    assert (rows[0]["evidence"], rows[0]["data_used"]) == (["a", "b"], [])
    assert dict(rows[4]["call_failures"]) == dict.fromkeys(
        range(3), "TimeoutError('no reply')"
    )
    assert get_answer_log(spark, str(tmp_path)).read().count() == 5
    (tool_result,) = rows[2]["retrieved"]
    assert {row["week_start"] for row in json.loads(tool_result["data"])} == {
        "2020-11-16"
    }
