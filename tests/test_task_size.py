"""Tests that input size per task is bounded for the event export, using synthetic data."""

import re

import pyarrow.parquet as pq
import pytest

from tests.support.builders import make_arrow_table, make_event
from weekglass.plans.catalogue import QUERIES
from weekglass.sources.inputs import read_events
from weekglass.streaming.feeds import merge_batches, read_feed

# Spark counts each file as at least 4 MB (openCostInBytes), so these files simulate a 320 MB export.
FILES, TASKS = 80, 10


@pytest.fixture(scope="module")
def export(tmp_path_factory):
    events_dir = tmp_path_factory.mktemp("export") / "web_events.parquet"
    events_dir.mkdir()
    for day in range(FILES):
        pq.write_table(
            make_arrow_table("web_events", [make_event(session=day, day=day)]),
            events_dir / f"{day}.parquet",
        )
    return str(events_dir.parent)


@pytest.fixture
def busy(spark):
    """Return a session that maximises partition size, simulating far more input than the cores can process at once."""
    session = spark.newSession()
    session.conf.set("spark.sql.files.minPartitionNum", "1")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    return session


def test_read_events_uses_smaller_partitions_without_changing_session(busy, export):
    events = read_events(busy, export)
    assert events.sparkSession is busy
    assert (events.rdd.getNumPartitions(), events.count()) == (TASKS, FILES)
    assert busy.read.parquet(f"{export}/web_events.parquet").rdd.getNumPartitions() == 3


@pytest.mark.parametrize(
    ("setting", "size"), [("maxPartitionBytes", "16m"), ("openCostInBytes", "8m")]
)
def test_read_events_respects_caller_config(busy, export, setting, size):
    busy.conf.set(f"spark.sql.files.{setting}", size)
    assert read_events(busy, export).rdd.getNumPartitions() == 2 * TASKS


@pytest.mark.parametrize(
    "name",
    [
        "complete_weeks",
        "stg_sessions",
        "data_quality_notes",
        "dq_field_completeness",
        "build_models",
        "mart_weekly_dimensions",
        "approx_weekly_users",
        "weekly_signals",
        "purchase_propensity",
        "dim_users",
    ],
)
def test_sessions_are_built_from_small_input_partitions(busy, export, name):
    context = busy.sparkContext
    tracker = busy.sparkContext.statusTracker()
    context.setLocalProperty("spark.jobGroup.id", name)
    try:
        QUERIES[name](busy, export).collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    stage_ids = [
        stage_id
        for job_id in tracker.getJobIdsForGroup(name)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    ]
    assert TASKS in {
        stage.numTasks for stage in map(tracker.getStageInfo, stage_ids) if stage
    }


def test_event_stream_uses_smaller_partitions_in_caller_session(busy, export, tmp_path):
    batches = []

    def record_batch(batch_df, _):
        batches.append((batch_df.rdd.getNumPartitions(), batch_df.count()))

    stream_df = read_feed(busy, "web_events", f"{export}/web_events.parquet")
    assert stream_df.sparkSession is busy
    merge_batches(
        stream_df, record_batch, str(tmp_path), "events", None
    ).awaitTermination()
    assert batches == [(TASKS, FILES)]
    assert not busy.catalog.listTables("global_temp")


@pytest.mark.parametrize(
    ("name", "period"),
    [("mart_weekly_dimensions", "week_start"), ("mart_daily_metrics", "date")],
)
def test_user_count_shuffle_partitions_scale_with_input_size(
    busy, tmp_path, monkeypatch, capsys, name, period
):
    events_dir = tmp_path / "web_events.parquet"
    events_dir.mkdir()
    monkeypatch.setattr("weekglass.sources.spread.BYTES_PER_SHARE", 10, raising=False)
    partition_counts = []
    for user in "ab":
        pq.write_table(
            make_arrow_table("web_events", [make_event(user=user)]),
            events_dir / f"{user}.parquet",
        )
        QUERIES[name](busy, str(tmp_path)).explain()
        shuffles = re.findall(
            r"hashpartitioning\((.*), (\d+)\)", capsys.readouterr().out
        )
        ((keys, num_partitions),) = (
            shuffle
            for shuffle in shuffles
            if f"{period}#" in shuffle[0] and "user_pseudo_id#" in shuffle[0]
        )
        assert re.findall(r"(\w+)#", keys) == [period, "user_pseudo_id"]
        partition_counts.append(int(num_partitions))
    assert partition_counts[1] == pytest.approx(2 * partition_counts[0], abs=2)


@pytest.mark.parametrize(
    "name",
    [
        "build_models",
        "approx_weekly_users",
        "weekly_signals",
        "purchase_propensity",
    ],
)
def test_session_aggregation_stays_parallel_with_low_shuffle_partitions(
    busy, export, name
):
    busy.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    busy.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1b")
    original_conf = busy.conf.getAll
    context = busy.sparkContext
    tracker = busy.sparkContext.statusTracker()
    job_group = f"shuffles of {name}"
    context.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        assert QUERIES[name](busy, export).sparkSession is busy
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    stage_ids_per_job = [
        sorted(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup(job_group)
    ]
    stage_pairs = [
        list(map(tracker.getStageInfo, stage_ids))
        for stage_ids in stage_ids_per_job
        if len(stage_ids) == 2
    ]
    assert (
        max(
            reduce_stage.numTasks
            for scan_stage, reduce_stage in stage_pairs
            if scan_stage and reduce_stage and scan_stage.numTasks == TASKS
        )
        > 1
    )
    assert busy.conf.getAll == original_conf
