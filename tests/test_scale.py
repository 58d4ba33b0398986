"""Tests for physical plan properties that matter on a large cluster."""

import re
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.support.builders import (
    make_brief_json,
    make_payload,
    make_df,
    make_archive_row,
)
from tests.support.compare import assert_same_rows
from weekglass.jobs.ingest import compute_daily_volumes, write_partitioned_by_day
from weekglass.operators import baselines, briefs, lookups, validation
from weekglass.operators.joins import join_hot_keys
from weekglass.operators.running import with_running_totals
from weekglass.plans.catalogue import QUERIES
from weekglass.sources.inputs import read_events, read_input
from weekglass.sources.schemas import TRAFFIC_MEASURES_SCHEMA


def get_formatted_plan(df) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


@pytest.mark.parametrize(
    "name",
    [
        "dim_users",
        "revenue_reconciliation",
        "top_segments",
        "anomaly_counts",
        "category_revenue",
        "brief_score",
        "asof_week",
    ],
)
def test_plan_has_no_cartesian_joins_or_python_udfs(spark, sample_dir, name):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow",
        get_formatted_plan(QUERIES[name](spark, sample_dir)),
    )


def test_sessions_shuffle_once_after_partial_aggregation(spark, sample_dir):
    plan = get_formatted_plan(QUERIES["stg_sessions"](spark, sample_dir))
    assert len(re.findall(r"\) Exchange", plan)) == 1
    assert "partial_min" in plan
    assert not re.search("Window|collect_list", plan)


def test_kpi_report_prunes_unused_nested_fields(spark, sample_dir):
    (read_schema,) = re.findall(
        "ReadSchema: .*",
        get_formatted_plan(QUERIES["weekly_kpi_report"](spark, sample_dir)),
    )
    assert "ecommerce:struct<purchase_revenue:double>" in read_schema
    assert not re.search("double_value|items|geo|traffic_source", read_schema)


def test_purchase_filter_is_pushed_down(spark, sample_dir):
    assert "EqualTo(event_name,purchase)" in get_formatted_plan(
        QUERIES["fct_transactions"](spark, sample_dir)
    )


def test_date_range_prunes_partitions(spark, sample_dir, tmp_path):
    table = write_partitioned_by_day(
        read_events(spark, sample_dir, last_day="20201104"), str(tmp_path)
    )
    (filters,) = re.findall(
        "PartitionFilters: .*",
        get_formatted_plan(compute_daily_volumes(table, "20201102", "20201103")),
    )
    assert ">= 20201102" in filters
    assert "<= 20201103" in filters


@pytest.mark.parametrize("name", ["top_segments", "product_movers"])
def test_top_n_limit_is_applied_before_shuffle(spark, sample_dir, name):
    assert re.search(
        r"row_number\(\), \d+, Partial",
        get_formatted_plan(QUERIES[name](spark, sample_dir)),
    )


def test_replies_are_limited_to_three_before_single_shuffle(spark, sample_dir):
    plan = get_formatted_plan(
        briefs.select_first_replies(read_input(spark, sample_dir, "brief_replies"))
    )
    assert re.search(r"dense_rank\(.*\), 3, Partial", plan)
    for query_plan in (
        plan,
        get_formatted_plan(QUERIES["brief_score"](spark, sample_dir)),
    ):
        assert len(re.findall(r"\) Exchange\nInput .*raw_text", query_plan)) == 1


def test_segment_transitions_shuffle_only_aggregates(spark, sample_dir):
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*)\)",
        get_formatted_plan(QUERIES["rfm_transitions"](spark, sample_dir)),
    )
    assert [re.findall(r"(\w+)#", keys) for keys in shuffle_keys] == [
        ["week_start", "from_segment", "to_segment"]
    ]


def test_running_totals_accumulate_across_range_partitions(cramped):
    df = make_skewed_df(cramped, 3000, "key").withColumn("key", F.nullifzero("key"))
    totals_df = with_running_totals(df, {"total": F.col("id")}, ["id"], within=["key"])
    hot_key_rows = [
        row
        for row in totals_df.withColumn("task", F.spark_partition_id())
        .orderBy("id")
        .collect()
        if row.key is None
    ]
    assert [row.total for row in hot_key_rows] == list(
        accumulate(row.id for row in hot_key_rows)
    )
    assert len({row.task for row in hot_key_rows}) > 1


@pytest.fixture(scope="module")
def cramped(spark):
    """Return a session with auto-broadcast disabled and AQE partition size thresholds lowered to 1 KB."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.forceOptimizeSkewedJoin", "false")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "2")
    return session


def make_skewed_df(session, num_rows: int, key_column: str):
    """Build a DataFrame with key 0 in a third of its rows. Text is unique, as Spark measures skew in compressed bytes."""
    columns = {
        key_column: F.expr("if(id % 3 = 0, 0, id % 100)"),
        "text": F.expr("md5(string(id))"),
    }
    return session.range(num_rows, numPartitions=6).withColumns(columns)


def assert_splits_hot_key(df):
    df.toArrow()
    assert "skew=true" in get_formatted_plan(df)


def test_week_lookup_splits_skewed_site(cramped):
    payloads = make_df(
        cramped,
        "saved_payloads",
        [make_archive_row(site, None, site) for site in range(100)],
    )
    requests = make_skewed_df(cramped, 9000, "site_id").withColumn(
        "week_text", F.lit("2020-12-01")
    )
    assert_splits_hot_key(lookups.resolve_weeks(requests, payloads))


def test_compute_changes_splits_skewed_property(cramped):
    measures = (
        f"{measure.split()[1]}(5000 + id) AS {measure.split()[0]}"
        for measure in TRAFFIC_MEASURES_SCHEMA.split(",")
    )
    weekly = make_skewed_df(cramped, 9000, "property_id").selectExpr(
        "property_id",
        "date'2020-11-02' AS week_start",
        "if(id = property_id, 'total', 'country') AS dimension",
        "string(id) AS dimension_value",
        "7 AS days_in_data",
        *measures,
    )
    assert_splits_hot_key(
        baselines.compute_changes(
            weekly.union(weekly.withColumn("week_start", F.date_add("week_start", 7)))
        )
    )


def test_reply_joins_split_skewed_payload(cramped):
    archive = make_df(
        cramped,
        "saved_payloads",
        [make_archive_row(payload_id, make_payload()) for payload_id in range(100)],
    )
    replies = (
        make_skewed_df(cramped, 3000, "payload_id")
        .withColumn("raw_text", F.lit(make_brief_json()))
        .selectExpr(
            "* EXCEPT (id, text)",
            "id AS reply_id",
            "text AS model",
            "1 AS run_no",
            "1 AS attempt",
        )
        .withColumns(dict.fromkeys(briefs.COST_COLUMN_TYPES, F.lit(1)))
    )
    assert_splits_hot_key(
        validation.review_replies(replies, validation.with_allowed_numbers(archive))
    )
    assert_splits_hot_key(briefs.resolve_runs(replies, archive))


def test_hot_key_stays_split_when_grouping_by_superset_of_join_key(cramped):
    df = make_skewed_df(cramped, 9000, "key")
    joined = join_hot_keys(df, df.groupBy("key").count(), "key")
    assert_splits_hot_key(joined.groupBy("key", "text").max("count"))


def test_hot_key_join_does_not_match_null_keys(spark):
    df = make_df(spark, "key bigint", [{"key": None}, {"key": 1}])
    joined = join_hot_keys(df, df.withColumn("found", F.lit(True)), "key", "left")
    assert_same_rows(joined, [{"key": None, "found": None}, {"key": 1, "found": True}])
