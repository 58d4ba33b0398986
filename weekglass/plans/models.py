"""Queries that build the analytics tables from the raw event export."""

from pyspark.sql import DataFrame, SparkSession

from weekglass.jobs import ingest
from weekglass.jobs.warehouse import build_warehouse
from weekglass.operators import marts, quality, sessions, weeks
from weekglass.sources.inputs import read_events, read_input
from weekglass.sources.scratch import new_scratch_path


def load_event_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the JSON shards into an event table and report loaded and rejected record counts."""
    loader = ingest.ShardLoader(spark, new_scratch_path(spark, "shards"))
    loader.load(read_input(spark, data_dir, "event_lines"))
    return loader.report()


def events_range_scan(
    spark: SparkSession,
    data_dir: str,
    first_day: str = "20201115",
    last_day: str = "20210110",
) -> DataFrame:
    """Write the export partitioned by day, then count events in a date range using partition pruning."""
    table = ingest.write_partitioned_by_day(
        read_events(spark, data_dir), new_scratch_path(spark, "events-by-day")
    )
    return ingest.compute_daily_volumes(table, first_day, last_day)


def event_param_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each event's key-value parameters into typed columns."""
    return sessions.flatten_parameters(read_events(spark, data_dir))


def stg_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the session staging table, with one row per session."""
    return sessions.build_sessions(read_events(spark, data_dir))


def fct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the transaction fact table, with one row per purchase event."""
    return sessions.build_orders(read_events(spark, data_dir))


def dim_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the user dimension table, with one row per user."""
    return marts.build_users(stg_sessions(spark, data_dir))


def mart_daily_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic, funnel and revenue metrics by day, source, medium, campaign, device and country."""
    return marts.build_daily_metrics(stg_sessions(spark, data_dir))


def mart_product_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate product funnel metrics by day."""
    return marts.build_product_days(read_events(spark, data_dir))


def mart_weekly_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly figures of the whole business and of each channel, device, country and campaign."""
    return marts.build_weekly_segments(stg_sessions(spark, data_dir))


def dq_field_completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the share of missing or placeholder values in each business field."""
    return quality.compute_field_completeness(
        stg_sessions(spark, data_dir), mart_product_daily(spark, data_dir)
    )


def build_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all seven analytics tables and report each table's row count and revenue."""
    return build_warehouse(spark, data_dir, new_scratch_path(spark, "warehouse"))


def complete_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the weeks with all seven days of data and the comparison week for each."""
    return weeks.build_session_calendar(stg_sessions(spark, data_dir))


def data_quality_notes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the data quality notes included in every report."""
    return quality.build_quality_notes(dq_field_completeness(spark, data_dir))


def revenue_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile weekly order, session and product revenue, showing how much of any gap is due to duplicates."""
    return quality.reconcile_revenue(
        fct_transactions(spark, data_dir),
        stg_sessions(spark, data_dir),
        mart_product_daily(spark, data_dir),
    )
