"""History tables for the weekly analysis: payloads, runs, signals and metric snapshots, partitioned by week."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekglass.functions.dates import run_id, week_end
from weekglass.operators import anomalies, kpis
from weekglass.operators.headlines import with_summary_metrics
from weekglass.operators.joins import join_weeks
from weekglass.operators.rules import DEFAULT_RULES, DetectionRules
from weekglass.sources.archive import with_sections
from weekglass.sources.schemas import INPUT_SCHEMAS
from weekglass.sources.store import WEEK_PARTITION_COLUMNS, Table

RUNS_SCHEMA = """
    run_id string, week_start date, week_end date, generated_at string, mode string, revenue double,
    revenue_change_pct double, sessions bigint, conversion_rate double, n_critical bigint, n_warning bigint,
    n_watch bigint, upside_signals bigint, events string, headline string
"""
SIGNALS_SCHEMA = """
    run_id string, property_id bigint, week_start date, dimension string, dimension_value string, metric string,
    metric_label string, severity string, rule string, direction string, signal_rank int, direction_rank int,
    in_payload boolean, current_value double, previous_value double, change_pct double, change_abs double,
    baseline_mean double, z_score double, sessions_change_pct double, total_change_pct double,
    gap_vs_total_pts double, segment_share_pct double, segment_revenue_current double,
    segment_revenue_delta double, check_tracking boolean
"""
SNAPSHOTS_SCHEMA = """
    property_id bigint, week_start date, dimension string, dimension_value string, metric string, run_id string,
    value double
"""
SUMMARY_SCHEMA = """
    week_start date, revenue double, revenue_change_pct double, sessions bigint, conversion_rate double,
    critical bigint, warning bigint, watch bigint, upside_signals bigint, events string, headline string
"""


class History:
    """The history tables in a folder. Storing a week overwrites any data from an earlier run for that week."""

    def __init__(self, spark: SparkSession, folder: str):
        self.runs = Table(spark, folder, "runs", RUNS_SCHEMA, WEEK_PARTITION_COLUMNS)
        self.signals = Table(
            spark, folder, "anomalies", SIGNALS_SCHEMA, WEEK_PARTITION_COLUMNS
        )
        self.snapshots = Table(
            spark, folder, "metric_snapshots", SNAPSHOTS_SCHEMA, WEEK_PARTITION_COLUMNS
        )
        self.payloads = Table(
            spark,
            folder,
            "payloads",
            "week_start date, payload_json string",
            WEEK_PARTITION_COLUMNS,
            "text",
        )
        self.summary = Table(
            spark, folder, "replay_summary", SUMMARY_SCHEMA, file_format="csv"
        )

    def reset(self) -> None:
        """Truncate all history tables, starting with the runs table."""
        for table in (
            self.runs,
            self.summary,
            self.payloads,
            self.signals,
            self.snapshots,
        ):
            if table.exists():
                table.replace(table.empty())

    def store_signals(
        self,
        weekly_df: DataFrame,
        weeks: Collection[date] | None = None,
        rules: DetectionRules = DEFAULT_RULES,
    ) -> None:
        """Detect and store signals for the given weeks (default: all), for every property in `weekly_df`."""
        signals = anomalies.detect(weekly_df, rules).withColumn(
            "run_id", run_id("week_start")
        )
        self._store(self.signals, signals, weekly_df, weeks)

    def store_snapshots(
        self, weekly_df: DataFrame, weeks: Collection[date] | None = None
    ) -> None:
        """Store metric snapshots for the given weeks (default: all), for every property in `weekly_df`."""
        self._store(self.snapshots, kpis.snapshots(weekly_df), weekly_df, weeks)

    @staticmethod
    def _store(
        table: Table,
        df: DataFrame,
        weekly_df: DataFrame,
        weeks: Collection[date] | None,
    ) -> None:
        weeks = table.partitions_of(weekly_df) if weeks is None else weeks
        table.replace_partitions(df.filter(F.col("week_start").isin(*weeks)), weeks)

    def store_runs(self, weeks: Collection[date], mode: str) -> None:
        """Upsert run records for the given weeks from their stored payloads, and rewrite the summary of all runs."""
        payloads = with_sections(
            self.payloads.read_partitions(weeks),
            "run",
            "calendar_events",
            "kpis",
            "anomalies",
        )
        run_metadata = {
            "run_id": run_id("week_start"),
            "week_end": week_end("week_start"),
            "generated_at": F.col("run.generated_at"),
            "mode": F.lit(mode),
        }
        self.runs.upsert_partitions(
            with_summary_metrics(payloads).withColumns(run_metadata)
        )
        summary_df = self.runs.read().withColumnsRenamed(
            {f"n_{severity}": severity for severity in anomalies.SEVERITIES}
        )
        self.summary.replace(summary_df.orderBy("week_start"))

    def read_summary(self) -> DataFrame:
        """Read the summary. CSV reads empty strings as null, so restore them in `events`, which is never null."""
        return self.summary.read().fillna("", ["events"])

    def read_runs(self) -> DataFrame:
        """Return every run with its stored signal and snapshot row counts."""
        runs = self.runs.read()
        for count_column, table in (
            ("anomaly_rows", self.signals),
            ("snapshot_rows", self.snapshots),
        ):
            row_counts = (
                table.read().groupBy("week_start").agg(F.count("*").alias(count_column))
            )
            runs = join_weeks(runs, row_counts, "left").fillna(0, [count_column])
        return runs

    def publish(self, site_id: int, data_dir: str) -> DataFrame:
        """Overwrite a site's archive partition in `data_dir` with the stored payloads, and return that partition."""
        site_id_col = F.lit(site_id).cast("bigint")
        payloads = self.payloads.read().withColumns(
            {
                "site_id": site_id_col,
                "payload_id": F.xxhash64(site_id_col, "week_start"),
            }
        )
        archive = Table(
            payloads.sparkSession,
            data_dir,
            "saved_payloads.parquet",
            INPUT_SCHEMAS["saved_payloads"],
            ("site_id",),
        )
        archive.replace_partitions(payloads, [site_id])
        return archive.read_partitions([site_id])
