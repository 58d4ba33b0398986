"""Storage for briefs, their audit trail, and the evaluation of the models that generated them."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekglass.functions.text import to_safe_folder_name
from weekglass.jobs.failures import FailureLog
from weekglass.operators import evaluation, headlines
from weekglass.operators.briefs import (
    ATTEMPT_LOG_SCHEMA,
    BRIEF_SCHEMA,
    RUN_KEY,
    RUN_COLUMNS,
    get_latest_runs,
    resolve_runs,
)
from weekglass.operators.joins import join_hot_keys
from weekglass.operators.reports import REPORTS_SCHEMA, render_reports
from weekglass.session import run_concurrently
from weekglass.sources.archive import WeekSelection, select_weeks
from weekglass.sources.inputs import read_input
from weekglass.sources.scratch import checkpoint
from weekglass.sources.store import Table

_RUN_SCHEMA = "payload_id bigint, model string, run_no int, status string, attempts int"
_COSTS_SCHEMA = "latency_s double, prompt_tokens bigint, completion_tokens bigint"
BRIEFS_SCHEMA = f"""
    {_RUN_SCHEMA}, chosen_reply_id bigint, headline string, numbers_checked bigint, {_COSTS_SCHEMA}, site_id bigint,
    brief {BRIEF_SCHEMA}, attempt_log {ATTEMPT_LOG_SCHEMA}, model_folder string, week_start date
"""
AUDIT_RECORDS_SCHEMA = f"""
    payload_id bigint, model string, site_id bigint, week_start date, run_id string, run_no int, status string,
    attempts int, numbers_checked bigint, invented_first_try bigint, {_COSTS_SCHEMA}, headline string
"""


def scan_payloads(
    spark: SparkSession, source_dir: str, target_dir: str, weeks: WeekSelection = "all"
) -> DataFrame:
    """Parse the archive into typed rows, and record unreadable payloads in a quarantine table."""
    scanned_df = checkpoint(
        headlines.scan_archive(
            select_weeks(read_input(spark, source_dir, "saved_payloads"), weeks)
        )
    )
    quarantine_table = Table(
        spark,
        target_dir,
        "unreadable_payloads",
        "payload_id bigint, site_id bigint, week_start date",
    )
    quarantine_table.replace(scanned_df.filter("NOT readable"))
    return headlines.flag_latest(scanned_df)


def read_logged_runs(
    spark: SparkSession,
    source_dir: str,
    models: Collection[str] | None = None,
    weeks: WeekSelection = "all",
) -> DataFrame:
    """Resolve the reply log in a data directory into runs, for all models and weeks by default."""
    replies_df = read_input(spark, source_dir, "brief_replies")
    archive_df = select_weeks(read_input(spark, source_dir, "saved_payloads"), weeks)
    if models is not None:
        replies_df = replies_df.filter(F.col("model").isin(*models))
    if weeks != "all":
        replies_df = join_hot_keys(
            replies_df, archive_df.select("payload_id"), "payload_id", "left_semi"
        )
    return resolve_runs(replies_df, archive_df)


def read_published_briefs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the published briefs, derived from the full reply log in a data directory."""
    return evaluation.select_published_briefs(
        checkpoint(read_logged_runs(spark, source_dir))
    )


class BriefStore:
    """Stores briefs as JSON documents with their attempt logs, along with HTML reports and a failure log."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.briefs = Table(
            spark,
            folder,
            "briefs",
            BRIEFS_SCHEMA,
            ("week_start", "model_folder"),
            "json",
        )
        self.reports = Table(spark, folder, "reports", REPORTS_SCHEMA, ("week_start",))
        self.failures = FailureLog(spark, folder)

    def store(self, runs_df: DataFrame) -> DataFrame:
        """Upsert the briefs of finished runs, record failure reasons, and return each run's outcome.

        `runs_df` is evaluated three times.
        """
        finished_df = runs_df.filter("status != 'error'").withColumn(
            "model_folder", to_safe_folder_name("model")
        )
        run_concurrently(
            self.spark,
            lambda: self.briefs.upsert_rows(finished_df, RUN_KEY),
            lambda: self.failures.record(runs_df),
        )
        return runs_df.select(*RUN_COLUMNS)

    def store_reports(
        self,
        runs_df: DataFrame,
        archive_df: DataFrame,
        num_chart_weeks: int | None = None,
    ) -> DataFrame:
        """Upsert the HTML report for each payload and model in `runs_df`, and return all stored reports."""
        self.reports.upsert_rows(
            render_reports(get_latest_runs(runs_df), archive_df, num_chart_weeks),
            ("payload_id", "model"),
        )
        return self.reports.read()

    def published(self) -> DataFrame:
        """Return the latest briefs from the primary model, as recorded by the evaluation in this directory."""
        primary_model_df = ModelEvaluation(self.spark, self.folder).primary_model.read()
        return get_latest_runs(
            self.briefs.read().join(primary_model_df, "model", "left_semi")
        )


class AuditTrail:
    """Maintains the latest record per payload and model, derived from an append-only log of loaded runs."""

    def __init__(self, spark: SparkSession, folder: str):
        self.log = Table(
            spark,
            folder,
            "insight_log",
            f"{AUDIT_RECORDS_SCHEMA}, loaded_at timestamp",
            ("week_start",),
        )
        self.records = Table(
            spark, folder, "insights", AUDIT_RECORDS_SCHEMA, ("week_start",)
        )

    def apply(self, runs_df: DataFrame) -> None:
        """Upsert a batch of runs. `runs_df` is evaluated twice.

        The highest run_no in the log is kept, so batches can arrive out of order or be replayed. If a run
        has several versions, the most recently loaded one is kept.
        """
        finished_df = runs_df.filter("status != 'error'")
        self.log.append(finished_df.withColumn("loaded_at", F.current_timestamp()))
        logged_df = self.log.read_partitions(self.log.partitions_of(finished_df))
        self.records.upsert_partitions(get_latest_runs(logged_df, F.desc("loaded_at")))


class ModelEvaluation:
    """Stores model evaluation results: per-run scores, per-model summaries, and the primary model's name."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder
        self.scores = Table(
            spark,
            folder,
            "evaluation/scores",
            evaluation.SCORES_SCHEMA,
            file_format="csv",
        )
        self.primary_model = Table(
            spark,
            folder,
            "evaluation/primary_model",
            "model string",
            file_format="json",
        )

    def store_scores(self, runs_df: DataFrame) -> None:
        """Score the runs, overwriting any previously stored scores."""
        self.scores.replace(evaluation.score_runs(runs_df))

    def summarise(self) -> DataFrame:
        """Aggregate the stored scores per model. The CSV is rounded to one decimal; the returned values are not."""
        summary_df = checkpoint(self._summary())
        rounded_df = summary_df.select(
            *(
                F.round(name, 1).alias(name) if dtype == "double" else name
                for name, dtype in summary_df.dtypes
            )
        )
        Table(
            self.spark,
            self.folder,
            "evaluation/summary",
            rounded_df.schema,
            file_format="csv",
        ).replace(rounded_df)
        return summary_df

    def choose_primary(self) -> DataFrame:
        """Rank the models by their stored scores, and record the top-ranked one as the primary model."""
        ranking_df = checkpoint(evaluation.rank_models(self._summary()))
        self.primary_model.replace(ranking_df.filter("is_primary"))
        return ranking_df

    def _summary(self) -> DataFrame:
        # CSV doesn't distinguish empty strings from null, and a model name is never null.
        return evaluation.summarise_models(self.scores.read().fillna("", ["model"]))
