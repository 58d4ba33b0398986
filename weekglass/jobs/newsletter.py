"""The end-to-end weekly pipeline: turn the raw export into validated briefs and prepare the latest for email."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weekglass.jobs.briefs import AuditTrail, BriefStore
from weekglass.jobs.chat import Model
from weekglass.jobs.drafting import request_briefs
from weekglass.jobs.weekly import WeeklyAnalysis
from weekglass.operators.briefs import RUN_KEY
from weekglass.session import run_concurrently
from weekglass.sources.scratch import materialise_as_parquet
from weekglass.sources.store import Table

SITE_ID = 1
EMAILS_SCHEMA = (
    "recipient string, subject string, html string, payload_id bigint, model string"
)


class Newsletter:
    """Generates a shop's briefs from the data in `source`, storing them and all intermediate tables in `target`."""

    def __init__(self, spark: SparkSession, source: str, target: str):
        self.spark, self.target = spark, target
        self.analysis = WeeklyAnalysis(spark, source, target)
        self.store = BriefStore(spark, target)
        self.audit = AuditTrail(spark, target)
        self.outbox = Table(spark, target, "outbox", EMAILS_SCHEMA, file_format="json")

    def run(
        self,
        model: Model,
        recipient: str,
        first_day: str | None = None,
        last_day: str | None = None,
    ) -> None:
        """Rebuild the tables and history from events in a yyyyMMdd date range, and generate a brief per reported week.

        Each week's brief, report and audit record overwrite those from an earlier run of the same model. The
        latest report is written to the outbox; the caller is responsible for sending it.
        """
        self.analysis.run(
            "replay", refresh=True, first_day=first_day, last_day=last_day
        )
        archive = self.analysis.history.publish(SITE_ID, self.target)
        runs = materialise_as_parquet(
            request_briefs(archive, model, self.target), "runs"
        )
        reports, _, _ = run_concurrently(
            self.spark,
            lambda: self.store.store_reports(runs, archive),
            lambda: self.store.store(runs),
            lambda: self.audit.apply(runs),
        )
        latest_run = (
            runs.orderBy(F.desc("week_start")).limit(1).filter("status != 'error'")
        )
        emails = reports.join(latest_run, ["payload_id", "model"], "left_semi")
        self.outbox.replace(emails.withColumn("recipient", F.lit(recipient)))

    def overview(self) -> DataFrame:
        """Summarise the stored results per model and week of the last run; `subject` is set if an email is ready."""
        report_key = ["payload_id", "model"]
        owners = self.store.briefs.read().select(
            *RUN_KEY, F.array_join("brief.actions.owner", "|").alias("owners")
        )
        reports = self.store.reports.read().withColumn(
            "caveats", F.array_join("caveats", "|")
        )
        return (
            self.audit.records.read()
            .join(self.analysis.history.runs.read(), "week_start", "left_semi")
            .select(
                *RUN_KEY,
                "week_start",
                "status",
                "attempts",
                "headline",
                "numbers_checked"
            )
            .join(owners, list(RUN_KEY))
            .join(
                reports.select(*report_key, "caveats", "revenue", "share_of_peak"),
                report_key,
            )
            .join(self.outbox.read().select(*report_key, "subject"), report_key, "left")
            .drop("payload_id", "run_no")
        )
