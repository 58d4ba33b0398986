"""Track why briefs failed and which runs still need a rerun."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from weekglass.functions.text import to_safe_folder_name
from weekglass.operators.briefs import RUN_KEY
from weekglass.operators.feedback import complaint_about
from weekglass.sources.ledger import UpsertTable

_RECORDS_SCHEMA = """
    payload_id bigint, model string, run_no int, site_id bigint, week_start date, status string, reason string,
    outcomes string, invalid_tokens string, messages array<string>, model_folder string
"""


class FailureLog:
    """One record per run, across all jobs and models. Successes are also stored because they resolve earlier errors."""

    def __init__(self, spark: SparkSession, folder: str):
        self._runs = UpsertTable(
            spark, folder, "run_log", _RECORDS_SCHEMA, RUN_KEY, ["model_folder"]
        )

    def record(self, runs: DataFrame) -> None:
        """Upsert runs with their final status, leaving all other records unchanged."""
        error_messages = F.transform("attempt_log", complaint_about)
        detail_columns = {
            "outcomes": F.array_join("attempt_log.outcome", "|"),
            "invalid_tokens": F.expr(
                "array_join(sort_array(try_element_at(attempt_log, -1).invalid.token), '|')"
            ),
            "messages": F.array_compact(
                F.array_append(
                    F.coalesce(error_messages, F.array()), F.col("call_failure")
                )
            ),
            "model_folder": to_safe_folder_name("model"),
        }
        self._runs.upsert(runs.withColumns(detail_columns))

    def read(self) -> DataFrame:
        """Return the 'fallback' and 'error' runs, with the `messages` from their failed attempts and calls.

        resolved_by is the next non-error run for the same payload and model. needs_rerun flags errors without one.
        """
        newest_first = Window.partitionBy("payload_id", "model").orderBy(
            F.desc("run_no")
        )
        later_runs_window = newest_first.rowsBetween(Window.unboundedPreceding, -1)
        return (
            self._runs.read()
            .withColumn(
                "resolved_by",
                F.min(F.expr("if(status != 'error', run_no, NULL)")).over(
                    later_runs_window
                ),
            )
            .withColumn(
                "needs_rerun", F.expr("status = 'error' AND resolved_by IS NULL")
            )
            .filter("status != 'validated'")
            .drop("model_folder")
        )
