"""Detect and update anomaly signals as weekly metrics arrive for many properties."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weekglass.functions.dates import run_id
from weekglass.jobs.history import SIGNALS_SCHEMA
from weekglass.operators.anomalies import detect
from weekglass.operators.joins import join_hot_keys
from weekglass.operators.kpis import PROPERTY_WEEK_KEY
from weekglass.operators.marts import SEGMENT_KEY, is_total
from weekglass.operators.rules import DEFAULT_RULES, DetectionRules
from weekglass.operators.weeks import DAYS_IN_WEEK, WEEK_DAYS_SCHEMA
from weekglass.session import run_concurrently
from weekglass.sources.ledger import UpsertTable
from weekglass.sources.schemas import INPUT_SCHEMAS
from weekglass.sources.scratch import materialise_as_parquet
from weekglass.streaming.feeds import merge_batches

NUM_BUCKETS = 16


class SignalStore:
    """The current signals for every property and week, partitioned by property hash bucket and week.

    An incoming row affects its own week and any later complete weeks whose baseline includes it. Only those
    weeks are recomputed, reading only their own and their baseline metrics. The result replaces all of
    a week's signals, even if it is empty. `buckets` must not change for the lifetime of the store.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        rules: DetectionRules = DEFAULT_RULES,
        buckets: int = NUM_BUCKETS,
    ):
        def make_table(
            name: str, columns: str, key: tuple[str, ...], *partition_cols: str
        ) -> UpsertTable:
            return UpsertTable(
                spark,
                folder,
                name,
                f"{columns}, bucket int",
                key,
                ("bucket", *partition_cols),
            )

        self.rules = rules
        self._bucket = F.pmod(F.hash("property_id"), F.lit(buckets))
        self._weeks = make_table(
            "live_property_weeks",
            f"property_id bigint, {WEEK_DAYS_SCHEMA}",
            PROPERTY_WEEK_KEY,
        )
        self._figures = make_table(
            "live_figures",
            INPUT_SCHEMAS["property_weeks"],
            (*PROPERTY_WEEK_KEY, *SEGMENT_KEY),
            "week_start",
        )
        self._signals = make_table(
            "live_signals", SIGNALS_SCHEMA, PROPERTY_WEEK_KEY, "week_start"
        )

    def read(self) -> DataFrame:
        """Read the current signals, reflecting all metrics merged so far."""
        return self._signals.read().filter("metric IS NOT NULL").drop("bucket")

    def merge(self, figures: DataFrame, batch_id: int) -> None:
        """Upsert new or corrected weekly metrics and recompute affected signals. Batch IDs must increase in merge order."""
        figures = figures.withColumn("bucket", self._bucket).distinct()
        metrics_change, _ = run_concurrently(
            figures.sparkSession,
            lambda: self._figures.upsert(figures, batch_id),
            lambda: self._weeks.upsert(figures.filter(is_total()), batch_id),
        )
        self._signals.upsert(
            self._judged(
                materialise_as_parquet(self._reach(metrics_change.after), "reach")
            ),
            batch_id,
        )

    def _reach(self, updates_df: DataFrame) -> DataFrame:
        """Return the weeks to read for each property. `affected` is false for weeks needed only as a baseline."""
        buckets = set(updates_df.select("bucket").distinct().collect())
        complete_weeks_df = self._weeks.read(buckets.__contains__).filter(
            F.col("days_in_data") >= DAYS_IN_WEEK
        )
        weeks_by_property_df = complete_weeks_df.groupBy("property_id").agg(
            F.sort_array(F.collect_list("week_start")).alias("complete")
        )

        def expand_weeks_sql(weeks_col: str, candidates_sql: str) -> str:
            adjacent_weeks_sql = f"transform({weeks_col}, week -> slice({candidates_sql}, 1, {self.rules.baseline_weeks}))"
            return f"array_union({weeks_col}, coalesce(flatten({adjacent_weeks_sql}), array()))"

        return (
            updates_df.groupBy("property_id")
            .agg(F.collect_set("week_start").alias("delivered"))
            .join(weeks_by_property_df, "property_id", "left")
            .withColumn(
                "changed",
                F.expr(
                    expand_weeks_sql(
                        "delivered", "filter(complete, other -> other > week)"
                    )
                ),
            )
            .withColumn(
                "needed",
                F.expr(
                    expand_weeks_sql(
                        "changed", "reverse(filter(complete, other -> other < week))"
                    )
                ),
            )
            .withColumn("week_start", F.explode("needed"))
            .select(
                *PROPERTY_WEEK_KEY,
                F.array_contains("changed", F.col("week_start")).alias("affected"),
            )
        )

    def _judged(self, required_weeks_df: DataFrame) -> DataFrame:
        """Detect signals for the affected weeks, adding a placeholder row per week so the upsert clears stale signals."""
        partitions = set(
            required_weeks_df.select(self._bucket, "week_start").distinct().collect()
        )
        metrics_df = self._figures.read(partitions.__contains__)
        weekly_df = materialise_as_parquet(
            join_hot_keys(
                metrics_df, required_weeks_df, PROPERTY_WEEK_KEY, "left_semi"
            ),
            "weeks",
        )
        affected_weeks_df = required_weeks_df.filter("affected").select(
            *PROPERTY_WEEK_KEY
        )
        signals_df = join_hot_keys(
            detect(weekly_df, self.rules),
            affected_weeks_df,
            PROPERTY_WEEK_KEY,
            "left_semi",
        )
        with_placeholders_df = signals_df.unionByName(
            affected_weeks_df, allowMissingColumns=True
        )
        return with_placeholders_df.withColumns(
            {"run_id": run_id("week_start"), "bucket": self._bucket}
        )


def keep_signals(
    figures: DataFrame,
    target: str,
    every: str | None = None,
    rules: DetectionRules = DEFAULT_RULES,
    buckets: int = NUM_BUCKETS,
) -> StreamingQuery:
    """Start a streaming query that updates a `SignalStore`."""
    store = SignalStore(figures.sparkSession, target, rules, buckets)
    return merge_batches(figures, store.merge, target, "signals", every)
