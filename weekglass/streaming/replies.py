"""Validate model replies as they arrive and maintain running outcome counts for each model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from weekglass.functions.dates import truncate_to_week
from weekglass.operators.briefs import BRIEF_SCHEMA
from weekglass.operators.validation import (
    INVALID_NUMBERS_TYPE,
    PASSED,
    review_replies,
    with_allowed_numbers,
)
from weekglass.session import run_concurrently
from weekglass.sources.archive import filter_valid_payloads
from weekglass.sources.schemas import BRIEF_REPLIES_SCHEMA
from weekglass.sources.scratch import checkpoint, materialise_as_parquet
from weekglass.sources.spread import spread
from weekglass.sources.store import Table
from weekglass.streaming.feeds import merge_batches

OUTCOME_COUNTS_KEY = ("model", "reply_date", "outcome")


class ReplyStore:
    """Tables of passed replies, quarantined replies and outcome counts, partitioned by reply week and batch ID.

    Duplicates of a reply share its timestamp, so deduplication only needs to read that week's partition,
    no matter how late a duplicate arrives.
    """

    def __init__(self, spark: SparkSession, folder: str):
        def make_table(name: str, columns: str) -> Table:
            return Table(
                spark,
                folder,
                name,
                f"{columns}, reply_week date, delivery bigint",
                ("reply_week", "delivery"),
            )

        self.spark = spark
        self.passed = make_table(
            "passed_replies",
            f"{BRIEF_REPLIES_SCHEMA}, brief {BRIEF_SCHEMA}, numbers_checked bigint",
        )
        self.quarantine = make_table(
            "quarantined_replies",
            f"{BRIEF_REPLIES_SCHEMA}, outcome string, bad_fields string, invalid {INVALID_NUMBERS_TYPE}",
        )
        self._counts = make_table(
            "reply_counts",
            "model string, reply_date date, outcome string, replies bigint, invented_numbers bigint",
        )

    def merge(
        self, replies_df: DataFrame, allowed_numbers_df: DataFrame, batch_id: int
    ) -> None:
        """Deduplicate replies within the batch and against earlier batches, then validate and write them."""
        dated_df = replies_df.withColumn(
            "reply_date", F.to_date("replied_at")
        ).withColumn("reply_week", truncate_to_week("reply_date"))
        weeks = self.passed.partitions_of(dated_df)
        passed_ids_df, quarantined_ids_df = (
            table.read_partitions(weeks)
            .filter(F.col("delivery") < batch_id)
            .select("reply_id")
            for table in (self.passed, self.quarantine)
        )
        new_replies_df = dated_df.distinct().join(
            passed_ids_df.union(quarantined_ids_df), "reply_id", "left_anti"
        )
        validated_df = checkpoint(
            review_replies(spread(new_replies_df), allowed_numbers_df).withColumn(
                "delivery", F.lit(batch_id)
            )
        )
        counts_df = validated_df.groupBy(
            *OUTCOME_COUNTS_KEY, "reply_week", "delivery"
        ).agg(
            F.count("*").alias("replies"),
            F.zeroifnull(F.sum(F.array_size("invalid"))).alias("invented_numbers"),
        )
        run_concurrently(
            self.spark,
            lambda: self.passed.upsert_partitions(
                validated_df.filter(F.col("outcome") == PASSED)
            ),
            lambda: self.quarantine.upsert_partitions(
                validated_df.filter(F.col("outcome") != PASSED)
            ),
            lambda: self._counts.upsert_partitions(counts_df),
        )

    def tally(self) -> DataFrame:
        """Return the total counts of replies and hallucinated numbers by model, date and outcome."""
        sums = (F.sum(name).alias(name) for name in ("replies", "invented_numbers"))
        return self._counts.read().groupBy(*OUTCOME_COUNTS_KEY).agg(*sums)


def validate_replies(
    replies_df: DataFrame, archive_df: DataFrame, target: str, every: str | None = None
) -> StreamingQuery:
    """Start a streaming query that updates a `ReplyStore`. The archive's allowed numbers are extracted once, at startup."""
    store = ReplyStore(replies_df.sparkSession, target)
    allowed_numbers_df = materialise_as_parquet(
        with_allowed_numbers(filter_valid_payloads(archive_df)).select(
            "payload_id", "allowed"
        ),
        "allowed-numbers",
    )
    return merge_batches(
        replies_df,
        lambda batch_df, batch_id: store.merge(batch_df, allowed_numbers_df, batch_id),
        target,
        "replies",
        every,
    )
