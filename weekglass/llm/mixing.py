"""Mix sources to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is its queue's
cumulative word count, including the document, divided by the source's target. Sorting by that time interleaves
the sources so that the target proportions hold in every contiguous range of the mix as well as overall.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from weekglass.llm.rows import wrap_with_key, row_key, text_or_empty, split_words
from weekglass.operators.running import with_running_totals
from weekglass.sources.scratch import materialise_as_parquet


@dataclass(frozen=True)
class MixPlan:
    """A planned mix. The `queue` column wraps the source in a struct to make it a null-safe join key."""

    documents: DataFrame
    sizes: DataFrame
    """Columns: key, queue, size."""
    targets: DataFrame
    """Columns: queue, source_size, target."""
    schedule: DataFrame
    """One row per document occurrence. Columns: key, size, epoch, finish, position (word offset in the mix)."""

    def mixed_documents(self) -> DataFrame:
        """Return the documents with all their columns in mix order, one row per scheduled occurrence.

        Partitions cover equal-width position ranges. Unlike sampled range boundaries, these are deterministic
        and need no extra scan of the texts.
        """
        num_partitions = int(
            self.documents.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        words_per_partition = (
            self.schedule.agg(F.max("position")).first()[0] or 0
        ) // num_partitions + 1
        # Fields read from storage are nullable. Matching the type exactly lets the join reuse the deduplication shuffle.
        join_key = _key().cast(self.schedule.schema["key"].dataType).alias("key")
        unique_documents = wrap_with_key(self.documents, join_key).dropDuplicates(
            ["key"]
        )
        return (
            unique_documents.join(self.schedule.select("key", "position"), "key")
            .repartitionById(
                num_partitions, F.expr(f"int(position DIV {words_per_partition})")
            )
            .sortWithinPartitions("position")
            .select("row.*")
        )

    def report(self) -> DataFrame:
        """Return per-document stats: doc_id, size, source_size, target, taken (words, including repeats), source, first_position."""
        usage = self.schedule.groupBy("key").agg(
            F.sum("size").alias("taken"), F.min("position").alias("first_position")
        )
        return (
            self.sizes.join(self.targets, "queue")
            .join(usage, "key", "left")
            .selectExpr(
                "key.id AS doc_id",
                "size",
                "source_size",
                "target",
                "zeroifnull(taken) AS taken",
                "queue.source",
                "first_position",
            )
        )


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
) -> MixPlan:
    """Plan a mix of `documents` (doc_id, text, source) containing up to `budget_share` of their total words.

    The budget is allocated in proportion to `weights` (source, weight). Each target is capped at `max_epochs`
    times the source's size, and the excess is redistributed. Documents are never split, so each source is
    less than one document away from its target. The plan is deterministic for the same rows and seed.

    Null is treated as a separate source, and sources without a positive weight get no budget. Null or blank
    texts have size 0 and are never selected. Rows are deduplicated on all three columns. Other columns are
    ignored, and empty input produces an empty mix.
    """
    queue = F.struct("source").alias("queue")
    word_count = F.size(split_words(text_or_empty())).cast("long").alias("size")
    sizes = materialise_as_parquet(
        documents.select(_key(), queue, word_count).distinct(), "sizes"
    )
    sources = materialise_as_parquet(
        sizes.groupBy("queue")
        .agg(F.sum("size").alias("source_size"))
        .join(
            weights.groupBy(queue).agg(F.max("weight").alias("weight")), "queue", "left"
        )
        .withColumns(
            {
                "weight": F.greatest("weight", F.lit(0.0)),
                "cap": F.col("source_size") * max_epochs,
            }
        ),
        "sources",
    )
    budget = budget_share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    target = F.least("cap", F.col("weight") * _words_per_weight(sources, budget))
    targets = sources.select(
        "queue",
        "source_size",
        F.when(F.col("weight") > 0, target).otherwise(0.0).alias("target"),
    )
    return MixPlan(
        documents,
        sizes,
        targets,
        _build_schedule(sizes.join(targets, "queue"), budget, seed),
    )


def assign_cyclic_weights(documents: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Return (source, weight) rows, assigning `weights` round-robin to sources in code point order, nulls last."""
    sources = documents.select("source").distinct()
    ranked = with_running_totals(
        sources, {"rank": F.lit(1)}, [F.col("source").asc_nulls_last()]
    )
    weight_index = ((F.col("rank") - 1) % len(weights)).cast("int")
    return ranked.select(
        "source",
        F.get(F.lit([float(weight) for weight in weights]), weight_index).alias(
            "weight"
        ),
    )


def _key() -> Column:
    return row_key("doc_id", "source", "text")


def _words_per_weight(sources: DataFrame, budget: float) -> float:
    """Return words per unit of weight after redistributing capped sources' excess, or infinity if all are capped."""
    rate = 0.0
    while True:
        is_capped = F.col("cap") <= F.col("weight") * rate
        capped_words, uncapped_weight = (
            sources.filter("weight > 0")
            .agg(
                F.zeroifnull(F.sum(F.when(is_capped, F.col("cap")))),
                F.sum(F.when(~is_capped, F.col("weight"))),
            )
            .first()
        )
        if uncapped_weight is None:
            return math.inf
        if (next_rate := (budget - capped_words) / uncapped_weight) <= rate:
            return rate
        rate = next_rate


def _build_schedule(documents: DataFrame, budget: float, seed: int) -> DataFrame:
    occurrences = (
        documents.filter("size > 0 AND target > 0")
        .withColumn(
            "epoch", F.explode(F.expr("sequence(1, int(ceil(target / source_size)))"))
        )
        .select(
            "key",
            "queue",
            "size",
            "target",
            "epoch",
            F.xxhash64(F.lit(seed), "epoch", "key").alias("draw"),
        )
    )
    queued = with_running_totals(
        occurrences, {"sent": F.col("size")}, ["epoch", "draw", "key"], within=["queue"]
    )
    # Truncate each queue after the document that reaches its target, so no source consumes another's unused budget.
    eligible = queued.filter("sent - size < target").selectExpr(
        "key", "size", "epoch", "sent / target AS finish"
    )
    interleaved = with_running_totals(
        eligible, {"mixed": F.col("size")}, ["finish", "key", "epoch"]
    )
    within_budget = interleaved.filter(F.col("mixed") <= budget)
    return within_budget.selectExpr(
        "key", "size", "epoch", "finish", "mixed - size AS position"
    )
