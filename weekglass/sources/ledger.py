"""Upserts on plain files, at a cost that scales with the batch size rather than the table size.

Files can't be updated in place safely, so each batch (`delivery`) writes new versions of only its own keys, as a
*layer* in each partition (`block`) that it touches. Reads return the latest version of each key. A new layer is
compacted with the preceding layers that aren't much larger, so both the number of layers per partition and the
write amplification are logarithmic.

The index of active layers is committed last. A batch is invisible until then, no matter where it fails.
"""

from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from weekglass.sources.scratch import materialise_as_parquet
from weekglass.sources.store import Table

PartitionKey = tuple
# A task sorts the rows that it writes, so this also bounds its memory.
ROWS_PER_FILE = 250_000
_GROWTH_FACTOR = 2


class Layer(NamedTuple):
    """The folder that one batch wrote in a partition, and the number of input rows merged into it."""

    block: PartitionKey
    delivery: int
    rows: int


class Change(NamedTuple):
    """The rows for a batch's keys before and after an upsert. `before` is None without a merge function."""

    before: DataFrame | None
    after: DataFrame


class UpsertTable:
    """A table that supports batch upserts by `key`. The key must determine the values of `partition_cols`."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        name: str,
        columns: str,
        key: Sequence[str],
        partition_cols: Sequence[str],
    ):
        self._key = tuple(key)
        self._blocks = tuple(partition_cols)
        versions_ddl = f"{columns}, delivery bigint"
        self._versions = Table(
            spark,
            folder,
            name,
            versions_ddl,
            (*partition_cols, "delivery"),
            rebalance=False,
        )
        partition_ddl = ", ".join(
            f"{col} {self._versions.schema[col].dataType.simpleString()}"
            for col in partition_cols
        )
        index_ddl = f"{partition_ddl}, delivery bigint, rows bigint, as_of bigint"
        self._index = Table(spark, folder, f"{name}_index", index_ddl, ("as_of",))

    def deliveries(self) -> list[int]:
        """Return the committed batch IDs in ascending order."""
        return sorted(map(int, self._index.partition_names()))

    def read(
        self, partition_filter: Callable[[PartitionKey], bool] = lambda partition: True
    ) -> DataFrame:
        """Read the current rows of the partitions matching `partition_filter`, without listing other folders."""
        return self._current(
            [
                stack
                for partition, stack in self._stacks(self.deliveries()).items()
                if partition_filter(partition)
            ]
        )

    def upsert(
        self,
        df: DataFrame,
        batch_id: int | None = None,
        merge_fn: Callable[[DataFrame], DataFrame] | None = None,
        precombined: bool = False,
    ) -> Change:
        """Replace all rows for the batch's keys with `df`, or with `merge_fn` applied to the existing and new rows.

        Batch IDs must increase, and an ID must always refer to the same rows. Replaying a batch leaves the table
        unchanged. `batch_id` defaults to the next ID. Set `precombined` if `merge_fn` is a no-op on `df` alone,
        so that rows in new partitions can skip it.
        """
        committed_ids = self.deliveries()
        batch_id = max(committed_ids, default=0) + 1 if batch_id is None else batch_id
        df = materialise_as_parquet(df.to(self._versions.schema[:-1]), "delivery")
        row_counts = {
            tuple(partition): count
            for *partition, count in df.groupBy(*self._blocks).count().collect()
        }
        stacks = self._stacks(
            [committed_id for committed_id in committed_ids if committed_id < batch_id]
        )
        existing_partitions = [
            partition for partition in row_counts if stacks[partition]
        ]
        updates_df = (
            df.filter(self._lies_in(existing_partitions)) if precombined else df
        )
        before_df, after_df = None, df
        if merge_fn:
            before_df = self._matched(
                self._current([stacks[partition] for partition in existing_partitions]),
                updates_df,
                "left_semi",
            )
            # The lookup shuffles entire partitions, so materialise it to avoid recomputing it for each consumer.
            before_df = (
                materialise_as_parquet(before_df, "before")
                if existing_partitions
                else before_df
            )
            if precombined:
                after_df = merge_fn(before_df.unionByName(updates_df)).unionByName(
                    df.filter(~self._lies_in(existing_partitions))
                )
            else:
                after_df = merge_fn(before_df.unionByName(df))
        if row_counts and batch_id not in committed_ids:
            if committed_ids and batch_id < committed_ids[-1]:
                raise ValueError(
                    f"Delivery {batch_id} can't follow delivery {committed_ids[-1]}"
                )
            stacks_to_compact = [
                _push_layer(stacks[partition], Layer(partition, batch_id, count))
                for partition, count in row_counts.items()
            ]
            compacted_df = self._matched(
                self._current(stacks_to_compact), updates_df, "left_anti"
            ).unionByName(after_df)
            self._write(
                compacted_df.withColumn("delivery", F.lit(batch_id)),
                [stacks[partition][-1].rows for partition in row_counts],
            )
            self._commit(stacks, batch_id)
        return Change(before_df, after_df)

    def _stacks(self, batch_ids: list[int]) -> dict[PartitionKey, list[Layer]]:
        """Return each partition's layers as of the last given batch, oldest first. The index has one row per folder."""
        stacks = defaultdict(list)
        entries = (
            self._index.read_partitions(batch_ids[-1:]).collect() if batch_ids else []
        )
        for *partition, batch_id, row_count, _ in sorted(entries):
            stacks[tuple(partition)].append(
                Layer(tuple(partition), batch_id, row_count)
            )
        return stacks

    def _lies_in(self, partitions: list[PartitionKey]) -> Column:
        """Build a filter for `partitions`. With several columns, it also matches other combinations of their values."""
        conditions = (
            F.col(name).isin(*{partition[i] for partition in partitions})
            for i, name in enumerate(self._blocks)
        )
        return (
            F.coalesce(reduce(and_, conditions), F.lit(True))
            if partitions
            else F.lit(False)
        )

    def _write(self, df: DataFrame, row_counts: list[int]) -> None:
        """Write layers in parallel, splitting large ones across several tasks."""
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        num_tasks = max(
            min(len(row_counts), num_cores), sum(row_counts) // ROWS_PER_FILE + 1
        )
        file_bucket = F.pmod(
            F.xxhash64(*self._key), F.lit(max(row_counts) // ROWS_PER_FILE + 1)
        )
        self._versions.upsert_partitions(
            df.repartition(num_tasks, *self._blocks, file_bucket)
        )

    def _commit(self, stacks: dict[PartitionKey, list[Layer]], batch_id: int) -> None:
        entries = [
            (*layer.block, layer.delivery, layer.rows, batch_id)
            for stack in stacks.values()
            for layer in stack
        ]
        index = pa.table(
            list(map(list, zip(*entries, strict=True))), self._index.schema.names
        )
        self._index.upsert_partitions(self._index.spark.createDataFrame(index))

    def _current(self, stacks: list[list[Layer]]) -> DataFrame:
        """Merge layers on read: keep each latest layer in full, and drop superseded keys from older layers."""
        df = self._load([stack[-1] for stack in stacks if stack])
        if older_layers := [layer for stack in stacks for layer in stack[:-1]]:
            newer_df = self._load([layer for stack in stacks for layer in stack[1:]])
            df = df.unionByName(
                self._matched(
                    self._load(older_layers), newer_df, "left_anti", only_later=True
                )
            )
        return df.drop("delivery")

    def _load(self, layers: list[Layer]) -> DataFrame:
        return self._versions.read_folders(
            [(*layer.block, layer.delivery) for layer in layers]
        )

    def _matched(
        self,
        left_df: DataFrame,
        right_df: DataFrame,
        how: str,
        only_later: bool = False,
    ) -> DataFrame:
        """Join on the key with null-safe equality. The key hash comes first so that the join's sorts compare integers."""
        right_names = {name: f"ledger_{name}" for name in right_df.columns}
        conditions = [
            F.xxhash64(*self._key) == F.xxhash64(*map(right_names.get, self._key))
        ]
        conditions += [
            F.col(name).eqNullSafe(F.col(right_names[name])) for name in self._key
        ]
        if only_later:
            conditions.append(F.col("delivery") < F.col(right_names["delivery"]))
        return left_df.join(right_df.withColumnsRenamed(right_names), conditions, how)


def _push_layer(stack: list[Layer], layer: Layer) -> list[Layer]:
    """Push a layer onto a stack and return the layers to compact into it, oldest first."""
    layers_to_compact = []
    while stack and stack[-1].rows < _GROWTH_FACTOR * layer.rows:
        layers_to_compact.insert(0, stack.pop())
        layer = layer._replace(rows=layer.rows + layers_to_compact[0].rows)
    stack.append(layer)
    return layers_to_compact
