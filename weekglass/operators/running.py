"""Distributed running totals over arbitrarily large groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from weekglass.sources.scratch import materialise_as_parquet


def with_running_totals(
    df: DataFrame,
    values: Mapping[str, Column],
    order_by: Sequence[str | Column],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add an inclusive running total for each of `values`, grouped by `within` and ordered by `order_by`.

    A plain window would process a whole group in one task. Instead, rows are range-partitioned and summed
    per partition, then offset by the group's total from earlier partitions. At most one group carries over
    into each partition, so the broadcast offset table has fewer rows than there are partitions.
    """
    partitioned = df.repartitionByRange(*within, *order_by).withColumn(
        "range", F.spark_partition_id()
    )
    chunked = materialise_as_parquet(partitioned, "ranges").withColumn(
        "stretch", F.struct("range", *within)
    )

    group_window = Window.partitionBy(F.struct(F.lit(0), *within))
    preceding_window = group_window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        chunked.groupBy("stretch", "range", *within)
        .agg(*(F.sum(value).alias(name) for name, value in values.items()))
        .withColumn(
            "carried",
            F.struct(
                *(F.sum(name).over(preceding_window).alias(name) for name in values)
            ),
        )
        .withColumn("continues", F.count("*").over(preceding_window) > 0)
        .filter("continues")
        .select("stretch", "carried")
    )
    chunk_window = (
        Window.partitionBy("stretch")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.zeroifnull(f"carried.{name}") + F.sum(value).over(chunk_window)
        for name, value in values.items()
    }
    return (
        chunked.join(F.broadcast(offsets), "stretch", "left")
        .withColumns(totals)
        .select(*df.columns, *values)
    )
