"""Select the top-k rows per group and collect them into sorted arrays."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first `limit` rows of each group, with a 1-based `position` column.

    Spark applies a constant limit on a row number both before and after the shuffle, so each task
    shuffles at most `limit` rows per group, regardless of group size.
    """
    position = F.row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("position", position).filter(F.col("position") <= limit)


def collect_sorted_list(
    entry: Column, order_by: Column | str, only_if: Column | None = None
) -> Column:
    """Aggregate entries into an array sorted by `order_by`. Intended for bounded groups, such as top-k lists."""
    keyed_entry = F.named_struct(F.lit("place"), order_by, F.lit("entry"), entry)
    return F.sort_array(
        F.collect_list(keyed_entry if only_if is None else F.when(only_if, keyed_entry))
    )["entry"]
