"""Broadcast and skew-aware lookup joins shared by the operators."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_weeks(rows: DataFrame, per_week: DataFrame, how: str = "inner") -> DataFrame:
    """Broadcast join on week_start to a table with a fixed number of rows per week.

    The size of `per_week` depends on the number of weeks, not on traffic volume, so it is broadcast to
    avoid shuffling `rows`.
    """
    return rows.join(F.broadcast(per_week), "week_start", how)


def join_hot_keys(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table of unknown size when `rows` may be skewed on the join key.

    Adaptive query execution (AQE) broadcasts `lookup` if it is small at runtime. Otherwise it splits skewed
    partitions, but only if neither the preceding nor the following operator shares the join's partitioning.
    Joining on a struct-wrapped copy of the key ensures that no other operator does.
    """
    keys = [on] if isinstance(on, str) else list(on)
    wrapped_key = F.struct(*keys)
    keyed_lookup = (
        lookup.dropna(subset=keys).withColumn("wrapped_key", wrapped_key).drop(*keys)
    )
    return (
        rows.withColumn("wrapped_key", wrapped_key)
        .join(keyed_lookup, "wrapped_key", how)
        .drop("wrapped_key")
    )
