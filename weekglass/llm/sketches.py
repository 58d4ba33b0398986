"""Mergeable quantile sketches stored as DataFrames (Masson, Rim and Lee, "DDSketch", 2019).

A sketch counts non-negative values in logarithmic buckets, which bounds the relative error of every quantile.
Sketches are merged by adding their counts, so a merge is an ordinary sum by group and bucket: it distributes
even a heavily skewed group across many tasks, and the result is independent of merge order.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.005
_BUCKET_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_quantile_sketch(
    df: DataFrame, group_cols: Sequence[str], value_col: str
) -> DataFrame:
    """Count values per group and bucket. Zeros go in the null bucket, and null values are excluded."""
    bucket = F.ceil(F.log(value_col) / math.log(_BUCKET_GROWTH_FACTOR)).alias("bucket")
    return df.filter(F.isnotnull(value_col)).groupBy(*group_cols, bucket).count()


def merge(sketches: DataFrame, group_cols: Sequence[str | Column]) -> DataFrame:
    """Merge sketches, either to roll up to coarser groups or to combine sketches built at different times."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return each group's count and named quantiles. Values from 1e-9 to 1e9 need only about 4,000 buckets."""
    group_window = Window.partitionBy(*group_cols)
    cumulative_fraction = F.sum("count").over(group_window.orderBy("bucket")) / F.sum(
        "count"
    ).over(group_window)
    bucket_estimate = F.zeroifnull(
        2 * F.pow(_BUCKET_GROWTH_FACTOR, "bucket") / (_BUCKET_GROWTH_FACTOR + 1)
    )
    quantile_exprs = (
        F.min(F.when(F.col("reached") >= probability, bucket_estimate)).alias(name)
        for name, probability in probabilities.items()
    )
    return (
        sketches.withColumn("reached", cumulative_fraction)
        .groupBy(*group_cols)
        .agg(F.sum("count").alias("count"), *quantile_exprs)
    )
