"""Exact quantiles of groups that are too large for one task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKETCH_ACCURACY = 10_000


def exact_quantile(
    df: DataFrame,
    period_col: str,
    value_col: str,
    probability: float,
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Compute the linearly interpolated `quantile` of `value_col` for each date in `period_col`.

    Spark's exact percentile sends every distinct value of a group to one task. To avoid that, a sketch
    first finds bounds guaranteed to contain the target ranks, and all values are clamped to them. This
    preserves the quantile while leaving only about 6 / accuracy of the values distinct. Groups of up
    to `accuracy` rows need no bounds. The bounds have one row per date, so they are broadcast.
    """
    # The sketch's rank error is at most n / accuracy; the rest of the margin covers the interpolation.
    margin = 3 / accuracy
    bound_probabilities = [
        max(probability - margin, 0.0),
        min(probability + margin, 1.0),
    ]
    bounds = df.groupBy(period_col).agg(
        F.when(
            F.count(value_col) > accuracy,
            F.percentile_approx(value_col, bound_probabilities, accuracy),
        ).alias("bracket")
    )
    clamped = F.least(F.greatest(value_col, F.get("bracket", 0)), F.get("bracket", 1))
    return (
        df.filter(F.isnotnull(value_col))
        .join(F.broadcast(bounds), period_col)
        .groupBy(period_col)
        .agg(F.percentile(clamped, probability).alias("quantile"))
    )
