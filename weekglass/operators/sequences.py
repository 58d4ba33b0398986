"""Skew-resistant aggregates over a user's prior sessions that avoid sorting the full history in one task."""

from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

TIME_BUCKET_MICROS = 3_600_000_000
_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


class RunningAggregate(NamedTuple):
    """An input expression, its aggregate function, and a function that merges two partial aggregates."""

    value: Column
    fold: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]


def running_sum(value: Column) -> RunningAggregate:
    """Define the sum of `value` over prior sessions, or 0 if there are none."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.zeroifnull(left) + F.zeroifnull(right)
    )


def running_max(value: Column) -> RunningAggregate:
    """Define the maximum of `value` over prior sessions, or null if there are none."""
    return RunningAggregate(value, F.max, F.greatest)


def with_prior_session_aggregates(
    sessions: DataFrame,
    aggregates: Mapping[str, RunningAggregate],
    tie_breaker: str | None = None,
) -> DataFrame:
    """Add aggregates over the same user's sessions that started earlier. Scans `sessions` twice.

    Sessions with the same start time are excluded from each other's aggregates unless `tie_breaker` orders them.

    A shared terminal or a bot can account for a large share of all sessions, so each user's history is bucketed
    by hour to limit skew. One window runs within each hour and another over the user's hourly aggregates.
    """
    bucket_keys = ["user_pseudo_id", "hour"]
    start_micros = F.unix_micros("session_start_ts")
    bucketed = sessions.withColumn(
        "hour", F.call_function("div", start_micros, F.lit(TIME_BUCKET_MICROS))
    )
    hour_window = Window.partitionBy(*bucket_keys)
    if tie_breaker is None:
        hour_window = hour_window.orderBy(start_micros).rangeBetween(*_PRECEDING_FRAME)
    else:
        hour_window = hour_window.orderBy(start_micros, tie_breaker).rowsBetween(
            *_PRECEDING_FRAME
        )
    prior_hours_window = (
        Window.partitionBy("user_pseudo_id")
        .orderBy("hour")
        .rowsBetween(*_PRECEDING_FRAME)
    )

    hourly_exprs = []
    prior_exprs = []
    result_exprs = []
    for name, (value, agg_fn, merge_fn) in aggregates.items():
        hourly_exprs.append(agg_fn(value).alias(name))
        prior_exprs.append(agg_fn(F.col(name)).over(prior_hours_window).alias(name))
        result_exprs.append(
            merge_fn(agg_fn(value).over(hour_window), F.col(f"carried.{name}")).alias(
                name
            )
        )
    prior_aggregates = (
        bucketed.groupBy(*bucket_keys)
        .agg(*hourly_exprs)
        .select(*bucket_keys, F.struct(*prior_exprs).alias("carried"))
    )
    return bucketed.join(prior_aggregates, bucket_keys).select(
        *sessions.columns, *result_exprs
    )
