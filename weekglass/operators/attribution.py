"""Attribute conversions to channels by their removal effect in a Markov chain of customer journeys.

A journey is a user's sequence of sessions up to a purchase (a conversion) or their last session (no conversion).
Removing a channel loses exactly the conversions that pass through it. Each of these has one last visit to the
channel, so

    conversion lost = expected visits to the channel * probability of converting from it without returning

This gives all removal effects by solving the chain once, rather than once per channel.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekglass.operators.marts import channel
from weekglass.operators.sequences import (
    with_prior_session_aggregates,
    running_max,
    running_sum,
)
from weekglass.operators.sparse import BLOCK_SIZE, selected_inverse
from weekglass.sources.scratch import checkpoint, materialise_as_parquet

NEGLIGIBLE_EFFECT = 1e-9
_CONVERSION_STATE = -1


def journey_steps(sessions: DataFrame) -> DataFrame:
    """Return known users' sessions with their journey and previous channel (`came_from`, null on the first step)."""
    visits = checkpoint(
        sessions.filter("user_pseudo_id IS NOT NULL").select(
            "user_pseudo_id",
            "session_key",
            "session_start_ts",
            channel().alias("channel"),
            "purchased",
        )
    )
    aggregates = {
        "journey": running_sum(F.col("purchased").cast("int")),
        "previous": running_max(
            F.struct("session_start_ts", "session_key", "channel", "purchased")
        ),
    }
    return with_prior_session_aggregates(
        visits, aggregates, tie_breaker="session_key"
    ).selectExpr(
        "user_pseudo_id",
        "journey",
        "if(previous.purchased, NULL, previous.channel) AS came_from",
        "channel",
        "purchased",
    )


def removal_effects(steps: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Compute each channel's journey count, the conversion rate with and without it, and its removal effect.

    Self-transitions don't affect a journey's outcome, so consecutive steps in a channel count as one visit (`stays`).
    `steps` is read twice.
    """
    is_channel_entry = F.expr("NOT came_from <=> channel")
    channels = steps.groupBy("channel").agg(
        F.count_distinct("user_pseudo_id", "journey").alias("journeys"),
        F.count_if(F.isnull("came_from")).alias("starts"),
        F.count_if(is_channel_entry).alias("stays"),
        F.count_if("purchased").alias("wins"),
    )
    channels = materialise_as_parquet(
        channels.withColumn("state", F.monotonically_increasing_id()), "channels"
    )
    transitions = (
        steps.filter("came_from != channel").groupBy("came_from", "channel").count()
    )
    last_visits = (
        selected_inverse(_build_flow_matrix(channels, transitions), block_size)
        .groupBy(F.col("row").alias("state"))
        .agg(
            F.expr(
                f"sum(if(col = {_CONVERSION_STATE}, value, 0)) / sum(if(col = row, value, 0)) AS last_visits"
            )
        )
    )

    total_journeys = channels.agg(F.sum("starts")).scalar()
    total_conversions = channels.agg(F.sum("wins")).scalar()
    lost_conversions = F.least("last_visits", total_conversions)
    effect = F.try_divide(lost_conversions, total_conversions)
    return channels.join(last_visits, "state").select(
        "channel",
        "journeys",
        (total_conversions / total_journeys).alias("conversion_all"),
        ((total_conversions - lost_conversions) / total_journeys).alias(
            "conversion_without"
        ),
        F.when(effect >= NEGLIGIBLE_EFFECT, effect)
        .otherwise(0.0)
        .alias("removal_effect"),
    )


def _build_flow_matrix(channels: DataFrame, transitions: DataFrame) -> DataFrame:
    """Build the chain's sparse matrix: visit counts on the diagonal, negated transition and conversion counts off it.

    In the inverse, a channel's conversion-state entry is its conversion probability, and its diagonal entry is the
    expected visits starting from it, divided by its visit count. Their ratio is the conversions that pass through it.
    """
    transition_entries = (
        transitions.join(
            channels.selectExpr("channel AS came_from", "state AS row"), "came_from"
        )
        .join(channels.selectExpr("channel", "state AS col"), "channel")
        .selectExpr("row", "col", "double(-count) AS value")
    )
    channel_entries = channels.selectExpr(
        f"stack(3, state, state, stays, state, {_CONVERSION_STATE}L, -wins, {_CONVERSION_STATE}L, state, 0L)"
    )
    return transition_entries.union(channel_entries).union(
        channels.sparkSession.sql(f"SELECT {_CONVERSION_STATE}, {_CONVERSION_STATE}, 1")
    )
