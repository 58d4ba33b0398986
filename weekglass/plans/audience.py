"""Audience queries: reach, identity stitching, attribution and predictions."""

from pyspark.sql import DataFrame, SparkSession

from weekglass.jobs import predictions
from weekglass.learning.clusters import cluster_customers
from weekglass.operators import attribution, reach
from weekglass.operators.identity import stitch_identities
from weekglass.plans.customers import rfm_users
from weekglass.plans.models import stg_sessions
from weekglass.sources.inputs import read_events
from weekglass.sources.scratch import checkpoint, new_scratch_path
from weekglass.sources.spread import with_small_partitions
from weekglass.sources.store import Table


def approx_weekly_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a user sketch per day and segment, then estimate weekly and four-week distinct users from them."""
    sketch_table = Table(
        spark,
        new_scratch_path(spark, "reach"),
        "daily_user_sketches",
        reach.DAILY_SKETCHES_SCHEMA,
    )
    sketch_table.replace(
        reach.build_daily_sketches(with_small_partitions(stg_sessions(spark, data_dir)))
    )
    return reach.estimate_weekly_users(sketch_table.read())


def identity_stitching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each cookie to a person based on shared sign-ins."""
    return stitch_identities(read_events(spark, data_dir))


def channel_removal_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each channel's removal effect: how much conversion would be lost without it."""
    return attribution.removal_effects(
        checkpoint(attribution.journey_steps(stg_sessions(spark, data_dir)))
    )


def purchase_propensity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the purchase probability of each session in the last four weeks, training on earlier sessions."""
    return predictions.score_recent_sessions(
        read_events(spark, data_dir), new_scratch_path(spark, "propensity")
    )


def customer_value_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual revenue per existing user, using the last four weeks as the holdout period."""
    return predictions.forecast_customer_value(
        read_events(spark, data_dir), new_scratch_path(spark, "value")
    )


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's cluster alongside their rule-based segment."""
    return cluster_customers(checkpoint(rfm_users(spark, data_dir)))
