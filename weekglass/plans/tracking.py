"""Data quality checks for the shop's event tracking."""

from pyspark.sql import DataFrame, SparkSession

from weekglass.operators import tracking
from weekglass.sources.inputs import read_events


def funnel_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions that reached each funnel step with the preceding step missing or out of order."""
    return tracking.check_funnel_integrity(read_events(spark, data_dir))


def tracking_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which an event's volume fell below 20% of its baseline."""
    return tracking.detect_outages(read_events(spark, data_dir))


def arrival_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise weekly events and revenue by arrival delay."""
    return tracking.summarise_arrival_delays(read_events(spark, data_dir))
