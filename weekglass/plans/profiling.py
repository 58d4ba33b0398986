"""Queries that profile an event export and build its data dictionary."""

from pyspark.sql import DataFrame, SparkSession

from weekglass.jobs.dictionary import publish_dictionary
from weekglass.operators import profiling
from weekglass.sources.inputs import input_path, read_events, read_input
from weekglass.sources.scratch import new_scratch_path


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the export's date range, events, users, purchases and revenue."""
    return profiling.overview(read_events(spark, data_dir))


def event_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each event name with its volume and user reach."""
    return profiling.event_inventory(read_events(spark, data_dir))


def param_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each event parameter with its frequency, its value type and the events it appears in."""
    return profiling.profile_parameters(read_events(spark, data_dir))


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every field in the export's files, declared or not, with its populated count and description."""
    raw_events = spark.read.parquet(input_path(data_dir, "web_events"))
    return profiling.schema_profile(
        raw_events, read_input(spark, data_dir, "field_notes")
    )


def daily_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate purchases and revenue by day."""
    return profiling.aggregate_daily_purchases(read_events(spark, data_dir))


def first_touch_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 first-touch source/medium pairs by user count."""
    fields = {"source": "traffic_source.source", "medium": "traffic_source.medium"}
    return profiling.get_top_user_segments(read_events(spark, data_dir), fields)


def device_country_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 device/country pairs by user count."""
    return profiling.get_top_user_segments(
        read_events(spark, data_dir),
        {"device": "device.category", "country": "geo.country"},
    )


def build_data_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the data dictionary and read its entries back."""
    return publish_dictionary(spark, data_dir, new_scratch_path(spark, "dictionary"))
