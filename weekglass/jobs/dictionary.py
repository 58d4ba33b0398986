"""Publish the data dictionary for an export."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from weekglass.operators import profiling
from weekglass.session import run_concurrently
from weekglass.sources.inputs import (
    filter_date_range,
    input_path,
    read_events,
    read_input,
)
from weekglass.sources.store import Table

# SQL expressions that map each section's rows to the index columns (entry, total, users, detail).
INDEX_COLUMNS = {
    "overview": ("first_day || ' to ' || last_day", "events", "users", "NULL"),
    "event": ("event_name", "events", "users", "NULL"),
    "parameter": ("param_key", "occurrences", "NULL", "stored_in"),
    "field": ("field_path", "filled", "NULL", "meaning"),
}


def publish_dictionary(
    spark: SparkSession,
    source: str,
    target: str,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Profile a date range of the export, overwrite the four dictionary tables, and return their index."""
    events = read_events(spark, source, first_day, last_day)
    raw_events = filter_date_range(
        spark.read.parquet(input_path(source, "web_events")), first_day, last_day
    )
    profilers = {
        "overview": lambda: profiling.overview(events),
        "event": lambda: profiling.event_inventory(events),
        "parameter": lambda: profiling.profile_parameters(events),
        "field": lambda: profiling.schema_profile(
            raw_events, read_input(spark, source, "field_notes")
        ),
    }

    def publish_section(section: str) -> DataFrame:
        profile_df = profilers[section]()
        table = Table(spark, target, f"data_dictionary/{section}", profile_df.schema)
        table.replace(profile_df)
        return table.read().selectExpr(f"'{section}'", *INDEX_COLUMNS[section])

    index_dfs = run_concurrently(
        spark, *(partial(publish_section, section) for section in profilers)
    )
    return reduce(DataFrame.union, index_dfs).toDF(
        "section", "entry", "total", "users", "detail"
    )
