"""Input table readers. Each table is a file or directory named NAME.parquet in the data directory."""

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from weekglass.session import rebind_to_session, get_setting_bytes, clone_session
from weekglass.sources.schemas import INPUT_SCHEMAS

# Sessionisation sorts events within each task, where they expand to over 10x their size on disk.
EVENT_BYTES_PER_TASK = 32 << 20
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table in the data directory."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with exactly its declared columns, regardless of partition layout."""
    schema = StructType.fromDDL(INPUT_SCHEMAS[table_name])

    def read_parquet(session: SparkSession) -> DataFrame:
        return (
            session.read.schema(schema)
            .parquet(input_path(data_dir, table_name))
            .select(*schema.names)
        )

    return open_input(spark, table_name, read_parquet)


def open_input(
    spark: SparkSession, table_name: str, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Open a batch or streaming input with `read_fn`, capping the input partition size for the events table."""
    if (
        table_name != "web_events"
        or get_setting_bytes(spark, _MAX_PARTITION_BYTES_KEY) <= EVENT_BYTES_PER_TASK
    ):
        return read_fn(spark)
    # Split size comes from the session that opened the files, so using a clone leaves other reads unaffected.
    return rebind_to_session(
        spark,
        read_fn(
            clone_session(spark, {_MAX_PARTITION_BYTES_KEY: str(EVENT_BYTES_PER_TASK)})
        ),
    )


def read_events(
    spark: SparkSession,
    data_dir: str,
    first_day: str | None = None,
    last_day: str | None = None,
) -> DataFrame:
    """Read the event export, optionally filtered to a date range."""
    return filter_date_range(
        read_input(spark, data_dir, "web_events"), first_day, last_day
    )


def filter_date_range(
    events: DataFrame, first_day: str | None, last_day: str | None
) -> DataFrame:
    """Filter events to an inclusive range of yyyyMMdd dates; None leaves that end unbounded.

    The filter uses the stored string column, so Spark can prune partitions and row groups.
    """
    if first_day is not None:
        events = events.filter(F.col("event_date") >= _validate_day(first_day))
    if last_day is not None:
        events = events.filter(F.col("event_date") <= _validate_day(last_day))
    return events


def _validate_day(day: str) -> str:
    """Validate that `day` is in yyyyMMdd format.

    Dates are compared as strings, so any other format would silently select the wrong rows.
    """
    if len(day) != 8:
        raise ValueError(f"Write days as yyyyMMdd, not as {day!r}")
    datetime.strptime(day, "%Y%m%d")
    return day
