"""Parse the JSON lines of daily export shards into typed events."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, DoubleType, StringType, StructType

from weekglass.functions import json_text
from weekglass.functions.dates import is_valid_export_date
from weekglass.functions.once import with_pushdown_barrier
from weekglass.functions.text import strip
from weekglass.sources.schemas import WEB_EVENTS_SCHEMA

LOADED = "loaded"
_CORRUPT_RECORD_OPTIONS = {"columnNameOfCorruptRecord": "misfit"}


def read_shard_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the export files under `path` as lines. `shard` is the full file path and `line_id` the 1-based line number.

    Large files are read in splits, so the lines in each split are counted first to derive offsets. These are safe
    to broadcast: there is one per split, and Spark already lists all splits on the driver.
    """
    lines_df = spark.read.text(path, recursiveFileLookup=True).select(
        F.col("_metadata.file_path").alias("shard"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("serial"),
        F.col("value").alias("raw_line"),
    )
    cumulative_lines = F.sum("lines").over(Window.partitionBy("shard").orderBy("split"))
    offsets_df = (
        lines_df.groupBy("shard", "split")
        .agg(F.count("*").alias("lines"), F.max("serial").alias("last"))
        .select("shard", "split", (cumulative_lines - F.col("last")).alias("shift"))
    )
    joined_df = lines_df.join(F.broadcast(offsets_df), ["shard", "split"], "left")
    return joined_df.selectExpr("serial + shift AS line_id", "shard", "raw_line")


def parse_lines(lines_df: DataFrame) -> DataFrame:
    """Add the parsed `event` and an `outcome` to each line: 'loaded', or the first rejection reason.

    A line requires a valid event_date, an integer event_timestamp and an event_name. Any other field with the
    wrong type is loaded as null, and fields that aren't in the export schema are ignored.
    """
    schema = StructType.fromDDL(WEB_EVENTS_SCHEMA)
    outcome = (
        F.when(F.col("text") == "", "blank")
        .when(F.isnull("marked"), "malformed")
        .when(~is_valid_export_date(F.col("event.event_date")), "bad_date")
        .when(F.isnull("event.event_timestamp"), "bad_timestamp")
        .when(F.coalesce("event.event_name", F.lit("")) == "", "no_name")
        .otherwise(LOADED)
    )
    event = F.struct(
        *(
            _enforce_type(_parse_field(f.name, f.dataType), f.dataType).alias(f.name)
            for f in schema
        )
    )
    parsed_df = (
        lines_df.withColumn("text", F.coalesce(strip("raw_line"), F.lit("")))
        .withColumn(
            "marked",
            F.when(
                json_text.is_single_json_object("text"), json_text.mark_strings("text")
            ),
        )
        .withColumn(
            "parsed",
            F.from_json(
                "marked", f"{WEB_EVENTS_SCHEMA}, misfit string", _CORRUPT_RECORD_OPTIONS
            ),
        )
        .withColumn("event", event)
    )
    return with_pushdown_barrier(parsed_df, "outcome", outcome).select(
        *lines_df.columns, "event", "outcome"
    )


def _parse_field(name: str, data_type: DataType) -> Column:
    """Return a parsed field. One non-object element nulls an array, so corrupt records' arrays are reparsed per element."""
    value = F.col(f"parsed.{name}")
    if not isinstance(data_type, ArrayType):
        return value
    elements = json_text.as_array(json_text.as_struct("marked", [name])[name])
    reparsed = F.transform(
        elements,
        lambda element: F.when(
            json_text.is_object(element), F.from_json(element, data_type.elementType)
        ),
    )
    return F.when(F.isnull("parsed.misfit"), value).otherwise(reparsed)


def _enforce_type(value: Column, data_type: DataType) -> Column:
    """Null out invalid values that the parser accepts: non-strings coerced to strings, and doubles that overflowed."""
    if isinstance(data_type, StringType):
        return json_text.as_string(value)
    if isinstance(data_type, DoubleType):
        return F.when(F.abs(value) < float("inf"), value)
    if isinstance(data_type, StructType):
        return F.when(F.isnotnull(value), _enforce_field_types(value, data_type))
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _enforce_field_types(element, data_type.elementType)
        )
    return value


def _enforce_field_types(record: Column, schema: StructType) -> Column:
    return F.struct(
        *(
            _enforce_type(record[field.name], field.dataType).alias(field.name)
            for field in schema
        )
    )
