"""Read incoming files as a stream and merge its micro-batches into a store."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from weekglass.sources.inputs import open_input
from weekglass.sources.schemas import INPUT_SCHEMAS


def read_feed(
    spark: SparkSession,
    table_name: str,
    input_dir: str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream the Parquet files that arrive under `input_dir`, using the input table's declared schema."""

    def read_stream(session: SparkSession) -> DataFrame:
        reader = session.readStream.schema(INPUT_SCHEMAS[table_name]).option(
            "recursiveFileLookup", True
        )
        return (
            reader.option("maxFilesPerTrigger", files_per_batch)
            if files_per_batch
            else reader
        ).parquet(input_dir)

    return open_input(spark, table_name, read_stream)


def build_stream_writer(
    stream_df: DataFrame, target: str, name: str, trigger_interval: str | None
) -> DataStreamWriter:
    """Build a stream writer that resumes from its checkpoint under `target`.

    It triggers at `trigger_interval`, such as '5 minutes'. Without one, it processes all available data and stops.
    """
    writer = stream_df.writeStream.option(
        "checkpointLocation", f"{target}/progress/{name}"
    )
    return (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )


def merge_batches(
    stream_df: DataFrame,
    merge_fn: Callable[[DataFrame, int], object],
    target: str,
    name: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    """Start a streaming query that calls `merge_fn` with each micro-batch and its batch ID.

    After a restart, Spark replays an unfinished batch with the same rows and ID, which the stores handle
    idempotently. This gives exactly-once results without a state store, and without a watermark that would drop
    late rows.
    """
    return (
        build_stream_writer(stream_df, target, name, trigger_interval)
        .foreachBatch(merge_fn)
        .start()
    )
