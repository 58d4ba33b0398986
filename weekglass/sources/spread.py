"""Partition sizing for workloads that need far more time or memory than their compressed input size suggests."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from weekglass.session import rebind_to_session, get_setting_bytes, clone_session

SMALL_INPUT_BYTES = 16 << 20
# A table with one row per user and segment can be up to 40 times the on-disk size of the source sessions.
BYTES_PER_SHARE = 4 << 20
SMALL_TASK_BYTES = 16 << 20
_TASK_SIZE_KEYS = (
    "spark.sql.adaptive.advisoryPartitionSizeInBytes",
    "spark.sql.files.maxPartitionBytes",
)
_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition to one partition per core if the input files are too few and too small to keep all cores busy.

    Spark sizes tasks by bytes, but a megabyte of compressed JSON takes seconds to process. If `keys` are the
    grouping keys of the next step, this replaces that step's shuffle.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    files = df.inputFiles()
    if not 0 < len(files) < num_cores:
        return df
    return (
        df.repartition(num_cores, *keys)
        if _total_file_bytes(spark, files) <= SMALL_INPUT_BYTES
        else df
    )


def repartition_by_input_size(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by `keys`, scaling the partition count with the input size. AQE won't coalesce these partitions."""
    return df.repartition(_estimate_partition_count(df), *keys)


def with_small_partitions(df: DataFrame) -> DataFrame:
    """Rebind `df` to a cloned session that uses small partitions for all shuffles and subsequent reads.

    Intended for jobs that write their results. Use `rebind_to_session` to return a DataFrame to the caller's session.
    """
    spark = df.sparkSession
    settings = {
        key: str(min(get_setting_bytes(spark, key), SMALL_TASK_BYTES))
        for key in _TASK_SIZE_KEYS
    }
    num_partitions = spark.conf.get(_INITIAL_PARTITIONS_KEY, None) or spark.conf.get(
        "spark.sql.shuffle.partitions"
    )
    settings[_INITIAL_PARTITIONS_KEY] = str(
        max(int(num_partitions), _estimate_partition_count(df))
    )
    return rebind_to_session(clone_session(spark, settings), df)


def _estimate_partition_count(df: DataFrame) -> int:
    """Estimate a partition count from the input file sizes. Without input files, use spark.sql.shuffle.partitions."""
    spark, files = df.sparkSession, df.inputFiles()
    if not files:
        return int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(
        spark.sparkContext.defaultParallelism,
        _total_file_bytes(spark, files) // BYTES_PER_SHARE + 1,
    )


def _total_file_bytes(spark: SparkSession, files: list[str]) -> int:
    sizes = (
        spark.read.format("binaryFile")
        .load([_escape_glob(file) for file in files])
        .select("length")
        .collect()
    )
    return sum(size for (size,) in sizes)


def _escape_glob(uri: str) -> str:
    """Decode a file URI and escape its glob characters so that Spark reads it as a literal path."""
    return "".join(
        f"\\{character}" if character in "\\*?[]{}" else character
        for character in unquote(uri)
    )
