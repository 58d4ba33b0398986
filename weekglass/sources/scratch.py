"""Materialise intermediate results in the shared checkpoint directory, where they survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from weekglass.session import run_concurrently


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder that spark.checkpoint.dir names. Only a local session may go without the setting."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="weekglass-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, label: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/weekglass-{label}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Materialise `df` as a reliable checkpoint so that it can be reused without recomputation."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def checkpoint_concurrently(
    spark: SparkSession, *builders: Callable[[], DataFrame]
) -> list[DataFrame]:
    """Build and checkpoint several independent DataFrames concurrently.

    Adaptive query execution replans the entire query after each stage, so many small branches are
    far cheaper to run as separate queries.
    """
    get_checkpoint_dir(spark)
    return run_concurrently(
        spark, *(lambda builder=builder: checkpoint(builder()) for builder in builders)
    )


def materialise_as_parquet(df: DataFrame, label: str) -> DataFrame:
    """Materialise `df` as a Parquet table so that it can be reused without recomputation.

    This has more startup overhead than a checkpoint, but allows column pruning and gives Spark accurate size
    statistics. Use it for wide rows, and in loops where size estimation errors would compound.
    """
    path = new_scratch_path(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
