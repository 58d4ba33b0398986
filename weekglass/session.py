"""SparkSession setup for the CLI and a helper for running independent jobs concurrently."""

import re
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

# These settings only affect performance and housekeeping; results are the same in any session.
DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.checkpoint.compress": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. If `master` is omitted, use the one passed to spark-submit."""
    builder = SparkSession.builder.appName("weekglass").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def clone_session(spark: SparkSession, overrides: Mapping[str, str]) -> SparkSession:
    """Clone `spark` on the same SparkContext and apply config `overrides`, leaving the original unchanged."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # Spark rejects changes to static, application-level configs.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    for key, value in overrides.items():
        session.conf.set(key, value)
    return session


def get_setting_bytes(spark: SparkSession, key: str) -> int:
    """Parse a Spark size setting, such as 128m or 134217728b, into bytes."""
    number, unit = re.match(r"\s*(\d+)([kmgtp]?)", spark.conf.get(key).lower()).groups()
    return int(number) * 1024 ** ("", *"kmgtp").index(unit)


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind `df` to the given session.

    A union inherits the session of its left side, here an empty relation that the optimiser removes.
    """
    if not df.isStreaming:
        return (
            spark.sql("VALUES (0)")
            .filter("false")
            .select()
            .unionByName(df, allowMissingColumns=True)
        )
    # Streaming and batch DataFrames can't be unioned, so use a global temp view, which is visible to all sessions.
    view_name = f"weekglass_{uuid.uuid4().hex}"
    df.createGlobalTempView(view_name)
    try:
        return spark.readStream.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so executors don't sit idle while one finishes.

    Wait for all actions and return their results in order, or raise the first error in submission order.
    """
    with ThreadPoolExecutor(max_workers=max(len(actions), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
