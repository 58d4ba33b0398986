"""Shared fixtures. TEST_DATA_DIR points to the directory containing the sample tables at several scale factors."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests.support import awkward
from tests.support.builders import write_tables
from tests.support.compare import read_table
from weekglass.session import build_session
from weekglass.sources.schemas import INPUT_SCHEMAS


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.ui.showConsoleProgress": "false",
        "spark.driver.memory": "4g",
        # The tests run many short jobs, which finish faster without the optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        # Checksum files double the cost of each small write.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
        "spark.sql.ui.explainMode": "simple",
        # Use a large UTC offset to expose results that depend on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    """Return the sample data directory for a scale factor at which every query returns rows."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def data_dir(spark, sample_dir, tmp_path_factory) -> str:
    """Write the sample tables plus edge-case rows to a temporary directory and return its path."""
    tables = {
        name: read_table(sample_dir, name) + awkward.TABLE_BUILDERS.get(name, list)()
        for name in INPUT_SCHEMAS
    }
    return write_tables(tmp_path_factory.mktemp("data"), **tables)
