"""Fixtures for the training-data tests."""

import pytest

from weekglass.llm.recipe import read_table


@pytest.fixture
def many_partitions(spark):
    """Disable AQE partition coalescing, which would hide partition-boundary bugs in small shuffles."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir) -> dict[int, str]:
    return dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "text").collect()
    )
