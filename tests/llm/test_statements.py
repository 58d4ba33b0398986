"""Queries that can be fully expressed in SQL return the same rows as their reference SQL."""

import duckdb
import pytest

from tests.support.compare import assert_same_rows
from weekglass.llm import queries, statements
from weekglass.sources.inputs import input_path

QUERY_SQL_PAIRS = {
    "embeddings": (queries.embedding_groups, statements.EMBEDDING_GROUPS_SQL),
    "documents": (queries.repeated_passages, statements.REPEATED_PASSAGES_SQL),
}


@pytest.mark.parametrize("table", QUERY_SQL_PAIRS)
def test_query_matches_reference_sql(spark, sample_dir, table):
    query, sql = QUERY_SQL_PAIRS[table]
    with duckdb.connect() as conn:
        conn.read_parquet(input_path(sample_dir, table)).create_view(table)
        expected = conn.sql(sql).to_arrow_table().to_pylist()
    assert_same_rows(query(spark, sample_dir), expected)
