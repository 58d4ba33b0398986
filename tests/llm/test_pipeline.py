"""Tests that each pipeline stage's output feeds the next stage and that every query handles empty tables."""

import re
from collections import Counter

import pytest

import corpus_pipeline
from tests.llm.support import documents, get_executed_plan, make_random_text
from weekglass.llm import queries
from weekglass.llm.recipe import read_table
from weekglass.sources.scratch import materialise_as_parquet

NATIVE_QUERIES = [
    queries.source_mix,
    queries.quality_verdicts,
    queries.personal_data,
    queries.chat_perspectives,
]
PYTHON_UDF_QUERIES = [
    queries.packed_pieces,
    queries.page_texts,
    queries.embedding_groups,
    queries.repeated_passages,
    queries.archived_pages,
    queries.simhash_groups,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def empty_dir(spark, sample_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("empty")
    for name in ("documents", "embeddings", "pages", "conversations"):
        read_table(spark, sample_dir, name).limit(0).write.parquet(
            str(output_dir / f"{name}.parquet")
        )
    return str(output_dir)


def test_each_stage_consumes_previous_stage_output(spark):
    clean_rows = [
        (n, make_random_text(n, 400), "en", ["a", "b", None][n % 3]) for n in range(30)
    ]
    # The email address is synthetic.
    pii_row = (None, f"{make_random_text('private', 400)} jo@example.com", None, "a")
    duplicate_rows = [
        clean_rows[0],
        (50, clean_rows[1][1].replace(" ", "\t"), "en", "b"),
    ]
    rows = [*clean_rows, pii_row, *duplicate_rows, (51, None), (52, "buy now " * 200)]
    input_df = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")

    results, docs = [], input_df
    for name, stage in corpus_pipeline.STAGES:
        docs = materialise_as_parquet(stage(spark, docs, "unused"), name)
        results.append(docs.collect())
        assert name == "packing" or docs.dtypes == input_df.dtypes
    filtered, deduplicated, redacted, mixed, pieces = results

    assert Counter(row.doc_id for row in filtered) == Counter([*range(30), None, 0, 50])
    assert Counter(row.doc_id for row in deduplicated) == Counter([*range(30), None])
    expected = {
        doc_id: text.replace("jo@example.com", "[EMAIL]")
        for doc_id, text, *_ in [*clean_rows, pii_row]
    }
    assert {row.doc_id: row.text for row in redacted} == expected
    assert all(row.n_chars == len(row.text) for row in redacted)
    assert (
        set(mixed) <= set(redacted)
        and max(Counter(mixed).values()) == 2
        and len(mixed) == 46
    )
    assert Counter(row.doc_id for row in pieces if row.start == 0) == Counter(
        row.doc_id for row in mixed
    )


@pytest.mark.parametrize(
    "query", NATIVE_QUERIES + PYTHON_UDF_QUERIES, ids=lambda query: query.__name__
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []


@pytest.mark.parametrize("query", NATIVE_QUERIES, ids=lambda query: query.__name__)
def test_native_queries_avoid_python_udfs_and_cross_joins(
    spark, sample_dir, capsys, query
):
    plan = get_executed_plan(query(spark, sample_dir), capsys)
    assert not re.search("Python|Arrow|Pandas|ExistingRDD|Cartesian|NestedLoop", plan)
