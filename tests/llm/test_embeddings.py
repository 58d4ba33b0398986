"""Tests that cell- and block-based similarity search finds the same edges as an all-pairs comparison."""

import numpy as np
import pytest

from tests.llm.support import reference_component_ids, table, with_conflicting_columns
from weekglass.llm import embeddings
from weekglass.llm.embeddings import CellConfig, find_near_duplicates

SCHEMA = "vec_id bigint, embedding array<double>, label int"


def make_dense_embedding_rows() -> list[tuple]:
    """Build embeddings with exact and near duplicates. Low dimensionality makes many edges cross cell boundaries."""
    rng = np.random.default_rng(3)
    centre = rng.normal(size=5)
    vectors = [
        *rng.normal(size=(900, 5)),
        *(centre + rng.normal(size=(300, 5)) / 8),
        *[centre] * 100,
    ]
    ids = rng.permutation(len(vectors)).tolist()
    return [
        (vec_id, vector.tolist(), vec_id % 2) for vec_id, vector in zip(ids, vectors)
    ]


def brute_force_near_duplicates(rows: list[tuple], threshold: float) -> dict:
    ids, vectors, labels = map(np.array, zip(*rows))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (
        (unit_vectors @ unit_vectors.T >= threshold)
        & (labels[:, None] == labels)
        & (ids[:, None] != ids)
    )
    component_ids = reference_component_ids(
        ids.tolist(), ids[np.argwhere(adjacency)].tolist()
    )
    degrees = zip(ids.tolist(), adjacency.sum(axis=1).tolist())
    return {
        vec_id: (degree, component_ids[vec_id], component_ids[vec_id] == vec_id)
        for vec_id, degree in degrees
    }


@pytest.mark.parametrize(
    "cells",
    [
        CellConfig(),
        CellConfig(size=30, block=50, tile_blocks=1, iterations=1),
        CellConfig(block=20),
    ],
)
def test_all_edges_are_found_and_counted_once(spark, cells):
    rows = make_dense_embedding_rows()
    actual = find_near_duplicates(table(spark, SCHEMA, rows), 0.98, cells).collect()
    assert {row.vec_id: row[1:] for row in actual} == brute_force_near_duplicates(
        rows, 0.98
    )


def test_large_near_duplicate_cluster_is_counted_without_pairwise_comparison(
    spark, monkeypatch
):
    rng = np.random.default_rng(5)
    centre = np.full(16, 0.25)
    core, peripheral = (
        centre + rng.normal(size=(count, 16)) * noise
        for count, noise in ((1200, 0.005), (20, 0.04))
    )
    vectors = [*core, *core[:50], *peripheral, *rng.normal(size=(1000, 16))]
    rows = [(vec_id, vector.tolist(), 0) for vec_id, vector in enumerate(vectors)]

    captured_dfs = []
    original_within_tiles = embeddings._within_tiles
    monkeypatch.setattr(
        embeddings,
        "_within_tiles",
        lambda *args: captured_dfs.append(args[0]) or original_within_tiles(*args),
    )
    actual = find_near_duplicates(
        table(spark, SCHEMA, rows), 0.98, CellConfig(size=200, block=100)
    ).collect()
    assert {row.vec_id: row[1:] for row in actual} == brute_force_near_duplicates(
        rows, 0.98
    )
    candidate_vectors = {
        tuple(row.embedding) for row in captured_dfs[0].filter("offered").collect()
    }
    assert candidate_vectors.isdisjoint(map(tuple, core))


def test_zero_reach_misses_edges_but_adds_no_false_positives(spark):
    rows = make_dense_embedding_rows()
    exact = brute_force_near_duplicates(rows, 0.98)
    actual = find_near_duplicates(
        table(spark, SCHEMA, rows), 0.98, CellConfig(size=30, reach=0)
    ).collect()
    assert all(row.n_links <= exact[row.vec_id][0] for row in actual)
    assert any(row.n_links < exact[row.vec_id][0] for row in actual)


def test_invalid_vectors_have_no_edges(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("-inf")],
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1.0, 0.0], None),
        (21, [1.0, 0.0], None),
        (22, [1.0, 0.0, 0.0], 1),
        (23, [1.0, 0.0], 2),
    ]
    singletons = {(row[0], 0, row[0], True) for row in rows}
    rows += [
        (None, [1.0, 0.0], 1),
        (31, [1e300, 0.0], 1),
        *[(30, [1e-300, 0.0], 1)] * 2,
    ]
    actual = find_near_duplicates(
        with_conflicting_columns(table(spark, SCHEMA, rows))
    ).collect()
    assert len(actual) == len(rows) - 1
    assert set(actual) == singletons | {
        (None, 0, None, True),
        (30, 1, 30, True),
        (31, 1, 30, False),
    }
