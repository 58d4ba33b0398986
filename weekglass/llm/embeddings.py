"""Embedding deduplication: spherical k-means cells, blocked cosine similarity, and one representative per component.

Comparing only within cells would miss pairs that cross a cell boundary. However, if two close vectors are in
different cells, one of them is within half their distance of the hyperplane between the two centroids. Each vector
is therefore *replicated* to every cell whose boundary is that close, so no link is missed, regardless of centroid
quality.

A cell's *core* consists of its members within half the threshold angle of the centroid. Any two core vectors are
linked, so they are counted rather than compared, and the cost of a large group of near-duplicates is linear in its
size.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekglass.llm.tasks import configure_worker_imports, compute_spanning_edges
from weekglass.operators.graph import connected_components
from weekglass.operators.joins import join_hot_keys
from weekglass.sources.scratch import materialise_as_parquet

MIN_CELLS = 8
# Caps the broadcast centroid matrix, and each block of similarity scores against it, at 64 MB.
MAX_MATRIX_VALUES = 8_000_000
_FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class CellConfig:
    """Partitioning settings for the pairwise comparisons. Only `reach` can change the result.

    The most frequent label gets about `size` vectors per cell. Centroids are fitted in `iterations` passes over a
    sample of about `sample_per_cell` vectors per cell; then every vector is assigned. Each matrix product covers
    `block` by `block` vectors, and each task processes a tile of about `tile_blocks` blocks per side. A `reach` of 1
    finds every link; lower values reduce shuffle but may miss cross-cell links, and 0 compares within cells only.
    """

    size: int = 1024
    sample_per_cell: int = 256
    iterations: int = 4
    block: int = 1536
    tile_blocks: int = 3
    reach: float = 1.0


def find_near_duplicates(
    embeddings: DataFrame, threshold: float = 0.98, cells: CellConfig = CellConfig()
) -> DataFrame:
    """Link `embeddings` (vec_id, embedding, label) with the same label and cosine similarity of at least `threshold`.

    Returns one row per vector: vec_id, n_links (the number of directly linked vectors), component_id (the smallest
    vec_id in its connected component) and kept (whether vec_id equals component_id). Exact duplicates of an
    embedding are compared only once, but each counts towards n_links.

    A vector has no links if its label or vec_id is null, or if it is null, empty, all zeros or contains a null
    or non-finite value. Vectors of different dimensions never link. Rows identical in all three columns count
    as one vector. Other columns are ignored, and empty input returns no rows.
    """
    configure_worker_imports(embeddings.sparkSession)
    is_valid = F.expr(
        "vec_id IS NOT NULL AND label IS NOT NULL AND exists(embedding, x -> x != 0)"
        " AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    )
    content_hash = F.struct(
        *(
            F.xxhash64(F.lit(half), "label", "embedding").alias(half)
            for half in ("high", "low")
        )
    )
    vectors = embeddings.select(
        "vec_id", "label", "embedding", F.when(is_valid, content_hash).alias("content")
    )
    vector_hashes = materialise_as_parquet(
        vectors.select("vec_id", "content").distinct(), "vectors"
    )
    duplicate_counts = vector_hashes.groupBy("content").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("first_id")
    )
    # Cast the join key to the exact stored type so the join can reuse the deduplication shuffle.
    unique_vectors = materialise_as_parquet(
        vectors.filter("content IS NOT NULL")
        .withColumn(
            "content", F.col("content").cast(vector_hashes.schema["content"].dataType)
        )
        .dropDuplicates(["content"])
        .join(duplicate_counts, "content")
        .select(
            "content",
            "copies",
            "first_id",
            "label",
            "embedding",
            F.monotonically_increasing_id().alias("node"),
        ),
        "points",
    )

    links = materialise_as_parquet(
        _compare_vectors(unique_vectors, threshold, cells), "links"
    )
    components = connected_components(links.select("node", "root"))
    members = materialise_as_parquet(
        unique_vectors.join(
            links.groupBy("node").agg(F.sum("links").alias("links")), "node", "left"
        )
        .join(components, "node", "left")
        .withColumn("n_links", F.expr("zeroifnull(links) + copies - 1"))
        .selectExpr(
            "content", "first_id", "n_links", "coalesce(component, node) AS root"
        ),
        "members",
    )
    component_ids = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    return (
        join_hot_keys(
            vector_hashes,
            join_hot_keys(members, component_ids, "root"),
            "content",
            "left",
        )
        .selectExpr(
            "vec_id",
            "zeroifnull(n_links) AS n_links",
            "coalesce(component_id, vec_id) AS component_id",
        )
        .withColumn("kept", F.expr("vec_id <=> component_id"))
    )


def fit_centroids(
    vectors: DataFrame, threshold: float, cells: CellConfig = CellConfig()
) -> np.ndarray:
    """Fit spherical k-means (Lloyd's algorithm) and return one unit centroid per row. Tasks emit only per-cell sums.

    Seeds have pairwise cosine similarity below `threshold`, because a group of near-duplicates would be replicated
    to every cell whose centroid lies inside the group.
    """
    label_stats = vectors.groupBy("label").agg(
        F.count("*").alias("count"), F.max(F.size("embedding")).alias("width")
    )
    num_vectors, max_label_count, dim = label_stats.agg(
        F.sum("count"), F.max("count"), F.max("width")
    ).first()
    if not num_vectors:
        return np.ones((1, 1))
    num_cells = max(
        min(
            max(math.ceil(max_label_count / cells.size), MIN_CELLS),
            MAX_MATRIX_VALUES // dim,
        ),
        1,
    )
    sample = vectors.filter(
        F.pmod("content.high", F.lit(num_vectors)) < num_cells * cells.sample_per_cell
    )
    sample = materialise_as_parquet(
        sample.select("content", "embedding").repartition(num_cells // MIN_CELLS + 1),
        "sample",
    )

    seeds = (
        sample.orderBy("content.low")
        .limit(num_cells)
        .toArrow()["embedding"]
        .combine_chunks()
    )
    centroids = _select_dissimilar_vectors(seeds, dim, threshold)
    for _ in range(cells.iterations):
        centroids_bc = vectors.sparkSession.sparkContext.broadcast(centroids)
        partial_sums = sample.select("embedding").mapInArrow(
            partial(_sum_vectors_by_cell, centroids=centroids_bc),
            "place bigint, sum double",
        )
        totals = partial_sums.groupBy("place").agg(F.sum("sum").alias("sum")).toArrow()
        cell_sums = np.zeros_like(centroids)
        cell_sums.flat[totals["place"].to_numpy()] = totals["sum"].to_numpy()
        norms = np.linalg.norm(cell_sums, axis=1, keepdims=True)
        centroids = np.divide(cell_sums, norms, out=centroids.copy(), where=norms > 0)
        centroids_bc.destroy()
    return centroids


def _compare_vectors(
    vectors: DataFrame, threshold: float, cells: CellConfig
) -> DataFrame:
    """Return (node, links, root) rows: partial link counts per node, and node-root edges connecting each component.

    Each vector is compared with the candidates in its home cell (nearest centroid). It is a candidate (`offered`)
    in every cell it is replicated to, and in its home cell unless it belongs to the core.
    """
    centroids_bc = vectors.sparkSession.sparkContext.broadcast(
        fit_centroids(vectors, threshold, cells)
    )

    @F.arrow_udf("struct<home: int, offers: array<int>>")
    def assign_cells_udf(batch: pa.Array) -> pa.Array:
        return _assign_cells(batch, centroids_bc.value, threshold, cells.reach)

    assigned = vectors.withColumn("place", assign_cells_udf("embedding")).select(
        "node", "copies", "label", "embedding", "place.*"
    )
    cell_vectors = (
        materialise_as_parquet(assigned, "cells")
        .withColumn("number", F.explode(F.array_union(F.array("home"), "offers")))
        .withColumn(
            "cell", F.struct("label", F.size("embedding").alias("width"), "number")
        )
        .withColumns(
            {
                "resident": F.expr("number = home"),
                "offered": F.expr("array_contains(offers, number)"),
            }
        )
    )
    return _within_tiles(cell_vectors, threshold, cells).union(
        _link_core_members(cell_vectors.filter("NOT offered"))
    )


def _link_core_members(members: DataFrame) -> DataFrame:
    cores = members.groupBy("cell").agg(
        F.sum("copies").alias("total"), F.min("node").alias("root")
    )
    return join_hot_keys(members, cores, "cell").selectExpr(
        "node", "total - copies AS links", "root"
    )


def _within_tiles(present: DataFrame, threshold: float, cells: CellConfig) -> DataFrame:
    """Compute links per tile. A tile compares a subset of a cell's members (rows) and candidates (columns)."""
    tile_size = cells.block * cells.tile_blocks
    grids = present.groupBy("cell").agg(
        F.ceil(F.count_if("resident") / tile_size).alias("rows"),
        F.ceil(F.count_if("offered") / tile_size).alias("columns"),
    )
    # Most cells are a single tile. Materialise the rest so Spark can use a broadcast join when there are few of them.
    grids = materialise_as_parquet(grids.filter("rows != 1 OR columns != 1"), "grids")
    tiles_expr = """array_union(
        if(offered, transform(sequence(0, rows - 1), row -> struct(row, own_column AS column)), array()),
        if(resident, transform(sequence(0, columns - 1), column -> struct(own_row AS row, column)), array())
    )"""
    return (
        join_hot_keys(present, grids, "cell", "left")
        .fillna(1, ["rows", "columns"])
        .filter("rows > 0 AND columns > 0")
        .withColumns(
            {
                f"own_{axis}": F.pmod(F.xxhash64("node"), f"{axis}s")
                for axis in ("row", "column")
            }
        )
        .select("*", F.inline(F.expr(tiles_expr)))
        .selectExpr(
            *(
                "cell.*",
                "row",
                "column",
                "node",
                "copies",
                "embedding",
                "home",
                "offers",
            ),
            "resident AND row = own_row AS in_rows",
            "offered AND column = own_column AS in_columns",
        )
        .groupBy("label", "width", "number", "row", "column")
        .applyInArrow(
            lambda tile: _compute_tile_links(tile, threshold, cells.block),
            "node bigint, links bigint, root bigint",
        )
    )


def _compute_tile_links(tile: pa.Table, threshold: float, block: int) -> pa.Table:
    """Return a tile's link counts and spanning forest, rather than every matching pair."""
    nodes, duplicate_counts, home_cells = (
        tile[name].to_numpy().astype(np.int64) for name in ("node", "copies", "home")
    )
    candidate_cells = tile["offers"].combine_chunks()
    candidate_keys = (
        candidate_cells.flatten().to_numpy().astype(np.int64) * len(tile)
        + candidate_cells.value_parent_indices().to_numpy()
    )

    link_counts = np.zeros(len(tile), np.int64)
    forest = np.empty((2, 0), np.int64)
    for members, candidates in _iter_similar_pairs(tile, threshold, block):
        # Links are counted in a vector's home cell. Count a candidate's link here only if it isn't found there.
        is_one_way = ~np.isin(
            home_cells[candidates] * len(tile) + members, candidate_keys
        )
        np.add.at(link_counts, members, duplicate_counts[candidates])
        np.add.at(
            link_counts, candidates[is_one_way], duplicate_counts[members[is_one_way]]
        )
        forest = compute_spanning_edges(*np.hstack([forest, (members, candidates)]))

    roots, (children, parents) = nodes.copy(), forest
    roots[children] = nodes[parents]
    return pa.table([nodes, link_counts, roots], ["node", "links", "root"]).filter(
        (link_counts > 0) | (roots != nodes)
    )


def _iter_similar_pairs(
    tile: pa.Table, threshold: float, block: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the tile indices of linked (member, candidate) pairs, one block matrix product at a time."""
    unit_vectors = _normalize_vectors(
        tile["embedding"].combine_chunks(), tile["width"][0].as_py()
    )
    axis_indices = (
        np.flatnonzero(tile[mask_col].to_numpy())
        for mask_col in ("in_rows", "in_columns")
    )
    for rows, columns in product(
        *(
            np.split(indices, range(block, len(indices), block))
            for indices in axis_indices
        )
    ):
        row_idx, col_idx = np.nonzero(
            (unit_vectors[rows] @ unit_vectors[columns].T >= threshold)
            & (rows[:, None] != columns)
        )
        yield rows[row_idx], columns[col_idx]


def _assign_cells(
    vectors: pa.Array, centroids: np.ndarray, threshold: float, reach: float
) -> pa.Array:
    """Return each vector's home cell and the cells in which it is a comparison candidate."""
    half_angle = math.acos(np.clip(threshold, -1, 1)) / 2
    assignments = []
    squared_norms = (centroids**2).sum(axis=1)
    for _, scores in _iter_centroid_similarities(vectors, centroids):
        home_cells = scores.argmax(axis=1)
        best_scores = scores.max(axis=1)
        centroid_distances = np.sqrt(
            np.maximum(
                squared_norms[home_cells, None]
                + squared_norms
                - 2 * centroids[home_cells] @ centroids.T,
                0,
            )
            + _FLOAT_TOLERANCE
        )
        is_candidate = (
            best_scores[:, None] - scores
            <= (reach * math.sin(half_angle) + _FLOAT_TOLERANCE) * centroid_distances
        )
        is_candidate[np.arange(len(home_cells)), home_cells] = (
            best_scores < math.cos(half_angle) + _FLOAT_TOLERANCE
        )
        assignments += zip(
            home_cells.tolist(),
            (np.flatnonzero(row).tolist() for row in is_candidate),
            strict=True,
        )
    return pa.array(
        assignments, pa.struct({"home": pa.int32(), "offers": pa.list_(pa.int32())})
    )


def _select_dissimilar_vectors(
    vectors: pa.Array, dim: int, threshold: float
) -> np.ndarray:
    """Return, as unit-norm rows, the vectors whose cosine similarity to every earlier vector is below `threshold`."""
    unit_vectors = _normalize_vectors(vectors, dim)
    is_duplicate = []
    for _, scores in _iter_centroid_similarities(vectors, unit_vectors):
        is_duplicate.extend(
            np.tril(scores >= threshold, len(is_duplicate) - 1).any(axis=1)
        )
    return unit_vectors[~np.array(is_duplicate)]


def _sum_vectors_by_cell(
    batches: Iterable[pa.RecordBatch], centroids: Broadcast
) -> Iterator[pa.RecordBatch]:
    sums = np.zeros_like(centroids.value)
    for batch in batches:
        for unit_vectors, scores in _iter_centroid_similarities(
            batch["embedding"], centroids.value
        ):
            np.add.at(sums, scores.argmax(axis=1), unit_vectors)
    nonzero_indices = np.flatnonzero(sums)
    yield pa.record_batch(
        [nonzero_indices, sums.flat[nonzero_indices]], ["place", "sum"]
    )


def _iter_centroid_similarities(
    vectors: pa.Array, centroids: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    chunk_size = max(MAX_MATRIX_VALUES // max(centroids.shape), 1)
    for start in range(0, len(vectors), chunk_size):
        unit_vectors = _normalize_vectors(
            vectors.slice(start, chunk_size), centroids.shape[1]
        )
        yield unit_vectors, unit_vectors @ centroids.T


def _normalize_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """Return the vectors as unit-norm rows of a float64 matrix, zero-padded to `dim` columns."""
    matrix = np.zeros((len(vectors), dim))
    matrix[np.arange(dim) < vectors.value_lengths().to_numpy()[:, None]] = (
        vectors.flatten().to_numpy()
    )
    # Scale first to avoid overflow or underflow when squaring very large or very small components.
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
