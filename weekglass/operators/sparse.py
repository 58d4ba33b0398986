"""Selected inversion of a sparse matrix stored in coordinate (COO) format as (row, col, value)."""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekglass.sources.scratch import materialise_as_parquet

BLOCK_SIZE = 512


class _EliminationStep(NamedTuple):
    """One step's A, inv(A_EE), A_RE inv(A_EE) and inv(A_EE) A_ER, for eliminated states E and remaining states R."""

    entries: DataFrame
    inverse: DataFrame
    lower: DataFrame
    upper: DataFrame


def selected_inverse(matrix: DataFrame, block_size: int = BLOCK_SIZE) -> DataFrame:
    """Compute the inverse of a diagonally dominant matrix at (col, row) for each stored entry (row, col).

    Uses block elimination followed by Takahashi's recurrence (Erisman and Tinney, "On computing certain elements
    of the inverse of a sparse matrix", 1975). Each step eliminates blocks of low-degree states in parallel, one
    block per task, leaving high-degree states until last. Only the original entries and fill-in are stored, and
    the result is exact up to rounding. Add an explicit zero to request an entry without affecting the others.
    """
    steps = []
    while not (matrix := materialise_as_parquet(matrix, "matrix")).isEmpty():
        blocks = _find_independent_blocks(matrix, block_size)
        entries = matrix.join(blocks.toDF("row", "row_block"), "row", "left")
        entries = materialise_as_parquet(
            entries.join(blocks.toDF("col", "col_block"), "col", "left"), "entries"
        )
        inverse = materialise_as_parquet(
            _invert_blocks(entries.filter("row_block = col_block")), "inverse"
        )
        lower = _multiply(_select_submatrix(entries, False, True), inverse)
        steps.append(
            _EliminationStep(
                entries,
                inverse,
                lower,
                _multiply(inverse, _select_submatrix(entries, True, False)),
            )
        )
        matrix = _subtract(
            _select_submatrix(entries, False, False),
            _multiply(lower, _select_submatrix(entries, True, False)),
        )

    result = matrix
    for entries, inverse, lower, upper in reversed(steps):
        result_er = _negate(_multiply_masked(_transpose(lower), upper, result))
        result_re_transposed = _negate(
            _multiply_masked(
                _select_submatrix(entries, True, False),
                _transpose(lower),
                _transpose(result),
            )
        )
        mask = _transpose(_select_submatrix(entries, True, True))
        result_ee = _subtract(
            inverse.join(mask, ["row", "col"], "left_semi"),
            _multiply_masked(mask, result_er, lower),
        )
        result = materialise_as_parquet(
            result.union(result_er)
            .union(_transpose(result_re_transposed))
            .union(result_ee),
            "inverse",
        )
    return result


def _find_independent_blocks(matrix: DataFrame, block_size: int) -> DataFrame:
    """Return (state, block) for states with no neighbour in an earlier block, ordering blocks by ascending degree."""
    edges = matrix.union(_transpose(matrix)).selectExpr(
        "row AS state", "col AS neighbour"
    )
    degrees = edges.groupBy("state").count()
    partitioned = degrees.repartitionByRange(
        math.ceil(degrees.count() / block_size), "count", F.xxhash64("state")
    )
    blocks = materialise_as_parquet(
        partitioned.select("state", F.spark_partition_id().alias("block")), "blocks"
    )
    min_neighbour_blocks = (
        edges.join(blocks.toDF("neighbour", "block"), "neighbour")
        .groupBy("state")
        .agg(F.min("block"))
    )
    return blocks.join(min_neighbour_blocks.toDF("state", "block"), ["state", "block"])


def _invert_blocks(entries: DataFrame) -> DataFrame:
    def invert_block(block: pa.Table) -> pa.Table:
        states, indices = np.unique(
            [block["row"].to_numpy(), block["col"].to_numpy()], return_inverse=True
        )
        dense = np.zeros((len(states), len(states)))
        dense[tuple(indices.reshape(2, -1))] = block["value"].to_numpy()
        inverse = np.linalg.inv(dense)
        rows, columns = np.nonzero(inverse)
        return pa.table(
            {
                "row": states[rows],
                "col": states[columns],
                "value": inverse[rows, columns],
            }
        )

    return entries.groupBy("row_block").applyInArrow(
        invert_block, "row bigint, col bigint, value double"
    )


def _select_submatrix(
    entries: DataFrame, row_eliminated: bool, col_eliminated: bool
) -> DataFrame:
    in_submatrix = (F.isnotnull("row_block") == row_eliminated) & (
        F.isnotnull("col_block") == col_eliminated
    )
    return entries.filter(in_submatrix).select("row", "col", "value")


def _transpose(matrix: DataFrame) -> DataFrame:
    return matrix.selectExpr("col AS row", "row AS col", "value")


def _negate(matrix: DataFrame) -> DataFrame:
    return matrix.selectExpr("row", "col", "-value AS value")


def _subtract(left: DataFrame, right: DataFrame) -> DataFrame:
    return (
        left.union(_negate(right))
        .groupBy("row", "col")
        .agg(F.sum("value").alias("value"))
    )


def _multiply(left: DataFrame, right: DataFrame) -> DataFrame:
    return _sum_products(
        left.toDF("row", "via", "one").join(right.toDF("via", "col", "other"), "via")
    )


def _multiply_masked(mask: DataFrame, left: DataFrame, right: DataFrame) -> DataFrame:
    terms = mask.select("row", "col").join(left.toDF("row", "via", "one"), "row")
    return _sum_products(terms.join(right.toDF("via", "col", "other"), ["via", "col"]))


def _sum_products(terms: DataFrame) -> DataFrame:
    return terms.groupBy("row", "col").agg(F.expr("sum(one * other) AS value"))
