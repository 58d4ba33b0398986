"""Helpers that ensure an expensive expression, such as a JSON parse, is evaluated only once per row."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bind(expr: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(expr)`, evaluating `expr` only once. Spark does no subexpression elimination inside lambdas."""
    return F.get(F.transform(F.array(expr), func), 0)


def with_pushdown_barrier(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add a column like `withColumn`, but block predicate pushdown so later filters reuse the computed value.

    Spark pushes a filter through a projection by inlining the projected expression at every reference,
    which compounds over several steps. It doesn't push filters through a generator.
    """
    return df.withColumn(col_name, F.explode(F.array(expr)))
