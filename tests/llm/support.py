"""Helpers for building small test DataFrames. All text is synthetic."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string"
# Column names the operators use internally, added to test inputs to detect name collisions.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "size",
    "count",
    "start",
    "end",
    "spans",
    "shard",
    "fingerprint",
    "kept",
    "part",
    "a.b",
)


def table(spark, schema: str, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from tuples. Omitted trailing fields default to null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def documents(spark, rows: Iterable[tuple]) -> DataFrame:
    return with_conflicting_columns(table(spark, DOCUMENTS_SCHEMA, rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit("theirs").alias(name) for name in CONFLICTING_COLUMNS)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_random_text(
    seed: object, n_words: int, word_length_range: tuple[int, int] = (2, 8)
) -> str:
    """Return `n_words` space-separated random words, deterministic for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices("abcdefghé", k=rng.randint(*word_length_range)))
        for _ in range(n_words)
    )


def reference_component_ids(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def get_executed_plan(df: DataFrame, capsys) -> str:
    """Execute the DataFrame and return its final physical plan."""
    df.collect()
    capsys.readouterr()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]
