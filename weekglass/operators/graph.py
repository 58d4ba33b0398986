"""Distributed connected components over an edge DataFrame, without collecting the graph to the driver."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weekglass.operators.joins import join_hot_keys
from weekglass.sources.scratch import materialise_as_parquet

_EDGE_COLUMNS = ("one", "other")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return (node, component) for each non-isolated node in an undirected two-column edge list.

    The component ID is the smallest node in the component.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component analysis", 2020):
    each node is mapped to the node with the lowest hash among itself and its neighbours. The graph shrinks
    by a constant factor per iteration, so even a long chain converges in O(log n) iterations, and a
    high-degree node needs only a partial min aggregation rather than an adjacency list.
    """
    root_mappings = []
    graph = _normalize_edges(edges)
    while not graph.isEmpty():
        endpoints = (
            F.struct(
                F.xxhash64(F.lit(len(root_mappings)), column).alias("rank"),
                F.col(column).alias("node"),
            )
            for column in _EDGE_COLUMNS
        )
        candidates = graph.select(
            F.explode(F.array(*_EDGE_COLUMNS)).alias("node"),
            F.least(*endpoints).alias("choice"),
        )
        mapping = materialise_as_parquet(
            candidates.groupBy("node").agg(F.min("choice")["node"].alias("root")),
            "merge",
        )
        root_mappings.append(mapping)
        contracted = graph.join(mapping.toDF("one", "near"), "one").join(
            mapping.toDF("other", "far"), "other"
        )
        graph = _normalize_edges(contracted.select("near", "far"))
    if not root_mappings:
        return graph.toDF("node", "component")

    roots = root_mappings.pop()
    for mapping in reversed(root_mappings):
        joined = mapping.join(roots.toDF("root", "final"), "root", "left")
        roots = joined.selectExpr("node", "coalesce(final, root) AS root")
    roots = materialise_as_parquet(roots, "roots")
    component_ids = roots.groupBy("root").agg(F.min("node").alias("component"))
    return join_hot_keys(roots, component_ids, "root").select("node", "component")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = (
        edges.toDF(*_EDGE_COLUMNS)
        .filter("one != other")
        .select(F.least(*_EDGE_COLUMNS), F.greatest(*_EDGE_COLUMNS))
    )
    return materialise_as_parquet(ordered.toDF(*_EDGE_COLUMNS).distinct(), "graph")
