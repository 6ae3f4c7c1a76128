"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each pass maps every node to the node with the lowest hash among itself and its neighbours. The
graph shrinks by a constant factor regardless of topology, so even a very long chain needs only
O(log n) passes, each cheaper than the last. Passes repeat until no edges remain. Each pass is
materialized, so losing an executor costs at most one pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadcast.operators.skew import salted_join
from leadcast.session import materialize

# Reusing the seed across passes lets a hub with the lowest local hash absorb all its neighbours.
PASSES_PER_HASH = 3


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` that has an edge, with a representative node as its ``component`` ID.

    Args:
        edges: Undirected edges between ``a`` and ``b``, which may be of any orderable type.
            Edges are deduplicated. Self-loops and edges with a null endpoint are ignored.
    """
    mappings: list[DataFrame] = []
    edges = materialize(_normalize_edges(edges))
    while not (mappings and edges.isEmpty()):
        mapping = materialize(
            _find_merge_targets(edges, seed=len(mappings) // PASSES_PER_HASH)
        )
        for endpoint, other_endpoint in (("a", "b"), ("b", "a")):
            degrees = mapping.select(F.col("node").alias(endpoint), "count")
            edges = _relabel_nodes(edges, endpoint, mapping, other_endpoint, degrees)
        edges = materialize(_normalize_edges(edges))
        mappings.append(mapping.drop("count"))

    components = mappings.pop()
    for mapping in reversed(mappings):
        components = materialize(
            _relabel_nodes(mapping, "component", components, "node")
        )
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    valid_edges = edges.filter(F.col("a") != F.col("b"))
    return valid_edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    ).distinct()


def _find_merge_targets(edges: DataFrame, seed: int) -> DataFrame:
    hashed_endpoints = [
        F.struct(
            F.xxhash64(F.lit(seed), endpoint).alias("draw"),
            F.col(endpoint).alias("target"),
        )
        for endpoint in ("a", "b")
    ]
    candidates = edges.withColumns(
        {"node": F.explode(F.array("a", "b")), "offer": F.least(*hashed_endpoints)}
    )
    return candidates.groupBy("node").agg(
        F.min("offer")["target"].alias("component"), F.count("*").alias("count")
    )


def _relabel_nodes(
    df: DataFrame,
    column: str,
    mapping: DataFrame,
    salt_column: str,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Replace each node in ``column`` with its component ID, leaving unmapped nodes unchanged."""
    lookup_df = mapping.select(
        F.col("node").alias(column), F.col("component").alias("_new")
    )
    joined_df = salted_join(
        df, lookup_df, [column], "left", [salt_column], counts=key_counts
    )
    return joined_df.withColumn(column, F.coalesce("_new", column)).select(*df.columns)
