"""Cluster duplicate candidates without materializing all pairs in a group.

Candidates are bucketed into *cells*. Oversized cells are split into *tiles* of bounded size, each
task reduces the edges it finds to a spanning forest, and connected components merges the forests.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadcast.llm.frames import store
from leadcast.operators.components import connected_components
from leadcast.operators.skew import lookup_join, salted_join


def assign_tiles(
    entries: DataFrame, cell_counts: DataFrame, block_rows: int
) -> DataFrame:
    """Assign the ``node`` entries of each ``cell`` to tiles, so each pair is compared exactly once.

    A cell is hashed into blocks of about ``block_rows`` rows, with one ``tile`` per block and one
    per pair of blocks. ``side`` is 0 in a single-block tile, and -1 or 1 to identify the block in a
    two-block tile. Missing or inaccurate ``cell_counts`` hurt performance but never drop a pair.
    """
    block_counts = cell_counts.select(
        "cell", F.ceil(F.col("count") / block_rows).alias("blocks")
    )
    joined = lookup_join(
        entries, block_counts.filter("blocks > 1"), ["cell"], "left", ["node"]
    )
    num_blocks = F.coalesce("blocks", F.lit(1))
    block = F.pmod(F.xxhash64("cell", "node"), num_blocks)
    other_block = F.col("other")
    return joined.withColumn(
        "other", F.explode(F.sequence(F.lit(0), num_blocks - 1))
    ).select(
        *entries.columns,
        F.xxhash64(
            "cell", F.least(block, other_block), F.greatest(block, other_block)
        ).alias("tile"),
        F.signum(block - other_block).cast("byte").alias("side"),
    )


def forest_roots(num_nodes: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Map each node from 0 to ``num_nodes - 1`` to the smallest node in its connected component."""
    roots = np.arange(num_nodes)
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[left] != roots[right]
        left = roots[left[is_unmerged]]
        right = roots[right[is_unmerged]]
    return roots


def propagate_component_minima(
    nodes: DataFrame, edges: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Set each of ``columns`` to its minimum per connected component and materialize the result.

    Args:
        nodes: One row per ``node``.
        edges: Undirected edges between the nodes ``a`` and ``b``.
    """
    connected = store(
        nodes.select("node", *columns).join(connected_components(edges), "node")
    )
    min_struct = F.struct(*(F.min(name).alias(name) for name in columns)).alias("least")
    minima = store(connected.groupBy("component").agg(min_struct))
    members = salted_join(connected, minima, ["component"], "inner", ["node"]).select(
        "node", "least"
    )
    updates = {name: F.coalesce(F.col("least")[name], name) for name in columns}
    return store(nodes.join(members, "node", "left").withColumns(updates).drop("least"))
