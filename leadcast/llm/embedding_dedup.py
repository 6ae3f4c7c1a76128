"""Near-duplicate embedding detection with collision-counting LSH (Huang et al., VLDB 2015).

Unit vectors are projected onto many random lines, and each projection is sorted. Two vectors
*collide* on a projection if one lies in the window centred on the other. Similar vectors collide on
most projections and dissimilar ones on few, so only pairs that reach a minimum collision count are
verified by cosine similarity. That minimum is a quantile of the binomial distribution at the
similarity threshold, which calibrates it to the target recall.

Counting collisions over the whole table would touch a fixed fraction of all pairs. Vectors are
therefore hashed into cells (LSH buckets) of roughly constant size by the signs of additional
projections, and projections are sorted within each cell. Hashing is repeated for as many rounds as
the recall requires. Each pair is assigned to the first round in which it shares a cell, so edges
are counted once without materializing the full edge list.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from statistics import NormalDist

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadcast.llm.arrays import as_lists, as_matrix
from leadcast.llm.frames import store
from leadcast.llm.linking import propagate_component_minima, forest_roots, assign_tiles
from leadcast.llm.vectors import is_finite
from leadcast.operators.skew import salted_join

# Window half-width, as a multiple of the distance between two unit vectors at the threshold.
_WINDOW_RATIO = 1.5
_QUERY_BATCH_SIZE = 128


@dataclass(frozen=True)
class EmbeddingDedupSettings:
    """Similarity threshold, target recall and LSH parameters for embedding deduplication.

    Attributes:
        recall: Probability of finding a pair exactly at the threshold. Higher for closer pairs.
        lines: Number of sorted projections. More projections leave fewer false positives to verify.
        cell_rows: Target rows per cell. Cells over twice this size are split across tasks.
    """

    min_cosine: float = 0.9
    recall: float = 0.999
    lines: int = 40
    cell_rows: int = 1024
    seed: int = 42

    def __post_init__(self) -> None:
        if not (
            0 < self.min_cosine < 1 and 0 < self.recall < 1 and 0 < self.lines < 256
        ):
            raise ValueError(
                "min_cosine and recall must be between 0 and 1, and lines below 256"
            )


@dataclass(frozen=True)
class CollisionPlan:
    """Search parameters that achieve the target recall.

    The allowed false-negative rate is split evenly between bucketing and collision counting.
    """

    settings: EmbeddingDedupSettings
    signs_per_deal: int
    deals: int
    half_window: float
    min_collisions: int

    @classmethod
    def calibrated(
        cls, vector_count: int, settings: EmbeddingDedupSettings
    ) -> CollisionPlan:
        """Build a plan calibrated for ``vector_count`` distinct vectors."""
        miss_rate = (1 - settings.recall) / 2
        num_bits = math.ceil(math.log2(max(vector_count / settings.cell_rows, 2)))
        same_cell_prob = (1 - math.acos(settings.min_cosine) / math.pi) ** num_bits
        num_rounds = math.ceil(math.log(miss_rate) / math.log(1 - same_cell_prob))

        n = settings.lines
        p_collision = 2 * NormalDist().cdf(_WINDOW_RATIO) - 1
        pmf = [
            math.comb(n, k) * p_collision**k * (1 - p_collision) ** (n - k)
            for k in range(n + 1)
        ]
        min_collisions = int(np.searchsorted(np.cumsum(pmf), miss_rate, "right"))
        half_window = _WINDOW_RATIO * math.sqrt(2 - 2 * settings.min_cosine)
        return cls(settings, num_bits, num_rounds, half_window, min_collisions)

    def project(self, unit_vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each unit vector's projections and its cell id in every hashing round."""
        num_lines = self.settings.lines
        shape = (unit_vectors.shape[1], num_lines + self.deals * self.signs_per_deal)
        # The matrix is sampled row by row, so zero-padding the vectors does not change the result.
        projected = unit_vectors @ np.random.default_rng(
            self.settings.seed
        ).standard_normal(shape)
        sign_bits = (
            projected[:, num_lines:].reshape(-1, self.deals, self.signs_per_deal) > 0
        )
        signatures = sign_bits @ (1 << np.arange(self.signs_per_deal))
        return projected[:, :num_lines], signatures * self.deals + np.arange(self.deals)


def embedding_classes(
    embeddings: DataFrame,
    settings: EmbeddingDedupSettings = EmbeddingDedupSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Cluster near-duplicates and return each id with ``n_links``, ``component_id`` and ``kept``.

    ``n_links`` counts the other rows found with a cosine similarity (in double precision) at or
    above the threshold. ``component_id`` is the smallest id in the row's connected component,
    including its own, and ``kept`` is true if the row has that id.

    Vectors that are null, empty or zero, or that contain a null or non-finite element, match
    nothing. Shorter vectors are zero-padded. Every row is returned, and duplicate rows match each
    other. A null id never identifies a component, and its row is kept only if the component has no
    non-null id.
    """
    vector = F.col(vector_column)
    is_valid = is_finite(vector) & F.exists(vector, lambda x: x != 0)
    # Exact duplicates collapse into one node, keyed by a 128-bit hash.
    node = F.struct(
        F.xxhash64(vector).alias("high"), F.xxhash64(F.lit(1), vector).alias("low")
    )
    rows = embeddings.select(
        F.col(id_column).alias("id"),
        F.when(is_valid, node).alias("node"),
        vector.alias("vector"),
    )
    nodes = store(
        rows.dropna(subset="node")
        .groupBy("node")
        .agg(
            F.first("vector").alias("vector"),
            F.count("*").alias("count"),
            F.min("id").alias("component_id"),
        )
    )
    matches = store(
        _search_tiles(nodes, CollisionPlan.calibrated(nodes.count(), settings))
    )
    edges = matches.select(F.col("node").alias("a"), F.col("root").alias("b"))
    neighbour_counts = matches.groupBy("node").agg(
        F.sum("neighbours").alias("neighbours")
    )
    node_stats = (
        nodes.drop("vector")
        .join(neighbour_counts, "node", "left")
        .fillna(0, "neighbours")
    )
    components = propagate_component_minima(node_stats, edges, ["component_id"])

    component_id = F.coalesce("component_id", "id")
    return salted_join(rows, components, ["node"], "left", ["id"], counts=nodes).select(
        F.col("id").alias(id_column),
        F.coalesce(F.col("neighbours") + F.col("count") - 1, F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("id")).alias("kept"),
    )


def count_collisions(
    queries: np.ndarray, targets: np.ndarray, half_window: float
) -> np.ndarray:
    """Count the projections (columns) on which each target lies within each query's window."""
    rank_type = np.min_scalar_type(len(targets))
    windows = []
    for centres, positions in zip(queries.T, targets.T):
        order = np.argsort(positions)
        ranks = np.empty(len(targets), rank_type)
        ranks[order] = np.arange(len(targets))
        starts = positions[order].searchsorted(centres - half_window, "left")
        sizes = positions[order].searchsorted(centres + half_window, "right") - starts
        windows.append(
            (ranks, starts.astype(rank_type)[:, None], sizes.astype(rank_type)[:, None])
        )

    counts = np.zeros((len(queries), len(targets)), np.uint8)
    for batch_start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = slice(batch_start, batch_start + _QUERY_BATCH_SIZE)
        for ranks, starts, sizes in windows:
            # Unsigned underflow makes a rank before the window exceed the window size.
            counts[batch] += (ranks - starts[batch] < sizes[batch]).view(np.uint8)
    return counts


def _normalise_vectors(vectors: pa.ListArray | pa.ChunkedArray) -> np.ndarray:
    matrix = as_matrix(vectors).astype(float)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _search_tiles(nodes: DataFrame, plan: CollisionPlan) -> DataFrame:
    """Return each matched ``node`` with its ``neighbours`` count and ``root``, per tile."""

    @F.arrow_udf("array<long>")
    def assign_cells(vectors: pa.Array) -> pa.Array:
        _, cells = plan.project(_normalise_vectors(vectors))
        return as_lists(cells.ravel(), [plan.deals] * len(cells))

    def search_tile(tile: pa.Table) -> pa.Table:
        left, right = _linked_pairs(tile, plan)
        endpoints = np.r_[left, right]
        weights = tile["count"].to_numpy()[np.r_[right, left]]
        neighbour_counts = np.bincount(endpoints, weights, len(tile)).astype(np.int64)
        roots = tile["node"].take(forest_roots(len(tile), left, right))
        result = pa.table(
            {"node": tile["node"], "root": roots, "neighbours": neighbour_counts}
        )
        return result.filter(neighbour_counts > 0)

    entries = nodes.select(
        "node", "count", "vector", F.explode(assign_cells("vector")).alias("cell")
    )
    tiles = assign_tiles(
        entries, entries.groupBy("cell").count(), 2 * plan.settings.cell_rows
    )
    node_type = nodes.schema["node"].dataType.simpleString()
    schema = f"node {node_type}, root {node_type}, neighbours long"
    return tiles.groupBy("cell", "tile").applyInArrow(search_tile, schema)


def _linked_pairs(tile: pa.Table, plan: CollisionPlan) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of the verified pairs assigned to this tile."""
    unit_vectors = _normalise_vectors(tile["vector"])
    side = tile["side"].to_numpy()
    positions, cells = plan.project(unit_vectors)
    left = np.flatnonzero(side <= 0)
    right = np.flatnonzero(side >= 0)

    mask = (
        count_collisions(positions[left], positions[right], plan.half_window)
        >= plan.min_collisions
    )
    if not side.any():
        mask = np.triu(mask, 1)
    rows, columns = mask.any(axis=1), mask.any(axis=0)
    left = left[rows]
    right = right[columns]
    mask = mask[rows][:, columns]
    for earlier_round in range(tile["cell"][0].as_py() % plan.deals):
        mask &= cells[left, earlier_round, None] != cells[right, earlier_round]
    mask &= unit_vectors[left] @ unit_vectors[right].T >= plan.settings.min_cosine
    left_indices, right_indices = np.nonzero(mask)
    return left[left_indices], right[right_indices]
