"""Histogram-based gradient boosting on sparse vectors, with histograms aggregated by Spark.

Each feature is discretized into a few bins, and a row is stored only where it falls outside the
feature's default bin. The cost of a pass therefore scales with the stored entries, not the number
of features. All sums are integers, so a fit does not depend on row order or partitioning, and only
the smaller child of a split needs aggregating: histogram subtraction gives its sibling exactly.
"""

from __future__ import annotations

import pickle
import sys
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadcast.models.sampling import ClassSizes
from leadcast.operators.skew import task_count

# Every level of every tree is one pass over the rows, so small inputs run best on few tasks.
_ROWS_PER_TASK = (100_000, 5_000_000)
_ROWS_PER_BLOCK = 50_000
# Scores are re-cached after this many trees. In between, each pass reapplies the pending trees.
_TREES_PER_CACHE = 5

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class HistogramSplit(NamedTuple):
    """A split on the feature at ``position``, with ``border`` as its threshold.

    ``cells`` is the bin range on the side without the default bin, and ``is_high`` is true if that
    is the right (higher-valued) side.
    """

    position: int
    border: float
    cells: tuple[int, int]
    is_high: bool


class FittedTree(NamedTuple):
    """The splits per level and the leaf log-odds, left to right. None marks an unsplit node."""

    levels: Sequence[Sequence[HistogramSplit | None]]
    values: np.ndarray


@dataclass(frozen=True)
class RowBlock:
    """A block of rows indexed by bin. Bin ``cells[i]`` has ``rows[starts[i] : starts[i + 1]]``."""

    cells: np.ndarray
    starts: np.ndarray
    rows: np.ndarray
    scores: np.ndarray
    labels: np.ndarray | None

    def nodes(self, levels: Sequence[Sequence[HistogramSplit | None]]) -> np.ndarray:
        """Return the index of the node that each row reaches after the given levels."""
        nodes = np.zeros(len(self.scores), np.intp)
        for splits in levels:
            left_ids = np.cumsum([0, *(2 if split else 1 for split in splits[:-1])])
            children = (
                left_ids + [bool(split and not split.is_high) for split in splits]
            ).take(nodes)
            for node, split in enumerate(splits):
                if split:
                    row_ids = self.rows[
                        slice(*self.starts[self.cells.searchsorted(split.cells)])
                    ]
                    children[row_ids.compress(nodes.take(row_ids) == node)] = (
                        left_ids[node] + split.is_high
                    )
            nodes = children
        return nodes

    def after(self, trees: Iterable[FittedTree]) -> RowBlock:
        """Return a copy of this block with the predictions of ``trees`` added to its scores."""
        predictions = (tree.values.take(self.nodes(tree.levels)) for tree in trees)
        return replace(self, scores=sum(predictions, self.scores))

    def only(self, mask: np.ndarray) -> RowBlock:
        """Filter the block by a boolean mask, preserving row order."""
        if mask.all():
            return self
        row_ids = np.flatnonzero(mask)
        entry_ids = np.flatnonzero(mask.take(self.rows))
        new_row_ids = np.empty(len(mask), self.rows.dtype)
        new_row_ids[row_ids] = np.arange(len(row_ids))
        starts = entry_ids.searchsorted(self.starts)
        rows = new_row_ids.take(self.rows.take(entry_ids))
        return RowBlock(
            self.cells,
            starts,
            rows,
            self.scores.take(row_ids),
            self.labels.take(row_ids),
        )

    @property
    def margins(self) -> np.ndarray:
        """The log-odds of each row's true class."""
        return self.scores * (2 * self.labels - 1)


@dataclass(frozen=True)
class BinLayout:
    """The bins of all features, concatenated into one flat index.

    Attributes:
        borders: Each bin's inclusive upper bound.
        firsts: The offset of each feature's first bin, followed by the total number of bins.
        common: Each feature's default bin. This is the bin of its most frequent value, or the bin
            of 0 if some vectors omit the feature.
    """

    borders: np.ndarray
    firsts: np.ndarray
    common: np.ndarray

    def block(
        self, vectors: pa.StructArray, labels: np.ndarray | None = None
    ) -> RowBlock:
        """Bin sparse vectors into a block, with scores initialized to 0."""
        indices = vectors.field("indices")
        positions = indices.flatten().to_numpy()
        rows = np.repeat(np.arange(len(vectors)), indices.value_lengths().to_numpy())
        bins = self._cells(positions, vectors.field("values").flatten().to_numpy())
        non_default = np.flatnonzero(bins != self.common[positions])
        non_default = non_default[_stable_argsort(bins[non_default])]
        starts = np.flatnonzero(np.diff(bins[non_default], prepend=-1))
        return RowBlock(
            bins[non_default[starts]],
            np.r_[starts, len(non_default)],
            rows[non_default].astype(np.min_scalar_type(len(vectors))),
            np.zeros(len(vectors)),
            labels,
        )

    @property
    def positions(self) -> np.ndarray:
        """The feature index of each bin."""
        return np.repeat(np.arange(len(self.common)), np.diff(self.firsts))

    def _cells(self, positions: np.ndarray, values: np.ndarray) -> np.ndarray:
        """Return each value's bin index, searching only the borders of its own feature."""
        order = _stable_argsort(positions)
        sizes = np.bincount(positions)
        bins = np.empty(len(values), np.intp)
        ends = np.cumsum(sizes)
        for position in np.flatnonzero(sizes):
            entry_ids = order[ends[position] - sizes[position] : ends[position]]
            start, end = self.firsts[position : position + 2]
            bins[entry_ids] = start + self.borders[start : end - 1].searchsorted(
                values.take(entry_ids)
            )
        return bins


@dataclass(frozen=True)
class Ensemble:
    """Gradient-boosted trees. Inputs need a ``vector`` column with the layout used in training."""

    grid: BinLayout
    class_weights: np.ndarray
    trees: Sequence[FittedTree]

    def transform(self, rows: DataFrame, tree_counts: Sequence[int] = ()) -> DataFrame:
        """Return one scored row per input row and ``tree_count``, using all trees by default.

        As in ``pyspark.ml``, the added ``rawPrediction`` holds half the log-odds of each class.
        """
        counts = list(tree_counts) or [len(self.trees)]

        @F.arrow_udf("array<double>")
        def compute_staged_scores(vectors: pa.Array) -> pa.Array:
            block = self.grid.block(vectors)
            applied_count = 0
            scores = {}
            for count in sorted(counts):
                block = block.after(self.trees[applied_count:count])
                applied_count = count
                scores[count] = block.scores
            flat_scores = np.column_stack([scores[count] for count in counts]).ravel()
            offsets = np.arange(0, len(flat_scores) + 1, len(counts), dtype=np.int32)
            return pa.ListArray.from_arrays(offsets, flat_scores)

        half_log_odds = F.col("_score") / 2
        stages = F.posexplode_outer(compute_staged_scores(_entries(rows))).alias(
            "_at", "_score"
        )
        return rows.select("*", stages).select(
            *rows.columns,
            F.lit(counts)[F.col("_at")].alias("tree_count"),
            F.array(-half_log_odds, half_log_odds).alias("rawPrediction"),
        )

    def losses(self, rows: DataFrame) -> list[float]:
        """Return the weighted mean log loss after each tree."""

        def sum_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for block in _build_blocks(batches, self.grid):
                weights = self.class_weights[block.labels]
                sums = []
                for tree in self.trees:
                    block = block.after([tree])
                    sums.append((weights * np.logaddexp(0, -block.margins)).sum())
                total_weights = np.full(len(sums), weights.sum())
                yield pa.record_batch(
                    {"tree": range(len(sums)), "loss": sums, "weight": total_weights}
                )

        # Decimal sums are order-independent, so trees that change no scores give identical losses.
        loss, weight = (
            F.sum(F.col(name).cast("decimal(38, 18)")).cast("double")
            for name in ("loss", "weight")
        )
        mean_losses = (
            rows.select(_entries(rows), "is_action")
            .mapInArrow(sum_losses, "tree long, loss double, weight double")
            .groupBy("tree")
            .agg(loss / weight)
        )
        return [mean for _, mean in sorted(mean_losses.collect())]


def learn_grid(
    rows: DataFrame, width: int, sizes: ClassSizes, max_bins: int
) -> BinLayout:
    """Compute at most ``max_bins`` weighted quantile bins per feature, using all rows."""
    weights = np.array(sizes.weights)
    class_counts = np.array(sizes)

    def bin_feature(value_counts: pa.Table) -> pa.Table:
        values = value_counts["values"].to_numpy()
        counts = np.column_stack([value_counts["negatives"], value_counts["positives"]])
        implicit_zeros = class_counts - counts.sum(axis=0)
        if implicit_zeros.any():
            values = np.r_[values, 0.0]
            counts = np.vstack([counts, implicit_zeros])
        values, inverse = np.unique(values, return_inverse=True)
        mode = values[np.bincount(inverse, counts.sum(axis=1)).argmax()]
        borders = _compute_bin_borders(
            values, np.bincount(inverse, counts @ weights), max_bins
        )
        default_bin = borders.searchsorted(0.0 if implicit_zeros.any() else mode)
        return pa.table(
            {
                "position": value_counts["indices"][:1],
                "borders": [borders],
                "common": [default_bin],
            }
        )

    label = F.col("is_action")
    feature_bins = (
        rows.select(_entries(rows), label)
        .select("entries.*", label)
        .select(F.inline(F.arrays_zip("indices", "values")), label)
        .groupBy("indices", "values")
        .agg(
            F.count_if(label == 0).alias("negatives"),
            F.count_if(label == 1).alias("positives"),
        )
        .groupBy("indices")
        .applyInArrow(bin_feature, "position int, borders array<double>, common long")
    )
    borders = [[np.inf]] * width
    default_bins = np.zeros(width, int)
    for row in feature_bins.collect():
        borders[row.position], default_bins[row.position] = row.borders, row.common
    offsets = np.cumsum([0, *map(len, borders)])
    return BinLayout(np.concatenate(borders), offsets, offsets[:-1] + default_bins)


def fit_boosted_trees(
    rows: DataFrame,
    grid: BinLayout,
    sizes: ClassSizes,
    tree_count: int,
    depth: int,
    step_size: float,
    fits_at_once: int = 1,
) -> Ensemble:
    """Fit the first regression tree to labels of -1 and 1, and each later tree to the gradient.

    Args:
        fits_at_once: Number of concurrent fits sharing the cores. If each fit ran one task per core
            in every pass, task startup would take longer than processing the rows.
    """
    if tree_count < 1 or depth < 0 or not 0 < step_size <= 1:
        raise ValueError(
            "A fit needs a tree or more, a depth from 0 and a step size in (0, 1]"
        )
    weights = np.array(sizes.weights)
    # Gradients are at most 4, so in this fixed-point unit their sum over all rows fits in 63 bits.
    unit = 2.0 ** (sum(sizes).bit_length() - 60)
    blocks_rdd = _spread_blocks(rows, grid, sum(sizes), fits_at_once)
    cached = [blocks_rdd.persist(StorageLevel.MEMORY_AND_DISK)]
    trees, pending_trees = [], []
    try:
        for _ in range(tree_count):
            if len(pending_trees) == _TREES_PER_CACHE:
                scored, pending_trees = (
                    cached[-1].map(partial(_apply_trees, trees=pending_trees)),
                    [],
                )
                cached.append(scored.persist(StorageLevel.MEMORY_AND_DISK))
            aggregate = partial(
                _summed_nodes, cached[-1], pending_trees, len(grid.borders) + 1, unit
            )
            sums = aggregate([], [0])
            splits, leaves = _find_best_splits(
                sums, grid, weights, unit, may_split=depth > 0
            )
            levels = [splits]
            while len(levels) < depth:
                sums = _derive_child_histograms(
                    sums, splits, partial(aggregate, levels)
                )
                splits, leaves = _find_best_splits(
                    sums, grid, weights, unit, may_split=True
                )
                levels = [*levels, splits]
            # At scores of 0 the gradient is twice the label, as log-odds are twice a tree's value.
            scale = 2 * step_size if trees else 1.0
            trees.append(FittedTree(levels, scale * np.array(leaves)))
            pending_trees = [*pending_trees, trees[-1]]
            if len(cached) > 1:
                cached.pop(0).unpersist()
    finally:
        for blocks in cached:
            blocks.unpersist()
    return Ensemble(grid, weights, trees)


def _entries(rows: DataFrame) -> Column:
    """Extract ``indices`` and ``values`` from ``vector``, a struct or a ``pyspark.ml`` vector."""
    is_struct = isinstance(rows.schema["vector"].dataType, StructType)
    vector = F.col("vector") if is_struct else F.unwrap_udt("vector")
    return vector.dropFields("type", "size").alias("entries")


def _stable_argsort(numbers: np.ndarray) -> np.ndarray:
    """Argsort in the narrowest dtype, since a stable sort takes linear time up to 16 bits."""
    return np.argsort(
        numbers.astype(np.min_scalar_type(numbers.max(initial=0))), kind="stable"
    )


def _compute_bin_borders(
    values: np.ndarray, weights: np.ndarray, max_bins: int
) -> np.ndarray:
    """Return bin upper bounds: the midpoints between sorted values, followed by infinity.

    With more than ``max_bins`` values, only the midpoints nearest the weighted quantiles are kept.
    """
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) > max_bins:
        cum_weights = np.cumsum(weights).tolist()
        step = weights.sum() / max_bins
        selected = []
        for i in range(len(midpoints)):
            target = step * (len(selected) + 1)
            if abs(cum_weights[i] - target) < abs(cum_weights[i + 1] - target):
                selected.append(i)
        midpoints = midpoints[selected]
    return np.r_[midpoints, np.inf]


def _build_blocks(
    batches: Iterable[pa.RecordBatch], grid: BinLayout
) -> Iterator[RowBlock]:
    batches = (batch for batch in batches if batch.num_rows)
    for first_batch in batches:
        buffer = [first_batch]
        while sum(map(len, buffer)) < _ROWS_PER_BLOCK and (
            next_batch := next(batches, None)
        ):
            buffer.append(next_batch)
        table = pa.Table.from_batches(buffer)
        labels = table["is_action"].to_numpy().astype(np.int8)
        yield grid.block(table["entries"].combine_chunks(), labels)


def _spread_blocks(
    rows: DataFrame, grid: BinLayout, row_count: int, fits_at_once: int = 1
) -> RDD[dict]:
    """Build and repartition row blocks, as dicts so that the class code is not cached with them."""

    def serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _build_blocks(batches, grid):
            yield pa.record_batch({"block": [pickle.dumps(vars(block))]})

    return (
        rows.select(_entries(rows), "is_action")
        .mapInArrow(serialize_blocks, "block binary")
        .repartition(task_count(rows, row_count, *_ROWS_PER_TASK, fits_at_once))
        .rdd.map(lambda row: pickle.loads(row.block))
    )


def _apply_trees(fields: dict, trees: Sequence[FittedTree]) -> dict:
    return vars(RowBlock(**fields).after(trees))


def _derive_child_histograms(
    sums: np.ndarray,
    splits: Sequence[HistogramSplit | None],
    aggregate: Callable[[list[int]], np.ndarray],
) -> np.ndarray:
    """Compute the next level's histograms by histogram subtraction.

    Only each split's smaller child is aggregated; its sibling is the parent minus that child.
    """
    parents = []
    smaller_children = []
    larger_children = []
    for node, split in enumerate(splits):
        if split:
            side_count = sums[node, :2, slice(*split.cells)].sum()
            total = sums[node, :2, -1].sum()
            smaller_side = int(split.is_high == (2 * side_count <= total))
            smaller_children.append(len(parents) + smaller_side)
            larger_children.append(len(parents) + 1 - smaller_side)
        parents += [node] * (2 if split else 1)
    child_sums = sums[parents]
    if smaller_children:
        child_sums[smaller_children] = aggregate(smaller_children)
        child_sums[larger_children] -= child_sums[smaller_children]
    return child_sums


def _summed_nodes(
    blocks: RDD[dict],
    trees: Sequence[FittedTree],
    width: int,
    unit: float,
    levels: Sequence[Sequence[HistogramSplit | None]],
    nodes: list[int],
) -> np.ndarray:
    """Sum the results of :func:`_build_histograms` across all partitions in one pass."""
    sums = np.zeros((len(nodes), 4, width), np.int64)
    build_histograms = partial(
        _build_histograms,
        trees=trees,
        levels=levels,
        nodes=nodes,
        width=width,
        unit=unit,
    )
    for indices, partition_sums in blocks.mapPartitions(build_histograms).collect():
        sums.ravel()[indices] += partition_sums
    return sums


def _build_histograms(
    blocks: Iterable[dict],
    trees: Sequence[FittedTree],
    levels: Sequence[Sequence[HistogramSplit | None]],
    nodes: list[int],
    width: int,
    unit: float,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield histograms for ``nodes``: per-class row counts, then per-class gradient magnitudes.

    The last bin belongs to no feature and holds the node's totals. Zero sums are omitted.
    """
    sums = np.zeros(len(nodes) * 4 * width, np.int64)
    node_offsets = np.full(max(nodes) + 2, -1)
    node_offsets[nodes] = np.arange(len(nodes)) * 4 * width
    for fields in blocks:
        block = RowBlock(**fields)
        offsets = node_offsets.take(block.nodes(levels), mode="clip")
        block = block.only(offsets >= 0).after(trees)
        offsets = offsets.compress(offsets >= 0)
        scaled_gradients = 4 / unit / (1 + np.exp(np.minimum(block.margins, 700)))
        gradients = np.rint(scaled_gradients).astype(np.int64)
        offsets = offsets + block.labels.astype(np.intp) * width
        rows = block.rows.astype(np.intp)
        indices = offsets.take(rows) + np.repeat(block.cells, np.diff(block.starts))
        for slots, increments in (
            (indices, gradients.take(rows)),
            (offsets + width - 1, gradients),
        ):
            np.add.at(sums, slots, 1)
            np.add.at(sums[2 * width :], slots, increments)
    indices = np.flatnonzero(sums)
    yield indices.astype(np.min_scalar_type(len(sums))), sums[indices]


def _find_best_splits(
    sums: np.ndarray, grid: BinLayout, weights: np.ndarray, unit: float, may_split: bool
) -> tuple[list[HistogramSplit | None], list[float]]:
    """Return each node's best split and the mean gradients of the resulting nodes.

    The best split maximizes variance reduction, with ties going to the first candidate.
    """

    def compute_weighted_stats(hist: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        weight = weights[0] * hist[0] + weights[1] * hist[1]
        return weight, (
            weights[1] * hist[3] - weights[0] * hist[2]
        ) * unit / np.maximum(weight, 1)

    positions, splits, means = grid.positions, [], []
    for node_sums in sums:
        bins = node_sums[:, :-1].copy()
        total = node_sums[:, -1:]
        bins[:, grid.common] += total - np.add.reduceat(bins, grid.firsts[:-1], axis=1)
        # Each feature's bins add up to the total, so this resets the cumulative sum per feature.
        bins[:, grid.firsts[1:-1]] -= total
        left = bins.cumsum(axis=1)
        (left_weight, left_mean), (right_weight, right_mean) = compute_weighted_stats(
            left
        ), compute_weighted_stats(total - left)
        weight, mean = compute_weighted_stats(total[:, 0])
        gains = left_weight * right_weight * ((left_mean - right_mean) / weight) ** 2
        best_bin = int(gains.argmax())
        if may_split and gains[best_bin] > np.finfo(float).eps:
            position = int(positions[best_bin])
            start, end = grid.firsts[position : position + 2].tolist()
            is_high = bool(grid.common[position] <= best_bin)
            bin_range = (best_bin + 1, end) if is_high else (start, best_bin + 1)
            splits.append(
                HistogramSplit(
                    position, float(grid.borders[best_bin]), bin_range, is_high
                )
            )
            means += [left_mean[best_bin], right_mean[best_bin]]
        else:
            splits.append(None)
            means.append(mean)
    return splits, means
