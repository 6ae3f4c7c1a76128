"""Target encoding: represent each categorical level by the conversion rate of its sessions."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from leadcast.config import CATEGORICALS
from leadcast.functions.events import category_levels
from leadcast.functions.metrics import ratio
from leadcast.models.sampling import ClassSizes
from leadcast.operators.sequences import SLICE_COLUMN, slice_by_range
from leadcast.session import materialize

DEFAULT_SMOOTHING = 10.0

# Prior for ordered target statistics: every level starts with 0.5 conversions in one visit.
_ORDERED_PRIOR = 0.5


@dataclass(frozen=True)
class LevelBins:
    """A categorical's levels, binned by ascending conversion rate.

    Attributes:
        bins: The levels in each bin.
        rare_bin: Index of the bin for all unlisted levels, including unseen ones.
    """

    bins: tuple[tuple[str, ...], ...]
    rare_bin: int

    def levels(self, bin_indices: range) -> tuple[str, ...]:
        """Return the sorted levels in the given bins."""
        return tuple(sorted(level for i in bin_indices for level in self.bins[i]))


def count_levels(df: DataFrame) -> DataFrame:
    """Count ``train_rows`` and ``positives`` for each categorical and level.

    Rows with a null ``is_action`` are not counted, but their levels still appear in the output.
    """
    return (
        df.select("is_action", category_levels())
        .groupBy("feature_name", "level_value")
        .agg(
            F.count("is_action").alias("train_rows"),
            F.count_if(F.col("is_action") == 1).alias("positives"),
        )
    )


def smoothed_rate(positives, row_count, prior, smoothing: float):
    """Return the conversion rate shrunk towards ``prior``, more strongly for smaller samples."""
    return (positives + smoothing * prior) / (row_count + smoothing)


def encode_categoricals(
    df: DataFrame, smoothing: float = DEFAULT_SMOOTHING
) -> DataFrame:
    """Return the :func:`count_levels` output with the smoothed conversion rate as ``encoded``.

    Levels without training rows fall back to the prior, the overall training conversion rate.
    """
    if smoothing <= 0:
        raise ValueError(
            "Smoothing must be positive, or an unseen value would have no rate"
        )
    counts = materialize(count_levels(df))
    prior = counts.agg(ratio(F.sum("positives"), F.sum("train_rows"))).scalar()
    encoded = smoothed_rate(F.col("positives"), F.col("train_rows"), prior, smoothing)
    return counts.withColumn("encoded", encoded)


def learn_level_bins(
    train: DataFrame, sizes: ClassSizes, bin_count: int, smoothing: float, min_rows: int
) -> dict[str, LevelBins]:
    """Sort each categorical's levels by smoothed conversion rate and bin them for tree training.

    Levels with fewer than ``min_rows`` rows are pooled, which prevents target leakage through
    rare levels and keeps them out of the saved model. Each categorical therefore has at most one
    listed level per ``min_rows`` rows.
    """
    frequent = count_levels(train).filter(F.col("train_rows") >= min_rows).collect()
    return {
        name: _bin_levels(
            [r for r in frequent if r.feature_name == name], sizes, bin_count, smoothing
        )
        for name in CATEGORICALS
    }


def add_ordered_target_statistics(labelled: DataFrame) -> DataFrame:
    """Target-encode each session's categoricals using only sessions with a lower ``row_no``.

    ``<categorical>_stat`` is (earlier conversions + 0.5) / (earlier sessions + 1) among sessions
    with the same level, so it never leaks the row's own label.

    A window partitioned by level would be skewed, sending most of the table to one task. Instead
    the table is sliced into ``row_no`` ranges, and each slice gets one offset row per level with
    the totals of all preceding slices. The windows for all categoricals then share one shuffle.

    Args:
        labelled: One row per session, with ``row_no``, ``is_action`` and imputed categoricals.
    """
    base_columns = ["session_id", "row_no", "is_action"]
    sliced = slice_by_range(
        labelled.select(*base_columns, *CATEGORICALS), ["row_no"], in_place=True
    )
    last_slice = sliced.agg(F.max(SLICE_COLUMN)).first()[0] or 0
    preceding = (Window.unboundedPreceding, -1)
    level_keys = ["feature_name", "level_value"]
    slice_window = (
        Window.partitionBy(*level_keys).orderBy(SLICE_COLUMN).rowsBetween(*preceding)
    )
    pivoted_columns = [
        F.when(F.col("feature_name") == name, F.col("level_value")).alias(name)
        for name in CATEGORICALS
    ]
    offset_rows = (
        sliced.select(SLICE_COLUMN, "is_action", category_levels())
        .groupBy(*level_keys, SLICE_COLUMN)
        .agg(F.count("*").alias("visits"), F.sum("is_action").alias("conversions"))
        .select(
            SLICE_COLUMN,
            F.sum("visits").over(slice_window).alias("visits"),
            F.sum("conversions").over(slice_window).alias("conversions"),
            *pivoted_columns,
        )
        .filter(F.col("visits") > 0)
    )
    session_rows = sliced.withColumns(
        {"visits": F.lit(1), "conversions": F.col("is_action")}
    )

    def build_statistic(name: str) -> Column:
        # Offset rows have a null row_no, so they sort first.
        window = (
            Window.partitionBy(SLICE_COLUMN, name)
            .orderBy("row_no")
            .rowsBetween(*preceding)
        )
        conversions, visits = (
            F.coalesce(F.sum(column).over(window), F.lit(0))
            for column in ("conversions", "visits")
        )
        return ((conversions + _ORDERED_PRIOR) / (visits + 1)).alias(f"{name}_stat")

    return (
        session_rows.unionByName(offset_rows, allowMissingColumns=True)
        .repartitionById(last_slice + 1, SLICE_COLUMN)
        .select(*base_columns, *map(build_statistic, CATEGORICALS))
        .filter(F.col("row_no").isNotNull())
    )


def _bin_levels(
    frequent: Sequence[Row], sizes: ClassSizes, bin_count: int, smoothing: float
) -> LevelBins:
    """Group levels into roughly equal-frequency bins; an oversized level gets its own bin."""
    total_rows = sum(sizes)
    counts = {
        row.level_value: (row.positives, row.train_rows) for row in sorted(frequent)
    }
    counts[None] = (
        sizes.positives - sum(row.positives for row in frequent),
        total_rows - sum(row.train_rows for row in frequent),
    )
    prior = sizes.positives / total_rows
    bins: dict[int, list[str | None]] = {}
    cumulative_rows = 0
    for level in sorted(
        counts, key=lambda level: smoothed_rate(*counts[level], prior, smoothing)
    ):
        row_count = counts[level][1]
        midpoint = (cumulative_rows + row_count / 2) / total_rows
        bins.setdefault(min(int(midpoint * bin_count), bin_count - 1), []).append(level)
        cumulative_rows += row_count
    return LevelBins(
        tuple(
            tuple(level for level in group if level is not None)
            for group in bins.values()
        ),
        next(i for i, group in enumerate(bins.values()) if None in group),
    )
