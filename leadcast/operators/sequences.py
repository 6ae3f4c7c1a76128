"""Running sums, lags and ranks over ordered groups of any size.

A standard window processes each group in a single task. This module splits large groups into
*slices*, which are contiguous ranges of the sort order. Window functions run within each slice,
and one aggregate row per slice carries the state over to the next.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from leadcast.operators.bounded import create_local_table
from leadcast.operators.skew import MAX_SLICES, find_hot_keys, slice_count
from leadcast.session import materialize, get_shuffle_partitions

SLICE_COLUMN = "_slice"

# Enough samples to balance slices at least as evenly as range partitioning does.
_SAMPLES_PER_SLICE = 500


def slice_by_range(
    df: DataFrame,
    order_by: Sequence[str],
    num_slices: int | None = None,
    in_place: bool = False,
) -> DataFrame:
    """Assign rows to slices of roughly equal size, with IDs non-decreasing in ``order_by``.

    Spark picks the range boundaries by sampling, so the result is materialized to give every
    consumer and every retried task the same slices.

    Args:
        in_place: Skip repartitioning, for callers that shuffle by slice anyway. ``order_by`` must
            then be a single numeric column.
    """
    if in_place:
        (column,) = order_by
        return _slice_by_quantiles(df, column, num_slices)
    partitioned = (
        df.repartitionByRange(num_slices, *order_by)
        if num_slices
        else df.repartitionByRange(*order_by)
    )
    return materialize(partitioned.withColumn(SLICE_COLUMN, F.spark_partition_id()))


def slice_hot_groups(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Split groups that are too large for one task into slices. Other groups get a null slice ID.

    Args:
        by: Grouping columns, which must not contain nulls.
        sized_like: A DataFrame that is cheaper to count than ``df`` and has a similar key
            distribution.
    """
    hot_keys_df = find_hot_keys(
        (df if sized_like is None else sized_like).dropna(subset=list(by)), by
    )
    hot_groups = hot_keys_df.collect()
    if not hot_groups:
        return df.withColumn(SLICE_COLUMN, F.lit(None).cast("int"))
    broadcast_keys = F.broadcast(
        create_local_table(df.sparkSession, hot_groups, hot_keys_df.schema).select(*by)
    )
    num_slices = min(sum(group["_slices"] for group in hot_groups), MAX_SLICES)
    sliced_df = slice_by_range(
        df.join(broadcast_keys, list(by), "left_semi"), [*by, *order_by], num_slices
    )
    return df.join(broadcast_keys, list(by), "left_anti").unionByName(
        sliced_df, allowMissingColumns=True
    )


def with_running_sums_and_lags(
    sliced_df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    sums: Mapping[str, Column] | None = None,
    previous: Mapping[str, Column] | None = None,
    descending: bool = False,
) -> DataFrame:
    """Add exclusive running sums and lag columns within each ordered group.

    Args:
        sliced_df: A DataFrame with a slice column, from :func:`slice_by_range` or
            :func:`slice_hot_groups`.
        sums: Maps output column names to expressions to sum over all preceding rows. The first row
            of each group gets 0.
        previous: Maps output column names to non-null expressions to lag by one row. The first row
            of each group gets null.
        descending: Process each group in descending order.
    """
    sums, previous = sums or {}, previous or {}
    direction = F.desc if descending else F.asc
    last_by = F.min_by if descending else F.max_by
    slice_window = Window.partitionBy(*by, SLICE_COLUMN).orderBy(
        *map(direction, order_by)
    )
    group_window = Window.partitionBy(*by).orderBy(direction(SLICE_COLUMN))

    def apply_window(name: str, expr: Column, window) -> Column:
        if name in previous:
            return F.lag(expr).over(window)
        return F.sum(expr).over(window.rowsBetween(Window.unboundedPreceding, -1))

    def aggregate_slice(name: str, expr: Column) -> Column:
        return last_by(expr, F.struct(*order_by)) if name in previous else F.sum(expr)

    def merge_carryover(name: str) -> Column:
        local_value = F.col(name)
        carried_value = F.col(f"_carried_{name}")
        if name in previous:
            return F.coalesce(local_value, carried_value)
        return F.coalesce(local_value, F.lit(0)) + F.coalesce(carried_value, F.lit(0))

    exprs = {**sums, **previous}
    carryover_df = (
        sliced_df.filter(F.col(SLICE_COLUMN).isNotNull())
        .groupBy(*by, SLICE_COLUMN)
        .agg(*(aggregate_slice(name, expr).alias(name) for name, expr in exprs.items()))
        .withColumns(
            {
                f"_carried_{name}": apply_window(name, F.col(name), group_window)
                for name in exprs
            }
        )
        .drop(*exprs)
    )
    return (
        sliced_df.withColumns(
            {
                name: apply_window(name, expr, slice_window)
                for name, expr in exprs.items()
            }
        )
        .join(carryover_df, [*by, SLICE_COLUMN], "left")
        .select(
            *sliced_df.columns, *(merge_carryover(name).alias(name) for name in exprs)
        )
    )


def with_sequential_index(
    df: DataFrame, name: str, order_by: Sequence[str]
) -> DataFrame:
    """Add a consecutive zero-based int index in ``order_by`` order and materialize the result."""
    indexed = with_running_sums_and_lags(
        slice_by_range(df, order_by), [], order_by, sums={name: F.lit(1)}
    )
    return materialize(indexed.select(*df.columns, F.col(name).cast("int")))


def with_shuffled_index(
    df: DataFrame,
    name: str,
    id_columns: Sequence[str],
    by: Sequence[str] = (),
    seed: int = 0,
) -> DataFrame:
    """Add a consecutive zero-based index per group, ordered by a seeded hash of ``id_columns``.

    The index depends only on the data and the seed, not on partitioning. The hash's leading bits
    are used as the slice ID. ``df`` is scanned twice.
    """
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slice_bits = num_partitions.bit_length() + 2
    hashed = df.withColumn("_draw", seeded_hash(seed, id_columns))
    sliced_df = hashed.withColumn(SLICE_COLUMN, F.shiftright("_draw", 64 - slice_bits))
    indexed = with_running_sums_and_lags(
        sliced_df, by, ["_draw", *id_columns], sums={name: F.lit(1)}
    )
    return indexed.drop("_draw", SLICE_COLUMN)


def seeded_hash(seed: int, id_columns: Sequence[str]) -> Column:
    """Return the pseudo-random sort key used by :func:`with_shuffled_index`."""
    return F.xxhash64(F.lit(seed).cast("bigint"), *id_columns)


def _slice_by_quantiles(
    df: DataFrame, column: str, num_slices: int | None
) -> DataFrame:
    """Materialize ``df`` without repartitioning and assign slices by quantiles of ``column``."""
    observation = Observation()
    materialized = materialize(df.observe(observation, F.count("*").alias("rows")))
    row_count = observation.get["rows"]
    num_slices = num_slices or min(
        slice_count(materialized, row_count), get_shuffle_partitions(df.sparkSession)
    )

    boundaries = []
    if row_count and num_slices > 1:
        sample = materialized.sample(
            min(1.0, num_slices * _SAMPLES_PER_SLICE / row_count), seed=0
        )
        probabilities = [i / num_slices for i in range(1, num_slices)]
        boundaries = sorted(
            set(sample.approxQuantile(column, probabilities, 0.01 / num_slices))
        )
    if not boundaries:
        return materialized.withColumn(SLICE_COLUMN, F.lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf],
        inputCol=column,
        outputCol=SLICE_COLUMN,
    )
    # Nulls sort first, so they belong in slice 0.
    return bucketizer.transform(materialized).withColumn(
        SLICE_COLUMN, F.coalesce(SLICE_COLUMN, F.lit(0)).cast("int")
    )
