"""Skew-resistant joins for keys dominated by a bot, a shared client or a large source.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
Joining a DataFrame with its own aggregate, the usual pattern in this library, does not qualify.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Spark session configs, as (key, default) pairs.
ROWS_PER_SLICE_CONF = ("spark.leadcast.rowsPerSlice", 20_000)
BROADCAST_ROWS_CONF = ("spark.leadcast.broadcastRows", 200_000)

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
MAX_HOT_KEYS = 10_000
MAX_SLICES = 20_000
SAMPLED_ROWS_PER_SLICE = 100


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys with too many rows for one slice, with their slice count in ``_slices``.

    Only the ``MAX_HOT_KEYS`` most frequent keys are returned, so the result is safe to broadcast.
    Any omitted hot key has under a ten-thousandth of the rows and is processed without splitting.
    """
    return _select_hot_keys(df.groupBy(*keys).count(), keys)


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Sequence[str],
    sized_like: DataFrame | None = None,
    counts: DataFrame | None = None,
    tasks: int | None = None,
    keep_salt: bool = False,
) -> DataFrame:
    """Compute ``df.join(lookup, on, how)``, salting hot keys of ``df`` to spread them over tasks.

    Hot keys are detected eagerly, and only their lookup rows are replicated. If there are none, no
    salt is added, so a side already partitioned by the join key is not shuffled again. The salt is
    a hash of the row's values, so partitioning is deterministic across task retries.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        spread_by: Columns of ``df`` that vary within a key, hashed to compute the salt.
        sized_like: A DataFrame that is cheaper to count than ``df`` and has a similar key
            distribution. It must include the ``spread_by`` columns.
        counts: The precomputed ``count`` for each key of ``df``, if available.
        tasks: Number of join partitions, overriding the session default.
        keep_salt: Keep the ``_salt`` column, if one was added. Grouping by it and the join keys
            then needs no further shuffle.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A salted join cannot be of kind '{how}'")
    on = list(on)

    def join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
        if tasks:
            left = left.repartition(tasks, *keys)
            right = right.repartition(tasks, *keys)
        return left.join(right, keys, how)

    if counts is None:
        counts = _estimate_key_counts(
            df if sized_like is None else sized_like, on, spread_by
        )
    hot_keys_df = _select_hot_keys(counts, on)
    hot_keys_arrow = hot_keys_df.toArrow()
    if not hot_keys_arrow.num_rows:
        return join(df, lookup, on)

    broadcast_keys = F.broadcast(
        df.sparkSession.createDataFrame(hot_keys_arrow, hot_keys_df.schema)
    )
    num_slices = F.coalesce(F.col("_slices"), F.lit(1))
    row_hash = F.xxhash64(*spread_by)
    # Null join keys never match, so those rows can go to any partition.
    has_key = F.expr(" AND ".join(f"`{key}` IS NOT NULL" for key in on))
    salt = F.when(has_key, F.pmod(row_hash, num_slices)).otherwise(row_hash)

    salted_df = (
        df.join(broadcast_keys, on, "left").withColumn("_salt", salt).drop("_slices")
    )
    replicated_lookup = (
        lookup.join(broadcast_keys, on, "left")
        .withColumn("_salt", F.explode(F.sequence(F.lit(0), num_slices - 1)))
        .drop("_slices")
    )
    joined = join(salted_df, replicated_lookup, [*on, "_salt"])
    return joined if keep_salt else joined.drop("_salt")


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str,
    spread_by: Sequence[str],
) -> DataFrame:
    """Broadcast-join a lookup table, falling back to a salted join if it is too large.

    The lookup is evaluated eagerly to check its row count and size in bytes.
    """
    max_rows = _get_int_conf(df, BROADCAST_ROWS_CONF)
    lookup_arrow = lookup.limit(max_rows + 1).toArrow()
    if lookup_arrow.num_rows > max_rows or lookup_arrow.nbytes > MAX_BROADCAST_BYTES:
        return salted_join(df, lookup, on, how, spread_by)
    local_lookup = df.sparkSession.createDataFrame(lookup_arrow, lookup.schema)
    return df.join(F.broadcast(local_lookup), list(on), how)


def split_hot_keys(
    df: DataFrame, key: Column, spread_by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows whose key fits in one task and rows with a hot key.

    Hot keys are detected eagerly. If there are none, the second DataFrame is free to evaluate.

    Args:
        key: The key expression, which must never be null.
        spread_by: Columns that vary within a key.
    """
    counts = _estimate_key_counts(df.withColumn("_key", key), ["_key"], spread_by)
    is_hot = key.isin(
        [row["_key"] for row in _select_hot_keys(counts, ["_key"]).collect()]
    )
    return df.filter(~is_hot), df.filter(is_hot)


def ensure_min_partitions(df: DataFrame, *by: str) -> DataFrame:
    """Repartition ``df`` to one partition per core if it has fewer partitions than cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, *by) if df.rdd.getNumPartitions() < num_cores else df
    )


def task_count(
    df: DataFrame,
    total_work: int,
    least_per_task: int,
    most_per_task: int,
    concurrent_jobs: int = 1,
) -> int:
    """Return a task count that uses the job's share of cores, within the per-task size limits."""
    cores_per_job = math.ceil(
        df.sparkSession.sparkContext.defaultParallelism / concurrent_jobs
    )
    return max(
        1,
        min(cores_per_job, total_work // least_per_task),
        math.ceil(total_work / most_per_task),
    )


def slice_count(df: DataFrame, row_count: int) -> int:
    """Return the number of slices for ``row_count`` rows.

    Slices shrink to as little as a quarter of the configured size to make use of idle cores.
    """
    rows_per_slice = _get_int_conf(df, ROWS_PER_SLICE_CONF)
    return task_count(
        df,
        row_count,
        least_per_task=math.ceil(rows_per_slice / 4),
        most_per_task=rows_per_slice,
    )


def _select_hot_keys(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    num_slices = F.ceil(F.col("count") / _get_int_conf(counts, ROWS_PER_SLICE_CONF))
    return (
        counts.filter(num_slices > 1)
        .orderBy(F.desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
        .select(*keys, F.least(num_slices, F.lit(MAX_SLICES)).alias("_slices"))
    )


def _estimate_key_counts(
    df: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Estimate each key's ``count`` from a sample, to detect hot keys without a full shuffle.

    Sampling is hash-based, so it is deterministic across evaluations and task retries.
    """
    stride = max(1, _get_int_conf(df, ROWS_PER_SLICE_CONF) // SAMPLED_ROWS_PER_SLICE)
    sample = df.filter(F.xxhash64(*keys, *spread_by) % stride == 0)
    return sample.groupBy(*keys).agg((F.count("*") * stride).alias("count"))


def _get_int_conf(df: DataFrame, conf_entry: tuple[str, int]) -> int:
    name, default = conf_entry
    return int(df.sparkSession.conf.get(name, str(default)))
