"""Backfill a new streaming job by replaying historical data through it."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadcast import filesystem
from leadcast.operators.skew import ensure_min_partitions
from leadcast.sinks.stages import overwrite_table


def backfill(
    start_job: Callable[..., Sequence[StreamingQuery]],
    inputs: Sequence[tuple[DataFrame, str]],
    landing_folder: str,
    num_increments: int = 3,
) -> None:
    """Write the inputs to the landing folder in increments, running the job after each one.

    Each run resumes from the checkpoint, catches up and stops. An interrupted backfill can be
    rerun.

    Args:
        start_job: A job's ``start`` method, which takes one stream per input.
        inputs: Pairs of a DataFrame and its ordering column, a non-null number or timestamp.
    """
    spark = inputs[0][0].sparkSession
    splits_by_input = [
        _split_by_range(df, order_column, num_increments) for df, order_column in inputs
    ]
    for increment_index, increment_dfs in enumerate(zip(*splits_by_input)):
        streams = []
        for input_index, increment_df in enumerate(increment_dfs):
            folder = f"{landing_folder}/input-{input_index}"
            name = f"increment-{increment_index}"
            if not filesystem.is_complete(spark, f"{folder}/{name}"):
                overwrite_table(increment_df, folder, name)
            reader = spark.readStream.schema(increment_df.schema).option(
                "recursiveFileLookup", True
            )
            streams.append(reader.parquet(folder))
        await_all(start_job(*streams))


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others."""
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def _split_by_range(
    df: DataFrame, order_column: str, num_splits: int
) -> list[DataFrame]:
    """Split ``df`` into ``num_splits`` consecutive, equal-width ranges of ``order_column``."""
    column = F.col(order_column)
    min_value, max_value = df.agg(
        F.min(column).cast("bigint"), F.max(column).cast("bigint")
    ).first()
    df = ensure_min_partitions(df)
    splits, remaining = [], df
    for index in range(1, num_splits):
        boundary = (
            0
            if min_value is None
            else min_value + (max_value - min_value + 1) * index // num_splits
        )
        is_below_boundary = column < F.lit(boundary).cast(
            df.schema[order_column].dataType
        )
        splits.append(remaining.filter(is_below_boundary))
        remaining = df.filter(~is_below_boundary)
    return [*splits, remaining]
