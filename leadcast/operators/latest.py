"""Deduplication that keeps the latest record for each key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return one row per key, with ``columns`` (including nulls) from the latest row by ``order_by``.

    Uses an aggregation instead of a window so that duplicates are combined before the shuffle.
    """
    latest = F.max_by(F.struct(*columns), F.struct(*order_by)).alias("latest")
    return df.groupBy(*keys).agg(latest).select(*keys, "latest.*")
