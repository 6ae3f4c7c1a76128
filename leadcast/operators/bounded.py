"""Transferring small tables, such as models and vocabularies, between Spark and the Python driver."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

# Upper bound for any table with one row per date; covers all dates with a four-digit year.
MAX_CALENDAR_DAYS = 10_000 * 366


class TooManyRowsError(RuntimeError):
    """Raised when a table that must fit in memory exceeds its row limit."""


def collect_bounded(df: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect all rows, raising ``TooManyRowsError`` instead of truncating if they exceed ``limit``."""
    rows = df.take(limit + 1)
    if len(rows) > limit:
        raise TooManyRowsError(f"There are more than {limit:,} {description}")
    return rows


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType
) -> DataFrame:
    """Create a small DataFrame from Python rows, with exact size statistics for the optimizer."""
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
