"""Shared folder layout, checkpointing and trigger configuration for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from leadcast.operators.bounded import MAX_CALENDAR_DAYS, collect_bounded
from leadcast.session import temporary_tables
from leadcast.sinks.batch_table import BatchTable, DateClusteredTable


class StreamJob(ABC):
    """A streaming job that keeps its tables and checkpoints in one folder.

    Spark replays a micro-batch with the same batch ID if the job stopped before completing it.
    Table writes are idempotent per batch ID, which gives the jobs exactly-once semantics.

    Args:
        interval: The trigger interval, such as ``"1 minute"``. If omitted, the job processes all
            available input and then stops.
    """

    def __init__(self, spark: SparkSession, folder: str, interval: str | None = None):
        self.spark = spark
        self.folder = folder
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )

    @abstractmethod
    def start(self, *streams: DataFrame) -> list[StreamingQuery]:
        """Start the job's queries, or resume them from their checkpoints."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the job's stored result."""

    def _table(self, name: str, schema: StructType) -> BatchTable:
        return BatchTable(self.spark, f"{self.folder}/{name}", schema)

    def _dated_table(
        self, name: str, schema: StructType, date_column: str
    ) -> DateClusteredTable:
        return DateClusteredTable(
            self.spark, f"{self.folder}/{name}", schema, date_column
        )

    def _start(
        self,
        stream: DataFrame,
        batch_handler: Callable[[str, DataFrame], object],
        query_name: str = "main",
        output_mode: str = "append",
    ) -> StreamingQuery:
        """Start a query that calls ``batch_handler`` with each micro-batch's name and rows."""

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with temporary_tables(self.spark):
                batch_handler(f"batch-{batch_id}", batch_df)

        return (
            stream.writeStream.outputMode(output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoints/{query_name}")
            .trigger(**self._trigger)
            .foreachBatch(process_batch)
            .start()
        )


def first_null_reason(*columns: str) -> Column:
    """Return a rejection reason naming the first null column, or null if all are populated."""
    return F.coalesce(
        *(F.when(F.col(name).isNull(), f"{name} is missing") for name in columns)
    )


def filter_to_batch_dates(
    stored_df: DataFrame, batch_df: DataFrame, date_column: str
) -> DataFrame:
    """Filter ``stored_df`` to the dates in ``batch_df``, using predicate pushdown."""
    dates = collect_bounded(
        batch_df.select(date_column).distinct(), MAX_CALENDAR_DAYS, "dates"
    )
    return stored_df.filter(F.col(date_column).isin([date for date, in dates]))
