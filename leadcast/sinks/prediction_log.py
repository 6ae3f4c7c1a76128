"""Append-only log of each run's predictions, with ids and timestamps.

All rows in a run share its timestamp. Retrying with the same run time is idempotent, while a run
with a different time appends its sessions again.
"""

from __future__ import annotations

import datetime
from abc import ABC, abstractmethod
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadcast import filesystem
from leadcast.operators.bounded import create_local_table
from leadcast.operators.sequences import with_shuffled_index
from leadcast.schemas import PREDICTION_LOG_SCHEMA, PREDICTIONS_SCHEMA
from leadcast.session import materialize
from leadcast.sinks.batch_table import BatchTable


def as_utc(timestamp: datetime.datetime) -> datetime.datetime:
    """Convert a datetime to UTC. Naive datetimes are assumed to be in UTC already."""
    if timestamp.tzinfo is None:
        return timestamp.replace(tzinfo=datetime.timezone.utc)
    return timestamp.astimezone(datetime.timezone.utc)


def run_name(job: str, run_time: datetime.datetime) -> str:
    """Return the batch name that tables use as the idempotency key for a job run."""
    return f"{job}-{as_utc(run_time):%Y%m%dT%H%M%S.%f}"


def with_run_timestamp(
    predictions: DataFrame, run_time: datetime.datetime
) -> DataFrame:
    """Add a ``date_time`` column set to the run time."""
    return predictions.withColumn("date_time", F.lit(as_utc(run_time)))


class FolderLog:
    """A prediction log backed by a Parquet directory. Each run is committed atomically.

    Concurrent writers need no external coordination. Each first reserves an id range by claiming
    the next numbered directory under ``ids``. A failure after that only leaves a gap in the ids.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._table = BatchTable(spark, folder, PREDICTION_LOG_SCHEMA)

    def start_from(self, source_log: DataFrame) -> None:
        """Initialize the log from ``source_log``, preserving ids. No-op if the log exists."""
        if not self._table.batches():
            self._table.append("imported", source_log)

    def is_finished(self, job: str, run_time: datetime.datetime) -> bool:
        """Return whether this run has been committed to the log."""
        return run_name(job, run_time) in self._table.batches()

    def append(
        self, predictions: DataFrame, job: str, run_time: datetime.datetime
    ) -> None:
        """Append a run's predictions with the next available ids, creating the log if needed."""
        if not self.is_finished(job, run_time):
            entries = _build_log_entries(predictions, self._reserve, run_time)
            self._table.append(run_name(job, run_time), entries)

    def read(self) -> DataFrame:
        """Read all log entries."""
        return self._table.read()

    def _reserve(self, count: int) -> int:
        """Reserve the next ``count`` ids and return the id preceding the reserved range."""
        spark = self._table.spark
        ids_dir = f"{self._table.folder}/ids"
        while True:
            claims = [
                name for name in filesystem.list_names(spark, ids_dir) if name.isdigit()
            ]
            latest_claim = max(map(int, claims), default=0)
            if latest_claim:
                last_id = int(
                    filesystem.read_text(spark, f"{ids_dir}/{latest_claim:08d}/note")
                )
            else:
                last_id = _get_max_id(self.read())
            if filesystem.claim(
                spark, f"{ids_dir}/{latest_claim + 1:08d}", str(last_id + count)
            ):
                return last_id


class TableLog(ABC):
    """Base class for logs backed by a table without atomic writes.

    Runs are identified only by timestamp, and a retry appends the rows that are still missing.
    Jobs that share the table must therefore use distinct run times. They also must not write
    concurrently, unless the table generates its own ids.
    """

    def __init__(self, spark: SparkSession):
        self.spark = spark

    def is_finished(self, job: str, run_time: datetime.datetime) -> bool:
        """Always return False, as completeness cannot be checked without the run's predictions."""
        return False

    def append(
        self, predictions: DataFrame, job: str, run_time: datetime.datetime
    ) -> None:
        """Append a run's predictions with the next available ids, creating the log if needed."""
        self._create()
        existing = self.read().filter(F.col("date_time") == as_utc(run_time))
        columns = PREDICTIONS_SCHEMA.names
        missing = predictions.select(*columns).exceptAll(existing.select(*columns))
        self._write(self._entries(missing, run_time))

    def _create(self) -> None:
        self._write(create_local_table(self.spark, [], PREDICTION_LOG_SCHEMA))

    def _entries(
        self, predictions: DataFrame, run_time: datetime.datetime
    ) -> DataFrame:
        return _build_log_entries(
            predictions, lambda count: _get_max_id(self.read()), run_time
        )

    @abstractmethod
    def read(self) -> DataFrame:
        """Read all log entries."""

    @abstractmethod
    def _write(self, entries: DataFrame) -> None:
        """Append entries to the table, creating it if needed."""


class CatalogLog(TableLog):
    """A prediction log backed by a table in the session catalog."""

    def __init__(self, spark: SparkSession, table: str):
        super().__init__(spark)
        self._table = table

    def read(self) -> DataFrame:
        return self.spark.table(self._table)

    def _write(self, entries: DataFrame) -> None:
        entries.write.saveAsTable(self._table, mode="append")


class DatabaseLog(TableLog):
    """A prediction log in a database reachable from all executors. Requires its JDBC driver jar.

    Args:
        num_partitions: Number of parallel JDBC read or write tasks. Reads are split by id range.
        assigns_ids: Whether the database generates ``id``, which allows concurrent writers. If so,
            the table must already exist, since Spark cannot create an identity column.
    """

    def __init__(
        self,
        spark: SparkSession,
        url: str,
        table: str = "predictions",
        num_partitions: int = 8,
        assigns_ids: bool = False,
    ):
        super().__init__(spark)
        self._options = {"url": url, "dbtable": table, "numPartitions": num_partitions}
        self._assigns_ids = assigns_ids

    def read(self) -> DataFrame:
        min_id, max_id = self._id_range()
        partitioning = {
            "partitionColumn": "id",
            "lowerBound": min_id,
            "upperBound": max_id + 1,
        }
        return self.spark.read.load(format="jdbc", **self._options, **partitioning)

    def _id_range(self) -> tuple[int, int]:
        """Return the min and max id, pushing the query down so the database can use its index."""
        url = self._options["url"]
        table = self._options["dbtable"]
        id_col = self.spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(
            url
        ).quoteIdentifier("id")
        query = (
            f"SELECT MIN({id_col}) AS first_id, MAX({id_col}) AS last_id FROM {table}"
        )
        min_id, max_id = self.spark.read.load(
            format="jdbc", url=url, query=query
        ).first()
        return int(min_id or 0), int(max_id or 0)

    def _create(self) -> None:
        if not self._assigns_ids:
            super()._create()

    def _entries(
        self, predictions: DataFrame, run_time: datetime.datetime
    ) -> DataFrame:
        if self._assigns_ids:
            return with_run_timestamp(materialize(predictions), run_time)
        return _build_log_entries(
            predictions, lambda count: self._id_range()[1], run_time
        )

    def _write(self, entries: DataFrame) -> None:
        entries.write.save(format="jdbc", mode="append", **self._options)


def open_log(spark: SparkSession, location: str) -> FolderLog | TableLog:
    """Open the log at a JDBC URL, a catalog table (``table:<name>``) or a directory path.

    Prefix a JDBC URL with ``identity:`` if the database generates the ids.
    """
    if location.startswith("identity:jdbc:"):
        return DatabaseLog(spark, location.removeprefix("identity:"), assigns_ids=True)
    if location.startswith("jdbc:"):
        return DatabaseLog(spark, location)
    if location.startswith("table:"):
        return CatalogLog(spark, location.removeprefix("table:"))
    return FolderLog(spark, location)


def _get_max_id(log_df: DataFrame) -> int:
    return log_df.agg(F.max("id")).first()[0] or 0


def _build_log_entries(
    predictions: DataFrame,
    reserve_ids: Callable[[int], int],
    run_time: datetime.datetime,
) -> DataFrame:
    """Add the run timestamp and sequential ids that are deterministic across task retries.

    Args:
        reserve_ids: Takes the row count and returns the id preceding the range to assign.
    """
    df = materialize(predictions.select(*PREDICTIONS_SCHEMA.names))
    last_id = reserve_ids(df.count())
    indexed = with_shuffled_index(df, "position", PREDICTIONS_SCHEMA.names)
    entries = with_run_timestamp(
        indexed.withColumn("id", F.col("position") + last_id + 1), run_time
    )
    return entries.select(*PREDICTION_LOG_SCHEMA.names)
