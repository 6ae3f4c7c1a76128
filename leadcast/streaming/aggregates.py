"""Jobs that keep a small aggregate per session in the state store, and upsert it when it changes.

Streaming aggregations run a partial aggregation within each task first, so a bot's hits reach the
state store as one row per task.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import StreamingQuery

from leadcast import schemas
from leadcast.features import rates
from leadcast.operators.latest import latest_per_key
from leadcast.schemas import BIGINT, DOUBLE, INT, STRING, TIMESTAMP, build_schema
from leadcast.session import changed_settings
from leadcast.sinks.batch_table import BatchTable, KeyedTable
from leadcast.streaming.job import StreamJob, first_null_reason

# Keep state on executor disks instead of the heap, and checkpoint only the changelog.
# Values already set on the Spark session take precedence.
STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class _RunningAggregate(StreamJob):
    """A streaming aggregation by ``KEYS``, whose ``COUNTER`` column increases with every update.

    Args:
        state_partitions: Number of state store partitions; defaults to the session's shuffle
            partitions. It is fixed on first start, and every micro-batch processes all of them.
    """

    SCHEMA: StructType
    KEYS: tuple[str, ...]
    COUNTER: str

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        interval: str | None = None,
        state_partitions: int | None = None,
    ):
        super().__init__(spark, folder, interval)
        self._settings = {
            name: spark.conf.get(name, default)
            for name, default in STATE_STORE_SETTINGS.items()
        }
        if state_partitions:
            self._settings["spark.sql.shuffle.partitions"] = str(state_partitions)

    def read(self) -> DataFrame:
        """Return the current row for each key, as of the last completed micro-batch."""
        return self._current.read()

    @cached_property
    def _current(self) -> KeyedTable:
        value_columns = [
            column for column in self.SCHEMA.names if column not in self.KEYS
        ]

        def get_latest_records(df: DataFrame) -> DataFrame:
            return latest_per_key(df, self.KEYS, [self.COUNTER], value_columns)

        return KeyedTable(
            self.spark, f"{self.folder}/current", self.SCHEMA, get_latest_records
        )

    def _keep_current(self, aggregated: DataFrame) -> StreamingQuery:
        # A query copies the session's settings when it starts.
        with changed_settings(self.spark, self._settings):
            return self._start(aggregated, self._upsert, output_mode="update")

    def _upsert(self, batch_name: str, updates: DataFrame) -> None:
        if batch_name in self._current.applied():
            # The batch is already applied, but the state only advances once its rows are computed.
            updates.write.format("noop").mode("append").save()
        self._current.upsert(batch_name, updates)


class SessionRates(_RunningAggregate):
    """Tracks each session's counts and action rate per item, brand and unmerged, unpruned source."""

    SCHEMA = build_schema(*rates.COUNTS, rate=DOUBLE)
    KEYS = ("session_id", *rates.FEATURE_KEY_COLUMNS)
    COUNTER = "hit_count"

    def start(self, hits: DataFrame) -> list[StreamingQuery]:
        """Start consuming a stream of hits."""
        counts = rates.sum_counts(rates.explode_feature_counts(hits))
        session_rates = counts.withColumn(
            "rate", F.col("action_count") / F.col("hit_count")
        )
        return [self._keep_current(session_rates)]


class LatestPredictions(_RunningAggregate):
    """Tracks each session's latest prediction log entry, ordered by ``date_time``, then ``id``.

    A late-arriving older run increments ``log_rows`` and can change ``first_scored_at``, but never
    overwrites a newer prediction.
    """

    SCHEMA = build_schema(
        session_id=STRING,
        id=BIGINT,
        prediction=INT,
        date_time=TIMESTAMP,
        log_rows=BIGINT,
        first_scored_at=TIMESTAMP,
    )
    KEYS = ("session_id",)
    COUNTER = "log_rows"

    @cached_property
    def quarantine(self) -> BatchTable:
        """Log rows with a null in a required column, with the rejection ``reason``."""
        return self._table(
            "quarantine", build_schema(*schemas.PREDICTION_LOG_SCHEMA, reason=STRING)
        )

    def start(self, prediction_log: DataFrame) -> list[StreamingQuery]:
        """Start consuming a stream of prediction log rows."""
        validated = prediction_log.withColumn(
            "reason", first_null_reason("session_id", "prediction", "date_time")
        )
        latest_predictions = (
            validated.filter(F.col("reason").isNull())
            .groupBy("session_id")
            .agg(
                F.max(F.struct("date_time", "id", "prediction")).alias("newest"),
                F.count("*").alias("log_rows"),
                F.min("date_time").alias("first_scored_at"),
            )
            .select("*", "newest.*")
        )
        rejects = validated.filter(F.col("reason").isNotNull())
        return [
            self._keep_current(latest_predictions),
            self._start(rejects, self.quarantine.append, "quarantine"),
        ]
