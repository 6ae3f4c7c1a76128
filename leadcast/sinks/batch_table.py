"""Parquet tables with exactly-once writes of named batches.

Each batch has its own directory and is committed when Spark writes its success marker. Readers
never see a partial batch, nothing is overwritten, and a restarted job can identify completed work
by batch name. Different batches may be written concurrently, as long as no writer runs
compaction.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadcast import filesystem
from leadcast.operators.bounded import create_local_table
from leadcast.sinks.stages import SUCCESS_MARKER_OPTIONS

_BATCH_FOLDER_PATTERN = re.compile(r"(?P<number>[0-9]{8})-(?P<name>[A-Za-z0-9_.-]+)")
_SNAPSHOT_PREFIX = "snapshot."
_COMPACTED_BATCH_PATTERN = re.compile(
    r"merged\.(?P<level>[0-9]+)\.(?P<count>[0-9]+)\.[0-9]+"
)


class BatchTable:
    """An append-only table, created when its first batch is written."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType):
        self.spark = spark
        self.folder = folder
        self.schema = schema
        self._known_complete: set[str] = set()

    def batches(self) -> dict[str, str]:
        """Return a mapping of committed batch names to paths, oldest first."""
        committed = {}
        for match in self._folders():
            path = f"{self.folder}/{match.string}"
            if path in self._known_complete or filesystem.is_complete(self.spark, path):
                self._known_complete.add(path)
                committed[match["name"]] = path
        return committed

    def append(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` as batch ``name`` unless already committed, and return the stored batch."""
        path = self.batches().get(name)
        if path is None:
            # Never reuse a failed write's sequence number, as it may have left partial output.
            seq_no = (
                max((int(match["number"]) for match in self._folders()), default=0) + 1
            )
            if not _BATCH_FOLDER_PATTERN.fullmatch(f"{seq_no:08d}-{name}"):
                raise ValueError(f"'{name}' cannot be the name of a batch")
            path = f"{self.folder}/{seq_no:08d}-{name}"
            typed_df = df.select(*(F.col(f.name).cast(f.dataType) for f in self.schema))
            typed_df.write.options(**SUCCESS_MARKER_OPTIONS).parquet(path)
        return self.scan([path])

    def read(self, without: str | None = None) -> DataFrame:
        """Read all batches, optionally excluding the batch named by ``without``."""
        return self.scan(self._paths(without))

    def read_last(self, without: str | None = None) -> DataFrame:
        """Read only the latest of the batches that :meth:`read` would include."""
        return self.scan(self._paths(without)[-1:])

    def scan(self, paths: list[str]) -> DataFrame:
        """Read the batches at the given paths."""
        if not paths:
            return create_local_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _paths(self, without: str | None) -> list[str]:
        return [path for name, path in self.batches().items() if name != without]

    def _folders(self) -> list[re.Match]:
        names = filesystem.list_names(self.spark, self.folder)
        return [
            match for name in names if (match := _BATCH_FOLDER_PATTERN.fullmatch(name))
        ]


class DateClusteredTable(BatchTable):
    """An append-only table that uses clustering and tiered compaction to keep reads by date cheap.

    Rows are clustered so that each file covers few dates. Once ``merge_count`` batches accumulate
    at one level, they are compacted into one batch at the next. Both the directories per read and
    the rewrites per row therefore grow logarithmically with the batch count. The latest batch is
    never compacted, so a restarted job can still exclude it when reading.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        date_column: str,
        merge_count: int = 16,
    ):
        super().__init__(spark, folder, schema)
        self.date_column = date_column
        self._merge_count = merge_count

    def append(self, name: str, df: DataFrame) -> DataFrame:
        if name not in self.batches():
            self._compact()
        return super().append(name, self._by_date(df))

    def _compact(self) -> None:
        count = self._merge_count
        while (
            len(latest := self._live()[-count:]) == count
            and latest[0][0] == latest[-1][0]
        ):
            name = f"merged.{latest[0][0] + 1}.{count}.{len(self.batches())}"
            super().append(
                name, self._by_date(self.scan([path for _, _, path in latest]))
            )

    def _by_date(self, df: DataFrame) -> DataFrame:
        return df.hint("rebalance", self.date_column).sortWithinPartitions(
            self.date_column
        )

    def _live(self) -> list[tuple[int, str, str]]:
        """Return the level, name and path of each batch not superseded by compaction."""
        active_batches = []
        for name, path in self.batches().items():
            if match := _COMPACTED_BATCH_PATTERN.fullmatch(name):
                active_batches[-int(match["count"]) :] = [
                    (int(match["level"]), name, path)
                ]
            else:
                active_batches.append((0, name, path))
        return active_batches

    def _paths(self, without: str | None) -> list[str]:
        return [path for _, name, path in self._live() if name != without]


class KeyedTable:
    """A merge-on-read table with one current row per key, where upserts write only the changes.

    Each upsert is stored as a batch, and batches are merged at read time. Once enough accumulate,
    they are compacted into a snapshot that supersedes them.

    Args:
        combine: Reduces rows of ``schema`` to one per key. Must be commutative and associative,
            like sum or max.
        compact_after: Maximum number of batches a reader has to merge.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        combine: Callable[[DataFrame], DataFrame],
        compact_after: int = 32,
    ):
        self._table = BatchTable(spark, folder, schema)
        self._combine = combine
        self._compact_after = compact_after

    def applied(self) -> list[str]:
        """Return the names of all applied upserts."""
        return [
            name
            for name in self._table.batches()
            if not name.startswith(_SNAPSHOT_PREFIX)
        ]

    def upsert(self, name: str, changes: DataFrame) -> None:
        """Upsert ``changes`` (at most one row per key) unless ``name`` was already applied."""
        self._table.append(name, changes)
        if len(self._live()) > self._compact_after:
            self.compact()

    def compact(self) -> None:
        """Write the current rows as a single snapshot that supersedes all earlier batches."""
        if len(self._live()) > 1:
            self._table.append(
                f"{_SNAPSHOT_PREFIX}{len(self._table.batches())}", self.read()
            )

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        active_paths = self._live()
        df = self._table.scan(active_paths)
        return self._combine(df).select(*df.columns) if len(active_paths) > 1 else df

    def read_uncombined(self) -> DataFrame:
        """Read unmerged rows, possibly several per key, for callers that aggregate them anyway."""
        return self._table.scan(self._live())

    def _live(self) -> list[str]:
        active_paths: list[str] = []
        for name, path in self._table.batches().items():
            active_paths = (
                [path] if name.startswith(_SNAPSHOT_PREFIX) else [*active_paths, path]
            )
        return active_paths
