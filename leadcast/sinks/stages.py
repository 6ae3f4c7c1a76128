"""Persisted job outputs: tables overwritten on each run, and stages skipped on restart."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadcast import filesystem

# Some clusters disable the _SUCCESS marker, but restarts depend on it.
SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def overwrite_table(
    df: DataFrame, folder: str, name: str, *partition_by: str
) -> DataFrame:
    """Overwrite the Parquet table ``name`` under ``folder`` and read it back."""
    path = f"{folder}/{name}"
    writer = df.write.options(partitionOverwriteMode="static", **SUCCESS_MARKER_OPTIONS)
    writer.parquet(path, mode="overwrite", partitionBy=list(partition_by) or None)
    return df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)


@dataclass(frozen=True)
class Staging:
    """A directory that caches the output of completed stages."""

    spark: SparkSession
    folder: str

    def stage(
        self, name: str, depends_on: object, compute: Callable[[], DataFrame]
    ) -> DataFrame:
        """Return a stage's persisted output, computing it only if no earlier run completed it.

        ``depends_on`` is the cache key and describes the inputs and settings. Its hash is part of
        the output path, so results computed from different inputs are never reused.
        """
        table_name = f"{name}-{digest(depends_on)}"
        if filesystem.is_complete(self.spark, f"{self.folder}/{table_name}"):
            return self.spark.read.parquet(f"{self.folder}/{table_name}")
        return overwrite_table(compute(), self.folder, table_name)


def fingerprint(spark: SparkSession, source: str | DataFrame) -> str:
    """Compute a digest of an input for change detection.

    For a path or a plain file scan, this hashes file paths, sizes and modification times without
    reading row data. For any other DataFrame, it computes an order-independent hash of the rows,
    which costs one scan.
    """
    df = source
    if isinstance(source, str):
        df = spark.read.format("binaryFile").load(source).drop("content")
    elif _is_file_scan(source):
        meta_fields = ("file_path", "file_size", "file_modification_time")
        df = source.select(
            *(source.metadataColumn("_metadata")[f].alias(f) for f in meta_fields)
        )
    row_hash = F.xxhash64(*df.columns).cast("decimal(28, 0)")
    return digest(tuple(df.agg(F.count("*"), F.sum(row_hash)).first()))


def digest(value: object) -> str:
    """Return a short hash of ``value``, whose ``repr`` must be stable across processes."""
    return hashlib.sha256(repr(value).encode()).hexdigest()[:16]


def _is_file_scan(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().analyzed()
    return plan.nodeName() == "LogicalRelation" and len(df._jdf.inputFiles()) > 0
