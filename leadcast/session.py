"""Spark session setup and shared storage for intermediate results."""

from __future__ import annotations

import re
import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from leadcast import filesystem

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}

Result = TypeVar("Result")

_written_tables: ContextVar[list[str]] = ContextVar("written_tables")


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended config. The library works with any session."""
    builder = SparkSession.builder.appName("leadcast")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SESSION_DEFAULTS, **(settings or {})}).getOrCreate()


@contextmanager
def changed_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily override session config, restoring the previous values on exit."""
    previous_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in previous_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shared_folder(spark: SparkSession) -> str:
    """Return the directory shared by all executors, configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, where executors run on the same machine.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not re.fullmatch(r"local(\[.*\])?", sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="leadcast-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique scratch path under the shared directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_shared_folder(spark)}/leadcast-{app_id}/{purpose}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to Parquet in the shared directory and read the result back.

    Like a checkpoint, this truncates lineage and survives executor loss. Downstream reads also
    get column pruning, filter pushdown and an accurate size estimate.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "table")
    rows.write.parquet(
        path, mode="errorifexists", partitionBy=list(partition_by) or None
    )
    _written_tables.get([]).append(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Like :func:`materialize`, but bucket by ``key`` with one bucket per shuffle partition.

    A join on the key then shuffles only the other side. ``rows`` should be partitioned by the key,
    otherwise each task writes a file to every bucket. A catalog table supplies the bucketing
    metadata and is dropped before returning.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "table")
    table_name = f"leadcast_{uuid.uuid4().hex}"
    writer = rows.write.bucketBy(get_shuffle_partitions(spark), key).sortBy(key)
    writer.saveAsTable(table_name, "parquet", path=path)
    _written_tables.get([]).append(path)
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the tables that :func:`materialize` wrote within this context.

    Intended for work that writes out its results, such as a command or a micro-batch. DataFrames
    created within the context must not be used after it exits.
    """
    table_paths: list[str] = []
    token = _written_tables.set(table_paths)
    try:
        yield
    finally:
        _written_tables.reset(token)
        for table_path in table_paths:
            fs, hadoop_path = filesystem.resolve(spark, table_path)
            fs.delete(hadoop_path, True)


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order."""
    max_workers = max(1, min(len(jobs), spark.sparkContext.defaultParallelism))
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        return [future.result() for future in futures]
