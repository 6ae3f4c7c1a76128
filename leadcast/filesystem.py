"""Small-file I/O through the Hadoop FileSystem API, so any location Spark can read is supported."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

SUCCESS_MARKER = "_SUCCESS"


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    filesystem, path = resolve(spark, location)
    return filesystem.exists(path)


def is_complete(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` contains the success marker of a completed write."""
    return exists(spark, f"{folder}/{SUCCESS_MARKER}")


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in ``folder``, or an empty list if it does not exist."""
    filesystem, path = resolve(spark, folder)
    if not filesystem.exists(path):
        return []
    return sorted(status.getPath().getName() for status in filesystem.listStatus(path))


def input_files(df: DataFrame) -> DataFrame:
    """Return ``df.inputFiles()`` as a DataFrame of ``file_path``, built entirely in the JVM."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    paths = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    paths_dataset = spark._jsparkSession.createDataset(
        paths, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    return DataFrame(paths_dataset.toDF(), spark).toDF("file_path")


def hidden_entries(spark: SparkSession, folder: str) -> Iterator[tuple[str, bool]]:
    """Recursively yield ``(path, is_directory)`` for entries Spark skips due to a ``_`` or ``.`` prefix."""
    filesystem, level_glob = resolve(spark, folder)
    while len(filesystem.globStatus(level_glob.suffix("/*")) or ()):
        for status in filesystem.globStatus(level_glob.suffix("/[_.]*")):
            yield status.getPath().toString(), status.isDirectory()
        level_glob = level_glob.suffix("/*")


def read_text(spark: SparkSession, location: str) -> str:
    """Read a small UTF-8 file."""
    filesystem, path = resolve(spark, location)
    stream = filesystem.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def create_text(spark: SparkSession, location: str, text: str) -> None:
    """Create a small UTF-8 file; fail if it already exists."""
    filesystem, path = resolve(spark, location)
    stream = filesystem.create(path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def claim(spark: SparkSession, location: str, note: str) -> bool:
    """Try to exclusively create the directory ``location`` with a ``note`` file; return True on success.

    The directory is staged under a temporary name and renamed, which is atomic on HDFS and local disks.
    """
    filesystem, path = resolve(spark, location)
    with own_folder(spark, path.getParent().toString()) as staging_dir:
        _, staging_path = resolve(spark, staging_dir)
        owner_marker = f"owner{staging_path.getName()}"
        create_text(spark, f"{staging_dir}/note", note)
        create_text(spark, f"{staging_dir}/{owner_marker}", "")
        # If the target directory exists, the rename either fails or nests the source inside it.
        filesystem.rename(staging_path, path)
        return exists(spark, f"{location}/{owner_marker}")


def replace_file(spark: SparkSession, finished: str, location: str) -> None:
    """Move the file ``finished`` to ``location``, overwriting it, so readers never see a partial file."""
    (filesystem, source), (_, target) = resolve(spark, finished), resolve(
        spark, location
    )
    if filesystem.getScheme() == "file":
        # Use the raw file system to avoid leaving a checksum sidecar file.
        filesystem = filesystem.getRawFileSystem()
    if not filesystem.rename(source, target):
        hadoop = spark._jvm.org.apache.hadoop.fs
        options = spark.sparkContext._gateway.new_array(hadoop.Options.Rename, 1)
        options[0] = hadoop.Options.Rename.OVERWRITE
        hadoop.FileUtil.rename(filesystem, source, target, options)


@contextmanager
def own_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique, hidden temporary path under ``parent`` and delete it on exit."""
    temp_dir = f"{parent}/_{uuid.uuid4().hex}"
    try:
        yield temp_dir
    finally:
        filesystem, path = resolve(spark, temp_dir)
        filesystem.delete(path, True)


def resolve(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path
