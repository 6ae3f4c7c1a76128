"""Shared DataFrame helpers for the corpus operators: row keys, materialization and sampling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadcast.session import changed_settings, materialize, materialize_by_key

KEY = ["doc", "variant"]
UNNUMBERED = 2**63 - 1

_BATCH_BYTES = ("spark.sql.execution.arrow.maxBytesPerBatch", "2m")
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


def limit_arrow_batch_size(rows: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at 2 MB unless already configured, and return ``rows``.

    Tasks expand a batch of texts to many times its size, so Spark's 64 MB default uses too much
    memory. The setting must remain in place because it is read at execution time.
    """
    conf_key, max_bytes = _BATCH_BYTES
    if rows.sparkSession.conf.get(conf_key, None) is None:
        rows.sparkSession.conf.set(conf_key, max_bytes)
    return rows


def store(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and clean up the shuffle files only this step needed.

    Joining to a materialized aggregate, rather than to the aggregate itself, also lets adaptive
    query execution split keys that are skewed but below the salting threshold.
    """
    with changed_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize(limit_arrow_batch_size(rows))


def store_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Like :func:`store`, for rows partitioned by ``key``; joins on it do not reshuffle them."""
    with changed_settings(rows.sparkSession, _SHUFFLE_CLEANUP_CONF):
        return materialize_by_key(limit_arrow_batch_size(rows), key)


def utf8(text: Column | str) -> Column:
    """Cast text to UTF-8 bytes, treating null as the empty string."""
    return F.coalesce(text, F.lit("")).cast("binary")


def pack_with_key(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Nest all columns in a ``row`` struct to avoid name collisions, and add the ``KEY`` columns.

    The key is never null and orders documents by integer id, nulls last, with ties broken by text
    hash. Rows with the same id and text are treated as one document.
    """
    return limit_arrow_batch_size(docs).select(
        F.coalesce(F.col(id_column).cast("long"), F.lit(UNNUMBERED)).alias("doc"),
        F.xxhash64(text_column).alias("variant"),
        F.struct("*").alias("row"),
    )


def unpack_rows(
    rows: DataFrame, extra_columns: Mapping[str, Column] | None = None
) -> DataFrame:
    """Flatten the ``row`` struct and add ``extra_columns``, replacing any with the same name."""
    row = F.col("row")
    for name, value in (extra_columns or {}).items():
        row = row.withField(name, value)
    return rows.select(row.alias("row")).select("row.*")


def bounded_sample(rows: DataFrame, limit: int, *key_columns: str) -> DataFrame:
    """Sample at most ``limit`` rows by a hash of ``key_columns``, or all rows if they fit."""
    key_hash = F.xxhash64(*key_columns)
    candidates = rows.filter(
        F.pmod(key_hash, F.lit(max(rows.count(), 1))) < 1.1 * limit
    )
    return candidates.orderBy(key_hash, *rows.columns).limit(limit)
