"""Incremental jobs that upsert daily files into the session, rate and prediction tables.

Each table is bootstrapped from history on the job's first run. After that, a run's cost scales with
its input files, an interrupted run leaves the table readable, and reruns are idempotent.
"""

from __future__ import annotations

import datetime
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadcast import schemas
from leadcast.config import DEFAULT_MODEL, DEFAULT_RULES, FeatureRules
from leadcast.features import rates
from leadcast.models.store import load_model
from leadcast.operators.bounded import MAX_CALENDAR_DAYS, collect_bounded
from leadcast.operators.latest import latest_per_key
from leadcast.operators.skew import lookup_join
from leadcast.plans.daily import (
    BATCH_KEYS,
    RECORD_ORDER,
    load_daily_files,
    score_batches,
)
from leadcast.schemas import INT, STRING, TIMESTAMP, build_schema
from leadcast.session import materialize
from leadcast.sinks.batch_table import KeyedTable
from leadcast.sinks.prediction_log import run_name, with_run_timestamp

HISTORY = "history"

# The feature family used to track processed files in the count table.
FILE_FAMILY = "file"

CURRENT_SESSIONS_SCHEMA = build_schema(
    *schemas.DAILY_SESSIONS_SCHEMA, change_kind=STRING
)
CURRENT_PREDICTIONS_SCHEMA = build_schema(
    *schemas.PREDICTIONS_SCHEMA, date_time=TIMESTAMP, previous_prediction=INT
)


def open_session_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table maintained by :func:`merge_daily_sessions`, including its lineage columns."""
    return KeyedTable(spark, folder, CURRENT_SESSIONS_SCHEMA, _merge_session_records)


def open_count_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table maintained by :func:`refresh_hit_features`."""
    return KeyedTable(spark, folder, rates.COUNTS, rates.sum_counts)


def open_prediction_table(spark: SparkSession, folder: str) -> KeyedTable:
    """Open the table maintained by :func:`upsert_predictions`."""

    def get_latest_predictions(rows: DataFrame) -> DataFrame:
        return latest_per_key(
            rows, ["session_id"], ["date_time"], CURRENT_PREDICTIONS_SCHEMA.names[1:]
        )

    return KeyedTable(spark, folder, CURRENT_PREDICTIONS_SCHEMA, get_latest_predictions)


def merge_daily_sessions(
    history: DataFrame,
    files: str | DataFrame,
    table_folder: str,
    quarantine_folder: str,
) -> DataFrame:
    """Upsert the daily session records into a table with one row per session, and return it.

    The latest record overwrites the whole row, including nulls, regardless of merge order.
    ``change_kind`` is ``kept`` for a session found only in history, ``inserted`` for one found
    only in the daily files, and ``updated`` for one found in both.
    """
    spark = history.sparkSession
    table = open_session_table(spark, table_folder)
    initial_sessions = latest_per_key(
        history, ["session_id"], ["row_no"], schemas.SESSION_RECORD_SCHEMA.names[1:]
    )
    null_lineage = dict.fromkeys(RECORD_ORDER, F.lit(None))
    table.upsert(
        HISTORY,
        initial_sessions.withColumns({**null_lineage, "change_kind": F.lit("kept")}),
    )

    daily_data = load_daily_files(
        spark, files, quarantine_folder, schemas.SESSION_RECORD_SCHEMA.names, "sessions"
    )
    records = daily_data.sessions.withColumn("change_kind", F.lit("inserted"))
    # The merge is idempotent, so the batch name does not need to be stable across reruns.
    table.upsert(f"files-{uuid.uuid4().hex}", _merge_session_records(records))
    return table.read().select(
        *schemas.SESSION_RECORD_SCHEMA.names, "batch_date", "change_kind"
    )


def refresh_hit_features(
    history: DataFrame,
    files: str | DataFrame,
    table_folder: str,
    quarantine_folder: str,
    rules: FeatureRules = DEFAULT_RULES,
) -> DataFrame:
    """Add hits from new files to the stored counts, and return hit features from the updated totals.

    Counts are stored unpruned and are additive, so earlier raw hits are never reread, and a
    previously pruned source can qualify again with the rates of its earlier sessions.

    Each date's counts and source file paths are committed in a single write, so a file is counted
    exactly once even if it is resubmitted, and late-arriving files are still included.
    """
    spark = history.sparkSession
    table = open_count_table(spark, table_folder)
    table.upsert(
        HISTORY,
        rates.sum_counts(
            rates.explode_feature_counts(history, rules, (), rates.ALL_FAMILIES)
        ),
    )

    daily_data = load_daily_files(
        spark, files, quarantine_folder, schemas.HIT_INPUT_COLUMNS, "hits"
    )
    is_file_marker = F.col("feature_family") == FILE_FAMILY
    processed_files = (
        table.read_uncombined()
        .filter(is_file_marker)
        .select(F.col("feature_name").alias("file_path"))
    )
    new_hits = lookup_join(
        daily_data.hits, processed_files, ["file_path"], "left_anti", ["record_no"]
    )
    file_markers = new_hits.select(
        *BATCH_KEYS,
        F.lit(FILE_FAMILY).alias("feature_family"),
        F.col("file_path").alias("feature_name"),
    )
    feature_counts = rates.explode_feature_counts(
        new_hits, rules, BATCH_KEYS, rates.ALL_FAMILIES
    )
    counts = rates.sum_counts(
        feature_counts.unionByName(file_markers, allowMissingColumns=True), BATCH_KEYS
    )
    counts_by_date = materialize(counts, partition_by=BATCH_KEYS)
    dates = collect_bounded(
        counts_by_date.select(*BATCH_KEYS).distinct(), MAX_CALENDAR_DAYS, "dates"
    )
    for (date,) in sorted(dates):
        table.upsert(
            f"{date}.{uuid.uuid4().hex}",
            counts_by_date.filter(F.col("batch_date") == date),
        )
    return rates.features_from_counts(
        table.read_uncombined().filter(~is_file_marker), rules
    )


def upsert_predictions(
    log: DataFrame,
    files: str | DataFrame,
    table_folder: str,
    quarantine_folder: str,
    run_time: datetime.datetime,
    model_folder: str,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Score the daily files, upsert the latest prediction per session, and return the table.

    The prediction from a session's latest batch date overwrites the stored one only if the stored
    one predates this run. The overwritten value is saved as ``previous_prediction``.
    """
    spark = log.sparkSession
    table = open_prediction_table(spark, table_folder)
    columns = ["prediction", "date_time"]
    initial_predictions = latest_per_key(
        log.dropna(), ["session_id"], ["date_time", "id"], columns
    )
    table.upsert(
        HISTORY, initial_predictions.withColumn("previous_prediction", F.lit(None))
    )

    run_id = run_name("run", run_time)
    if run_id not in table.applied():
        model = load_model(spark, model_folder, model_name)
        scored = score_batches(load_daily_files(spark, files, quarantine_folder), model)
        updates = with_run_timestamp(
            latest_per_key(scored, ["session_id"], BATCH_KEYS, ["prediction"]), run_time
        )
        stored = table.read().selectExpr(
            "session_id", "prediction AS previous_prediction", "date_time AS stored_at"
        )
        is_newer = F.col("stored_at").isNull() | (
            F.col("stored_at") < F.col("date_time")
        )
        table.upsert(
            run_id, updates.join(stored, "session_id", "left").filter(is_newer)
        )
    return table.read()


def _merge_session_records(rows: DataFrame) -> DataFrame:
    payload = F.struct(
        *(name for name in schemas.DAILY_SESSIONS_SCHEMA.names if name != "session_id")
    )
    min_kind = F.min("change_kind")
    max_kind = F.max("change_kind")
    return (
        rows.groupBy("session_id")
        .agg(
            F.max_by(payload, F.struct(*RECORD_ORDER)).alias("statement"),
            F.when(min_kind == max_kind, min_kind)
            .otherwise("updated")
            .alias("change_kind"),
        )
        .select("session_id", "statement.*", "change_kind")
    )
