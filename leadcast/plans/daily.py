"""Jobs that ingest daily files from the drop folders, or score them to JSON or the prediction log.

Each job takes ``files`` as a folder path or as a DataFrame of ``file_path`` and ``body``. All dates
run in one query plan, keyed by ``batch_date``, with the same results as if processed separately.
"""

from __future__ import annotations

import datetime
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadcast import schemas
from leadcast.config import CATEGORICALS, DEFAULT_MODEL, DEFAULT_RULES, FeatureRules
from leadcast.features.hits import session_labels
from leadcast.features.rates import active_rates, explode_feature_counts
from leadcast.features.sessions import fill_categoricals, collect_session_rates
from leadcast.models.scoring import score_features
from leadcast.models.store import load_model
from leadcast.models.trees import TreeModel
from leadcast.operators.bounded import create_local_table
from leadcast.operators.latest import latest_per_key
from leadcast.schemas import DATE, build_schema
from leadcast.sinks.dated import replace_dates
from leadcast.sinks.prediction_log import open_log
from leadcast.sinks.predictions import write_daily_json
from leadcast.sources.drop_folder import (
    SCORING_FIELDS,
    ParsedFiles,
    parse_files,
    read_drop_folder,
)

LOG_JOB = "daily"

BATCH_KEYS = ("batch_date",)
BATCH_SESSION_KEYS = ("batch_date", "session_id")

# Sort order for deduplication: the record that sorts last is kept for each session.
RECORD_ORDER = ("batch_date", "file_path", "record_no")

RECORD_SCHEMAS = {
    "sessions": schemas.SESSION_RECORD_SCHEMA,
    "hits": schemas.HIT_RECORD_SCHEMA,
}


def load_daily_files(
    spark: SparkSession,
    files: str | DataFrame,
    quarantine_folder: str,
    fields: Iterable[str] = SCORING_FIELDS,
    kind_filter: str | None = None,
) -> ParsedFiles:
    """Parse the files and quarantine rejected files and records by kind and date, with reasons."""
    files_df = read_drop_folder(spark, files) if isinstance(files, str) else files
    parsed = parse_files(files_df, fields, kind_filter)
    replace_dates(
        parsed.rejects,
        quarantine_folder,
        parsed.files.select("file_kind", "batch_date"),
    )
    return parsed


def ingest(
    spark: SparkSession,
    files: str | DataFrame,
    kind: str,
    table_folder: str,
    quarantine_folder: str,
) -> DataFrame:
    """Write typed ``sessions`` or ``hits`` records by ``batch_date`` and return the full table.

    Records are not deduplicated. A rerun overwrites only the date partitions of its input files.
    """
    parsed = load_daily_files(
        spark, files, quarantine_folder, RECORD_SCHEMAS[kind].names, kind
    )
    records = parsed.sessions if kind == "sessions" else parsed.hits
    return replace_dates(records, table_folder, parsed.files.select("batch_date"))


def skip_empty_batches(records: DataFrame, parsed: ParsedFiles) -> DataFrame:
    """Filter records to the dates that have both sessions and hits."""
    scorable_dates = [batch.date for batch in parsed.batches if batch.can_be_scored]
    return records.filter(F.col("batch_date").isin(scorable_dates))


def build_batch_features(
    parsed: ParsedFiles, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Build the feature table for all scorable dates, with one row per date and session.

    Labels, rates and source pruning use only the hits from the same date.
    """
    records = skip_empty_batches(parsed.sessions, parsed)
    hits = skip_empty_batches(parsed.hits, parsed)
    sessions = latest_per_key(
        records, BATCH_SESSION_KEYS, RECORD_ORDER, ["visit_number", *CATEGORICALS]
    )
    labels = session_labels(hits, rules, BATCH_KEYS).select(
        *BATCH_SESSION_KEYS, "is_action"
    )
    rates = collect_session_rates(
        active_rates(
            explode_feature_counts(hits, rules, BATCH_KEYS), rules, BATCH_KEYS
        ),
        BATCH_KEYS,
    )
    return (
        fill_categoricals(sessions)
        .join(labels, list(BATCH_SESSION_KEYS), "left")
        .join(rates, list(BATCH_SESSION_KEYS), "left")
        .withColumn("rates", F.coalesce("rates", F.array()))
    )


def score_batches(parsed: ParsedFiles, model: TreeModel) -> DataFrame:
    """Return the ``prediction`` for each date and session, with the label from that date's hits."""
    scored = score_features(build_batch_features(parsed, model.rules), model)
    return scored.select(*BATCH_SESSION_KEYS, "is_action", "prediction")


def publish_json(
    predictions: DataFrame, parsed: ParsedFiles, output_folder: str
) -> None:
    """Write a JSON object for each date with an accepted sessions file; empty dates get ``{}``."""
    empty_dates = [
        (b.date,) for b in parsed.batches if b.session_files and not b.can_be_scored
    ]
    empty_dates_df = create_local_table(
        predictions.sparkSession, empty_dates, build_schema(batch_date=DATE)
    )
    write_daily_json(
        predictions.unionByName(empty_dates_df, allowMissingColumns=True), output_folder
    )


def score_files_to_json(
    spark: SparkSession,
    files: str | DataFrame,
    output_folder: str,
    quarantine_folder: str,
    model_folder: str,
    model_name: str = DEFAULT_MODEL,
) -> None:
    """Score every date in the drop folders, and overwrite its JSON predictions."""
    model = load_model(spark, model_folder, model_name)
    parsed = load_daily_files(spark, files, quarantine_folder)
    publish_json(score_batches(parsed, model), parsed, output_folder)


def json_to_log(
    spark: SparkSession,
    files: str | DataFrame,
    log_location: str,
    quarantine_folder: str,
    run_time: datetime.datetime,
    model_folder: str,
    model_name: str = DEFAULT_MODEL,
) -> None:
    """Score every date in the drop folders, and append the predictions to the log once per run.

    A session that is scored on two dates gets two rows, and an empty date adds none.
    """
    log = open_log(spark, log_location)
    if not log.is_finished(LOG_JOB, run_time):
        model = load_model(spark, model_folder, model_name)
        parsed = load_daily_files(spark, files, quarantine_folder)
        log.append(score_batches(parsed, model), LOG_JOB, run_time)
