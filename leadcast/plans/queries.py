"""Batch jobs over a data folder. Each takes ``(spark, data_dir)`` and returns its output.

Raw input comes from the folder's archive tables: ``daily_files`` for the drop folders, and
``sessions_csv`` and ``hits_csv`` for the exports. Output is written to a new folder under
``spark.checkpoint.dir``, so the data folder is never modified.
"""

from __future__ import annotations

import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from leadcast.config import DEFAULT_RULES, TARGET_ACTIONS, FeatureRules
from leadcast.features.sessions import current_sessions
from leadcast.plans import csv_pair, daily, retraining, upserts
from leadcast.schemas import SESSION_RECORD_SCHEMA
from leadcast.session import materialize, run_concurrently, scratch_folder
from leadcast.sinks import predictions
from leadcast.sinks.prediction_log import open_log, with_run_timestamp
from leadcast.sinks.stages import overwrite_table
from leadcast.sources.drop_folder import summarize_batches, parse_files
from leadcast.sources.tables import read_history, read_table

RUN_TIME = datetime.datetime(2024, 8, 1, tzinfo=datetime.timezone.utc)
CSV_RUN_TIME = RUN_TIME + datetime.timedelta(minutes=5)

# Rules that keep more sources and do not count opening the dialog as a conversion.
REQUEST_RULES = FeatureRules(
    target_actions=tuple(
        action for action in TARGET_ACTIONS if action != "sub_open_dialog_click"
    ),
    source_aliases=(
        *DEFAULT_RULES.source_aliases,
        ("yandex_poisk", "yandex"),
        ("yandex_poisk_web", "yandex"),
    ),
    denied_sources=("dzen",),
)


def scan_sessions_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the sessions export into typed rows, quarantining invalid lines."""
    lines = read_table(spark, data_dir, "sessions_csv")
    return csv_pair.read_export(spark, lines, "sessions", _quarantine_folder(spark))


def scan_hits_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the hits export into typed rows, quarantining invalid lines."""
    lines = read_table(spark, data_dir, "hits_csv")
    return csv_pair.read_export(spark, lines, "hits", _quarantine_folder(spark))


def scan_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each file in the drop folders: accepted, rejected or ignored."""
    return daily.load_daily_files(
        spark, _read_daily_files(spark, data_dir), _quarantine_folder(spark), fields=()
    ).files


def ingest_daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest session records from the daily files into a typed table partitioned by date."""
    table_folder = scratch_folder(spark, "daily-sessions")
    return daily.ingest(
        spark,
        _read_daily_files(spark, data_dir),
        "sessions",
        table_folder,
        _quarantine_folder(spark),
    )


def ingest_daily_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest hit records from the daily files into a typed table partitioned by date."""
    table_folder = scratch_folder(spark, "daily-hits")
    return daily.ingest(
        spark,
        _read_daily_files(spark, data_dir),
        "hits",
        table_folder,
        _quarantine_folder(spark),
    )


def pair_daily_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the input received for each date and whether the date can be scored."""
    return summarize_batches(parse_files(_read_daily_files(spark, data_dir), fields=()))


def skip_empty_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the session records for dates that also have hits."""
    parsed = parse_files(
        _read_daily_files(spark, data_dir), SESSION_RECORD_SCHEMA.names
    )
    return daily.skip_empty_batches(parsed.sessions, parsed)


def job_json_to_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the daily files and write one JSON object per date; ``{}`` reads back as a null row."""
    output_folder = scratch_folder(spark, "predictions")
    daily.score_files_to_json(
        spark,
        _read_daily_files(spark, data_dir),
        output_folder,
        _quarantine_folder(spark),
        data_dir,
    )
    return predictions.read_daily_json(spark, output_folder)


def publish_daily_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the daily files, publish one named JSON file per date and read the files back."""
    staging_folder = scratch_folder(spark, "predictions")
    output_folder = scratch_folder(spark, "published")
    daily.score_files_to_json(
        spark,
        _read_daily_files(spark, data_dir),
        staging_folder,
        _quarantine_folder(spark),
        data_dir,
    )
    predictions.publish_daily_json(spark, staging_folder, output_folder)
    return predictions.read_published_json(spark, output_folder)


def job_json_to_table(
    spark: SparkSession, data_dir: str, run_time: datetime.datetime = RUN_TIME
) -> DataFrame:
    """Score the daily files and append the results to a copy of the prediction log."""
    log_folder = _copy_log(spark, data_dir)
    daily.json_to_log(
        spark,
        _read_daily_files(spark, data_dir),
        log_folder,
        _quarantine_folder(spark),
        run_time,
        data_dir,
    )
    return open_log(spark, log_folder).read()


def stage_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table for the two exports from their staged rates and labels."""
    staging_folder = scratch_folder(spark, "staging")
    return csv_pair.StagedPair(
        spark, *_exports(spark, data_dir), staging_folder
    ).features()


def job_csv_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the two exports in stages and write the predictions as CSV."""
    staging_folder = scratch_folder(spark, "staging")
    output_folder = scratch_folder(spark, "predictions")
    csv_pair.csv_to_csv(
        spark, *_exports(spark, data_dir), staging_folder, output_folder, data_dir
    )
    return predictions.read_csv(spark, output_folder)


def job_csv_to_table(
    spark: SparkSession, data_dir: str, run_time: datetime.datetime = RUN_TIME
) -> DataFrame:
    """Score the two exports in stages and append the results to a copy of the prediction log."""
    staging_folder = scratch_folder(spark, "staging")
    log_folder = _copy_log(spark, data_dir)
    csv_pair.csv_to_log(
        spark,
        *_exports(spark, data_dir),
        staging_folder,
        log_folder,
        run_time,
        data_dir,
    )
    return open_log(spark, log_folder).read()


def job_shared_prediction_log(
    spark: SparkSession,
    data_dir: str,
    daily_time: datetime.datetime = RUN_TIME,
    csv_time: datetime.datetime = CSV_RUN_TIME,
) -> DataFrame:
    """Run the daily and CSV jobs concurrently, appending to one copy of the prediction log."""
    log_folder = _copy_log(spark, data_dir)
    staging_folder = scratch_folder(spark, "staging")
    files = _read_daily_files(spark, data_dir)
    exports = _exports(spark, data_dir)
    writers = [
        partial(
            daily.json_to_log,
            spark,
            files,
            log_folder,
            _quarantine_folder(spark),
            daily_time,
            data_dir,
        ),
        partial(
            csv_pair.csv_to_log,
            spark,
            *exports,
            staging_folder,
            log_folder,
            csv_time,
            data_dir,
        ),
    ]
    run_concurrently(spark, writers)
    return open_log(spark, log_folder).read()


def dedupe_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest logged prediction for each session."""
    log_df = read_table(spark, data_dir, "prediction_log").dropna(
        subset=["session_id", "prediction"]
    )
    return csv_pair.latest_prediction_per_session(log_df, "id")


def stamp_predictions(
    spark: SparkSession, data_dir: str, run_time: datetime.datetime = RUN_TIME
) -> DataFrame:
    """Return each session's latest logged prediction with a new run timestamp."""
    return with_run_timestamp(dedupe_predictions(spark, data_dir), run_time)


def sink_table(
    spark: SparkSession, data_dir: str, run_time: datetime.datetime = RUN_TIME
) -> DataFrame:
    """Write each session's latest logged prediction to a new prediction log."""
    log = open_log(spark, scratch_folder(spark, "log"))
    log.append(dedupe_predictions(spark, data_dir), "reissue", run_time)
    return log.read()


def sink_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each session's latest logged prediction as CSV."""
    output_folder = scratch_folder(spark, "predictions")
    predictions.write_csv(dedupe_predictions(spark, data_dir), output_folder)
    return predictions.read_csv(spark, output_folder)


def sink_daily_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest logged predictions as JSON by visit date.

    Predictions without a visit date are quarantined, but still included in the returned DataFrame.
    """
    visit_dates = current_sessions(
        read_table(spark, data_dir, "sessions"), "visit_date"
    )
    predictions_df = dedupe_predictions(spark, data_dir).join(
        visit_dates, "session_id", "left"
    )
    predictions_df = materialize(
        predictions_df.withColumnRenamed("visit_date", "batch_date")
    )
    output_folder = scratch_folder(spark, "predictions")
    predictions.write_daily_json(
        predictions_df.filter("batch_date IS NOT NULL"), output_folder
    )
    quarantined_df = overwrite_table(
        predictions_df.filter("batch_date IS NULL"),
        _quarantine_folder(spark),
        "undated",
    )
    return predictions.read_daily_json(spark, output_folder).unionByName(quarantined_df)


def job_ingest_train_predict(
    spark: SparkSession, data_dir: str, rules: FeatureRules = REQUEST_RULES
) -> DataFrame:
    """Train on the ingested daily files, and score the two exports using the model's rules."""
    inputs = _read_daily_files(spark, data_dir), *_exports(spark, data_dir)
    folders = scratch_folder(spark, "work"), scratch_folder(spark, "models")
    return retraining.ingest_train_predict(spark, *inputs, *folders, rules=rules)


def retrain_and_score_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a model on historical data, reload it from storage and score the daily files."""
    sessions, hits = read_history(spark, data_dir)
    output_folder = scratch_folder(spark, "predictions")
    model_folder = scratch_folder(spark, "models")
    return retraining.retrain_and_score(
        sessions,
        hits,
        _read_daily_files(spark, data_dir),
        output_folder,
        _quarantine_folder(spark),
        RUN_TIME,
        model_folder,
    )


def merge_daily_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the daily records into the session history and return the current sessions."""
    history = read_table(spark, data_dir, "sessions")
    table_folder = scratch_folder(spark, "sessions")
    return upserts.merge_daily_sessions(
        history,
        _read_daily_files(spark, data_dir),
        table_folder,
        _quarantine_folder(spark),
    )


def refresh_hit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the daily hits incrementally by date and return rates and labels for all sessions."""
    history = read_table(spark, data_dir, "hits")
    folder = scratch_folder(spark, "rates")
    files = _read_daily_files(spark, data_dir)
    features = upserts.refresh_hit_features(
        history, files, f"{folder}/counts", _quarantine_folder(spark)
    )
    return overwrite_table(features, folder, "hit_features")


def upsert_predictions(
    spark: SparkSession, data_dir: str, run_time: datetime.datetime = RUN_TIME
) -> DataFrame:
    """Score the daily files, upsert the results and return each session's current prediction."""
    log_df = read_table(spark, data_dir, "prediction_log")
    table_folder = scratch_folder(spark, "predictions")
    files = _read_daily_files(spark, data_dir)
    return upserts.upsert_predictions(
        log_df, files, table_folder, _quarantine_folder(spark), run_time, data_dir
    )


def _read_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "daily_files")


def _exports(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "sessions_csv"), read_table(
        spark, data_dir, "hits_csv"
    )


def _quarantine_folder(spark: SparkSession) -> str:
    return scratch_folder(spark, "quarantine")


def _copy_log(spark: SparkSession, data_dir: str) -> str:
    folder = scratch_folder(spark, "log")
    open_log(spark, folder).start_from(read_table(spark, data_dir, "prediction_log"))
    return folder
