"""Queries that backfill the streaming jobs from a data folder.

Each takes ``(spark, data_dir)``, replays the folder's tables through a new job in several
increments, in arrival order, and returns the job's stored result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadcast.operators.skew import task_count
from leadcast.schemas import HIT_INPUT_COLUMNS
from leadcast.session import scratch_folder
from leadcast.sources.tables import read_history, read_table
from leadcast.streaming.aggregates import LatestPredictions, SessionRates
from leadcast.streaming.backfill import backfill
from leadcast.streaming.daily_files import DailyScoring
from leadcast.streaming.events import DistinctHits, HourlyTraffic, SessionConversions
from leadcast.streaming.job import StreamJob
from leadcast.streaming.retraining import DriftRetraining


def stream_session_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each session's action rates from a stream of hits."""
    hits = read_table(spark, data_dir, "hits").select("row_no", *HIT_INPUT_COLUMNS)
    job = SessionRates(
        spark,
        scratch_folder(spark, "rates"),
        state_partitions=_state_partition_count(hits),
    )
    return _backfill(job, (hits, "row_no"))


def stream_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the prediction log and return the latest prediction for each session."""
    prediction_log = read_table(spark, data_dir, "prediction_log")
    job = LatestPredictions(
        spark,
        scratch_folder(spark, "latest"),
        state_partitions=_state_partition_count(prediction_log),
    )
    return _backfill(job, (prediction_log, "id"))


def stream_distinct_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate hits resent by the trackers, returning one row per event."""
    job = DistinctHits(spark, scratch_folder(spark, "distinct-hits"))
    return _backfill(job, (read_table(spark, data_dir, "hits"), "row_no"))


def stream_hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visits and first visits per hour and medium from a stream of sessions."""
    job = HourlyTraffic(spark, scratch_folder(spark, "hourly-traffic"))
    return _backfill(job, (read_table(spark, data_dir, "sessions"), "row_no"))


def stream_session_conversions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the hit and session streams to attribute target actions to campaigns."""
    sessions, hits = read_history(spark, data_dir)
    hits = hits.select("row_no", "hit_date", *HIT_INPUT_COLUMNS)
    job = SessionConversions(spark, scratch_folder(spark, "conversions"))
    return _backfill(job, (sessions, "row_no"), (hits, "row_no"))


def stream_score_daily_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update each date's predictions as its files land."""
    job = DailyScoring(spark, scratch_folder(spark, "daily-scoring"), data_dir)
    return _backfill(job, (read_table(spark, data_dir, "daily_files"), "modified_at"))


def stream_retrain_on_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each micro-batch of daily files drifted, and which model scored it."""
    return _drift_decisions(spark, data_dir, "daily_files")


def stream_retrain_in_drift_week(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report drift decisions for ``drift_files``, a week in which the audience and URLs change."""
    return _drift_decisions(spark, data_dir, "drift_files")


def _drift_decisions(spark: SparkSession, data_dir: str, files: str) -> DataFrame:
    history = read_history(spark, data_dir)
    job = DriftRetraining(spark, scratch_folder(spark, "retraining"), history, data_dir)
    _backfill(job, (read_table(spark, data_dir, files), "modified_at"))
    return job.decisions.read()


def _state_partition_count(history: DataFrame) -> int:
    return task_count(
        history, history.count(), least_per_task=10_000, most_per_task=20_000_000
    )


def _backfill(job: StreamJob, *inputs: tuple[DataFrame, str]) -> DataFrame:
    backfill(job.start, inputs, f"{job.folder}/landing")
    return job.read()
