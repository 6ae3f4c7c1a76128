"""Report queries over a data directory. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadcast.models.store import load_model
from leadcast.reports import (
    attribution,
    catalog,
    clients,
    conversion,
    journeys,
    leads,
    quality,
    sketches,
)
from leadcast.session import scratch_folder
from leadcast.sinks.stages import overwrite_table
from leadcast.sources.tables import read_history, read_table


def conversion_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate traffic and conversions by medium, device category and city, with all subtotals."""
    return conversion.conversion_cube(*read_history(spark, data_dir))


def campaign_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag campaigns that convert significantly above or below the site-wide rate."""
    return conversion.campaign_performance(*read_history(spark, data_dir))


def daily_conversion_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily traffic per medium, with rolling 7-day conversion rates."""
    return conversion.daily_conversion_trend(*read_history(spark, data_dir))


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions that view a car, start a request and complete it, per device category."""
    return conversion.conversion_funnel(*read_history(spark, data_dir))


def top_leads_per_day(spark: SparkSession, data_dir: str, count: int = 20) -> DataFrame:
    """Return each day's highest-scoring sessions that did not convert."""
    model = load_model(spark, data_dir)
    return leads.top_leads_per_day(*read_history(spark, data_dir), model, count)


def top_items_per_brand(
    spark: SparkSession, data_dir: str, count: int = 3
) -> DataFrame:
    """Return each brand's top cars by number of converting sessions."""
    return catalog.top_items_per_brand(read_table(spark, data_dir, "hits"), count)


def item_coviews(
    spark: SparkSession, data_dir: str, min_sessions: int = 2
) -> DataFrame:
    """Return pairs of cars viewed in the same sessions."""
    return catalog.item_coviews(read_table(spark, data_dir, "hits"), min_sessions)


def landing_page_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bounces, session depth and conversions per landing page."""
    return journeys.landing_page_report(read_table(spark, data_dir, "hits"))


def paths_to_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the action sequences that precede a session's first conversion."""
    return journeys.paths_to_conversion(read_table(spark, data_dir, "hits"))


def action_conversion_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the probability of eventually converting from each action."""
    return journeys.action_conversion_odds(read_table(spark, data_dir, "hits"))


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute retention and conversions for weekly cohorts of new clients."""
    return clients.cohort_retention(*read_history(spark, data_dir))


def time_to_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the share of clients that have not converted, by days since their first visit."""
    return clients.time_to_conversion(*read_history(spark, data_dir))


def stitch_client_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each client id to a person id."""
    return clients.stitch_client_ids(read_table(spark, data_dir, "sessions"))


def channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute conversions to channels using first-touch, last-touch and linear models."""
    return attribution.channel_attribution(*read_history(spark, data_dir))


def markov_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute conversions to each medium by its Markov chain removal effect."""
    return attribution.markov_attribution(*read_history(spark, data_dir))


def source_token_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each opaque source token to a readable traffic source name."""
    return attribution.source_token_mapping(*read_history(spark, data_dir))


def input_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sessions and hits that fail each data quality check."""
    return quality.input_quality_report(*read_history(spark, data_dir))


def outlier_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sessions whose hit count exceeds the 99th percentile."""
    return quality.outlier_sessions(read_table(spark, data_dir, "hits"))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in each categorical feature."""
    return quality.feature_drift(read_table(spark, data_dir, "sessions"))


def prediction_log_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sessions with missing, duplicate or conflicting predictions per visit date."""
    sessions = read_table(spark, data_dir, "sessions")
    return quality.prediction_log_audit(
        sessions, read_table(spark, data_dir, "prediction_log")
    )


def approx_client_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, monthly and overall distinct clients per source from stored daily sketches."""
    daily_sketches = sketches.build_daily_reach_sketches(
        read_table(spark, data_dir, "sessions")
    )
    return sketches.estimate_client_reach(
        overwrite_table(daily_sketches, scratch_folder(spark, "reach"), "daily")
    )


def approx_session_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles of hits per session, by device category and outcome."""
    return sketches.estimate_session_depth(*read_history(spark, data_dir))


def approx_frequent_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter pages by their share of all hits."""
    return sketches.find_frequent_pages(read_table(spark, data_dir, "hits"))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile missing values and cardinality for every column of sessions and hits."""
    sessions, hits = (table.drop("row_no") for table in read_history(spark, data_dir))
    return sketches.profile_columns({"sessions": sessions, "hits": hits})
