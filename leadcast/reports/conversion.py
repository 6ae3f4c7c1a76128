"""Traffic source and conversion rate reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadcast.config import COMPLETION_ACTION, TARGET_ACTIONS
from leadcast.features.hits import session_labels
from leadcast.features.sessions import (
    current_sessions,
    fill_categoricals,
    labelled_sessions,
)
from leadcast.functions import urls
from leadcast.functions.events import is_target
from leadcast.functions.metrics import wilson_interval
from leadcast.operators.skew import salted_join
from leadcast.session import materialize

CUBE_DIMENSIONS = ("utm_medium", "device_category", "geo_city")
CAMPAIGN_KEYS = ("utm_source", "utm_medium", "utm_campaign")


def conversion_cube(
    sessions: DataFrame, hits: DataFrame, dimensions: Sequence[str] = CUBE_DIMENSIONS
) -> DataFrame:
    """Build a cube of session, client and conversion metrics; rolled-up dimensions are null.

    The denominator of ``conversion_rate`` is ``labelled``, the number of sessions with hits.
    """
    latest_sessions = fill_categoricals(
        current_sessions(sessions, "client_id", *dimensions)
    )
    return (
        latest_sessions.join(session_labels(hits), "session_id", "left")
        .cube(*dimensions)
        .agg(
            F.count("*").alias("session_count"),
            F.count_distinct("client_id").alias("client_count"),
            F.count("is_action").alias("labelled"),
            F.count_if(F.col("is_action") == 1).alias("conversions"),
        )
        .withColumn("conversion_rate", F.try_divide("conversions", "labelled"))
    )


def campaign_performance(
    sessions: DataFrame, hits: DataFrame, z: float = 1.96
) -> DataFrame:
    """Compute each campaign's conversion rate and Wilson interval over sessions with hits.

    ``verdict`` is ``better`` or ``worse`` if the interval lies entirely above or below the
    site-wide rate, and ``unclear`` otherwise.
    """
    campaigns = materialize(
        labelled_sessions(sessions, hits, *CAMPAIGN_KEYS)
        .groupBy(*CAMPAIGN_KEYS)
        .agg(*_traffic_aggs())
    )
    site_rate = campaigns.agg(F.sum("conversions") / F.sum("session_count")).scalar()
    conversions = F.col("conversions")
    session_count = F.col("session_count")
    low, high = wilson_interval(conversions, session_count, z)
    verdict = (
        F.when(low > site_rate, "better")
        .when(high < site_rate, "worse")
        .otherwise("unclear")
    )
    return campaigns.withColumns(
        {
            "conversion_rate": conversions / session_count,
            "rate_low": low,
            "rate_high": high,
            "verdict": verdict,
        }
    )


def daily_conversion_trend(sessions: DataFrame, hits: DataFrame) -> DataFrame:
    """Count sessions with hits per medium and day, with current and prior 7-day conversion rates."""
    medium_window = Window.partitionBy("utm_medium").orderBy(F.unix_date("visit_date"))

    def compute_rolling_rate(start_offset: int, end_offset: int) -> Column:
        window = medium_window.rangeBetween(start_offset, end_offset)
        return F.sum("conversions").over(window) / F.sum("session_count").over(window)

    return (
        labelled_sessions(sessions, hits, "utm_medium", "visit_date")
        .filter(F.col("visit_date").isNotNull())
        .groupBy("utm_medium", "visit_date")
        .agg(*_traffic_aggs())
        .withColumns(
            {
                "rate_7d": compute_rolling_rate(-6, 0),
                "previous_rate_7d": compute_rolling_rate(-13, -7),
            }
        )
    )


def conversion_funnel(sessions: DataFrame, hits: DataFrame) -> DataFrame:
    """Count sessions per device category that ``viewed`` a car, then ``started`` a request, then
    ``completed`` it, in ``hit_number`` order.

    The first view and the first start after it always give a session's deepest funnel stage, so
    two minimums and a maximum are sufficient and the hits never need sorting.
    """
    hit_number = F.col("hit_number")
    action = F.col("event_action")
    valid_hits = hits.dropna(subset=["session_id", "hit_number"])
    first_views = (
        valid_hits.filter(~is_target() & urls.item(F.col("hit_page_path")).isNotNull())
        .groupBy("session_id")
        .agg(F.min(hit_number).alias("first_view"))
    )
    target_hits = valid_hits.filter(action.isin(*TARGET_ACTIONS))
    requests = (
        salted_join(target_hits, first_views, ["session_id"], "inner", ["row_no"])
        .filter(hit_number > F.col("first_view"))
        .groupBy("session_id")
        .agg(
            F.min(F.when(action != COMPLETION_ACTION, hit_number)).alias("first_start"),
            F.max(F.when(action == COMPLETION_ACTION, hit_number)).alias(
                "last_completion"
            ),
        )
    )
    return (
        fill_categoricals(current_sessions(sessions, "device_category"))
        .join(first_views, "session_id", "left")
        .join(requests, "session_id", "left")
        .groupBy("device_category")
        .agg(
            F.count("*").alias("session_count"),
            F.count("first_view").alias("viewed"),
            F.count("first_start").alias("started"),
            F.count_if(F.col("last_completion") > F.col("first_start")).alias(
                "completed"
            ),
        )
    )


def _traffic_aggs() -> list[Column]:
    return [
        F.count("*").alias("session_count"),
        F.sum("is_action").alias("conversions"),
    ]
