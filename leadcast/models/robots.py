"""Unsupervised detection of bots and shared terminals.

The baseline is estimated from the traffic itself. Each signal is a count, and its anomaly score is
how far the count lies above the median on a log scale, in units of the distance from the median to
the 95th percentile. Quantiles count every session or client once, so a bot cannot skew the
baseline however many hits it sends.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadcast.features.sessions import join_on_session, current_sessions
from leadcast.operators.skew import salted_join
from leadcast.session import materialize

DEFAULT_CUTOFF = 3.0

SESSION_SIGNALS = ("hit_count", "active_days")
CLIENT_SIGNALS = ("client_sessions", "client_devices")

_DEVICE_COLUMNS = (
    "device_category",
    "device_brand",
    "device_screen_resolution",
    "device_browser",
)

# When nearly all counts are equal, one score unit corresponds to a doubling of the count.
_MIN_SPREAD = math.log(2)


def detect_bots(
    sessions: DataFrame, hits: DataFrame, cutoff: float = DEFAULT_CUTOFF
) -> DataFrame:
    """Return one row per session in either table, with its signals, two scores and a ``verdict``.

    The verdict is ``robot`` if the session's hit count or active days score above ``cutoff``,
    ``shared_terminal`` if its client's session or device count does, and ``human`` otherwise.
    """
    session_stats = materialize(
        hits.filter(F.col("session_id").isNotNull())
        .groupBy("session_id")
        .agg(
            F.count("*").alias("hit_count"),
            F.count_distinct("hit_date").alias("active_days"),
        )
    )
    with_device = sessions.withColumn("device", F.xxhash64(*_DEVICE_COLUMNS))
    latest_sessions = materialize(current_sessions(with_device, "client_id", "device"))
    client_stats = materialize(
        latest_sessions.filter(F.col("client_id").isNotNull())
        .groupBy("client_id")
        .agg(
            F.count("*").alias("client_sessions"),
            F.count_distinct("device").alias("client_devices"),
        )
    )

    session_stats = session_stats.withColumn(
        "robot_score", _fit_anomaly_score(session_stats, SESSION_SIGNALS)
    )
    client_stats = client_stats.withColumn(
        "terminal_score", _fit_anomaly_score(client_stats, CLIENT_SIGNALS)
    )
    verdict = (
        F.when(F.col("robot_score") > cutoff, "robot")
        .when(F.col("terminal_score") > cutoff, "shared_terminal")
        .otherwise("human")
    )
    metric_columns = (
        *SESSION_SIGNALS,
        *CLIENT_SIGNALS,
        "robot_score",
        "terminal_score",
    )
    return (
        salted_join(
            latest_sessions, client_stats, ["client_id"], "left", ["session_id"]
        )
        .join(session_stats, "session_id", "full")
        .fillna(0)
        .select("session_id", "client_id", *metric_columns, verdict.alias("verdict"))
    )


def without_robots(df: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Drop the session or hit rows that belong to sessions flagged by :func:`detect_bots`."""
    flagged = verdicts.filter(F.col("verdict") != "human").select("session_id")
    return join_on_session(df, flagged, "left_anti")


def _fit_anomaly_score(df: DataFrame, signals: Sequence[str]) -> Column:
    """Return the highest anomaly score across the signals, with baselines estimated from ``df``."""
    log_counts = [F.log(F.greatest(F.col(signal), F.lit(1))) for signal in signals]
    baselines = df.agg(
        *(F.percentile_approx(log_count, [0.5, 0.95]) for log_count in log_counts)
    ).first()
    scores = []
    for log_count, quantiles in zip(log_counts, baselines):
        median, p95 = quantiles or (0.0, 0.0)
        scores.append((log_count - median) / max(p95 - median, _MIN_SPREAD))
    return F.greatest(*scores, F.lit(0.0))
