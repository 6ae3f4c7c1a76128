"""Point-in-time client history features, computed from activity before the visit date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadcast.operators.skew import salted_join

HISTORY_COUNTS = ("prior_sessions", "prior_conversions", "prior_sessions_30d")
HISTORY_FEATURES = (*HISTORY_COUNTS, "days_since_visit", "days_since_conversion")

RECENT_DAYS = 30


def with_client_history(outcomes: DataFrame) -> DataFrame:
    """Add :data:`HISTORY_FEATURES`, computed from the client's sessions on strictly earlier days.

    Sessions are pre-aggregated to one row per client and day, so window partitions are bounded by
    the number of dates even for a heavily skewed client. A session with a null client or date gets
    no history and does not count toward any other session's history.

    Args:
        outcomes: One row per ``session_id``, with ``client_id``, ``visit_date`` and ``is_action``.
            This DataFrame is evaluated more than once.
    """
    client_day_keys = ["client_id", "visit_date"]
    client_window = Window.partitionBy("client_id").orderBy(F.unix_date("visit_date"))
    prior_window = client_window.rangeBetween(Window.unboundedPreceding, -1)
    recent_window = client_window.rangeBetween(-RECENT_DAYS, -1)
    last_visit = F.max("visit_date").over(prior_window)
    last_conversion = F.max(F.when(F.col("conversions") > 0, F.col("visit_date"))).over(
        prior_window
    )
    history = (
        outcomes.dropna(subset=client_day_keys)
        .groupBy(*client_day_keys)
        .agg(F.count("*").alias("visits"), F.sum("is_action").alias("conversions"))
        .select(
            *client_day_keys,
            F.sum("visits").over(prior_window).alias("prior_sessions"),
            F.sum("conversions").over(prior_window).alias("prior_conversions"),
            F.sum("visits").over(recent_window).alias("prior_sessions_30d"),
            F.datediff("visit_date", last_visit).alias("days_since_visit"),
            F.datediff("visit_date", last_conversion).alias("days_since_conversion"),
        )
    )
    joined = salted_join(
        outcomes, history, client_day_keys, "left", spread_by=["session_id"]
    )
    return joined.fillna(0, list(HISTORY_COUNTS)).select(
        *outcomes.columns, *HISTORY_FEATURES
    )
