"""Conversion attribution reports for traffic channels.

A client's sessions are ordered by ``visit_date``, ``visit_time`` (as a string, nulls first) and
``session_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadcast.features.rates import explode_feature_counts
from leadcast.features.sessions import client_visits, current_sessions
from leadcast.functions.metrics import ratio, total
from leadcast.operators.markov import solve_chain
from leadcast.operators.sequences import with_running_sums_and_lags, slice_hot_groups
from leadcast.operators.skew import salted_join
from leadcast.session import materialize

CHANNEL_KEYS = ("utm_source", "utm_medium")

_CLIENT_DAY_KEYS = ("client_id", "visit_date")
_INTRADAY_ORDER = ("visit_time", "session_id")


def channel_attribution(
    sessions: DataFrame, hits: DataFrame, lookback_days: int = 30
) -> DataFrame:
    """Compute ``first_touch``, ``last_touch`` and ``linear_credit`` attribution per channel.

    A conversion's touchpoints are its session and the client's earlier ones within ``lookback_days``.

    Joining conversions to their touchpoints would be quadratic for a high-volume client. Instead,
    a conversion with n touchpoints has weight 1/n, and each session sums the weights at or after
    it, using a running sum within its day plus a range window over the client's following days.
    """
    client_window = Window.partitionBy("client_id").orderBy(F.unix_date("visit_date"))
    visits = materialize(client_visits(sessions, hits, "visit_time", *CHANNEL_KEYS))
    attributable_days = materialize(
        visits.groupBy(*_CLIENT_DAY_KEYS)
        .agg(
            F.count("*").alias("visits"),
            F.sum("is_action").alias("conversions"),
            F.min_by(F.struct(*CHANNEL_KEYS), F.struct(*_INTRADAY_ORDER)).alias(
                "opener"
            ),
        )
        .select(
            *_CLIENT_DAY_KEYS,
            "conversions",
            F.sum("visits")
            .over(client_window.rangeBetween(-lookback_days, -1))
            .alias("recent_visits"),
            F.first("opener")
            .over(client_window.rangeBetween(-lookback_days, 0))
            .alias("first_channel"),
            F.sum("conversions")
            .over(client_window.rangeBetween(0, lookback_days))
            .alias("coming_conversions"),
        )
        .filter(F.col("coming_conversions") > 0)
        .fillna({"recent_visits": 0})
    )

    lookback_counts = attributable_days.select(*_CLIENT_DAY_KEYS, "recent_visits")
    touchpoints = salted_join(
        visits, lookback_counts, _CLIENT_DAY_KEYS, "inner", ["session_id"]
    )
    same_day_credit = materialize(
        _compute_same_day_credit(touchpoints, sized_like=visits)
    )
    future_credit = (
        same_day_credit.groupBy(*_CLIENT_DAY_KEYS)
        .agg(F.sum("offered").alias("offered"))
        .select(
            *_CLIENT_DAY_KEYS,
            F.sum("offered")
            .over(client_window.rangeBetween(1, lookback_days))
            .alias("later"),
        )
        .fillna({"later": 0.0})
    )
    credits = salted_join(
        same_day_credit, future_credit, _CLIENT_DAY_KEYS, "inner", CHANNEL_KEYS
    ).select(
        *CHANNEL_KEYS,
        "last_touch",
        F.expr("collected + touches * later AS linear_credit"),
    )
    first_touches = attributable_days.filter(F.col("conversions") > 0).select(
        "first_channel.*", F.col("conversions").alias("first_touch")
    )
    return (
        credits.unionByName(first_touches, allowMissingColumns=True)
        .groupBy(*CHANNEL_KEYS)
        .agg(
            *(
                total(name).alias(name)
                for name in ("first_touch", "last_touch", "linear_credit")
            )
        )
        # Same-day sessions after a client's last conversion are not touchpoints.
        .filter(F.col("linear_credit") > 0)
    )


def markov_attribution(sessions: DataFrame, hits: DataFrame) -> DataFrame:
    """Attribute conversions to each medium by its Markov chain removal effect.

    The chain is estimated from journeys: each client's media up to its first conversion. Removing
    a medium drops the converting paths that pass through it. For a chain estimated from counts,
    there are ``touches / own_visits * win_probability`` such paths, so solving it once gives every
    ``removal_effect``. ``credit`` allocates the converting clients in proportion to that effect.
    """
    partition_cols = ["client_id"]
    order_cols = ["visit_date", *_INTRADAY_ORDER]
    visits = client_visits(sessions, hits, "visit_time", "utm_medium")
    journeys = with_running_sums_and_lags(
        slice_hot_groups(visits, partition_cols, order_cols, sized_like=sessions),
        partition_cols,
        order_cols,
        sums={"earlier_conversions": F.col("is_action")},
        previous={"previous_medium": F.col("utm_medium")},
    ).filter(F.col("earlier_conversions") == 0)

    medium = F.col("utm_medium")
    visit_transition = F.struct(
        F.col("previous_medium").alias("origin"), medium.alias("target")
    )
    conversion_transition = F.struct(
        medium.alias("origin"), F.lit(None).cast("string").alias("target")
    )
    transitions = F.slice(
        F.array(visit_transition, conversion_transition), 1, 1 + F.col("is_action")
    )
    transition_counts = materialize(
        journeys.select(F.inline(transitions)).groupBy("origin", "target").count()
    )

    conversions = F.lit(
        transition_counts.filter(F.col("target").isNull())
        .agg(total("count"))
        .first()[0]
    )
    lost_conversions = (
        F.col("occurrences") / F.col("own_visits") * F.col("win_probability")
    )
    effects = solve_chain(transition_counts).select(
        F.col("state").alias("utm_medium"),
        F.col("occurrences").alias("touches"),
        F.least(ratio(lost_conversions, conversions), F.lit(1.0)).alias(
            "removal_effect"
        ),
    )
    total_effect = effects.agg(F.sum("removal_effect")).scalar()
    return effects.withColumn(
        "credit", conversions * ratio(F.col("removal_effect"), total_effect)
    )


def source_token_mapping(sessions: DataFrame, hits: DataFrame) -> DataFrame:
    """Map each opaque ``utm_source`` token to the most frequent source name in its sessions' URLs.

    ``confidence`` is that source's share of the token's sessions that have any source.
    """
    sources = materialize(
        explode_feature_counts(hits, families=["source"])
        .select("session_id", F.col("feature_name").alias("source_name"))
        .distinct()
    )
    tokens = (
        current_sessions(sessions, "utm_source").toDF("session_id", "token").dropna()
    )
    tagged_counts = (
        tokens.join(sources.select("session_id").distinct(), "session_id")
        .groupBy("token")
        .agg(F.count("*").alias("tagged_sessions"))
    )
    top_sources = (
        salted_join(sources, tokens, ["session_id"], "inner", ["source_name"])
        .groupBy("token", "source_name")
        .count()
        .groupBy("token")
        .agg(
            F.min_by("source_name", F.struct(-F.col("count"), "source_name")).alias(
                "source_name"
            ),
            F.max("count").alias("matching_sessions"),
            F.count("*").alias("source_count"),
        )
    )
    confidence = (F.col("matching_sessions") / F.col("tagged_sessions")).alias(
        "confidence"
    )
    return top_sources.join(tagged_counts, "token").select(
        "token",
        "source_name",
        "tagged_sessions",
        "matching_sessions",
        "source_count",
        confidence,
    )


def _compute_same_day_credit(
    touchpoints: DataFrame, sized_like: DataFrame
) -> DataFrame:
    """Sum conversion weights (``offered``) and same-day credit (``collected``) per client, day and channel."""
    sliced = slice_hot_groups(
        touchpoints, _CLIENT_DAY_KEYS, _INTRADAY_ORDER, sized_like
    )
    indexed = with_running_sums_and_lags(
        sliced, _CLIENT_DAY_KEYS, _INTRADAY_ORDER, sums={"earlier_today": F.lit(1)}
    )
    weighted = indexed.withColumn(
        "share", F.expr("is_action / (recent_visits + earlier_today + 1)")
    )
    reverse_sums = {"later_today": F.col("share")}
    return (
        with_running_sums_and_lags(
            weighted, _CLIENT_DAY_KEYS, _INTRADAY_ORDER, reverse_sums, descending=True
        )
        .groupBy(*_CLIENT_DAY_KEYS, *CHANNEL_KEYS)
        .agg(
            F.count("*").alias("touches"),
            F.sum("is_action").alias("last_touch"),
            F.sum("share").alias("offered"),
            F.sum(F.col("share") + F.col("later_today")).alias("collected"),
        )
    )
