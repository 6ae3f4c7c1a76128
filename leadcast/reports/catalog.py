"""Car catalog reports: top-converting items and item co-views."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadcast.features.hits import item_hits
from leadcast.functions import urls
from leadcast.functions.events import action_flag
from leadcast.functions.metrics import total
from leadcast.operators.cooccurrence import count_item_pairs
from leadcast.operators.skew import lookup_join
from leadcast.session import materialize


def top_items_per_brand(hits: DataFrame, count: int = 3) -> DataFrame:
    """Return each brand's top items, ranked by sessions with a target action on the item's page."""
    rank_window = Window.partitionBy("brand").orderBy(
        F.desc("action_sessions"), F.desc("session_count"), "item"
    )
    action_rate = (F.col("action_sessions") / F.col("session_count")).alias(
        "action_rate"
    )
    return (
        item_hits(hits, "event_action")
        .groupBy("session_id", "item")
        .agg(F.max(action_flag()).alias("is_action"))
        .groupBy("item")
        .agg(
            F.count("*").alias("session_count"),
            F.sum("is_action").alias("action_sessions"),
        )
        .withColumn("brand", urls.brand(F.col("item")))
        .withColumn("item_rank", F.row_number().over(rank_window))
        .filter(F.col("item_rank") <= count)
        .select(
            "brand",
            "item_rank",
            "item",
            "session_count",
            "action_sessions",
            action_rate,
        )
    )


def item_coviews(hits: DataFrame, min_sessions: int = 2) -> DataFrame:
    """Return item pairs co-viewed in at least ``min_sessions`` sessions, with Jaccard and lift."""
    views = materialize(item_hits(hits).distinct())
    # Prune items below the minimum support, since they cannot appear in a frequent pair.
    frequent_items = materialize(
        views.groupBy("item").count().filter(F.col("count") >= min_sessions)
    )
    item_count, view_count = frequent_items.agg(F.count("*"), total("count")).first()
    frequent_views = lookup_join(
        views, frequent_items.select("item"), ["item"], "left_semi", ["session_id"]
    )

    pairs = count_item_pairs(frequent_views, "session_id", item_count, view_count)
    pairs = pairs.filter(F.col("together") >= min_sessions)
    for suffix in ("a", "b"):
        pairs = pairs.join(
            frequent_items.toDF(f"item_{suffix}", f"sessions_{suffix}"),
            f"item_{suffix}",
        )

    count_both = F.col("together")
    count_a = F.col("sessions_a")
    count_b = F.col("sessions_b")
    viewing_sessions = views.agg(F.count_distinct("session_id")).scalar()
    return pairs.select(
        "item_a",
        "item_b",
        count_both.alias("sessions_both"),
        count_a,
        count_b,
        (count_both / (count_a + count_b - count_both)).alias("jaccard"),
        (
            count_both.cast("double")
            * viewing_sessions
            / (count_a.cast("double") * count_b)
        ).alias("lift"),
    )
