"""Hit-level transformations: URL parsing, conversion labeling and deduplication."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadcast.config import DEFAULT_RULES, FeatureRules
from leadcast.functions import urls
from leadcast.functions.events import action_flag, is_target
from leadcast.operators.projection import with_column_no_pushdown
from leadcast.operators.skew import split_hot_keys

# The campaign tags extracted from URLs.
CAMPAIGN_TAGS = ("utm_source", "utm_medium")

# Number of consecutive hit numbers in a session that share a shuffle key.
_HITS_PER_CHUNK = 256


def with_item_and_brand(hits: DataFrame) -> DataFrame:
    """Add the ``item`` (car) and ``brand`` columns, parsed from each hit's URL."""
    with_item = hits.withColumn("item", urls.item(F.col("hit_page_path")))
    return with_item.withColumn("brand", urls.brand(F.col("item")))


def item_hits(hits: DataFrame, *columns: str) -> DataFrame:
    """Select ``session_id``, ``columns`` and ``item`` from hits with a session and an item."""
    parsed = with_column_no_pushdown(hits, "item", urls.item(F.col("hit_page_path")))
    valid_hits = parsed.filter(
        F.col("session_id").isNotNull() & F.col("item").isNotNull()
    )
    return valid_hits.select("session_id", *columns, "item")


def with_campaign(hits: DataFrame, tags: Sequence[str] = CAMPAIGN_TAGS) -> DataFrame:
    """Add one column per campaign tag, parsed from each hit's URL."""
    return hits.withColumns(
        {tag: urls.campaign_value(F.col("hit_page_path"), tag) for tag in tags}
    )


def with_query_keys(hits: DataFrame) -> DataFrame:
    """Add ``query_keys``, which is null for a URL without a query string."""
    return hits.withColumn("query_keys", urls.query_keys(F.col("hit_page_path")))


def flag_actions(hits: DataFrame, rules: FeatureRules = DEFAULT_RULES) -> DataFrame:
    """Add ``is_action``: 1 for a target action, 0 otherwise."""
    return hits.withColumn("is_action", action_flag(rules))


def query_key_vocabulary(hits: DataFrame) -> DataFrame:
    """Count the hits and distinct sessions for each URL query key."""
    return (
        _explode_query_keys(hits)
        .groupBy("query_key")
        .agg(
            F.count("*").alias("hit_count"),
            F.count_distinct("session_id").alias("session_count"),
        )
    )


def query_key_variants(
    hits: DataFrame, tags: Sequence[str] = CAMPAIGN_TAGS
) -> DataFrame:
    """Return one row per tag, with the sorted query keys that start with it as ``variants``."""
    key = F.col("query_key")
    variant_aggs = [
        F.struct(
            F.lit(tag).alias("tag"),
            F.sort_array(F.collect_set(F.when(key.startswith(tag), key))).alias(
                "variants"
            ),
        )
        for tag in tags
    ]
    has_any_tag = reduce(
        operator.or_, (F.col("hit_page_path").contains(tag) for tag in tags)
    )
    distinct_keys = _explode_query_keys(hits.filter(has_any_tag)).select(key).distinct()
    return distinct_keys.agg(F.array(*variant_aggs).alias("tags")).select(
        F.inline("tags")
    )


def session_labels(
    hits: DataFrame, rules: FeatureRules = DEFAULT_RULES, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute ``hit_count``, ``action_count`` and the ``is_action`` label for each session.

    Args:
        scope: Additional grouping columns, such as ``batch_date``.
    """
    return (
        hits.filter(F.col("session_id").isNotNull())
        .groupBy(*scope, "session_id")
        .agg(
            F.count("*").alias("hit_count"),
            F.count_if(is_target(rules)).alias("action_count"),
        )
        .withColumn("is_action", (F.col("action_count") > 0).cast("int"))
    )


def converting_sessions(
    hits: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Return the distinct IDs of converting sessions. The filter is pushed down to the scan."""
    is_conversion = (
        F.col("event_action").isin(*rules.target_actions)
        & F.col("session_id").isNotNull()
    )
    return hits.filter(is_conversion).select("session_id").distinct()


def dedupe_hits(hits: DataFrame) -> DataFrame:
    """Deduplicate hits to one row per event, with the number of occurrences as ``copies``.

    Duplicates share the same session, hit number, URL and action. Hits with a null session or hit
    number cannot be matched and are never merged. Date, time and referer each take the first
    non-null value in ``row_no`` order.

    Duplicates are rare, so map-side aggregation saves little. Repartitioning by chunks of
    consecutive hits in a session saves much more, because the repeated IDs, referers and URLs then
    compress well in the shuffle. Only chunks too large for one task are pre-aggregated and
    partitioned by event.
    """
    event_keys = ["session_id", "hit_number", "hit_page_path", "event_action"]
    has_null_key = F.col("session_id").isNull() | F.col("hit_number").isNull()
    fallback_key = F.when(has_null_key, F.col("row_no"))
    # The hash only determines the partition; rows are still grouped by the full event key.
    chunk_hash = F.xxhash64(
        "session_id", F.floor(F.col("hit_number") / _HITS_PER_CHUNK), fallback_key
    )
    first_non_null_aggs = [
        F.min_by(name, F.when(F.col(name).isNotNull(), F.col("row_no"))).alias(name)
        for name in ("hit_date", "hit_time", "hit_referer")
    ]

    def merge_duplicates(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(
                chunk_hash.alias("stretch"), *event_keys, fallback_key.alias("own_row")
            )
            .agg(
                F.min("row_no").alias("row_no"),
                *first_non_null_aggs,
                F.count("*").alias("copies"),
            )
            .select(
                "row_no", *event_keys, "hit_date", "hit_time", "hit_referer", "copies"
            )
        )

    regular_hits, skewed_hits = split_hot_keys(hits, chunk_hash, spread_by=["row_no"])
    return merge_duplicates(regular_hits.repartition(chunk_hash)).union(
        merge_duplicates(skewed_hits)
    )


def _explode_query_keys(hits: DataFrame) -> DataFrame:
    keys = F.array_distinct(urls.query_keys(F.col("hit_page_path")))
    return hits.select("session_id", F.explode(keys).alias("query_key"))
