"""Approximate aggregations using fixed-size sketches, which avoid shuffling every value."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadcast.features.hits import session_labels
from leadcast.features.sessions import current_sessions, fill_categoricals
from leadcast.functions import urls
from leadcast.functions.events import filled
from leadcast.functions.metrics import total
from leadcast.schemas import STRING
from leadcast.session import materialize

# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14

DEPTH_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# Pre-aggregate table-wide sketches into this many groups to avoid merging them all in one task.
_MERGE_GROUPS = 256


def build_daily_reach_sketches(sessions: DataFrame) -> DataFrame:
    """Compute an exact ``row_count`` and a mergeable ``clients`` HLL sketch per source and day."""
    return (
        sessions.dropna(subset=["client_id", "visit_date"])
        .groupBy(filled("utm_source"), "visit_date")
        .agg(F.count("*").alias("row_count"), _hll_sketch("client_id").alias("clients"))
    )


def estimate_client_reach(daily_sketches: DataFrame) -> DataFrame:
    """Estimate distinct clients per source at the ``day``, ``month`` and ``all`` grains."""
    periods = F.expr(
        "stack(3, 'day', visit_date, 'month', trunc(visit_date, 'month'), 'all', NULL)"
    )
    return (
        daily_sketches.select("*", periods.alias("period_kind", "period_start"))
        .groupBy("utm_source", "period_kind", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            _estimate_cardinality("clients").alias("approx_clients"),
        )
    )


def estimate_session_depth(sessions: DataFrame, hits: DataFrame) -> DataFrame:
    """Estimate hits-per-session quantiles by device category and label, within 0.01% rank error."""
    quantiles = F.percentile_approx("hit_count", list(DEPTH_QUANTILES.values()), 10_000)
    return (
        fill_categoricals(current_sessions(sessions, "device_category"))
        .join(session_labels(hits), "session_id")
        .groupBy("device_category", "is_action")
        .agg(
            F.count("*").alias("session_count"),
            *(quantiles[i].alias(name) for i, name in enumerate(DEPTH_QUANTILES)),
            F.max("hit_count").alias("max_depth"),
        )
    )


def find_frequent_pages(hits: DataFrame, min_share: float = 0.002) -> DataFrame:
    """Return all pages with at least ``min_share`` of the hits, and none below half that share.

    Each partition builds a frequent-items sketch and emits only its top k, so the long tail of
    rare pages is never shuffled. The count error per partition is below ``min_share / 4`` of its
    hits, so the error in ``approx_hits`` is below ``min_share / 4`` of the total.
    """
    top_k = math.ceil(8 / min_share)
    max_tracked = math.ceil(40 / min_share)
    partition_stats = materialize(
        hits.filter(F.col("hit_page_path").isNotNull())
        .withColumns(
            {"page": urls.page(F.col("hit_page_path")), "task": F.spark_partition_id()}
        )
        .groupBy("task")
        .agg(
            F.count("*").alias("hits"),
            F.expr(f"approx_top_k(page, {top_k}, {max_tracked}) AS top"),
        )
    )
    total_hits = partition_stats.agg(total("hits")).first()[0]
    return (
        partition_stats.select(F.inline("top"))
        .groupBy(F.col("item").alias("page"))
        .agg(F.sum("count").alias("approx_hits"))
        .filter(F.col("approx_hits") >= 0.75 * min_share * total_hits)
        .withColumn("total_hits", F.lit(total_hits).cast("bigint"))
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute row, null, empty-string and approximate distinct counts per column in one scan."""
    return reduce(
        DataFrame.unionByName, (_profile_table(name, df) for name, df in tables.items())
    )


def _profile_table(table_name: str, df: DataFrame) -> DataFrame:
    partial_aggs = [F.count("*").alias("rows")]
    column_profiles = []
    for i, field in enumerate(df.schema):
        is_empty = F.col(field.name) == "" if field.dataType == STRING else F.lit(False)
        partial_aggs += [
            F.count_if(F.col(field.name).isNull()).alias(f"nulls_{i}"),
            F.count_if(is_empty).alias(f"empty_{i}"),
            _hll_sketch(field.name).alias(f"values_{i}"),
        ]
        column_profiles.append(
            F.struct(
                F.lit(table_name).alias("table_name"),
                F.lit(field.name).alias("column_name"),
                total("rows").alias("row_count"),
                total(f"nulls_{i}").alias("null_count"),
                total(f"empty_{i}").alias("empty_count"),
                _estimate_cardinality(f"values_{i}").alias("approx_distinct"),
            )
        )
    salted = df.withColumn(
        "_group", F.pmod(F.spark_partition_id(), F.lit(_MERGE_GROUPS))
    )
    merged = (
        salted.groupBy("_group")
        .agg(*partial_aggs)
        .agg(F.array(*column_profiles).alias("lines"))
    )
    return merged.select(F.inline("lines"))


def _hll_sketch(column: str) -> Column:
    """Sketch hashed values, since HLL rejects dates and doubles and ignores empty strings."""
    return F.hll_sketch_agg(
        F.when(F.col(column).isNotNull(), F.xxhash64(column)), SKETCH_BITS
    )


def _estimate_cardinality(sketch_column: str) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch_column, True))
