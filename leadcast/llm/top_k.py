"""Exact top-k inner product search over buckets of similar norm (Teflioudi et al., SIGMOD 2015).

Items are range-partitioned into buckets by norm. Each query first searches the bucket with the
largest norms to get a threshold: its k-th best score so far. In any other bucket, an item can only
reach it with a cosine similarity of at least ``threshold / (query norm * bucket's max norm)``.
This *local threshold* determines the pruning strategy:

- above 1, the query skips the bucket entirely;
- if its bound on the query's largest coordinate leaves few items, only those are scored (coordinate
  pruning);
- otherwise all items with a large enough norm are scored in one matrix product (length pruning).

Each task processes one bucket and one block of queries, and returns at most k items per query.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from leadcast.llm.arrays import as_matrix
from leadcast.llm.frames import store
from leadcast.llm.vectors import euclidean_length, is_finite
from leadcast.operators.sequences import SLICE_COLUMN, slice_by_range

# Inner products of vectors up to this norm cannot overflow the corresponding type.
MAX_NORM = {"long": 3e9, "double": 1e150}

# Relative tolerance applied to every bound, so that rounding error never prunes a tie.
_TOLERANCE = 1e-9
_FOCUS_COORDINATES = 4
# Approximate cost of an item gathered by coordinate pruning, relative to one in a matrix product.
_GATHER_COST = 4
_QUERIES_PER_PRODUCT = 256


@dataclass(frozen=True)
class SearchSettings:
    """Top-k search and partitioning settings.

    Attributes:
        skip_own_id: Whether to exclude items with the same id as the query.
        bucket_rows, block_rows: Approximate number of items and queries per task, respectively.
        length_bounds: Maximum number of norm bounds collected to route queries to buckets. If
            there are more buckets, adjacent ones share their maximum norm.
    """

    k: int = 5
    skip_own_id: bool = True
    bucket_rows: int = 4096
    block_rows: int = 4096
    length_bounds: int = 4096

    def __post_init__(self) -> None:
        if min(self.k, self.bucket_rows, self.block_rows, self.length_bounds) < 1:
            raise ValueError(
                "k, bucket_rows, block_rows and length_bounds must be at least 1"
            )


class _Span(NamedTuple):
    """A range of adjacent buckets and their maximum vector norm."""

    first: int
    last: int
    longest: float


def top_inner_products(
    queries: DataFrame,
    items: DataFrame,
    settings: SearchSettings = SearchSettings(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return up to k top items per query as ``query_id``, ``rank``, ``item_id`` and ``score``.

    Ranks start at 1, and ties are broken by ascending id. Scores are exact longs if both inputs
    have integer vectors, and doubles otherwise. Vectors with fewer dimensions are zero-padded.

    Rows are excluded if their id or vector is null, if a component is null or not finite, or if
    the norm exceeds ``MAX_NORM``. Queries are deduplicated, but each duplicate of an item gets
    its own rank. Other columns are ignored.
    """
    element_types = [
        df.schema[vector_column].dataType.elementType for df in (queries, items)
    ]
    dtype = (
        "long" if all(isinstance(t, IntegralType) for t in element_types) else "double"
    )

    distinct_items = store(_vectors_with_norms(items, id_column, vector_column, dtype))
    bucket_count = 1 + distinct_items.count() // settings.bucket_rows
    with_sort_keys = distinct_items.withColumns(
        {"shortness": -F.col("length"), "tie": F.hash("id", "vector")}
    )
    buckets = slice_by_range(with_sort_keys, ["shortness", "tie"], bucket_count).select(
        F.col(SLICE_COLUMN).alias("bucket"), *distinct_items.columns
    )
    spans = _bucket_spans(buckets, math.ceil(bucket_count / settings.length_bounds))

    distinct_queries = _vectors_with_norms(
        queries, id_column, vector_column, dtype
    ).drop("copies")
    distinct_queries = store(
        distinct_queries.withColumn("query", F.monotonically_increasing_id())
    )
    block_count = 1 + distinct_queries.count() // settings.block_rows
    distinct_queries = distinct_queries.withColumn(
        "block", F.pmod(F.xxhash64("query"), F.lit(block_count))
    )

    first_bucket = spans[0].first
    seed_queries = distinct_queries.withColumns(
        {"bucket": F.lit(first_bucket), "threshold": F.lit(-math.inf)}
    )
    seed_results = store(_search(seed_queries, buckets, dtype, settings))
    routed_queries = _candidate_buckets(
        distinct_queries, seed_results, spans, settings.k
    ).filter(F.col("bucket") > first_bucket)
    candidates = seed_results.unionByName(
        _search(routed_queries, buckets, dtype, settings)
    )

    copy_index = F.explode(F.sequence(F.lit(1), F.least("copies", F.lit(settings.k))))
    rank = F.row_number().over(
        Window.partitionBy("query").orderBy(F.desc("score"), "item_id")
    )
    ranked = candidates.withColumn("repeat", copy_index).withColumn("rank", rank)
    return ranked.filter(F.col("rank") <= settings.k).select(
        "query_id", "rank", "item_id", "score"
    )


class Bucket:
    """Vectors in descending norm order, with an index on each coordinate of their unit vectors."""

    def __init__(self, vectors: np.ndarray, norms: np.ndarray) -> None:
        self.vectors = vectors.astype(float)
        self.lengths = norms
        self.directions = _normalise_vectors(self.vectors, norms)
        self.by_coordinate = np.argsort(self.directions.T, axis=1)
        self.coordinates = np.take_along_axis(
            self.directions.T, self.by_coordinate, axis=1
        )

    def candidates(
        self, queries: np.ndarray, query_norms: np.ndarray, thresholds: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each query's index, its unpruned item indices and their inexact inner products."""
        queries = queries.astype(float)
        directions = _normalise_vectors(queries, query_norms)
        min_norms = np.divide(
            thresholds, query_norms, np.zeros(len(queries)), where=thresholds > 0
        )
        min_norms *= 1 - _TOLERANCE
        eligible_counts = np.searchsorted(-self.lengths, -min_norms, "right")

        matmul_indices = []
        for i in np.flatnonzero(eligible_counts):
            local_threshold = min_norms[i] / self.lengths[0] if min_norms[i] else -1
            item_indices = self._pick(
                directions[i], local_threshold, eligible_counts[i] // _GATHER_COST
            )
            if item_indices is None:
                matmul_indices.append(i)
            else:
                item_indices = item_indices[item_indices < eligible_counts[i]]
                yield i, item_indices, self.vectors[item_indices] @ queries[i]

        matmul_indices.sort(key=eligible_counts.__getitem__)
        for start in range(0, len(matmul_indices), _QUERIES_PER_PRODUCT):
            chunk = matmul_indices[start : start + _QUERIES_PER_PRODUCT]
            products = queries[chunk] @ self.vectors[: eligible_counts[chunk[-1]]].T
            for i, row in zip(chunk, products):
                yield i, np.arange(eligible_counts[i]), row[: eligible_counts[i]]

    def _pick(
        self, direction: np.ndarray, min_cosine: float, max_candidates: int
    ) -> np.ndarray | None:
        """Return the item indices left by coordinate pruning, or None if it would scan too many.

        The angles that two directions make with any axis differ by at most the angle between them.
        """
        focus_axes = np.argsort(-np.abs(direction))[:_FOCUS_COORDINATES]
        axis_angles = np.arccos(direction[focus_axes].clip(-1, 1))
        max_angle = math.acos(min_cosine) + math.sqrt(_TOLERANCE)
        low = np.cos(np.minimum(axis_angles + max_angle, math.pi)) - _TOLERANCE
        high = np.cos(np.maximum(axis_angles - max_angle, 0)) + _TOLERANCE
        start, stop = self.coordinates[focus_axes[0]].searchsorted([low[0], high[0]])
        if stop - start > max_candidates:
            return None
        item_indices = self.by_coordinate[focus_axes[0], start:stop]
        values = self.directions[np.ix_(item_indices, focus_axes)]
        return item_indices[((low <= values) & (values <= high)).all(axis=1)]


def _normalise_vectors(vectors: np.ndarray, norms: np.ndarray) -> np.ndarray:
    return vectors / np.where(norms > 0, norms, 1)[:, None]


def _vectors_with_norms(
    df: DataFrame, id_column: str, vector_column: str, dtype: str
) -> DataFrame:
    vector = F.col(vector_column).cast(f"array<{dtype}>").alias("vector")
    return (
        df.select(F.col(id_column).cast("long").alias("id"), vector)
        .filter(F.col("id").isNotNull() & is_finite(F.col("vector")))
        .groupBy("id", "vector")
        .agg(F.count("*").alias("copies"))
        .withColumn("length", euclidean_length(F.col("vector")))
        .filter(F.col("length") <= MAX_NORM[dtype])
    )


def _bucket_spans(buckets: DataFrame, width: int) -> list[_Span]:
    by_span = buckets.groupBy(F.floor(F.col("bucket") / width).alias("span"))
    spans = by_span.agg(F.min("bucket"), F.max("bucket"), F.max("length")).drop("span")
    return sorted(_Span(*span) for span in spans.collect()) or [_Span(0, 0, 0.0)]


def _candidate_buckets(
    queries: DataFrame, seed_results: DataFrame, spans: list[_Span], k: int
) -> DataFrame:
    """Add each query's ``threshold`` and emit one row per bucket in spans that could reach it."""
    kth_best = F.when(F.count("*") >= k, F.min("score").cast("double"))
    thresholds = seed_results.groupBy("query").agg(kth_best.alias("threshold"))
    span_columns = (F.lit(np.array(values)) for values in zip(*spans))
    bucket_ids = F.sequence("first", "last").cast("array<int>")
    return (
        queries.join(thresholds, "query", "left")
        .fillna(-math.inf, "threshold")
        .select("*", F.inline(F.arrays_zip(*span_columns)).alias(*_Span._fields))
        .filter(
            F.col("length") * F.col("longest") * (1 + _TOLERANCE) >= F.col("threshold")
        )
        .withColumn("bucket", F.explode(bucket_ids))
        .drop(*_Span._fields)
    )


def _search(
    routed_queries: DataFrame, buckets: DataFrame, dtype: str, settings: SearchSettings
) -> DataFrame:
    schema = pa.schema(
        [(name, pa.int64()) for name in ("query", "query_id", "item_id", "copies")]
        + [("score", pa.int64() if dtype == "long" else pa.float64())]
    )

    def search_bucket(queries: pa.Table, items: pa.Table) -> pa.Table:
        items = items.sort_by([("length", "descending")])
        results = list(_top_k_in_bucket(queries, items, settings)) if len(items) else []
        if not results:
            return schema.empty_table()
        query_indices, item_indices, scores = map(np.concatenate, zip(*results))
        queries = queries.drop_columns("vector")
        items = items.drop_columns("vector")
        queries = queries.take(query_indices)
        items = items.take(item_indices)
        columns = [
            queries["query"],
            queries["id"],
            items["id"],
            items["copies"],
            scores,
        ]
        return pa.table(columns, schema=schema)

    group_keys = ["bucket", "block"]
    replicated_items = buckets.join(
        routed_queries.select(*group_keys).distinct(), "bucket"
    )
    # Re-alias the columns to avoid ambiguous references, since one side derives from the other.
    replicated_items = replicated_items.toDF(*replicated_items.columns)
    cogrouped = routed_queries.groupBy(*group_keys).cogroup(
        replicated_items.groupBy(*group_keys)
    )
    return cogrouped.applyInArrow(
        search_bucket,
        f"query long, query_id long, item_id long, copies long, score {dtype}",
    )


def _top_k_in_bucket(
    queries: pa.Table, items: pa.Table, settings: SearchSettings
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the row indices of each query and its top-k items, with their recomputed scores."""
    query_vectors = as_matrix(queries["vector"])
    item_vectors = as_matrix(items["vector"], query_vectors.shape[1])
    query_vectors = as_matrix(queries["vector"], item_vectors.shape[1])
    query_ids, query_norms, thresholds = (
        queries[c].to_numpy() for c in ("id", "length", "threshold")
    )
    item_ids = items["id"].to_numpy()
    bucket = Bucket(item_vectors, items["length"].to_numpy())

    for i, item_indices, products in bucket.candidates(
        query_vectors, query_norms, thresholds
    ):
        tolerance = _TOLERANCE * query_norms[i] * bucket.lengths[0]
        eligible = products >= thresholds[i] - tolerance
        if settings.skip_own_id:
            eligible &= item_ids[item_indices] != query_ids[i]
        item_indices = item_indices[eligible]
        products = products[eligible]
        if len(item_indices) > settings.k:
            item_indices = item_indices[
                products >= np.partition(products, -settings.k)[-settings.k] - tolerance
            ]
        # Sum in the original dtype and in a fixed order, so that equal vectors tie in any bucket.
        scores = np.cumsum(item_vectors[item_indices] * query_vectors[i], axis=1)[:, -1]
        top_k = np.lexsort((item_ids[item_indices], -scores))[: settings.k]
        yield np.full(len(top_k), i), item_indices[top_k], scores[top_k]
