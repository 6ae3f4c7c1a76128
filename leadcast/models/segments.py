"""Session segmentation by clustering on action frequencies."""

from __future__ import annotations

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadcast.functions.literals import array_literal
from leadcast.functions.vectors import sparse_vector
from leadcast.models.sampling import DEFAULT_SEED
from leadcast.operators.bounded import create_local_table
from leadcast.operators.sequences import with_sequential_index
from leadcast.operators.skew import lookup_join
from leadcast.schemas import BIGINT, DOUBLE, INT, STRING, build_schema
from leadcast.session import materialize

SEGMENTS_SCHEMA = build_schema(
    session_id=STRING, hit_count=BIGINT, segment=INT, squared_distance=DOUBLE
)


def segment_sessions(
    hits: DataFrame, segments: int = 5, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Cluster sessions with k-means on the relative frequency of each action.

    Returns each session's ``segment`` and its ``squared_distance`` to the segment centroid. Segments
    are never empty. Fewer than requested are returned only if there are too few distinct vectors.
    """
    valid_hits = hits.dropna(subset=["session_id", "event_action"])
    counts = materialize(valid_hits.groupBy("session_id", "event_action").count())
    actions = with_sequential_index(
        counts.select("event_action").distinct(), "position", ["event_action"]
    )
    width = actions.count()
    if not width:
        return create_local_table(hits.sparkSession, [], SEGMENTS_SCHEMA)

    action_vectors = materialize(_build_action_vectors(counts, actions, width))
    kmeans = KMeans(
        k=segments, seed=seed, maxIter=100, tol=1e-3, predictionCol="segment"
    )
    clustered_df = kmeans.fit(action_vectors).transform(action_vectors)
    while True:
        distances_df, empty_segments = _with_centroid_distances(
            clustered_df, segments, width
        )
        # K-means can leave a segment empty. Fill it with the vector farthest from its own centroid.
        outlier = _find_farthest_vector(distances_df) if empty_segments else None
        if outlier is None:
            return distances_df.select(*SEGMENTS_SCHEMA.names)
        new_segment = F.when(F.to_json("mix") == outlier, empty_segments[0]).otherwise(
            F.col("segment")
        )
        clustered_df = clustered_df.withColumn("segment", new_segment)


def _build_action_vectors(
    counts: DataFrame, actions: DataFrame, width: int
) -> DataFrame:
    frequencies = F.transform(
        "counts",
        lambda entry: F.struct(
            entry["position"], (entry["count"] / F.col("hit_count")).alias("value")
        ),
    )
    return (
        lookup_join(counts, actions, ["event_action"], "inner", ["session_id"])
        .groupBy("session_id")
        .agg(
            F.sum("count").alias("hit_count"),
            F.sort_array(F.collect_list(F.struct("position", "count"))).alias("counts"),
        )
        .select("session_id", "hit_count", frequencies.alias("mix"))
        .withColumn("features", sparse_vector(width, F.col("mix")))
    )


def _with_centroid_distances(
    clustered_df: DataFrame, segments: int, width: int
) -> tuple[DataFrame, list[int]]:
    """Add each row's squared distance to its exact centroid, and also return the empty segment IDs."""
    centroids = np.zeros((segments, width))
    sums = (
        clustered_df.select("segment", F.inline("mix"))
        .groupBy("segment", "position")
        .sum("value")
    )
    for segment, position, value in sums.collect():
        centroids[segment, position] = value
    # Each vector sums to 1, so a segment's total equals its session count.
    sizes = centroids.sum(axis=1).round()
    centroids /= sizes.clip(1)[:, None]

    centroid = array_literal(centroids.tolist(), "array<array<double>>")[
        F.col("segment")
    ]
    squared_norm = array_literal(
        (centroids**2).sum(axis=1).tolist(), "array<double>"
    )[F.col("segment")]
    squared_distance = F.aggregate(
        "mix",
        squared_norm,
        lambda acc, entry: acc
        + entry["value"] * (entry["value"] - 2 * centroid[entry["position"]]),
    )
    distances_df = clustered_df.withColumn(
        "squared_distance", F.greatest(squared_distance, F.lit(0.0))
    )
    return distances_df, np.flatnonzero(sizes == 0).tolist()


def _find_farthest_vector(distances_df: DataFrame) -> str | None:
    """Return the vector farthest from its centroid as JSON, among segments with 2+ distinct vectors."""
    vector_json = F.to_json("mix")
    candidates = distances_df.groupBy("segment").agg(
        F.max(F.struct("squared_distance", vector_json.alias("mix"))).alias("farthest"),
        (F.min(vector_json) != F.max(vector_json)).alias("is_mixed"),
    )
    return candidates.filter("is_mixed").agg(F.max("farthest")["mix"]).first()[0]
