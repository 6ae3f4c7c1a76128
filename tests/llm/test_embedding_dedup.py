from __future__ import annotations

import math

import numpy as np

from leadcast.llm import queries
from leadcast.llm.embedding_dedup import (
    CollisionPlan,
    EmbeddingDedupSettings,
    count_collisions,
    embedding_classes,
)
from tests.llm.corpus import min_component_ids, vectors, with_conflicting_columns
from tests.support import (
    assert_same_rows,
    data_dir,
    to_records,
    run_duckdb_query,
    to_sorted_tuples,
)


def l2_normalize(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_vectors_with_similarity(
    unit_vectors: np.ndarray, cosine: float, rng: np.random.Generator
) -> np.ndarray:
    orthogonal = rng.normal(size=unit_vectors.shape)
    orthogonal = l2_normalize(
        orthogonal
        - unit_vectors * (orthogonal * unit_vectors).sum(axis=1, keepdims=True)
    )
    return cosine * unit_vectors + math.sqrt(1 - cosine**2) * orthogonal


def reference_dedup(rows: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in rows]
    unit_vectors = l2_normalize(np.array([row[1] for row in rows]))
    adjacency = (unit_vectors @ unit_vectors.T >= 0.9) & ~np.eye(len(ids), dtype=bool)
    components = min_component_ids(ids, np.argwhere(adjacency))
    return [
        (n, degree, c, n == c)
        for n, degree, c in zip(ids, adjacency.sum(axis=1).tolist(), components)
    ]


def test_duplicates_dense_cluster_and_chain_match_brute_force(spark, as_if_large):
    rng = np.random.default_rng(0)
    base_vectors = l2_normalize(rng.normal(size=(300, 32)))
    chain = [base_vectors[2:3]]
    for _ in range(12):
        chain.append(make_vectors_with_similarity(chain[-1], 0.94, rng))
    cluster = make_vectors_with_similarity(
        np.tile(base_vectors[0], (250, 1)), 0.99, rng
    )
    near_misses = make_vectors_with_similarity(base_vectors[10:60], 0.8999, rng)
    matrix = np.vstack(
        [
            base_vectors,
            *chain[1:],
            7 * cluster,
            np.tile(cluster[0], (40, 1)),
            near_misses,
        ]
    )
    rows = list(zip(rng.permutation(len(matrix)).tolist(), matrix.tolist()))
    result_df = embedding_classes(
        vectors(spark, rows), EmbeddingDedupSettings(cell_rows=40)
    )
    assert_same_rows(result_df, reference_dedup(rows))


def test_pairs_at_similarity_threshold_meet_target_recall(spark):
    rng = np.random.default_rng(1)
    base_vectors = l2_normalize(rng.normal(size=(3000, 64)))
    rows = enumerate(
        np.vstack(
            [base_vectors, make_vectors_with_similarity(base_vectors, 0.9001, rng)]
        ).tolist()
    )
    link_counts = [
        row["n_links"] for row in to_records(embedding_classes(vectors(spark, rows)))
    ]
    assert max(link_counts) == 1 and np.mean(link_counts) > 0.995


def test_calibration_holds_for_a_billion_vectors():
    rng = np.random.default_rng(2)
    plan = CollisionPlan.calibrated(10**9, EmbeddingDedupSettings(recall=0.95))
    base_vectors = l2_normalize(rng.normal(size=(2000, 64)))
    (projections, cells), (other_projections, other_cells) = map(
        plan.project,
        (base_vectors, make_vectors_with_similarity(base_vectors, 0.9, rng)),
    )
    collisions = (abs(projections - other_projections) <= plan.half_window).sum(axis=1)
    assert (
        np.mean(
            (cells == other_cells).any(axis=1) & (collisions >= plan.min_collisions)
        )
        > 0.93
    )


def test_collision_counts_match_brute_force():
    rng = np.random.default_rng(3)
    for size in (1, 255, 256, 300):
        probes = rng.normal(size=(140, 9))
        candidates = rng.normal(size=(size, 9))
        for half_window in (0.7, 100):
            expected = (abs(probes[:, None] - candidates) <= half_window).sum(axis=2)
            assert np.array_equal(
                count_collisions(probes, candidates, half_window), expected
            )


def test_handles_invalid_vectors_and_edge_case_rows(spark):
    invalid_vectors = [
        None,
        None,
        [],
        [0.0, -0.0],
        [0.0, -0.0],
        [1.0, None],
        [math.nan],
        [math.inf],
    ]
    rows = [
        *enumerate(invalid_vectors),
        (20, [1e300, 0.0]),
        (20, [1e300, 0.0]),
        (10, [1e-300]),
        (None, [2.0]),
        (None, [0.0, 1.0]),
        (30, [1.0] * 5000),
    ]
    assert_same_rows(
        embedding_classes(with_conflicting_columns(vectors(spark, rows), "kept")),
        [
            *((n, 0, n, True) for n in [*range(len(invalid_vectors)), None, 30]),
            *((n, 3, 10, n == 10) for n in (20, 20, 10, None)),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert embedding_classes(vectors(spark, [])).collect() == []


def test_sample_embeddings_match_brute_force(spark):
    folder = data_dir("sf0.01")
    rows = to_sorted_tuples(
        run_duckdb_query("SELECT vec_id, embedding FROM embeddings", folder)
    )
    assert_same_rows(queries.embedding_duplicates(spark, folder), reference_dedup(rows))
