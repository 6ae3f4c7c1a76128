from __future__ import annotations

import math

import numpy as np
import pytest

from leadcast.llm import queries
from leadcast.llm.top_k import Bucket, SearchSettings, top_inner_products
from leadcast.sql_twins import load_sql
from tests.llm.corpus import vectors, with_conflicting_columns
from tests.support import assert_same_rows, data_dir, run_duckdb_query


def reference_top_k(query_rows: list[tuple], items: list[tuple], k: int) -> list[tuple]:
    results = []
    for query_id, query in query_rows:
        neg_scores = [
            (-sum(a * b for a, b in zip(query, v)), item_id)
            for item_id, v in items
            if item_id != query_id
        ]
        results += [
            (query_id, rank, item_id, -neg_score)
            for rank, (neg_score, item_id) in enumerate(sorted(neg_scores)[:k], 1)
        ]
    return results


def test_sample_vector_neighbors_match_reference_sql(spark):
    folder = data_dir("sf0.1")
    expected = run_duckdb_query(load_sql("nearest_vectors"), folder)
    assert_same_rows(queries.nearest_vectors(spark, folder), expected)


@pytest.mark.parametrize(
    ("kind", "bounds"), [("long", 4096), ("double", 4096), ("long", 3)]
)
def test_pruning_is_exact_with_skewed_norms_and_ties(spark, as_if_large, kind, bounds):
    rng = np.random.default_rng(0)
    matrix = (rng.normal(size=(900, 4)) * rng.lognormal(1, 1, (900, 1))).round()
    matrix[600:] = matrix[np.argmax((matrix**2).sum(axis=1))]
    items = list(
        enumerate((matrix.astype(int) if kind == "long" else matrix / 8).tolist())
    )
    settings = SearchSettings(k=7, bucket_rows=100, block_rows=20, length_bounds=bounds)
    result_df = top_inner_products(
        vectors(spark, items[::15], kind), vectors(spark, items, kind), settings
    )
    assert_same_rows(result_df, reference_top_k(items[::15], items, 7))


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (0, [1.0, 2.0]),
        (1, [-1.0, -2.0]),
        (2, [0.0, 0.0]),
        (3, [3.0]),
        (4, []),
        (5, [1.0] * 5000),
    ]
    invalid_rows = [
        (6, None),
        (7, [1.0, None]),
        (8, [math.nan]),
        (9, [-math.inf]),
        (None, [9.0]),
        (10, [1e300]),
    ]
    vectors_df = with_conflicting_columns(
        vectors(spark, valid_rows + valid_rows[3:4] + invalid_rows)
    )
    result_df = top_inner_products(vectors_df, vectors_df, SearchSettings(k=10))
    assert_same_rows(
        result_df, reference_top_k(valid_rows, valid_rows + valid_rows[3:4], 10)
    )


def test_integer_scores_are_exact_beyond_double_precision(spark):
    items = [(n, [2**30, n]) for n in range(8)]
    result_df = top_inner_products(
        vectors(spark, items[1:2], "long"), vectors(spark, items, "long")
    )
    assert_same_rows(result_df, reference_top_k(items[1:2], items, 5))


def test_empty_queries_or_items_return_no_rows(spark):
    nonempty_df = vectors(spark, [(1, [1.0])])
    empty_df = vectors(spark, [])
    assert top_inner_products(nonempty_df, empty_df).collect() == []
    assert top_inner_products(empty_df, nonempty_df).collect() == []


def test_local_threshold_selects_pruning_strategy():
    angles = np.random.default_rng(1).uniform(0, 2 * np.pi, 1000)
    norms = np.linspace(2, 1.9, 1000)
    bucket = Bucket(
        np.column_stack([np.cos(angles), np.sin(angles)]) * norms[:, None], norms
    )
    thresholds = np.array([-np.inf, 1.995, 1.8, 2.1])
    candidates = {
        query_index: item_indices
        for query_index, item_indices, _ in bucket.candidates(
            np.tile([1, 0], (4, 1)), np.ones(4), thresholds
        )
    }
    assert len(candidates[0]) == 1000 and 3 not in candidates
    assert len(candidates[1]) == (norms >= 1.995).sum()
    assert len(candidates[2]) < (norms >= 1.8).sum() / 4
    assert set(candidates[2]) >= set(np.flatnonzero(bucket.vectors[:, 0] >= 1.8))
