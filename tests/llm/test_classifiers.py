from __future__ import annotations

import zlib

import numpy as np
import pytest

from leadcast.llm import quality, queries, toxicity
from leadcast.llm.labels import clean_labels
from leadcast.sources.tables import read_table
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    data_dir,
    to_records,
    run_duckdb_query,
    table,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"

# Synthetic data: low-quality documents repeat one uppercase word; "grobnik" is a placeholder insult.
LOW_QUALITY_DOCS = [(n, f"BUY{n}!! " * (20 + n)) for n in range(40)]
TOXIC_DOCS = [
    (n, f"{generate_text(n, n)} grobnik {generate_text(-n, 10)}") for n in range(40, 80)
]
CLEAN_DOCS = [(n, generate_text(n, n - 40)) for n in range(80, 200)]


def labelled(spark):
    label_rows = [(n, int(n >= 40), int(40 <= n < 80)) for n in range(200)]
    label_rows += [(200, 1, 0), (None, 0, 1), (201, None, None), (999, 1, 1)]
    edge_cases = [(200, None), (201, ""), (None, "no id"), CLEAN_DOCS[0]]
    return with_conflicting_columns(
        documents(spark, LOW_QUALITY_DOCS + TOXIC_DOCS + CLEAN_DOCS + edge_cases)
    ), table(spark, LABELS_SCHEMA, label_rows)


@pytest.mark.parametrize(
    ("query", "label", "threshold", "least_recall"),
    [
        (queries.quality_scores, "quality", 0.3, 0.95),
        (queries.toxicity_scores, "toxic", 0.5, 0.8),
    ],
)
def test_holdout_recall_meets_minimum_for_both_classes(
    spark, query, label, threshold, least_recall
):
    folder = data_dir("sf0.1")
    rows_by_id = {row["doc_id"]: row for row in to_records(query(spark, folder))}
    assert len(rows_by_id) == read_table(spark, folder, "documents").count()
    for doc_id, row in rows_by_id.items():
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (
            row["score"] >= threshold
        )
    holdout_labels = [
        r
        for r in to_records(run_duckdb_query("FROM labels", folder))
        if rows_by_id[r["doc_id"]]["held_out"]
    ]
    recalls = [
        np.mean(
            [
                rows_by_id[r["doc_id"]]["predicted"] == value
                for r in holdout_labels
                if r[label] == value
            ]
        )
        for value in (0, 1)
    ]
    assert min(recalls) > least_recall and max(recalls) > 0.99


def test_training_labels_exclude_holdout_set(spark):
    ids = (
        queries.training_labels(spark, data_dir("sf0.01"))
        .toArrow()["doc_id"]
        .to_pylist()
    )
    assert {zlib.crc32(str(doc_id).encode()) % 5 for doc_id in ids} == {1, 2, 3, 4}


def test_duplicate_labels_are_resolved_by_majority_vote(spark):
    label_rows = [(1, 0), (1, 0), (1, 1), (2, 0), (2, 1), (3, None), (4, 7), (None, 1)]
    labels_df = table(spark, "doc_id long, y int", label_rows)
    assert_same_rows(clean_labels(labels_df, "doc_id", "y"), [(1, 0.0), (2, 1.0)])


def test_quality_model_matches_ridge_solution_and_scores_edge_cases(spark):
    docs_df, labels_df = labelled(spark)
    model = quality.fit_quality_model(docs_df.repartition(5), labels_df)

    examples = LOW_QUALITY_DOCS + TOXIC_DOCS + CLEAN_DOCS + CLEAN_DOCS[:1]
    design = model.features(
        np.array([quality.text_statistics(t.encode()) for _, t in examples])
    )
    targets = np.array([doc_id >= 40 for doc_id, _ in examples])
    penalty = quality.QualitySettings().ridge * np.eye(design.shape[1])
    expected = np.linalg.solve(
        design.T @ design + penalty, design.T @ (targets - targets.mean())
    )
    assert model.weights == pytest.approx(expected, abs=1e-8)

    texts = [
        None,
        "",
        " \n",
        "NOW!! " * 50,
        generate_text("new", 90),
        generate_text("new", 90),
        generate_text(0, 200_000),
    ]
    scored = to_records(
        quality.score_quality(
            with_conflicting_columns(documents(spark, enumerate(texts))), model
        )
    )
    scores = [row["score"] for row in sorted(scored, key=lambda row: row["doc_id"])]
    assert scores[:3] == [0, 0, 0]
    assert scores[3] < 0.3 < scores[4] == scores[5] and 0 <= scores[6] <= 1
    assert_conflicting_columns_preserved(scored, but=["score"])


def test_fourier_features_approximate_the_gaussian_kernel():
    rng = np.random.default_rng(0)
    features = quality.FourierMap(
        0, 1, rng.normal(0, 0.5, (3, 20_000)), rng.uniform(0, 2 * np.pi, 20_000)
    )
    points = rng.normal(size=(10, 3))
    kernel = np.exp(-((points[:, None] - points) ** 2).sum(axis=2) / 8)
    assert features(points) @ features(points).T == pytest.approx(kernel, abs=0.03)


def test_isotonic_regression_matches_min_max_formula():
    rng = np.random.default_rng(1)
    counts = rng.integers(1, 9, 30)
    totals = rng.binomial(counts, np.linspace(0.1, 0.9, 30))
    expected = [
        max(
            min(totals[a:b].sum() / counts[a:b].sum() for b in range(n + 1, 31))
            for a in range(n + 1)
        )
        for n in range(30)
    ]
    assert quality.isotonic_means(totals, counts) == pytest.approx(expected)


def test_detects_toxic_word_case_insensitively_and_at_end_of_long_text(spark):
    model = toxicity.fit_toxicity_model(
        *labelled(spark), toxicity.ToxicitySettings(max_examples=150)
    )
    long_text = "calm words " * 100_000
    texts = [
        None,
        "",
        "é",
        long_text,
        f"{long_text} grobnik",
        "You GROBNIK\nyou",
        "You GROBNIK\nyou",
    ]
    scored = to_records(
        toxicity.score_toxicity(
            with_conflicting_columns(documents(spark, enumerate(texts))), model
        )
    )
    assert {row["doc_id"] for row in scored if row["score"] >= 0.5} == {4, 5, 6}
    assert_conflicting_columns_preserved(scored, but=["score"])


def test_log_count_ratios_without_shrinkage_match_naive_bayes():
    counts = np.array([[30, 10, 60], [5, 40, 5]])
    settings = toxicity.ToxicitySettings(smoothing=0, shrinkage=0)
    expected = np.log(counts[1] / 50) - np.log(counts[0] / 100)
    assert toxicity.log_count_ratios(counts, settings) == pytest.approx(expected)


def test_shrinkage_keeps_small_ratios_only_with_high_support():
    counts = np.array([[10_000, 16_000, 10, 16], [16_000, 10_000, 16, 10]])
    ratios = toxicity.log_count_ratios(counts, toxicity.ToxicitySettings())
    assert np.sign(ratios).tolist() == [1, -1, 0, 0]


@pytest.mark.parametrize(
    ("examples", "expected"),
    [(CLEAN_DOCS[:3], (1.0, 1 / 6)), ([], (0.5, 1 / 3))],
    ids=["one class", "none"],
)
def test_scores_are_constant_with_fewer_than_two_classes(spark, examples, expected):
    docs_df = documents(spark, examples)
    labels_df = table(spark, LABELS_SCHEMA, [(n, 1, 0) for n, _ in examples])
    scored_df = documents(spark, [*examples, (0, "any text")])
    scored_df = quality.score_quality(
        scored_df, quality.fit_quality_model(docs_df, labels_df), score_column="good"
    )
    scored_df = toxicity.score_toxicity(
        scored_df, toxicity.fit_toxicity_model(docs_df, labels_df)
    )
    assert_same_rows(scored_df.select("good", "score").distinct(), [expected])
