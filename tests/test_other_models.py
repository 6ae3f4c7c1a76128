from __future__ import annotations

import datetime
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from leadcast.config import CATEGORICALS
from leadcast.features.sessions import labelled_sessions
from leadcast.models import (
    evaluation,
    forecast,
    odds,
    queries,
    recommend,
    robots,
    segments,
)
from leadcast.sources.tables import read_history
from leadcast.sql_twins import load_sql
from tests import by_hand
from tests.support import (
    TARGET_ACTION,
    assert_same_rows,
    data_dir,
    hit,
    hits_table,
    july_date,
    to_records,
    sessions_table,
    run_duckdb_query,
    table,
    to_sorted_tuples,
)


def test_calibration_matches_isotonic_regression(spark, as_if_large):
    rng = np.random.default_rng(0)
    scores = rng.integers(-30, 30, 1500) / 10
    labels = (rng.random(1500) < 1 / (1 + np.exp(-scores))).astype(int)
    scored_df = table(
        spark, "score double, is_action int", zip(scores.tolist(), labels.tolist())
    )

    unique_scores = np.unique(scores)

    def predict_isotonic(score: float) -> float:
        lows = unique_scores[unique_scores <= score]
        highs = unique_scores[unique_scores >= score]
        return max(
            min(labels[(scores >= a) & (scores <= b)].mean() for b in highs)
            for a in lows
        )

    expected = [
        (s, sum(scores == s), sum(labels[scores == s]), predict_isotonic(s))
        for s in unique_scores
    ]
    assert_same_rows(evaluation.calibrate(scored_df), expected)


def test_odds_ratios_match_newtons_method(spark):
    labelled_df = labelled_sessions(
        *read_history(spark, data_dir("sf0.01")), *CATEGORICALS
    )
    labelled_pdf = labelled_df.toArrow().to_pandas()
    one_hot_pdf = pd.get_dummies(
        labelled_pdf[list(CATEGORICALS)], prefix_sep="=", dtype=float
    )
    one_hot_pdf[f"{odds.INTERCEPT}={odds.INTERCEPT}"] = 1.0
    x = one_hot_pdf.to_numpy()
    y = labelled_pdf["is_action"].to_numpy()
    ridge = np.append(np.full(x.shape[1] - 1, 0.001), 0)
    weights = np.zeros(x.shape[1])
    for _ in range(8):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x.T * (p * (1 - p))) @ x / len(y) + np.diag(ridge)
        weights -= np.linalg.solve(hessian, x.T @ (p - y) / len(y) + ridge * weights)

    expected = zip(one_hot_pdf.columns, x.sum(axis=0).astype(int), np.exp(weights))
    assert_same_rows(
        odds.compute_odds_ratios(labelled_df),
        [(*name.split("=", 1), count, ratio) for name, count, ratio in expected],
        tolerance=5e-4,
    )


def test_odds_ratios_are_null_for_single_class(spark):
    labelled_df = labelled_sessions(
        sessions_table(spark, [{"session_id": "a"}]),
        hits_table(spark, [hit("a")]),
        *CATEGORICALS,
    )
    assert_same_rows(
        odds.compute_odds_ratios(labelled_df).select("session_count", "odds_ratio"),
        [(1, None)] * 14,
    )


def test_backtest_auc_exceeds_threshold_in_every_month(spark):
    input_dir = data_dir("sf0.1")
    folds = defaultdict(list)
    for row in to_records(queries.monthly_backtest(spark, input_dir)):
        folds[row["visit_month"], row["train_sessions"]].append(row)
    fold_sizes_sql = f"""
        SELECT date_trunc('month', visit_date)::DATE AS first_day, count(*) AS own,
            (sum(own) OVER (ORDER BY first_day) - own)::BIGINT AS earlier
        FROM ({load_sql("current_sessions")})
        WHERE hit_count > 0 AND visit_date IS NOT NULL
        GROUP BY first_day
        QUALIFY earlier > 0
    """
    fold_sizes = [
        (month, len(rows), train_size) for (month, train_size), rows in folds.items()
    ]
    assert_same_rows(fold_sizes, run_duckdb_query(fold_sizes_sql, input_dir))
    assert min(map(by_hand.auc, folds.values())) > 0.6


def test_backtest_does_not_leak_test_month_labels(spark):
    visits = [
        (f"{month}{city}", month, city)
        for month in (1, 2, 3)
        for city in ("a", "b", None)
    ]
    sessions_df = sessions_table(
        spark,
        [
            {"session_id": s, "visit_date": datetime.date(2024, m, 9), "geo_city": c}
            for s, m, c in visits
        ],
    )

    def run_backtest(*converted_ids: str) -> dict[str, float]:
        hits_df = hits_table(
            spark, [hit(s, converts=s in converted_ids) for s, _, _ in visits]
        )
        return dict(
            to_sorted_tuples(
                forecast.run_monthly_backtest(sessions_df, hits_df).select(
                    "session_id", "probability"
                )
            )
        )

    march_probs = run_backtest("2a", "3b")
    assert march_probs == run_backtest("2a", "3a", "3None")
    assert march_probs.keys() == {"3a", "3b", "3None"}
    assert march_probs["3a"] > 0.5 > march_probs["3b"] == march_probs["3None"]


def test_segments_are_compact_with_exact_centroid_distances(spark):
    input_dir = data_dir("sf0.01")
    hits_pdf = run_duckdb_query(
        "SELECT session_id, event_action FROM hits", input_dir
    ).to_pandas()
    counts_pdf = pd.crosstab(hits_pdf["session_id"], hits_pdf["event_action"])
    result_pdf = (
        queries.segment_sessions(spark, input_dir)
        .toArrow()
        .to_pandas()
        .set_index("session_id")
    )
    assert result_pdf["hit_count"].to_dict() == counts_pdf.sum(axis=1).to_dict()

    vectors = (
        counts_pdf.loc[result_pdf.index].to_numpy()
        / result_pdf[["hit_count"]].to_numpy()
    )
    segment_ids = result_pdf["segment"].to_numpy()
    assert set(segment_ids) == set(range(5))
    distances = np.stack(
        [
            ((vectors - vectors[segment_ids == s].mean(axis=0)) ** 2).sum(axis=1)
            for s in range(5)
        ]
    )
    assert result_pdf["squared_distance"].to_numpy() == pytest.approx(
        np.choose(segment_ids, distances)
    )
    assert (distances.argmin(axis=0) == segment_ids).mean() > 0.99
    assert (
        result_pdf["squared_distance"].sum()
        < 0.75 * ((vectors - vectors.mean(axis=0)) ** 2).sum()
    )


@pytest.mark.parametrize("distinct", [1, 3, 6])
def test_no_empty_segments_given_enough_distinct_vectors(spark, monkeypatch, distinct):
    # Force k=2 to simulate a k-means fit that returns fewer centroids than requested.
    kmeans_cls = segments.KMeans
    monkeypatch.setattr(
        segments, "KMeans", lambda **kwargs: kmeans_cls(**{**kwargs, "k": 2})
    )
    hits = [
        {"session_id": f"{n}.{size}", "event_action": str(n)}
        for n in range(distinct)
        for size in (1, 2, 2)
    ]
    assignments = segments.segment_sessions(hits_table(spark, hits)).collect()
    assert len({row.segment for row in assignments}) == min(distinct, 5)
    assert len({(row.session_id[0], row.segment) for row in assignments}) == distinct


def test_recommendations_outperform_popularity_baseline(spark):
    input_dir = data_dir("sf0.1")
    views_sql = f"""
        SELECT DISTINCT client_id, item, hit_date < '{queries.TEST_FROM}'
        FROM ({load_sql("parsed_hits")}) JOIN ({load_sql("current_sessions")}) USING (session_id)
        WHERE client_id IS NOT NULL AND item IS NOT NULL AND hit_date IS NOT NULL
    """
    train = defaultdict(set)
    test = defaultdict(set)
    recommendations = defaultdict(list)
    for client, item, is_train in to_sorted_tuples(
        run_duckdb_query(views_sql, input_dir)
    ):
        (train if is_train else test)[client].add(item)
    for client, _, item, _ in to_sorted_tuples(
        queries.recommend_items(spark, input_dir)
    ):
        recommendations[client].append(item)
    assert recommendations.keys() == train.keys()
    catalog = set().union(*train.values())
    for client, items in recommendations.items():
        unviewed = catalog - train[client]
        assert len(items) == len(unviewed.intersection(items)) == min(10, len(unviewed))

    popular_items = [
        item
        for item, _ in Counter(
            i for items in train.values() for i in items
        ).most_common()
    ]
    model_hits_at_10 = sum(
        bool(test[c] & set(recommendations[c])) for c in recommendations
    )
    baseline_hits_at_10 = sum(
        bool(
            test[c] & set([item for item in popular_items if item not in train[c]][:10])
        )
        for c in recommendations
    )
    assert model_hits_at_10 > 1.2 * baseline_hits_at_10


@pytest.mark.parametrize("items_per_block", [2, 100])
def test_recommendations_rank_every_unviewed_item(spark, items_per_block):
    viewed = {
        "all": "abcdefg",
        "most": "abcdeh",
        "x": "ab",
        "y": "ab",
        "z": "bc",
        "alone": "i",
        "one": "a",
    }
    viewer_counts = Counter("".join(viewed.values()))

    def compute_affinity(items: str, candidate: str) -> float:
        cooccurrences = Counter(
            "".join(basket for basket in viewed.values() if candidate in basket)
        )
        score = sum(
            cooccurrences[item] / (viewer_counts[item] + recommend.SHRINKAGE)
            for item in items
        )
        return (
            score
            + recommend.POPULARITY_WEIGHT
            * viewer_counts[candidate]
            / viewer_counts.total()
        )

    expected = []
    for client, items in viewed.items():
        ranked = sorted(
            (-compute_affinity(items, candidate), candidate)
            for candidate in viewer_counts
            if candidate not in items
        )
        expected += [
            (client, rank, item, -neg_score)
            for rank, (neg_score, item) in enumerate(ranked[:3], 1)
        ]
    views_df = table(
        spark,
        "client_id string, item string",
        [(c, i) for c in viewed for i in viewed[c]],
    )
    assert_same_rows(recommend.recommend(views_df, 3, items_per_block), expected)


def test_detects_bots_and_shared_terminals_and_filters_bot_hits(spark):
    human_sessions = [
        {"session_id": f"p{n}", "client_id": f"c{n // 2}"} for n in range(200)
    ]
    terminal_sessions = [
        {"session_id": f"t{n}", "client_id": "kiosk"} for n in range(60)
    ]
    hits = [
        hit(f"p{n}", hit_date=july_date(1))
        for n in range(190)
        for _ in range(1 + n % 6)
    ]
    hits += [
        hit("bot", hit_date=july_date(1 + n % 30), event_action=TARGET_ACTION)
        for n in range(400)
    ]
    sessions_df = sessions_table(spark, human_sessions + terminal_sessions)
    hits_df = hits_table(spark, [*hits, hit(None)])

    verdicts_df = robots.detect_bots(sessions_df, hits_df)
    assert_same_rows(
        verdicts_df.groupBy(F.substring("session_id", 1, 1), "verdict").count(),
        [("p", "human", 200), ("t", "shared_terminal", 60), ("b", "robot", 1)],
    )
    assert robots.without_robots(hits_df, verdicts_df).count() == hits_df.count() - 400
