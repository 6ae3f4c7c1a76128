from __future__ import annotations

import math
from dataclasses import replace
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark.sql import functions as F

from leadcast import (
    BoostingSettings,
    OneClassError,
    load_model,
    load_scores,
    score_features,
    train,
)
from leadcast.features.vocabulary import rate_vocabulary
from leadcast.models import boosting, forecast, queries, training
from leadcast.models.queries import TEST_FROM
from leadcast.models.robots import detect_bots
from leadcast.session import materialize
from leadcast.sinks.predictions import read_daily_json
from leadcast.sources.tables import read_history
from leadcast.sql_twins import load_sql
from tests import by_hand
from tests.support import (
    assert_same_rows,
    data_dir,
    hit,
    hits_table,
    to_records,
    sessions_table,
    run_duckdb_query,
)

# A low tree count keeps these tests fast; no assertion depends on the exact value.
SMALL_MODEL_SETTINGS = BoostingSettings(tree_count=8)


@pytest.fixture(scope="module")
def history(spark):
    return read_history(spark, data_dir("sf0.01"))


@pytest.fixture(scope="module")
def features(history):
    return training.labelled_features(*history)


@pytest.fixture(scope="module")
def models(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("models"))


@pytest.fixture(scope="module")
def trained(history, models):
    return train(*history, models, "fresh", settings=SMALL_MODEL_SETTINGS)


def test_saved_model_and_scores_match_training_result(spark, trained, models, features):
    rows = to_records(trained.trial.predictions)
    assert len(rows) == features.count()
    assert load_scores(spark, models, "fresh") == {
        "f1_train": by_hand.f1([row for row in rows if row["split_name"] == "train"]),
        "f1_test": by_hand.f1([row for row in rows if row["split_name"] == "test"]),
        "tree_count": trained.model.tree_count,
    }
    assert load_model(spark, models, "fresh") == trained.model
    assert trained.model.rate_features == rate_vocabulary(
        features.selectExpr("inline(rates)")
    )


def test_converted_model_scores_match_fitted_model(trained, features):
    booster = trained.trial.booster
    margins_df = booster.fitted.transform(trained.trial.encoded).select(
        "row_no", "rawPrediction"
    )
    assert_same_rows(
        score_features(features, booster.to_model()).select("row_no", "score"),
        [(row_no, float(2 * margins[1])) for row_no, margins in margins_df.collect()],
    )


def test_loss_curve_matches_weighted_log_loss_per_iteration(trained, features):
    model = trained.trial.booster.to_model()
    predictions = {row["row_no"]: row for row in to_records(trained.trial.predictions)}
    rows = [{**row, **predictions[row["row_no"]]} for row in to_records(features)]
    inputs = [by_hand.input_values(row, model) for row in rows]
    label = np.array([row["is_action"] for row in rows])
    is_train = np.array([row["split_name"] == "train" for row in rows])
    weight = 1 / np.bincount(label[is_train])[label]

    expected, scores = [], {}
    for tree_count in range(1, SMALL_MODEL_SETTINGS.tree_count + 1):
        scores[tree_count] = np.array(
            [by_hand.score(values, model.first_trees(tree_count)) for values in inputs]
        )
        loss = np.log1p(np.exp((1 - 2 * label) * scores[tree_count]))
        means = [
            np.average(loss[mask], weights=weight[mask])
            for mask in (is_train, ~is_train)
        ]
        expected.append((tree_count, is_train.sum(), (~is_train).sum(), *means))
    best = min(expected, key=lambda row: row[4])
    assert_same_rows(
        trained.trial.loss_curve(), [(*row, row is best) for row in expected]
    )
    assert expected[-1][3] < expected[0][3] < math.log(2)
    assert [row["prediction"] for row in rows] == list(scores[best[0]] > 0)


def test_truncated_model_matches_fit_with_fewer_trees(trained, features):
    settings = replace(
        SMALL_MODEL_SETTINGS, tree_count=min(3, trained.model.tree_count)
    )
    smaller_model = training.fit(features, settings=settings)
    assert_same_rows(
        score_features(features, trained.model.first_trees(3)).select(
            "row_no", "score"
        ),
        score_features(features, smaller_model).select("row_no", "score"),
    )


def test_holdout_labels_do_not_leak_into_trial_encoder(trained, features, monkeypatch):
    split_df = materialize(training.stratified_split(features))
    flipped_df = split_df.withColumn(
        "is_action", F.expr("if(split_name = 'test', 1 - is_action, is_action)")
    )
    monkeypatch.setattr(training, "stratified_split", Mock(return_value=flipped_df))
    booster = training.fit_best(
        features, settings=replace(SMALL_MODEL_SETTINGS, tree_count=1)
    ).trial.booster
    assert booster.encoder == trained.trial.booster.encoder


def test_rare_rate_feature_is_encoded_and_learned(spark):
    ids = [f"s{n}" for n in range(10_000)]
    hits = [hit(sid, item="rare/car", converts=True) for sid in ids[:3]]
    hits += [hit(sid, converts=n % 10 == 0) for n, sid in enumerate(ids[3:])]
    sessions = sessions_table(spark, [{"session_id": sid} for sid in ids])
    df = training.labelled_features(sessions, hits_table(spark, hits))

    model = training.fit(df, settings=replace(SMALL_MODEL_SETTINGS, tree_count=2))
    encoder = boosting.FeatureEncoder.learn(
        df, training.NUMERIC_FEATURES, SMALL_MODEL_SETTINGS
    )
    assert encoder.encode(df, "row_no").first().vector.size == len(model.features) == 16
    assert_same_rows(
        score_features(df, model).filter("score > 1").select("session_id"), zip(ids[:3])
    )


def test_training_downsamples_to_max_rows(features):
    trained = training.fit_best(
        features, settings=replace(SMALL_MODEL_SETTINGS, tree_count=1, max_rows=1000)
    )
    assert 900 < trained.trial.encoded.count() < 1100


def test_training_can_exclude_bots(history, features, tmp_path):
    settings = replace(SMALL_MODEL_SETTINGS, tree_count=1)
    encoded_df = train(
        *history, str(tmp_path), settings=settings, leave_out_robots=True
    ).trial.encoded
    human_df = features.join(
        detect_bots(*history).filter("verdict = 'human'"), "session_id"
    )
    assert human_df.count() < features.count()
    assert_same_rows(encoded_df.select("row_no"), human_df.select("row_no"))


def test_training_query_reports_split_and_f1(spark):
    input_dir = data_dir("sf0.001")
    result = queries.train_model(
        spark, input_dir, replace(SMALL_MODEL_SETTINGS, tree_count=3)
    ).toArrow()
    split_df = queries.stratified_split(spark, input_dir)
    assert_same_rows(result.select(split_df.columns), split_df)
    for split_name in ("train", "test"):
        rows = [row for row in to_records(result) if row["split_name"] == split_name]
        assert {row["split_f1"] for row in rows} == {by_hand.f1(rows)}


def test_classifier_fits_edge_case_data(spark, awkward):
    rows = to_records(queries.fit_classifier(spark, awkward, SMALL_MODEL_SETTINGS))
    assert all(math.isfinite(row["score"]) for row in rows)
    assert by_hand.f1(rows) > 0.8


def test_training_requires_both_classes(spark, tmp_path):
    sessions = sessions_table(spark, [{"session_id": sid} for sid in "abcdef"])
    with pytest.raises(OneClassError, match="0 converting"):
        train(sessions, hits_table(spark, map(hit, "abcde")), str(tmp_path))


def test_tuning_predicts_every_row_once_per_setting(features):
    results = to_records(
        training.tune(
            features, depths=(1, 3), tree_counts=(1, 5), settings=SMALL_MODEL_SETTINGS
        )
    )
    positives = features.filter("is_action = 1").count()
    assert {(r["max_depth"], r["tree_count"]) for r in results} == {
        (1, 1),
        (1, 5),
        (3, 1),
        (3, 5),
    }
    assert {(r["row_count"], r["positives"], r["tp"] + r["fn"]) for r in results} == {
        (features.count(), positives, positives)
    }
    assert [r["f1"] for r in results if r["is_best"]] == [max(r["f1"] for r in results)]


def test_visit_start_model_generalises_to_later_month(spark, tmp_path):
    input_dir = data_dir("sf0.1")
    sessions, hits = read_history(spark, input_dir)
    scored_df = forecast.train_at_visit_start(
        sessions, hits, TEST_FROM, str(tmp_path), settings=SMALL_MODEL_SETTINGS
    )
    sessions_sql = load_sql("current_sessions")
    holdout_sql = (
        f"FROM ({sessions_sql}) WHERE visit_date >= '{TEST_FROM}' AND hit_count > 0"
    )
    forecasts = scored_df.toArrow()
    columns = ["session_id", "is_action"]
    assert_same_rows(
        forecasts.select(columns),
        run_duckdb_query(holdout_sql, input_dir).select(columns),
    )
    assert by_hand.auc(to_records(forecasts)) > 0.6
    assert not load_model(
        spark, str(tmp_path), forecast.VISIT_START_MODEL
    ).rate_features
