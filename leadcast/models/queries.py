"""Model queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame.

"The saved model" refers to the model named ``last`` in the data folder. Models trained here are
saved to a new folder under ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadcast.config import CATEGORICALS, DEFAULT_MODEL
from leadcast.features.hits import session_labels
from leadcast.features.rates import FEATURE_KEY_COLUMNS, hit_features
from leadcast.features.sessions import attach_label, labelled_sessions, session_features
from leadcast.models import (
    encoding,
    evaluation,
    explain,
    forecast,
    odds,
    recommend,
    robots,
    sampling,
    scoring,
    segments,
    training,
)
from leadcast.models.boosting import DEFAULT_SETTINGS, BoostingSettings
from leadcast.models.store import load_exported_models, load_model, save_model
from leadcast.session import materialize, scratch_folder
from leadcast.sources.tables import read_history, read_table

ROW_KEYS = ("row_no", "session_id")

# First day of the test period, which time-aware models exclude from training.
TEST_FROM = datetime.date(2024, 6, 1)


def predict_sessions(
    spark: SparkSession, data_dir: str, model_name: str = DEFAULT_MODEL
) -> DataFrame:
    """Return a saved model's score and prediction for every row of the sessions table."""
    model = load_model(spark, data_dir, model_name)
    scored = scoring.predict(*read_history(spark, data_dir), model)
    return scored.select(*ROW_KEYS, "score", "prediction")


def score_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label and the saved model's prediction for every row of the feature table."""
    features = session_features(*read_history(spark, data_dir))
    scored = scoring.score_features(features, load_model(spark, data_dir))
    return scored.select(*ROW_KEYS, "is_action", "prediction")


def persist_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the exported model to a model folder, reload it and score every row."""
    model_dir = scratch_folder(spark, "models")
    save_model(spark, load_model(spark, data_dir), {}, model_dir)
    scored = scoring.predict(
        *read_history(spark, data_dir), load_model(spark, model_dir)
    )
    return scored.select(*ROW_KEYS, "score", "prediction")


def align_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the features of every sessions row, in the order that the saved model expects."""
    aligned = scoring.align_features(
        *read_history(spark, data_dir), load_model(spark, data_dir)
    )
    return aligned.select(*ROW_KEYS, "visit_number", "category_values", "rate_values")


def model_feature_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per saved model, which rate features appear in the model, the hits or both."""
    rates = hit_features(read_table(spark, data_dir, "hits"))
    return evaluation.compute_feature_coverage(
        rates, read_table(spark, data_dir, "model_features")
    )


def stratified_split(
    spark: SparkSession, data_dir: str, seed: int = sampling.DEFAULT_SEED
) -> DataFrame:
    """Split the labelled rows, holding out 20% of each class for testing."""
    return sampling.stratified_split(_load_labelled_rows(spark, data_dir), seed=seed)


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the labelled rows with balanced class weights."""
    return sampling.with_class_weights(_load_labelled_rows(spark, data_dir))


def encode_categoricals(
    spark: SparkSession,
    data_dir: str,
    test_from: datetime.date = TEST_FROM,
    smoothing: float = encoding.DEFAULT_SMOOTHING,
) -> DataFrame:
    """Target-encode each categorical level as its smoothed training-period conversion rate."""
    sessions, hits = read_history(spark, data_dir)
    labelled = attach_label(sessions, hits)
    training_label = F.when(F.col("visit_date") < test_from, F.col("is_action")).alias(
        "is_action"
    )
    return encoding.encode_categoricals(
        labelled.select(training_label, *CATEGORICALS), smoothing
    )


def ordered_target_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode each labelled session's categoricals using only earlier sessions."""
    labelled = labelled_sessions(
        *read_history(spark, data_dir), "row_no", *CATEGORICALS
    )
    return encoding.add_ordered_target_statistics(labelled)


def fit_classifier(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Fit all trees to all labelled rows, with no holdout; return labels and in-sample scores."""
    features = training.labelled_features(*read_history(spark, data_dir))
    scored = scoring.score_features(features, training.fit(features, settings=settings))
    return scored.select(*ROW_KEYS, "is_action", "score", "prediction")


def train_model(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train and save the classifier; return each labelled row's prediction and its split's F1."""
    trial = _run_training_trial(spark, data_dir, settings)
    f1 = trial.f1_scores
    split_f1 = F.when(F.col("split_name") == "test", f1["f1_test"]).otherwise(
        f1["f1_train"]
    )
    return trial.predictions.select(
        *ROW_KEYS,
        "is_action",
        "split_name",
        "prediction",
        split_f1.alias("split_f1"),
        "tree_count",
    )


def refit_best_iteration(
    spark: SparkSession, data_dir: str, settings: BoostingSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Train and save the classifier; return the train and test loss after each tree."""
    return _run_training_trial(spark, data_dir, settings).loss_curve()


def tune_depth_and_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cross-validated F1 for several depths and tree counts."""
    return training.tune(training.labelled_features(*read_history(spark, data_dir)))


def train_without_leakage(
    spark: SparkSession, data_dir: str, test_from: datetime.date = TEST_FROM
) -> DataFrame:
    """Train and save a model on features known at visit start; return its test-period forecasts."""
    sessions, hits = read_history(spark, data_dir)
    return forecast.train_at_visit_start(
        sessions, hits, test_from, scratch_folder(spark, "models")
    )


def monthly_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each session's conversion probability with a model trained on earlier months."""
    return forecast.run_monthly_backtest(*read_history(spark, data_dir))


def label_leakage_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure label leakage in each family of rate features, without using a model."""
    return evaluation.audit_label_leakage(
        session_features(*read_history(spark, data_dir))
    )


def f1_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision, recall and F1 for every run in the prediction log."""
    labels = session_labels(read_table(spark, data_dir, "hits"))
    return evaluation.evaluate_logged_runs(
        read_table(spark, data_dir, "prediction_log"), labels
    )


def compare_saved_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute F1, AUC and log loss for all exported models, overall and per device category."""
    models = load_exported_models(spark, data_dir)
    return evaluation.compare_models(*read_history(spark, data_dir), models)


def threshold_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the saved model's precision, recall and F1 at every score threshold."""
    return evaluation.compute_threshold_curve(_score_labelled_sessions(spark, data_dir))


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calibrate the saved model's scores to conversion probabilities."""
    return evaluation.calibrate(_score_labelled_sessions(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the saved model's features by their influence on its scores."""
    return explain.compute_feature_importance(
        *read_history(spark, data_dir), load_model(spark, data_dir)
    )


def explain_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feature's contribution to the score of every predicted conversion."""
    model = load_model(spark, data_dir)
    contributions = explain.explain_conversions(
        *read_history(spark, data_dir), model, ROW_KEYS
    )
    return contributions.select(
        "row_no", *FEATURE_KEY_COLUMNS, "session_id", "contribution"
    )


def conversion_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the odds ratio of every campaign, device and location, controlling for the others."""
    return odds.compute_odds_ratios(
        labelled_sessions(*read_history(spark, data_dir), *CATEGORICALS)
    )


def recommend_items(
    spark: SparkSession, data_dir: str, test_from: datetime.date = TEST_FROM
) -> DataFrame:
    """Recommend ten unviewed cars to each client, based on views in the training period."""
    return recommend.recommend(
        recommend.get_client_views(*read_history(spark, data_dir), test_from)
    )


def segment_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each session to one of five behavioural segments."""
    return segments.segment_sessions(read_table(spark, data_dir, "hits"))


def detect_robot_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each session as human, bot or shared-terminal traffic."""
    return robots.detect_bots(*read_history(spark, data_dir))


def _run_training_trial(
    spark: SparkSession, data_dir: str, settings: BoostingSettings
) -> training.Trial:
    model_dir = scratch_folder(spark, "models")
    return training.train(
        *read_history(spark, data_dir), model_dir, settings=settings
    ).trial


def _load_labelled_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    sessions, hits = read_history(spark, data_dir)
    return materialize(attach_label(sessions.select(*ROW_KEYS), hits, how="inner"))


def _score_labelled_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    model = load_model(spark, data_dir)
    return scoring.score_labelled_sessions(
        *read_history(spark, data_dir), {"score": model}
    )
