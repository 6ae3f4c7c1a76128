"""Training the conversion classifier on the feature table.

The rate features are computed from the same target actions as the label. Because of this target
leakage, the reported F1 measures how well the model recognises completed conversions, not how well
it predicts future ones; see ``leadcast.models.forecast`` for forecasting models. The test set is
also used to select the tree count, which adds a small optimistic bias to the test F1.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from functools import cached_property, partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadcast.config import DEFAULT_MODEL, DEFAULT_RULES, FeatureRules
from leadcast.features.sessions import require_session_inputs, session_features
from leadcast.functions.metrics import confusion_counts, f1_score
from leadcast.models.boosting import (
    DEFAULT_SETTINGS,
    Booster,
    BoostingSettings,
    FeatureEncoder,
)
from leadcast.models.histograms import BinLayout
from leadcast.models.robots import detect_bots, without_robots
from leadcast.models.sampling import (
    DEFAULT_TEST_FRACTION,
    assign_stratified_folds,
    stratified_split,
)
from leadcast.models.scoring import predicted_class
from leadcast.models.store import validate_model_name, save_model
from leadcast.models.trees import TreeModel
from leadcast.operators.bounded import create_local_table
from leadcast.operators.sequences import seeded_hash, with_shuffled_index
from leadcast.schemas import BIGINT, BOOLEAN, DOUBLE, INT, build_schema
from leadcast.session import materialize, run_concurrently

NUMERIC_FEATURES = ("visit_number",)

LOSS_CURVE_SCHEMA = build_schema(
    tree_count=INT,
    train_rows=BIGINT,
    test_rows=BIGINT,
    train_loss=DOUBLE,
    test_loss=DOUBLE,
    is_best=BOOLEAN,
)


@dataclass(frozen=True)
class Trial:
    """A booster fitted on the training split, with its test loss after each iteration."""

    booster: Booster
    encoded: DataFrame
    test_losses: Sequence[float]

    @property
    def best_tree_count(self) -> int:
        """The smallest tree count that minimises the test loss."""
        return self.test_losses.index(min(self.test_losses)) + 1

    @property
    def predictions(self) -> DataFrame:
        """All labelled rows with their ``split_name`` and ``prediction`` at the best tree count."""
        scored_df = self.booster.staged_scores(self.encoded, [self.best_tree_count])
        predictions_df = scored_df.withColumn(
            "prediction", predicted_class(F.col("score"))
        )
        return predictions_df.drop("vector", "score")

    @cached_property
    def f1_scores(self) -> dict[str, float]:
        """The F1 scores of :attr:`predictions`, keyed by ``f1_train`` and ``f1_test``."""
        counts = confusion_counts(F.col("is_action"), F.col("prediction") == 1)
        counts_by_split = self.predictions.groupBy("split_name").agg(*counts)
        scores = dict(counts_by_split.select("split_name", f1_score()).collect())
        return {"f1_train": scores["train"], "f1_test": scores["test"]}

    def loss_curve(self) -> DataFrame:
        """Return the train and test log loss per iteration, using the training class weights."""
        train_losses = self.booster.losses(_filter_split(self.encoded, "train"))
        split_sizes = (
            sum(self.booster.encoder.sizes),
            _filter_split(self.encoded, "test").count(),
        )
        curve = [
            (tree_count, *split_sizes, *losses, tree_count == self.best_tree_count)
            for tree_count, losses in enumerate(
                zip(train_losses, self.test_losses), start=1
            )
        ]
        return create_local_table(self.encoded.sparkSession, curve, LOSS_CURVE_SCHEMA)


@dataclass(frozen=True)
class Training:
    """A model fitted on all labelled rows, and the trial used to select its tree count."""

    model: TreeModel
    trial: Trial

    @property
    def scores(self) -> dict[str, float]:
        """Metrics saved with the model. F1 scores come from the trial, which has a held-out test set."""
        return {**self.trial.f1_scores, "tree_count": self.trial.best_tree_count}


def train(
    sessions: DataFrame,
    hits: DataFrame,
    model_folder: str,
    model_name: str = DEFAULT_MODEL,
    test_fraction: float = DEFAULT_TEST_FRACTION,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    rules: FeatureRules = DEFAULT_RULES,
    notes: Mapping[str, str] | None = None,
    leave_out_robots: bool = False,
) -> Training:
    """Train the classifier on raw sessions and hits, and save it with its scores as ``model_name``.

    ``rules`` are saved with the model and always used when scoring it. Raises ``OneClassError``
    unless the data contains both converting and non-converting sessions.

    Args:
        notes: Extra metadata to save with the scores.
        leave_out_robots: Train only on sessions that ``detect_bots`` classifies as human.
    """
    validate_model_name(model_name)
    if leave_out_robots:
        sessions = _with_row_numbers(sessions)
        bot_flags = materialize(detect_bots(sessions, hits))
        sessions = without_robots(sessions, bot_flags)
        hits = without_robots(hits, bot_flags)
    training = fit_best(
        labelled_features(sessions, hits, rules),
        NUMERIC_FEATURES,
        test_fraction,
        settings,
    )
    training = replace(training, model=replace(training.model, rules=rules))
    scores = {**training.scores, **(notes or {})}
    save_model(sessions.sparkSession, training.model, scores, model_folder, model_name)
    return training


def labelled_features(
    sessions: DataFrame, hits: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Return the labelled rows of the feature table, materialized for reuse across training passes.

    Sessions without a ``row_no``, such as ingested ones, get one derived from their column values.
    """
    features = session_features(_with_row_numbers(sessions), hits, rules)
    return materialize(features.dropna(subset=["is_action"]))


def fit_best(
    rows: DataFrame,
    numbers: Sequence[str] = NUMERIC_FEATURES,
    test_fraction: float = DEFAULT_TEST_FRACTION,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> Training:
    """Select the tree count on a held-out test set and refit on all rows.

    Each tree depends only on earlier ones, so the refit can run concurrently with the trial, using
    the idle time between its many short jobs. It is then truncated to the best tree count.

    Args:
        rows: Materialized, labelled rows with a unique ``row_no``.
        numbers: Numeric feature columns. The categorical columns and, if present, ``rates``
            are also used as features.
    """
    split_df = stratified_split(
        _downsample(rows, settings), test_fraction, settings.seed
    )
    encoder = FeatureEncoder.learn(_filter_split(split_df, "train"), numbers, settings)
    encoded_df = encoder.encode(split_df, "row_no", "session_id", "split_name")
    if _filter_split(encoded_df, "test").isEmpty():
        raise ValueError(f"A test share of {test_fraction} leaves no test rows")

    def run_trial() -> Trial:
        booster = Booster.fit(encoder, _filter_split(encoded_df, "train"), settings)
        return Trial(
            booster, encoded_df, booster.losses(_filter_split(encoded_df, "test"))
        )

    trial, model = run_concurrently(
        rows.sparkSession, [run_trial, partial(fit, rows, numbers, settings)]
    )
    return Training(model.first_trees(trial.best_tree_count), trial)


def fit(
    rows: DataFrame,
    numbers: Sequence[str] = NUMERIC_FEATURES,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> TreeModel:
    """Fit exactly ``settings.tree_count`` trees on ``rows`` without a held-out set."""
    rows = _downsample(rows, settings)
    encoder = FeatureEncoder.learn(rows, numbers, settings)
    return Booster.fit(encoder, encoder.encode(rows, "row_no"), settings).to_model()


def tune(
    rows: DataFrame,
    depths: Sequence[int] = (3, 5),
    tree_counts: Sequence[int] = (25, 50, 100),
    num_folds: int = 3,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Run a cross-validated grid search over depth and tree count on :func:`labelled_features`.

    Encodings and bin boundaries are fitted per fold. Only one fit is needed per fold and depth,
    since the smaller ensembles are prefixes of the largest. ``is_best`` marks the highest
    out-of-fold F1, with ties going to the simplest model.
    """
    spark = rows.sparkSession
    folds_df = materialize(
        assign_stratified_folds(_downsample(rows, settings), num_folds, settings.seed)
    )

    def prepare_fold(fold: int) -> tuple[FeatureEncoder, DataFrame, BinLayout]:
        encoder = FeatureEncoder.learn(
            folds_df.filter(F.col("fold") != fold), NUMERIC_FEATURES, settings
        )
        encoded_df = encoder.encode(folds_df, "row_no", "fold")
        return (
            encoder,
            encoded_df,
            encoder.grid(encoded_df.filter(F.col("fold") != fold)),
        )

    prepared_folds = run_concurrently(
        spark, [partial(prepare_fold, fold) for fold in range(num_folds)]
    )

    def score_fold(fold: int, depth: int) -> DataFrame:
        encoder, encoded_df, bin_layout = prepared_folds[fold]
        candidate_settings = replace(
            settings, max_depth=depth, tree_count=max(tree_counts)
        )
        train_df = encoded_df.filter(F.col("fold") != fold)
        booster = Booster.fit(
            encoder, train_df, candidate_settings, bin_layout, num_folds * len(depths)
        )
        scored_df = booster.staged_scores(
            encoded_df.filter(F.col("fold") == fold), tree_counts
        )
        return scored_df.select(
            F.lit(depth).alias("max_depth"), "tree_count", "is_action", "score"
        )

    fit_tasks = [
        partial(score_fold, fold, depth)
        for depth in depths
        for fold in range(num_folds)
    ]
    metrics_df = (
        reduce(DataFrame.unionByName, run_concurrently(spark, fit_tasks))
        .groupBy("max_depth", "tree_count")
        .agg(
            F.count("*").alias("row_count"),
            F.sum("is_action").alias("positives"),
            *confusion_counts(F.col("is_action"), predicted_class(F.col("score")) == 1),
        )
        .withColumn("f1", f1_score())
        .drop("tn")
    )
    metric_rows = metrics_df.collect()
    best_row = min(
        metric_rows, key=lambda row: (-row.f1, row.max_depth, row.tree_count)
    )
    result_rows = [(*row, row is best_row) for row in metric_rows]
    return create_local_table(
        spark, result_rows, build_schema(*metrics_df.schema, is_best=BOOLEAN)
    )


def _with_row_numbers(sessions: DataFrame) -> DataFrame:
    require_session_inputs(sessions)
    if "row_no" in sessions.columns:
        return sessions
    return materialize(
        with_shuffled_index(sessions, "row_no", sorted(sessions.columns))
    )


def _downsample(rows: DataFrame, settings: BoostingSettings) -> DataFrame:
    """Sample approximately ``settings.max_rows`` rows, or return all rows if within the limit."""
    if settings.max_rows is None:
        return rows
    hash_bucket = F.pmod(
        seeded_hash(settings.seed, ["row_no"]), F.lit(max(rows.count(), 1))
    )
    return rows.filter(hash_bucket < settings.max_rows)


def _filter_split(rows: DataFrame, split_name: str) -> DataFrame:
    return rows.filter(F.col("split_name") == split_name)
