"""Drop-folder scoring with drift-triggered model retraining."""

from __future__ import annotations

from dataclasses import replace
from functools import cached_property, partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from leadcast.config import DEFAULT_MODEL, FeatureRules
from leadcast.features.sessions import join_on_session
from leadcast.models import drift, training
from leadcast.models.boosting import DEFAULT_SETTINGS, BoostingSettings
from leadcast.models.sampling import ClassSizes, stratified_split
from leadcast.models.scoring import score_features
from leadcast.models.store import load_model, load_scores, save_model
from leadcast.models.trees import TreeModel
from leadcast.operators.bounded import create_local_table
from leadcast.plans.daily import BATCH_SESSION_KEYS, build_batch_features, publish_json
from leadcast.schemas import BIGINT, DATE, DOUBLE, INT, STRING, build_schema
from leadcast.session import materialize
from leadcast.sinks.batch_table import BatchTable
from leadcast.sinks.stages import Staging
from leadcast.sources.drop_folder import ParsedFiles
from leadcast.streaming.daily_files import DailyScoring

DECISIONS_SCHEMA = build_schema(
    decision_no=INT,
    first_date=DATE,
    last_date=DATE,
    labelled_sessions=BIGINT,
    model_before=STRING,
    most_shifted_input=STRING,
    psi=DOUBLE,
    f1=DOUBLE,
    expected_f1=DOUBLE,
    outcome=STRING,
    held_out_f1=DOUBLE,
    challenger_f1=DOUBLE,
    model_after=STRING,
)


class DriftRetraining(DailyScoring):
    """Daily scoring that first checks each micro-batch's dates for drift and logs a decision.

    Categorical distributions and the model's F1 are compared with a baseline, initially the
    historical data. On drift, a challenger is trained on the history and all daily sessions except
    a holdout set of recent ones, and is promoted if its holdout F1 is higher. In either case the
    recent dates become the new baseline, so that one shift triggers only one retraining.

    A decision's ``outcome`` is ``too_few_sessions``, ``no_drift``, ``kept`` or ``switched``. The
    latest decision identifies the active model, so a promotion and its log entry are a single
    atomic write.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        history: tuple[DataFrame, DataFrame],
        model_folder: str,
        model_name: str = DEFAULT_MODEL,
        policy: drift.DriftPolicy = drift.DEFAULT_POLICY,
        settings: BoostingSettings = DEFAULT_SETTINGS,
        interval: str | None = None,
    ):
        super().__init__(spark, folder, model_folder, model_name, interval)
        self.policy = policy
        self.settings = settings
        self.challenger_folder = f"{folder}/models"
        self._raw_history = history

    @cached_property
    def decisions(self) -> BatchTable:
        """Decision log with one row per micro-batch that changed a date."""
        return self._table("decisions", DECISIONS_SCHEMA)

    @cached_property
    def _baselines(self) -> BatchTable:
        return self._table("baselines", build_schema(*drift.PROFILE_SCHEMA, f1=DOUBLE))

    @cached_property
    def _rules(self) -> FeatureRules:
        """Feature rules of the initial model, reused by every challenger."""
        return self._load(self.model_name).rules

    @cached_property
    def _history(self) -> DataFrame:
        staging = Staging(self.spark, self.folder)
        build_features = partial(
            training.labelled_features, *self._raw_history, self._rules
        )
        return staging.stage("history", self._rules, build_features)

    def _update(self, batch_id: str, changed_files: ParsedFiles) -> None:
        features_df = materialize(
            _with_row_no(build_batch_features(changed_files, self._rules))
        )
        if batch_id not in self.decisions.batches():
            decision = self._decide(
                batch_id, features_df.dropna(subset=["is_action"]), changed_files
            )
            row = [decision.get(name) for name in DECISIONS_SCHEMA.names]
            self.decisions.append(
                batch_id, create_local_table(self.spark, [row], DECISIONS_SCHEMA)
            )
        scored_df = score_features(features_df, self._load(self._model_in_use()))
        publish_json(scored_df, changed_files, self.output_folder)

    def _decide(
        self, batch_id: str, recent_df: DataFrame, changed_files: ParsedFiles
    ) -> dict:
        model_name = self._model_in_use()
        class_sizes = ClassSizes.of(recent_df)
        decision = {
            "decision_no": len(self.decisions.batches()) + 1,
            "first_date": changed_files.dates[0],
            "last_date": changed_files.dates[-1],
            "labelled_sessions": sum(class_sizes),
            "model_before": model_name,
            "model_after": model_name,
        }
        if min(class_sizes) < self.policy.min_class_rows:
            return decision | {"outcome": "too_few_sessions"}

        model = self._load(model_name)
        baseline = self._baseline(batch_id, model)
        most_shifted_input, psi = drift.find_max_psi(recent_df, baseline)
        f1 = drift.compute_f1(recent_df, model)
        expected_f1 = baseline[0].f1
        decision.update(
            most_shifted_input=most_shifted_input,
            psi=psi,
            f1=f1,
            expected_f1=expected_f1,
        )
        if not self.policy.has_drifted(class_sizes, psi, f1, expected_f1):
            return decision | {"outcome": "no_drift"}

        challenger_name = f"challenger-{batch_id}"
        metrics = self._challenge(challenger_name, model, recent_df, changed_files)
        if metrics["challenger_f1"] > metrics["held_out_f1"]:
            self._set_baseline(batch_id, recent_df, metrics["challenger_f1"])
            return (
                decision
                | metrics
                | {"outcome": "switched", "model_after": challenger_name}
            )
        self._set_baseline(batch_id, recent_df, f1)
        return decision | metrics | {"outcome": "kept"}

    def _challenge(
        self,
        challenger_name: str,
        champion: TreeModel,
        recent_df: DataFrame,
        changed_files: ParsedFiles,
    ) -> dict:
        """Train a challenger and return both models' holdout F1.

        A challenger already saved by an interrupted run is reused.
        """
        metrics = load_scores(self.spark, self.challenger_folder, challenger_name)
        if metrics:
            return metrics
        holdout_fraction = self.policy.held_out_share
        split_df = materialize(
            stratified_split(recent_df, holdout_fraction, self.settings.seed)
        )
        holdout_df = split_df.filter(F.col("split_name") == "test")
        is_recent = F.col("batch_date").isin(changed_files.dates)
        other_dates_df = build_batch_features(
            ParsedFiles(self._entries.read().filter(~is_recent)), self._rules
        )
        daily_df = recent_df.unionByName(
            _with_row_no(other_dates_df).dropna(subset=["is_action"])
        )
        # Anti-join to prevent leakage: a holdout session may recur in the history or on another date.
        labelled_df = self._history.unionByName(daily_df.drop("batch_date"))
        train_df = materialize(
            join_on_session(labelled_df, holdout_df.select("session_id"), "left_anti")
        )

        challenger = replace(
            training.fit(train_df, settings=self.settings), rules=self._rules
        )
        metrics = {
            "held_out_f1": drift.compute_f1(holdout_df, champion),
            "challenger_f1": drift.compute_f1(holdout_df, challenger),
        }
        save_model(
            self.spark, challenger, metrics, self.challenger_folder, challenger_name
        )
        return metrics

    def _baseline(self, batch_id: str, model: TreeModel) -> list[Row]:
        if not self._baselines.batches():
            self._set_baseline(
                "history", self._history, drift.compute_f1(self._history, model)
            )
        return self._baselines.read_last(without=batch_id).collect()

    def _set_baseline(self, batch_id: str, df: DataFrame, f1: float) -> None:
        self._baselines.append(
            batch_id, drift.profile_categoricals(df).withColumn("f1", F.lit(f1))
        )

    def _model_in_use(self) -> str:
        latest_decision = self.decisions.read_last().first()
        return latest_decision.model_after if latest_decision else self.model_name

    def _load(self, name: str) -> TreeModel:
        folder = (
            self.model_folder if name == self.model_name else self.challenger_folder
        )
        return load_model(self.spark, folder, name)


def _with_row_no(features_df: DataFrame) -> DataFrame:
    """Add the ``row_no`` key used to split and distribute daily feature rows for training."""
    return features_df.withColumn("row_no", F.xxhash64(*BATCH_SESSION_KEYS))
