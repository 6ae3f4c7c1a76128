"""Jobs that score a pair of CSV exports in stages, so that a restart skips completed stages.

Each export is passed as a path or as a DataFrame with a ``line_text`` column. The pair forms one
batch. Invalid lines go to ``quarantine/sessions`` and ``quarantine/hits`` in the staging folder.
"""

from __future__ import annotations

import datetime
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from leadcast import schemas
from leadcast.config import DEFAULT_MODEL, DEFAULT_RULES, FeatureRules
from leadcast.features.rates import hit_features
from leadcast.features.sessions import features_from_stored
from leadcast.models.scoring import score_features
from leadcast.models.store import load_model
from leadcast.models.trees import TreeModel
from leadcast.operators.latest import latest_per_key
from leadcast.sinks.prediction_log import open_log
from leadcast.sinks.predictions import write_csv
from leadcast.sinks.stages import Staging, fingerprint, overwrite_table
from leadcast.sources.csv_lines import parse_lines, read_lines

LOG_JOB = "csv"

EXPORT_SCHEMAS = {"sessions": schemas.SESSIONS_SCHEMA, "hits": schemas.HITS_SCHEMA}


def read_export(
    spark: SparkSession,
    export: str | DataFrame,
    kind: str,
    quarantine_folder: str,
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Parse a ``sessions`` or ``hits`` export, quarantining invalid lines with a reason."""
    lines = read_lines(spark, export) if isinstance(export, str) else export
    parsed = parse_lines(lines, EXPORT_SCHEMAS[kind]).stored(columns)
    overwrite_table(parsed.bad, quarantine_folder, kind)
    return parsed.good


class StagedPair:
    """Staged scoring pipeline for a pair of exports. Upstream stages run only when needed."""

    def __init__(
        self,
        spark: SparkSession,
        sessions_csv: str | DataFrame,
        hits_csv: str | DataFrame,
        staging_folder: str,
        rules: FeatureRules = DEFAULT_RULES,
    ):
        self._spark = spark
        self._exports = {"sessions": sessions_csv, "hits": hits_csv}
        self._staging = Staging(spark, staging_folder)
        self._rules = rules
        self._hit_inputs = (fingerprint(spark, hits_csv), rules)
        self._all_inputs = (fingerprint(spark, sessions_csv), *self._hit_inputs)

    def rates(self) -> DataFrame:
        """Stage 1: compute the labels and the source, item and brand rates from the hits."""

        def compute() -> DataFrame:
            return hit_features(
                self._read("hits", schemas.HIT_INPUT_COLUMNS), self._rules
            )

        return self._staging.stage("rates", self._hit_inputs, compute)

    def features(self) -> DataFrame:
        """Stage 2: build the feature table, with one row per valid line of the sessions export."""

        def compute() -> DataFrame:
            rates = self.rates()
            sessions = self._read(
                "sessions", ("row_no", *schemas.SESSION_INPUT_COLUMNS)
            )
            return features_from_stored(sessions, rates)

        return self._staging.stage("features", self._all_inputs, compute)

    def predictions(self, model: TreeModel) -> DataFrame:
        """Stage 3: score the features, returning ``row_no``, ``session_id`` and ``prediction``."""

        def compute() -> DataFrame:
            scored = score_features(self.features(), model)
            return scored.select("row_no", "session_id", "prediction")

        return self._staging.stage("predictions", (self._all_inputs, model), compute)

    def _read(self, kind: str, columns: Sequence[str]) -> DataFrame:
        quarantine_folder = f"{self._staging.folder}/quarantine"
        return read_export(
            self._spark, self._exports[kind], kind, quarantine_folder, columns
        )


def latest_prediction_per_session(predictions: DataFrame, order_by: str) -> DataFrame:
    """Return each session's latest prediction by ``order_by``, taking the larger one on a tie."""
    return latest_per_key(
        predictions, ["session_id"], [order_by, "prediction"], ["prediction"]
    )


def csv_to_csv(
    spark: SparkSession,
    sessions_csv: str | DataFrame,
    hits_csv: str | DataFrame,
    staging_folder: str,
    output_folder: str,
    model_folder: str,
    model_name: str = DEFAULT_MODEL,
) -> DataFrame:
    """Score each valid session line and overwrite ``prediction.csv`` in the output folder.

    Returns the staged predictions, which also include each input line's ``row_no``.
    """
    model = load_model(spark, model_folder, model_name)
    pipeline = StagedPair(spark, sessions_csv, hits_csv, staging_folder, model.rules)
    predictions = pipeline.predictions(model)
    write_csv(predictions, output_folder)
    return predictions


def csv_to_log(
    spark: SparkSession,
    sessions_csv: str | DataFrame,
    hits_csv: str | DataFrame,
    staging_folder: str,
    log_location: str,
    run_time: datetime.datetime,
    model_folder: str,
    model_name: str = DEFAULT_MODEL,
) -> None:
    """Write ``prediction.csv`` to the staging folder, then log one prediction per session."""
    log = open_log(spark, log_location)
    if not log.is_finished(LOG_JOB, run_time):
        predictions = csv_to_csv(
            spark,
            sessions_csv,
            hits_csv,
            staging_folder,
            output_folder=staging_folder,
            model_folder=model_folder,
            model_name=model_name,
        )
        log.append(
            latest_prediction_per_session(predictions, "row_no"), LOG_JOB, run_time
        )
