"""Jobs that train a new model and use it for scoring."""

from __future__ import annotations

import datetime

from pyspark.sql import DataFrame, SparkSession

from leadcast.config import DEFAULT_MODEL, DEFAULT_RULES, FeatureRules
from leadcast.models.boosting import DEFAULT_SETTINGS, BoostingSettings
from leadcast.models.scoring import score_features
from leadcast.models.store import load_model, load_scores
from leadcast.models.training import train
from leadcast.plans.csv_pair import StagedPair
from leadcast.plans.daily import ingest, load_daily_files, publish_json, score_batches
from leadcast.session import materialize
from leadcast.sinks.prediction_log import run_name
from leadcast.sinks.stages import overwrite_table


def retrain_and_score(
    sessions: DataFrame,
    hits: DataFrame,
    files: str | DataFrame,
    output_folder: str,
    quarantine_folder: str,
    run_time: datetime.datetime,
    model_folder: str,
    model_name: str = DEFAULT_MODEL,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    rules: FeatureRules = DEFAULT_RULES,
) -> DataFrame:
    """Train on historical data, save and reload the model, and write daily predictions as JSON.

    The run ID is saved with the model, so restarting the same run skips training.
    Returns the label and prediction for each date and session.
    """
    spark = sessions.sparkSession
    run_id = run_name("retraining", run_time)
    if load_scores(spark, model_folder, model_name).get("run") != run_id:
        metadata = {"run": run_id}
        train(
            sessions,
            hits,
            model_folder,
            model_name,
            settings=settings,
            rules=rules,
            notes=metadata,
        )

    model = load_model(spark, model_folder, model_name)
    parsed = load_daily_files(spark, files, quarantine_folder)
    predictions = materialize(score_batches(parsed, model))
    publish_json(predictions, parsed, output_folder)
    return predictions


def ingest_train_predict(
    spark: SparkSession,
    files: str | DataFrame,
    sessions_csv: str | DataFrame,
    hits_csv: str | DataFrame,
    work_folder: str,
    model_folder: str,
    model_name: str = DEFAULT_MODEL,
    settings: BoostingSettings = DEFAULT_SETTINGS,
    rules: FeatureRules = DEFAULT_RULES,
) -> DataFrame:
    """Ingest the daily files, train on the ingested tables, and score a pair of CSV exports.

    Scoring uses the rules saved with the model. The ``sessions``, ``hits`` and ``predictions``
    tables are written to the work folder, with rejected input under ``quarantine`` and
    ``staging/quarantine``. Returns the label, rates and prediction for each valid session line.
    """
    sessions, hits = (
        ingest(spark, files, kind, f"{work_folder}/{kind}", f"{work_folder}/quarantine")
        for kind in ("sessions", "hits")
    )
    train(sessions, hits, model_folder, model_name, settings=settings, rules=rules)

    model = load_model(spark, model_folder, model_name)
    pipeline = StagedPair(
        spark, sessions_csv, hits_csv, f"{work_folder}/staging", model.rules
    )
    scored = score_features(pipeline.features(), model)
    columns = ["row_no", "session_id", "is_action", "rates", "prediction"]
    return overwrite_table(scored.select(*columns), work_folder, "predictions")
