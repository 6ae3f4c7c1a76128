"""Run the model training queries by name and check that they meet their quality thresholds."""

from __future__ import annotations

from functools import partial
from itertools import pairwise

import pytest

from leadcast import session_features
from leadcast.plans import queries as plans
from leadcast.registry import discover_queries
from leadcast.session import run_concurrently
from tests import by_hand
from tests.support import assert_same_rows, data_dir, to_records

# Meeting the thresholds takes a few thousand labelled rows, which only the largest dataset has.
DATA_SETS = {
    "tune_depth_and_trees": "sf0.1",
    "train_model": "sf0.1",
    "refit_best_iteration": "sf0.1",
    "retrain_and_score_daily": "sf0.1",
    "train_without_leakage": "sf0.1",
    "job_ingest_train_predict": "sf0.1",
    "stream_retrain_in_drift_week": "sf0.01",
    "stream_retrain_on_drift": "sf0.01",
    "calibrate_scores": "sf0.01",
    "conversion_drivers": "sf0.01",
    "detect_robot_sessions": "sf0.01",
    "approx_frequent_pages": "sf0.01",
}


@pytest.fixture(scope="module")
def results(spark) -> dict[str, list[dict]]:
    """Run all queries concurrently, since training mostly waits between many short Spark jobs."""

    def run_query(name: str, dataset: str) -> list[dict]:
        return to_records(discover_queries()[name](spark, data_dir(dataset)))

    return dict(
        zip(
            DATA_SETS,
            run_concurrently(
                spark, [partial(run_query, *args) for args in DATA_SETS.items()]
            ),
        )
    )


def test_classifier_meets_f1_threshold_on_holdout(results):
    assert (
        by_hand.f1(
            [row for row in results["train_model"] if row["split_name"] == "test"]
        )
        >= 0.5
    )
    (best,) = [row for row in results["tune_depth_and_trees"] if row["is_best"]]
    assert best["f1"] >= 0.5 and len(results["tune_depth_and_trees"]) == 6


def test_loss_decreases_over_100_trees(results):
    loss_curve = sorted(
        results["refit_best_iteration"], key=lambda row: row["tree_count"]
    )
    (best,) = [row for row in loss_curve if row["is_best"]]
    assert (
        loss_curve[99]["train_loss"] < loss_curve[0]["train_loss"]
        and best["test_loss"] < 0.6
    )


@pytest.mark.parametrize(
    ("name", "floor"),
    [("retrain_and_score_daily", 0.5), ("job_ingest_train_predict", 0.4)],
)
def test_new_model_meets_f1_threshold_on_later_data(results, name, floor):
    assert (
        by_hand.f1([row for row in results[name] if row["is_action"] is not None])
        >= floor
    )


def test_exports_are_scored_with_training_feature_rules(spark, results):
    exports = [
        scan(spark, data_dir("sf0.1"))
        for scan in (plans.scan_sessions_csv, plans.scan_hits_csv)
    ]
    columns = ["row_no", "session_id", "is_action", "rates"]
    assert_same_rows(
        [
            [row[name] for name in columns]
            for row in results["job_ingest_train_predict"]
        ],
        session_features(*exports, plans.REQUEST_RULES).select(*columns),
    )


def test_model_without_leakage_meets_auc_threshold(results):
    assert by_hand.auc(results["train_without_leakage"]) >= 0.57


def test_retrains_only_in_week_with_drift(results):
    def was_retrained(name: str) -> bool:
        return any(row["outcome"] in ("kept", "switched") for row in results[name])

    assert was_retrained("stream_retrain_in_drift_week") and not was_retrained(
        "stream_retrain_on_drift"
    )


def test_auxiliary_models_return_plausible_results(results):
    calibrated = sorted(
        (row["score"], row["probability"]) for row in results["calibrate_scores"]
    )
    assert all(0 <= low[1] <= high[1] <= 1 for low, high in pairwise(calibrated))
    assert all(0 < row["odds_ratio"] < 10 for row in results["conversion_drivers"])
    assert (
        max(results["detect_robot_sessions"], key=lambda r: r["hit_count"])["verdict"]
        == "robot"
    )
    assert (
        calibrated
        and results["conversion_drivers"]
        and results["approx_frequent_pages"]
    )
