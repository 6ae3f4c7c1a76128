"""Naive reference implementations of model scoring and evaluation metrics."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from leadcast.config import MISSING
from leadcast.features.vocabulary import Feature
from leadcast.models.trees import CATEGORY, NUMERIC, Split, TreeModel


def input_values(row: dict, model: TreeModel) -> dict[Feature, object]:
    """Extract each model input from a feature row, using defaults for missing values."""
    rates = {
        (r["feature_family"], r["feature_name"]): r["rate"]
        for r in row.get("rates") or []
    }

    def get_value(feature: Feature):
        raw_value = row.get(feature.name)
        if feature.family == CATEGORY:
            return MISSING if raw_value is None else raw_value
        return raw_value if feature.family == NUMERIC else rates.get(feature, 0.0)

    return {feature: get_value(feature) for feature in model.features}


def score(values: dict[Feature, object], model: TreeModel) -> float:
    def evaluate_split(split: Split) -> bool:
        value = values[split.feature]
        if split.border is None:
            return value in split.levels
        return value is not None and value > split.border

    leaf_indices = (
        sum(evaluate_split(s) << bit for bit, s in enumerate(tree.splits))
        for tree in model.trees
    )
    return sum(tree.leaves[index] for tree, index in zip(model.trees, leaf_indices))


def f1(rows: Sequence[dict]) -> float:
    true_positives = sum(row["is_action"] * row["prediction"] for row in rows)
    return true_positives and 2 * true_positives / sum(
        row["is_action"] + row["prediction"] for row in rows
    )


def auc(rows: Sequence[dict]) -> float:
    negatives, positives = (
        np.array([row["probability"] for row in rows if row["is_action"] == label])
        for label in (0, 1)
    )
    return float((np.sign(positives[:, None] - negatives).mean() + 1) / 2)
