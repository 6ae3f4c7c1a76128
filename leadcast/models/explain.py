"""Attribute a model's scores to its features, using blank feature values as the baseline.

Within one tree, a feature's effect depends only on the row's leaf. Effects are therefore
precomputed per tree and leaf, and a row's effect, like its score, is a sum of lookups. Rows are
never duplicated or rescored to evaluate a feature or feature subset.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadcast.features.rates import FEATURE_KEY_COLUMNS
from leadcast.features.vocabulary import Feature
from leadcast.functions.literals import array_literal
from leadcast.models.leaves import LeafFinder
from leadcast.models.scoring import (
    SCORE_DECIMALS,
    assign_session_leaves,
    predicted_class,
    with_score,
)
from leadcast.models.trees import Tree, TreeModel
from leadcast.operators.bounded import create_local_table
from leadcast.schemas import BIGINT, DOUBLE, INT, STRING, build_schema

MIN_CONTRIBUTION = 1e-9

IMPORTANCE_SCHEMA = build_schema(
    feature_family=STRING,
    feature_name=STRING,
    mean_change=DOUBLE,
    flipped_rows=BIGINT,
    importance_rank=INT,
)

EffectFn = Callable[[Tree, Feature, int], float]


def compute_feature_importance(
    sessions: DataFrame, hits: DataFrame, model: TreeModel
) -> DataFrame:
    """Rank features by the mean absolute score change when each alone is ablated (set to blank).

    ``flipped_rows`` counts the rows whose predicted class also changes.
    """
    finder = LeafFinder(model)
    # Spark's round() converts to decimal, which is slow when applied to every row and feature.
    raw_score = F.col("_raw_score")
    scale = 10.0**SCORE_DECIMALS
    score = F.rint(raw_score * scale) / scale
    ablated_score = F.rint((raw_score - F.col("_effect")) * scale) / scale
    feature_stats = (
        _compute_effects(
            assign_session_leaves(sessions, hits, [finder]), finder, _ablation_effect
        )
        .filter((F.col("_effect") != 0) | F.col("feature_name").isNull())
        .groupBy(*FEATURE_KEY_COLUMNS)
        .agg(
            F.sum(F.abs(score - ablated_score)).alias("change"),
            F.count_if(predicted_class(score) != predicted_class(ablated_score)).alias(
                "flipped"
            ),
            F.count("*").alias("rows"),
        )
        .collect()
    )
    row_count = sum(row.rows for row in feature_stats if row.feature_name is None)
    metrics = {
        Feature(*row[:2]): (row.change / row_count, row.flipped)
        for row in feature_stats
    }
    importances = [
        (*feature, *metrics.get(feature, (0.0, 0))) for feature in model.features
    ]
    importances.sort(key=lambda row: -round(row[2], SCORE_DECIMALS))
    ranked = [(*row, rank) for rank, row in enumerate(importances, start=1)]
    return create_local_table(sessions.sparkSession, ranked, IMPORTANCE_SCHEMA)


def compute_shap_values(
    features: DataFrame, model: TreeModel, keys: Sequence[str]
) -> DataFrame:
    """Compute exact SHAP values per row and feature, omitting negligible ones.

    A row's contributions sum to its score minus the score of an all-blank baseline row.
    """
    finder = LeafFinder(model)
    return _compute_shap_from_leaves(finder.locate(features), finder, keys)


def explain_conversions(
    sessions: DataFrame, hits: DataFrame, model: TreeModel, keys: Sequence[str]
) -> DataFrame:
    """Return SHAP values (see :func:`compute_shap_values`) for sessions predicted to convert."""
    finder = LeafFinder(model)
    scored = with_score(assign_session_leaves(sessions, hits, [finder]), finder)
    return _compute_shap_from_leaves(
        scored.filter(predicted_class(F.col("score")) == 1), finder, keys
    )


def _compute_shap_from_leaves(
    leaves_df: DataFrame, finder: LeafFinder, keys: Sequence[str]
) -> DataFrame:
    has_contribution = (F.abs("_effect") > MIN_CONTRIBUTION) & F.col(
        "feature_name"
    ).isNotNull()
    effects = _compute_effects(leaves_df, finder, _shapley_value).filter(
        has_contribution
    )
    return effects.select(
        *keys, *FEATURE_KEY_COLUMNS, F.col("_effect").alias("contribution")
    )


def _compute_effects(
    leaves_df: DataFrame, finder: LeafFinder, effect_fn: EffectFn
) -> DataFrame:
    """Explode each row into one row per feature used in a split, with its ``_effect``, plus one
    row with a null feature. Every output row includes ``_raw_score``.
    """
    effect_tables: dict[Feature, list[tuple[Tree, list[float]]]] = {}
    for tree in finder.model.trees:
        for feature in tree.bits_by_feature:
            leaf_effects = [
                effect_fn(tree, feature, leaf) for leaf in range(len(tree.leaves))
            ]
            effect_tables.setdefault(feature, []).append((tree, leaf_effects))

    totals_sql = ", ".join(
        [finder.raw_score(), *map(finder.total, effect_tables.values())]
    )
    feature_key = array_literal([None, *effect_tables], "array<array<string>>")[
        F.col("_at")
    ]
    return (
        leaves_df.withColumn("_totals", F.expr(f"array({totals_sql})"))
        .withColumn("_raw_score", F.col("_totals")[0])
        .select("*", F.posexplode_outer("_totals").alias("_at", "_effect"))
        .withColumns({"feature_family": feature_key[0], "feature_name": feature_key[1]})
    )


def _masked_tree_value(tree: Tree, leaf: int, mask: int) -> float:
    """Evaluate the tree using the row's values for splits in ``mask`` and blanks for the rest."""
    return tree.leaves[leaf & mask | tree.blank_leaf & ~mask]


def _ablation_effect(tree: Tree, feature: Feature, leaf: int) -> float:
    return tree.leaves[leaf] - _masked_tree_value(
        tree, leaf, ~tree.bits_by_feature[feature]
    )


def _shapley_value(tree: Tree, feature: Feature, leaf: int) -> float:
    other_masks = tree.bits_by_feature
    feature_mask = other_masks.pop(feature)
    value = 0.0
    for size in range(len(other_masks) + 1):
        weight = 1 / ((len(other_masks) + 1) * math.comb(len(other_masks), size))
        for coalition in map(sum, combinations(other_masks.values(), size)):
            gain = _masked_tree_value(
                tree, leaf, coalition | feature_mask
            ) - _masked_tree_value(tree, leaf, coalition)
            value += weight * gain
    return value
