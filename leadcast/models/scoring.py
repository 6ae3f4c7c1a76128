"""Batch scoring with tree models.

Models are compiled to column expressions, so scoring is a projection in the JVM and needs no
shuffle, Python workers or dense feature table. Features are matched by name. Missing rates default
to 0, and inputs the model does not use are ignored. Features are built with the model's own rules.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadcast.config import DEFAULT_RULES
from leadcast.features.sessions import (
    join_on_session,
    require_session_inputs,
    aggregate_session_hits,
)
from leadcast.features.wide import with_dense_rates
from leadcast.functions.events import filled
from leadcast.models.leaves import LeafFinder
from leadcast.models.trees import CATEGORY, TreeModel
from leadcast.operators.projection import with_column_no_pushdown

# Scores are rounded to this precision so that summation order does not affect equality checks.
SCORE_DECIMALS = 9


def predicted_class(score: Column) -> Column:
    """Return 1 where the score is positive (probability above 0.5) and 0 otherwise."""
    return (score > 0).cast("int")


def score_features(features: DataFrame, model: TreeModel) -> DataFrame:
    """Add the model's ``score`` (log-odds) and ``prediction`` to a feature table."""
    finder = LeafFinder(model)
    return _select_predictions(
        with_score(finder.locate(features), finder), features.columns
    )


def predict(sessions: DataFrame, hits: DataFrame, model: TreeModel) -> DataFrame:
    """Add ``score`` and ``prediction`` to every ``sessions`` row, including those without hits."""
    finder = LeafFinder(model)
    leaves_df = assign_session_leaves(sessions, hits, [finder])
    return _select_predictions(with_score(leaves_df, finder), sessions.columns)


def score_labelled_sessions(
    sessions: DataFrame,
    hits: DataFrame,
    models: Mapping[str, TreeModel],
) -> DataFrame:
    """Return the sessions that have hits, with ``is_action`` and one score column per model.

    Args:
        models: Models keyed by output column name.
    """
    finders = [LeafFinder(model, column) for column, model in models.items()]
    df = assign_session_leaves(sessions, hits, finders, labelled=True)
    for finder in finders:
        df = with_score(df, finder)
    return df.select(*sessions.columns, "is_action", *models)


def assign_session_leaves(
    sessions: DataFrame,
    hits: DataFrame,
    finders: Sequence[LeafFinder],
    labelled: bool = False,
) -> DataFrame:
    """Add leaf assignments to ``sessions``. If ``labelled``, keep and label only those with hits.

    Both sides are reduced to a few numeric values before the join, so string columns are shuffled
    only if the caller selects them. Rate splits are evaluated once per session, even if the
    session has multiple rows.
    """
    require_session_inputs(sessions)
    rules, *conflicting_rules = {finder.model.rules for finder in finders} or {
        DEFAULT_RULES
    }
    if conflicting_rules:
        raise ValueError(
            "Models with different feature rules cannot be scored side by side"
        )
    rate_features = [
        feature for finder in finders for feature in finder.model.rate_features
    ]
    hit_aggregates = aggregate_session_hits(
        hits, rules, with_label=labelled, wanted=rate_features
    )
    for finder in finders:
        sessions = finder.with_cases(sessions)
        hit_aggregates = finder.with_flips(hit_aggregates)
    df = join_on_session(
        sessions, hit_aggregates.drop("rates"), "inner" if labelled else "left"
    )
    for finder in finders:
        df = finder.with_leaves(df)
    return df


def with_score(leaves_df: DataFrame, finder: LeafFinder) -> DataFrame:
    """Add a score column named ``finder.name`` to rows that have the finder's leaf assignments."""
    return with_column_no_pushdown(
        leaves_df, finder.name, F.round(F.expr(finder.raw_score()), SCORE_DECIMALS)
    )


def align_features(sessions: DataFrame, hits: DataFrame, model: TreeModel) -> DataFrame:
    """Add ``category_values`` and ``rate_values`` to ``sessions`` in the model's feature order.

    This is only needed for external scorers that read features by position.
    """
    require_session_inputs(sessions)
    categories = F.array(*map(filled, model.columns(CATEGORY))).cast("array<string>")
    hit_aggregates = aggregate_session_hits(
        hits, model.rules, with_label=False, wanted=model.rate_features
    )
    joined_df = join_on_session(sessions, hit_aggregates).withColumn(
        "category_values", categories
    )
    return with_dense_rates(joined_df, model.rate_features)


def _select_predictions(scored_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return scored_df.select(
        *columns, "score", predicted_class(F.col("score")).alias("prediction")
    )
