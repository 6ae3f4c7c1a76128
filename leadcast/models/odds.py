"""Adjusted conversion odds ratios for each campaign, device and location."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadcast.config import CATEGORICALS
from leadcast.functions.events import category_levels
from leadcast.models.encoding import count_levels
from leadcast.models.sampling import ClassSizes
from leadcast.operators.bounded import create_local_table
from leadcast.operators.logistic import fit_logistic
from leadcast.operators.sequences import with_sequential_index
from leadcast.operators.skew import lookup_join
from leadcast.schemas import BIGINT, DOUBLE, STRING, build_schema
from leadcast.session import materialize

INTERCEPT = "(intercept)"

_LEVEL_KEYS = ["feature_name", "level_value"]

ODDS_RATIOS_SCHEMA = build_schema(
    feature_name=STRING, level_value=STRING, session_count=BIGINT, odds_ratio=DOUBLE
)


def compute_odds_ratios(labelled: DataFrame, penalty: float = 0.0005) -> DataFrame:
    """Compute the odds ratio of every categorical level from one ridge logistic regression.

    The fit minimises the mean log loss plus ``penalty`` times the sum of squared coefficients,
    with an unpenalised intercept. No level is dropped or rescaled. Ratios are null if a class is
    missing.

    Args:
        labelled: One row per session, with ``is_action`` and filled categoricals.
    """
    example_id = F.monotonically_increasing_id().alias("example")
    sessions = materialize(labelled.select(example_id, "is_action", *CATEGORICALS))
    sizes = ClassSizes.of(sessions)
    level_counts = count_levels(sessions).select(
        *_LEVEL_KEYS, F.col("train_rows").alias("session_count")
    )
    levels = with_sequential_index(level_counts, "position", _LEVEL_KEYS)

    ratios, base_odds = (
        _fit_odds_ratios(sessions, levels, sizes, penalty)
        if all(sizes)
        else (np.zeros(0), None)
    )
    spark = sessions.sparkSession
    ratios_df = spark.createDataFrame(
        pa.table({"position": np.arange(len(ratios)), "odds_ratio": ratios})
    )
    intercept = create_local_table(
        spark, [(INTERCEPT, INTERCEPT, sum(sizes), base_odds)], ODDS_RATIOS_SCHEMA
    )
    return (
        levels.join(ratios_df, "position", "left")
        .select(*ODDS_RATIOS_SCHEMA.names)
        .union(intercept)
    )


def _fit_odds_ratios(
    sessions: DataFrame, levels: DataFrame, sizes: ClassSizes, penalty: float
) -> tuple[np.ndarray, float]:
    """Return the fitted odds ratios, indexed by level ``position``, and the intercept's odds."""
    exploded = sessions.select(
        "example", F.col("is_action").alias("label"), category_levels()
    )
    indexed = lookup_join(exploded, levels, _LEVEL_KEYS, "inner", ["example"])
    encoded = indexed.groupBy("example", "label").agg(
        F.collect_list("position").alias("positions")
    )
    examples = materialize(encoded.drop("example"))
    unit_scales = np.ones(levels.count())
    coefficients, intercept = fit_logistic(
        examples, unit_scales, 2 * penalty * sum(sizes), 1e-12
    )
    return np.exp(coefficients), float(np.exp(intercept))
