"""Detect feature drift and model performance degradation on new sessions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from leadcast.functions.events import category_levels
from leadcast.functions.metrics import (
    confusion_counts,
    f1_score,
    stability_index,
    total,
)
from leadcast.models.sampling import ClassSizes
from leadcast.models.scoring import score_features
from leadcast.models.trees import TreeModel
from leadcast.operators.bounded import create_local_table
from leadcast.schemas import BIGINT, STRING, build_schema

# Levels below this share are pooled. Their daily counts are mostly noise, and pooling limits a
# profile to about fifty rows per categorical.
MIN_LEVEL_SHARE = 0.02

PROFILE_SCHEMA = build_schema(feature_name=STRING, level_value=STRING, sessions=BIGINT)

_LEVEL_KEYS = ["feature_name", "level_value"]


@dataclass(frozen=True)
class DriftPolicy:
    """Drift thresholds that trigger a champion/challenger comparison.

    Attributes:
        max_psi: Maximum population stability index (PSI) allowed for any categorical.
        max_f1_drop: Maximum allowed drop in F1 from its expected value.
        min_class_rows: Minimum number of sessions in each class required to evaluate drift.
        held_out_share: Fraction of recent sessions held out to compare the two models.
    """

    max_psi: float = 0.2
    max_f1_drop: float = 0.05
    min_class_rows: int = 20
    held_out_share: float = 0.5

    def has_drifted(
        self, sizes: ClassSizes, psi: float, f1: float, expected_f1: float
    ) -> bool:
        """Return whether PSI or the F1 drop exceeds its threshold by more than sampling noise."""
        # Without drift, the expected PSI is the number of levels divided by the number of rows.
        psi_noise = 2 / MIN_LEVEL_SHARE / sum(sizes)
        f1_noise = 2 * math.sqrt(expected_f1 * (1 - expected_f1) / sizes.positives)
        return (
            psi > self.max_psi + psi_noise
            or expected_f1 - f1 > self.max_f1_drop + f1_noise
        )


DEFAULT_POLICY = DriftPolicy()


def profile_categoricals(df: DataFrame) -> DataFrame:
    """Count ``sessions`` per categorical and level, pooling rare levels under a null level."""
    is_common = F.col("count") >= MIN_LEVEL_SHARE * df.agg(F.count("*")).scalar()
    pooled = _count_levels(df).withColumn(
        "level_value", F.when(is_common, F.col("level_value"))
    )
    return pooled.groupBy(*_LEVEL_KEYS).agg(F.sum("count").alias("sessions"))


def find_max_psi(df: DataFrame, baseline: Sequence[Row]) -> tuple[str, float]:
    """Return the name and PSI of the categorical that has drifted most from ``baseline``.

    ``baseline`` is the collected output of :func:`profile_categoricals`.
    """
    baseline_counts = create_local_table(df.sparkSession, baseline, PROFILE_SCHEMA)
    is_common = F.col("sessions").isNotNull()
    current_counts = (
        _count_levels(df)
        .join(F.broadcast(baseline_counts), _LEVEL_KEYS, "left")
        .withColumn("level_value", F.when(is_common, F.col("level_value")))
        .drop("sessions")
    )
    psi_by_feature = (
        current_counts.unionByName(baseline_counts, allowMissingColumns=True)
        .groupBy(*_LEVEL_KEYS)
        .agg(total("count").alias("now"), total("sessions").alias("before"))
        .groupBy("feature_name")
        .agg(stability_index(F.col("now"), F.col("before")).alias("psi"))
    )
    return tuple(max(sorted(psi_by_feature.collect()), key=lambda row: row.psi))


def compute_f1(labelled: DataFrame, model: TreeModel) -> float:
    """Compute a model's F1 on the labelled rows of a feature table."""
    counts = confusion_counts(F.col("is_action"), F.col("prediction") == 1)
    return score_features(labelled, model).agg(*counts).select(f1_score()).first()[0]


def _count_levels(df: DataFrame) -> DataFrame:
    return df.select(category_levels()).groupBy(*_LEVEL_KEYS).count()
