"""Stratified splits and class weights for labelled data."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadcast.operators.sequences import seeded_hash, with_shuffled_index

DEFAULT_TEST_FRACTION = 0.2
DEFAULT_SEED = 42


class OneClassError(ValueError):
    """Raised when the training data lacks either converting or non-converting sessions."""


class ClassSizes(NamedTuple):
    """Row counts for the negative (``is_action`` = 0) and positive (``is_action`` = 1) classes."""

    negatives: int
    positives: int

    @classmethod
    def of(cls, labelled_df: DataFrame) -> ClassSizes:
        """Count the rows in each class."""
        return cls(
            *labelled_df.agg(
                *(F.count_if(F.col("is_action") == c) for c in (0, 1))
            ).first()
        )

    @property
    def weights(self) -> list[float]:
        """Per-class row weights that give each class the same total weight as the majority class."""
        return [max(self) / size if size else 1.0 for size in self]

    def require_both(self) -> ClassSizes:
        """Return ``self``, or raise ``OneClassError`` if either class is empty."""
        if not all(self):
            raise OneClassError(
                "Training needs both classes, but there are "
                f"{self.positives} converting and {self.negatives} other sessions"
            )
        return self


def value_by_class(values: Sequence) -> Column:
    """Return a column that is ``values[1]`` where ``is_action`` is 1 and ``values[0]`` otherwise."""
    return F.when(F.col("is_action") == 1, F.lit(values[1])).otherwise(F.lit(values[0]))


def with_class_weights(labelled_df: DataFrame) -> DataFrame:
    """Add each row's class size as ``class_rows`` and its class-balancing ``weight``."""
    sizes = ClassSizes.of(labelled_df)
    return labelled_df.withColumns(
        {
            "class_rows": value_by_class(sizes).cast("bigint"),
            "weight": value_by_class(sizes.weights),
        }
    )


def stratified_split(
    labelled_df: DataFrame,
    test_fraction: float = DEFAULT_TEST_FRACTION,
    seed: int = DEFAULT_SEED,
    key: str = "row_no",
) -> DataFrame:
    """Add ``split_name``: ``test`` for exactly ``test_fraction`` of each class, otherwise ``train``.

    Rows are assigned by a seeded hash of the unique column ``key``, so the split is reproducible
    on any cluster. ``labelled_df`` is evaluated eagerly to find each class's cutoff row, which
    makes the result a simple projection that does not need to be materialized.
    """
    if not 0 < test_fraction < 1:
        raise ValueError(
            f"The test share must lie between 0 and 1, not at {test_fraction}"
        )
    fraction = Fraction(str(test_fraction))
    half = Fraction(1, 2)
    test_counts = [
        math.floor(fraction * size + half) for size in ClassSizes.of(labelled_df)
    ]
    row_hash = seeded_hash(seed, [key])
    indexed_df = with_shuffled_index(
        labelled_df, "_position", [key], by=["is_action"], seed=seed
    )
    cutoffs_df = indexed_df.filter(
        F.col("_position") == value_by_class(test_counts) - 1
    )
    is_test = F.lit(False)
    for label, cutoff_hash, cutoff_key in cutoffs_df.select(
        "is_action", row_hash, key
    ).collect():
        within_cutoff = (row_hash < cutoff_hash) | (
            (row_hash == cutoff_hash) & (F.col(key) <= cutoff_key)
        )
        is_test |= (F.col("is_action") == label) & within_cutoff
    return labelled_df.withColumn(
        "split_name", F.when(is_test, "test").otherwise("train")
    )


def assign_stratified_folds(
    labelled_df: DataFrame,
    num_folds: int,
    seed: int = DEFAULT_SEED,
    key: str = "row_no",
) -> DataFrame:
    """Add a zero-based ``fold`` column. Within each class, fold sizes differ by at most one."""
    return (
        with_shuffled_index(
            labelled_df, "_position", [key], by=["is_action"], seed=seed
        )
        .withColumn("fold", F.pmod("_position", F.lit(num_folds)).cast("int"))
        .drop("_position")
    )
