"""Ratios and binary classification metrics, with 1 as the positive class."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio(numerator: Column, denominator: Column) -> Column:
    """Return ``numerator / denominator``, or 0 where that is undefined."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def total(value: Column | str) -> Column:
    """Sum ``value``, returning 0 instead of null for empty input."""
    return F.coalesce(F.sum(value), F.lit(0))


def confusion_counts(
    label: Column, prediction: Column, weight: Column | None = None
) -> list[Column]:
    """Return the ``tp``, ``fp``, ``fn`` and ``tn`` aggregates. Rows with a null label are excluded."""
    weight = F.lit(1) if weight is None else weight
    conditions = {
        "tp": (label == 1) & prediction,
        "fp": (label == 0) & prediction,
        "fn": (label == 1) & ~prediction,
        "tn": (label == 0) & ~prediction,
    }
    return [
        total(F.when(condition, weight)).alias(name)
        for name, condition in conditions.items()
    ]


def f1_score() -> Column:
    """Compute the positive-class F1 from the columns ``tp``, ``fp`` and ``fn``; 0 where undefined."""
    return ratio(2 * F.col("tp"), 2 * F.col("tp") + F.col("fp") + F.col("fn"))


def sigmoid(log_odds: Column) -> Column:
    """Convert log-odds to a probability."""
    return 1 / (1 + F.exp(-log_odds))


def softplus(value: Column) -> Column:
    """Compute ``ln(1 + exp(value))`` without overflow for large values."""
    return F.greatest(value, F.lit(0.0)) + F.log1p(F.exp(-F.abs(value)))


def wilson_interval(
    successes: Column, trials: Column, z: float
) -> tuple[Column, Column]:
    """Return the Wilson score interval's bounds, reaching exactly 0 if no trials succeed and 1 if all do."""
    centre = successes + z * z / 2
    margin = z * F.sqrt(successes * ((trials - successes) / trials) + z * z / 4)
    denominator = trials + z * z
    lower = F.when(successes == 0, 0.0).otherwise((centre - margin) / denominator)
    upper = F.when(successes == trials, 1.0).otherwise((centre + margin) / denominator)
    return lower, upper


def stability_index(current: Column, baseline: Column) -> Column:
    """Aggregate per-level counts into the population stability index, with additive smoothing of 0.5.

    The usual sum of ``(p - q) ln(p / q)`` needs both totals up front. Proportions sum to 1 in both
    distributions, so the totals cancel inside the logarithm and a single pass is enough.
    """
    current, baseline = current + 0.5, baseline + 0.5
    log_ratio = F.log(current / baseline)
    psi = F.sum(current * log_ratio) / F.sum(current) - F.sum(
        baseline * log_ratio
    ) / F.sum(baseline)
    return F.greatest(psi, F.lit(0.0))
