"""Evaluate scores, logged predictions and features against ground-truth session labels.

Curves and ranks are exact: scores are never binned or sampled. They are computed from row and
positive counts per distinct score, which are partially aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadcast.config import DEFAULT_MODEL, RATE_FAMILIES
from leadcast.features.rates import FEATURE_KEY_COLUMNS
from leadcast.functions.events import filled
from leadcast.functions.metrics import (
    confusion_counts,
    f1_score,
    ratio,
    softplus,
    total,
)
from leadcast.models.scoring import score_labelled_sessions, predicted_class
from leadcast.models.trees import TreeModel
from leadcast.operators.bounded import collect_bounded
from leadcast.operators.sequences import with_running_sums_and_lags, slice_hot_groups
from leadcast.operators.skew import salted_join
from leadcast.session import materialize

MAX_MODELS = 1_000


def evaluate_logged_runs(log: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 for each logged run (``date_time``).

    Entries are deduplicated to the latest per session and run. Sessions without a label are
    counted in ``unlabelled``.
    """
    entries = log.dropna(subset=["session_id", "prediction", "date_time"])
    latest_prediction = F.max_by("prediction", "id").alias("said")
    latest = entries.groupBy("date_time", "session_id").agg(latest_prediction)
    label, tp = F.col("is_action"), F.col("tp")
    return (
        salted_join(
            latest, labels, ["session_id"], "left", ["date_time"], sized_like=entries
        )
        .groupBy("date_time")
        .agg(
            *confusion_counts(label, F.col("said") == 1),
            F.count_if(label.isNull()).alias("unlabelled"),
        )
        .withColumns(
            {
                "precision_score": ratio(tp, tp + F.col("fp")),
                "recall_score": ratio(tp, tp + F.col("fn")),
                "f1": f1_score(),
            }
        )
    )


def compare_models(
    sessions: DataFrame,
    hits: DataFrame,
    models: Mapping[str, TreeModel],
    baseline: str = DEFAULT_MODEL,
    segment: str = "device_category",
) -> DataFrame:
    """Compute each model's F1, AUC and log loss per ``segment`` and overall (null segment).

    All models score the labelled rows in one pass. ``disagreements`` counts the rows on which a
    model's prediction differs from that of ``baseline``.
    """
    columns = {name: f"score_{i}" for i, name in enumerate(models)}
    labelled = score_labelled_sessions(
        sessions, hits, {columns[name]: models[name] for name in models}
    )
    scores = F.create_map(
        *(x for name in models for x in (F.lit(name), F.col(columns[name])))
    )
    disagrees = predicted_class(F.col("score")) != predicted_class(
        F.col(columns[baseline])
    )
    # These are also join keys, so the overall group is marked with a flag rather than a null.
    group_keys = ["model_name", "is_overall", segment]
    counts = (
        labelled.select("*", F.explode(scores).alias("model_name", "score"))
        .withColumn("is_overall", F.explode(F.lit([True, False])))
        .withColumn(segment, F.when(F.col("is_overall"), "").otherwise(filled(segment)))
        .groupBy(*group_keys, "score")
        .agg(*_class_count_aggs(), F.count_if(disagrees).alias("disagreements"))
    )

    score = F.col("score")
    positives = F.col("positives")
    negatives = F.col("row_count") - positives
    concordant_pairs = F.sum(negatives * (F.col("positives_above") + positives / 2))
    total_pairs = F.sum(positives).cast("double") * F.sum(negatives)
    loss = F.sum(positives * softplus(-score) + negatives * softplus(score))
    return (
        _with_cumulative_counts(counts, group_keys)
        .groupBy(*group_keys)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("row_count", "positives", "disagreements")
            ),
            total(F.when(score > 0, positives)).alias("tp"),
            total(F.when(score > 0, negatives)).alias("fp"),
            total(F.when(score <= 0, positives)).alias("fn"),
            F.try_divide(concordant_pairs, total_pairs).alias("auc"),
            (loss / F.sum("row_count")).alias("log_loss"),
        )
        .select(
            "model_name",
            F.when(~F.col("is_overall"), F.col(segment)).alias(segment),
            "row_count",
            "positives",
            f1_score().alias("f1"),
            "auc",
            "log_loss",
            "disagreements",
        )
    )


def compute_threshold_curve(scored: DataFrame) -> DataFrame:
    """Compute precision, recall and F1 using each distinct ``score`` as an inclusive threshold.

    ``is_best`` marks the highest F1, with ties broken by the highest threshold.
    """
    counts = scored.groupBy(F.lit(0).alias("curve"), "score").agg(*_class_count_aggs())
    cumulative_counts = _with_cumulative_counts(counts, ["curve"])
    thresholds = materialize(
        cumulative_counts.select(
            F.col("score").alias("threshold"),
            (F.col("rows_above") + F.col("row_count")).alias("flagged"),
            (F.col("positives_above") + F.col("positives")).alias("tp"),
        )
    )
    flagged, tp = F.col("flagged"), F.col("tp")
    positives = F.lit(thresholds.agg(F.max(tp)).first()[0] or 0)
    curve = thresholds.withColumns(
        {
            "precision_score": tp / flagged,
            "recall_score": ratio(tp, positives),
            "f1": 2 * tp / (flagged + positives),
        }
    )
    best_threshold = curve.agg(F.max(F.struct("f1", "threshold"))["threshold"]).scalar()
    return curve.withColumn("is_best", F.col("threshold") == best_threshold)


def calibrate(scored: DataFrame) -> DataFrame:
    """Map each distinct ``score`` to a conversion ``probability`` using isotonic regression.

    Class weights inflate a model's raw probabilities. Isotonic regression gives the closest fit
    to the observed rates that preserves the model's ranking.
    """
    counts = materialize(scored.groupBy("score").agg(*_class_count_aggs()))
    observed = counts.withColumn("observed", F.col("positives") / F.col("row_count"))
    regression = IsotonicRegression(
        featuresCol="score",
        labelCol="observed",
        weightCol="row_count",
        predictionCol="probability",
    )
    return regression.fit(observed).transform(observed).drop("observed")


def audit_label_leakage(features: DataFrame) -> DataFrame:
    """Measure how well having a rate above 0 predicts the label, per family and for ``any``."""
    present_families = F.col("rates.feature_family")
    rules = {
        family: F.array_contains(present_families, family) for family in RATE_FAMILIES
    }
    rules["any"] = F.size(present_families) > 0
    outcomes = [
        F.struct(
            F.lit(family).alias("feature_family"),
            *confusion_counts(F.col("is_action"), rule),
        )
        for family, rule in rules.items()
    ]
    counts = features.agg(F.array(*outcomes).alias("outcomes")).select(
        F.inline("outcomes")
    )
    return counts.withColumn("f1", f1_score())


def compute_feature_coverage(rates: DataFrame, model_features: DataFrame) -> DataFrame:
    """Compare each model's rate features with the rates observed in the data.

    ``status`` is ``shared`` for a rate present in both, ``unseen`` for one missing from the
    model, and ``padded`` for one missing from the data, which is always scored as 0.
    """
    names = collect_bounded(
        model_features.select("model_name").distinct(), MAX_MODELS, "models"
    )
    is_rate = F.col("feature_family").isin(*RATE_FAMILIES)
    join_keys = ["model_name", *FEATURE_KEY_COLUMNS]
    expected = model_features.filter(is_rate).select(
        *join_keys, F.lit(True).alias("is_listed")
    )
    observed = (
        rates.filter(is_rate)
        .groupBy(*FEATURE_KEY_COLUMNS)
        .agg(
            F.count("*").alias("session_count"),
            F.count_if(F.col("rate") > 0).alias("active_sessions"),
        )
        .withColumn(
            "model_name",
            F.explode(F.lit([name for name, in names]).cast("array<string>")),
        )
    )
    status = (
        F.when(F.col("is_listed").isNull(), "unseen")
        .when(F.col("session_count").isNull(), "padded")
        .otherwise("shared")
    )
    joined = expected.join(observed, join_keys, "full")
    count_columns = ["session_count", "active_sessions"]
    return joined.select(*join_keys, status.alias("status"), *count_columns).fillna(
        0, count_columns
    )


def _class_count_aggs() -> list[Column]:
    return [
        F.count("*").alias("row_count"),
        F.count_if(F.col("is_action") == 1).alias("positives"),
    ]


def _with_cumulative_counts(counts: DataFrame, group_keys: Sequence[str]) -> DataFrame:
    """Add cumulative counts of the rows and positives with a higher score in the same group."""
    sliced = slice_hot_groups(materialize(counts), group_keys, ["score"])
    sums = {"rows_above": F.col("row_count"), "positives_above": F.col("positives")}
    return with_running_sums_and_lags(
        sliced, group_keys, ["score"], sums, descending=True
    )
