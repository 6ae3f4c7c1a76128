"""A quality classifier: kernel ridge regression on document statistics, with calibrated output.

Random Fourier features (Rahimi and Recht, NeurIPS 2007) approximate a Gaussian kernel, which
makes the regression linear. The normal equations are accumulated per partition, so all labelled
rows are used and only one small system is solved. Isotonic regression then maps ridge scores to
probabilities. It is fitted on leave-one-out scores, which have a closed form for ridge regression,
to avoid leaking a row's own label into its calibration score.
"""

from __future__ import annotations

import math
import operator
import string
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadcast.llm.arrays import as_matrix
from leadcast.llm.frames import limit_arrow_batch_size, store, utf8
from leadcast.llm.labels import clean_labels

# Ridge scores are clipped to [-1, 2] and rounded to this step before fitting the calibration.
SCORE_STEP = 0.001

_CHARACTER_CLASSES = (
    string.ascii_uppercase,
    string.digits,
    ".,",
    "!?",
    "#$%&*+<=>@\\^_`{|}~[]",
)
_IN_CLASS = np.array(
    [[chr(code) in chars for chars in _CHARACTER_CLASSES] for code in range(256)]
)
_SENTENCE_ENDS = (b".", b"!", b"?", b'"')
_MAX_DEVIATIONS = 6


class Statistics(NamedTuple):
    """The classifier's input features for a text. Lengths and character ratios count bytes."""

    log_words: float
    log_word_length: float
    log_words_per_line: float
    short_word_share: float
    vocabulary_growth: float
    top_word_share: float
    stutter_share: float
    repeated_pair_share: float
    repeated_line_share: float
    finished_line_share: float
    non_ascii_share: float
    capital_share: float
    digit_share: float
    stop_share: float
    exclamation_share: float
    symbol_share: float


@dataclass(frozen=True)
class QualitySettings:
    """Hyperparameters of the quality model.

    Attributes:
        features: The number of random Fourier features.
        bandwidth: The kernel bandwidth, in standard deviations per statistic.
        ridge: The L2 regularisation strength.
    """

    features: int = 384
    bandwidth: float = 3.0
    ridge: float = 0.05
    seed: int = 42


@dataclass(frozen=True)
class FourierMap:
    """Features whose inner products approximate a Gaussian kernel on standardised statistics."""

    centre: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        z_scores = ((statistics - self.centre) / self.scale).clip(
            -_MAX_DEVIATIONS, _MAX_DEVIATIONS
        )
        return math.sqrt(2 / len(self.phases)) * np.cos(
            z_scores @ self.frequencies + self.phases
        )


@dataclass(frozen=True)
class QualityModel:
    """A ridge model with the positive class prior as its intercept, plus a calibration curve."""

    features: FourierMap
    prior: float
    weights: np.ndarray
    knots: np.ndarray
    chances: np.ndarray

    def chance(self, statistics: np.ndarray) -> np.ndarray:
        """Return the probability that a document is good, for each row of statistics."""
        ridge_scores = self.prior + self.features(statistics) @ self.weights
        return np.interp(ridge_scores, self.knots, self.chances)


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: QualitySettings = QualitySettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "quality",
) -> QualityModel:
    """Fit the model on all documents that ``labels`` marks as good (1) or bad (0).

    Null and blank texts are skipped, documents are not deduplicated, and labels are cleaned by
    :func:`clean_labels`. If only one class is present the model always predicts it, and with no
    labelled text it predicts 0.5.
    """

    @F.arrow_udf("array<double>")
    def get_stats(texts: pa.Array) -> pa.Array:
        return pa.array(map(text_statistics, texts.to_pylist()), pa.list_(pa.float64()))

    doc_stats = store(
        docs.select(
            F.col(id_column).alias("id"),
            get_stats(utf8(text_column)).alias("statistics"),
        )
    )
    valid_labels = clean_labels(labels, id_column, label_column)
    examples = store(
        doc_stats.dropna().join(valid_labels, "id").select("statistics", "label")
    )

    features, prior = _sample_fourier_features(examples, settings)
    equations = _normal_equations(examples, features, prior)
    inverse = np.linalg.inv(
        equations[:-1, :-1] + settings.ridge * np.eye(settings.features)
    )
    weights = inverse @ equations[:-1, -1]
    calibration = _fit_calibration(examples, features, prior, weights, inverse)
    return QualityModel(features, prior, weights, *calibration)


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    text_column: str = "text",
    score_column: str = "score",
) -> DataFrame:
    """Add a column with the probability that each document is good, based on its full text.

    Null and blank texts score 0. An existing column named ``score_column`` is overwritten.
    """

    @F.arrow_udf("double")
    def predict(texts: pa.Array) -> pa.Array:
        doc_stats = [text_statistics(text) for text in texts.to_pylist()]
        scores = np.zeros(len(doc_stats))
        if non_blank := [i for i, statistics in enumerate(doc_stats) if statistics]:
            scores[non_blank] = model.chance(
                np.array([doc_stats[i] for i in non_blank])
            )
        return pa.array(scores)

    return limit_arrow_batch_size(docs).withColumn(
        score_column, predict(utf8(text_column))
    )


def keep_good_documents(
    docs: DataFrame, model: QualityModel, threshold: float, text_column: str = "text"
) -> DataFrame:
    """Return the rows whose :func:`score_quality` is at least ``threshold``, unchanged."""
    rows = docs.select(F.struct("*").alias("row"), F.col(text_column).alias("text"))
    return (
        score_quality(rows, model).filter(F.col("score") >= threshold).select("row.*")
    )


def text_statistics(text: bytes) -> Statistics | None:
    """Compute the statistics of a full UTF-8 text, or return ``None`` if it has no words."""
    words = text.lower().split()
    if not words:
        return None
    n = len(words)
    word_counts = Counter(words)
    lengths = np.fromiter(map(len, words), np.int32, n)
    lines = [line for line in map(bytes.strip, text.splitlines()) if line]
    byte_ratios = np.bincount(np.frombuffer(text, np.uint8), minlength=256) / len(text)
    return Statistics(
        math.log(n),
        math.log(lengths.sum() / n),
        math.log(n / len(lines)),
        np.count_nonzero(lengths <= 3) / n,
        math.log1p(len(word_counts)) / math.log1p(n),
        (max(word_counts.values()) - 1) / n,
        sum(map(operator.eq, words, words[1:])) / n,
        (n - 1 - len(set(zip(words, words[1:])))) / n,
        1 - len(set(lines)) / len(lines),
        sum(line.endswith(_SENTENCE_ENDS) for line in lines) / len(lines),
        byte_ratios[128:].sum(),
        *(byte_ratios @ _IN_CLASS),
    )


def isotonic_means(totals: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Fit a non-decreasing sequence to ``totals / counts`` by pooling adjacent violators (PAVA)."""
    pools: list[np.ndarray] = []
    for pool in np.column_stack([totals, counts, np.ones(len(counts))]):
        while pools and pools[-1][0] / pools[-1][1] >= pool[0] / pool[1]:
            pool = pool + pools.pop()
        pools.append(pool)
    pooled_totals, pooled_counts, widths = np.array(pools).T
    return np.repeat(pooled_totals / pooled_counts, widths.astype(int))


def _sample_fourier_features(
    examples: DataFrame, settings: QualitySettings
) -> tuple[FourierMap, float]:
    columns = [F.col("statistics")[i] for i in range(len(Statistics._fields))]
    means, stddevs, prior = examples.agg(
        F.array(*(F.coalesce(F.avg(column), F.lit(0.0)) for column in columns)),
        F.array(*(F.greatest(F.stddev_pop(column), F.lit(0.01)) for column in columns)),
        F.coalesce(F.avg("label"), F.lit(0.5)),
    ).first()
    rng = np.random.default_rng(settings.seed)
    length_scale = settings.bandwidth * math.sqrt(len(columns))
    frequencies = rng.normal(0, 1 / length_scale, (len(columns), settings.features))
    phases = rng.uniform(0, 2 * math.pi, settings.features)
    return FourierMap(np.array(means), np.array(stddevs), frequencies, phases), prior


def _normal_equations(
    examples: DataFrame, features: FourierMap, prior: float
) -> np.ndarray:
    """Compute the features' Gram matrix, with the centred label as the last row and column."""
    size = len(features.phases) + 1

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gram = np.zeros((size, size))
        for batch in batches:
            design = features(as_matrix(batch["statistics"]))
            design = np.column_stack([design, batch["label"].to_numpy() - prior])
            gram += design.T @ design
        cells = np.flatnonzero(np.triu(gram))
        yield pa.record_batch({"cell": cells, "part": gram.ravel()[cells]})

    partial_sums = examples.mapInArrow(sum_partition, "cell long, part double")
    totals = partial_sums.groupBy("cell").agg(F.sum("part").alias("total")).toArrow()
    upper = np.zeros((size, size))
    upper.flat[totals["cell"].to_numpy()] = totals["total"].to_numpy()
    return upper + np.triu(upper, 1).T


def _fit_calibration(
    examples: DataFrame,
    features: FourierMap,
    prior: float,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    @F.arrow_udf("double")
    def score_leave_one_out(statistics: pa.Array, labels: pa.Array) -> pa.Array:
        design = features(as_matrix(statistics))
        leverage = ((design @ inverse) * design).sum(axis=1)
        scores = (prior + design @ weights - leverage * labels.to_numpy()) / (
            1 - leverage
        )
        return pa.array(SCORE_STEP * np.round(scores.clip(-1, 2) / SCORE_STEP))

    scored = examples.select(
        score_leave_one_out("statistics", "label").alias("knot"), "label"
    )
    bins = scored.groupBy("knot").agg(F.sum("label"), F.count("*")).collect()
    knots, totals, counts = np.array(sorted(bins) or [(prior, prior, 1)]).T
    return knots, isotonic_means(totals, counts)
