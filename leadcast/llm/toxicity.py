"""A toxicity classifier on character n-grams with naive Bayes weights (Wang and Manning, ACL 2012).

Each text is represented as a set of hashed character n-grams. Each feature is scaled by its
log-count ratio between toxic and clean texts, and a logistic regression is fitted on the scaled
features. Ratios are first shrunk toward 0 by their sampling error. Otherwise, the thousands of
neutral n-grams in a long text would outweigh its few informative ones.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadcast.llm.arrays import as_lists
from leadcast.llm.frames import bounded_sample, limit_arrow_batch_size, store, utf8
from leadcast.llm.labels import clean_labels
from leadcast.operators.logistic import fit_logistic

_MULTIPLIER = np.uint32(0x9E3779B1)
# Variance floor for the ratios, since duplicated and templated texts are not independent samples.
_MIN_VARIANCE = 0.02
_COUNT_SHARDS = 256
_TOLERANCE = 1e-3


@dataclass(frozen=True)
class ToxicitySettings:
    """Feature extraction and training settings.

    Attributes:
        shortest, longest: Minimum and maximum n-gram length, in characters.
        hash_bits: N-grams are hashed to ``2 ** hash_bits`` features, which bounds the model size.
        smoothing: Pseudocount added to each n-gram, split in proportion to the class totals.
        shrinkage: Number of standard errors by which each ratio is shrunk toward 0.
        penalty: L2 regularisation strength, relative to the summed log loss.
        max_passes: Maximum number of logistic regression passes over the training examples.
        max_examples: Maximum number of labelled ids to train on, sampled by hash. Limits the size
            of the broadcast used to join them to the corpus.
    """

    shortest: int = 4
    longest: int = 8
    hash_bits: int = 21
    smoothing: float = 2.0
    shrinkage: float = 2.5
    penalty: float = 0.3
    max_passes: int = 80
    max_examples: int = 500_000


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model whose log-odds are ``intercept`` plus the weights of a text's ``features``."""

    settings: ToxicitySettings
    features: np.ndarray
    weights: np.ndarray
    intercept: float


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    settings: ToxicitySettings = ToxicitySettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    label_column: str = "toxic",
) -> ToxicityModel:
    """Train on the full text of documents that ``labels`` marks as toxic (1) or clean (0).

    Null texts are treated as empty, documents are not deduplicated, and labels are preprocessed by
    :func:`clean_labels`. If no n-gram separates the classes, for example when one or both are
    missing, the model predicts the smoothed fraction of toxic examples for every text.
    """
    valid_labels = store(clean_labels(labels, id_column, label_column))
    sampled_labels = F.broadcast(
        bounded_sample(valid_labels, settings.max_examples, "id")
    )
    texts = docs.select(F.col(id_column).alias("id"), utf8(text_column).alias("text"))
    examples = store(texts.join(sampled_labels, "id").select("text", "label"))

    class_counts = dict(examples.groupBy("label").count().collect())
    ratios = log_count_ratios(_document_frequencies(examples, settings), settings)
    features = np.flatnonzero(ratios)
    if not len(features):
        odds = (class_counts.get(1, 0) + 1) / (class_counts.get(0, 0) + 2)
        return ToxicityModel(settings, features, np.zeros(0), math.log(odds))

    feature_sets = _feature_sets(examples, features, settings)
    coefficients, intercept = fit_logistic(
        feature_sets,
        ratios[features],
        settings.penalty,
        _TOLERANCE,
        settings.max_passes,
    )
    return ToxicityModel(settings, features, coefficients * ratios[features], intercept)


def score_toxicity(
    docs: DataFrame,
    model: ToxicityModel,
    text_column: str = "text",
    score_column: str = "score",
) -> DataFrame:
    """Add a column with the probability, from 0 to 1, that each full text is toxic.

    Null and blank texts have no n-grams and are scored from the intercept alone. An existing
    ``score_column`` is overwritten.
    """

    @F.arrow_udf("double")
    def predict_toxicity(texts: pa.Array) -> pa.Array:
        indices_per_text = _feature_indices(texts, model.features, model.settings)
        log_odds = model.intercept + np.array(
            [model.weights[indices].sum() for indices in indices_per_text]
        )
        return pa.array(np.exp(-np.logaddexp(0, -log_odds)))

    return limit_arrow_batch_size(docs).withColumn(
        score_column, predict_toxicity(utf8(text_column))
    )


def ngram_features(text: bytes, settings: ToxicitySettings) -> np.ndarray:
    """Return a text's hashed character n-grams, including duplicates.

    The text is first lowercased and normalised to a single space before and after each word.
    """
    normalised = " ".join(["", *text.decode(errors="replace").lower().split(), ""])
    code_points = np.frombuffer(normalised.encode("utf-32-le"), "<u4")
    hashes = np.ones(len(code_points) + 1, np.uint32)
    features = []
    for length in range(1, settings.longest + 1):
        hashes = (
            (hashes ^ (hashes >> 15))[:-1] + code_points[length - 1 :]
        ) * _MULTIPLIER
        if length >= settings.shortest:
            features.append(hashes >> (32 - settings.hash_bits))
    return np.concatenate(features)


def log_count_ratios(counts: np.ndarray, settings: ToxicitySettings) -> np.ndarray:
    """Compute shrunk log-count ratios from clean (row 0) and toxic (row 1) document frequencies."""
    totals = counts.sum(axis=1, keepdims=True)
    if not totals.all():
        return np.zeros(counts.shape[1])
    clean, toxic = counts + settings.smoothing * totals / totals.sum()
    ratios = np.log(toxic / totals[1]) - np.log(clean / totals[0])
    standard_errors = np.sqrt(1 / toxic + 1 / clean + _MIN_VARIANCE)
    return np.sign(ratios) * np.maximum(
        np.abs(ratios) - settings.shrinkage * standard_errors, 0
    )


def _document_frequencies(
    examples: DataFrame, settings: ToxicitySettings
) -> np.ndarray:
    shape = (2, 2**settings.hash_bits)

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(shape, np.int32)
        for batch in batches:
            for text, label in zip(
                batch["text"].to_pylist(), batch["label"].to_pylist()
            ):
                # NumPy increments a repeated index only once, so a feature counts once per text.
                counts[int(label)][ngram_features(text, settings)] += 1
        shards = counts.reshape(_COUNT_SHARDS, -1)
        yield pa.record_batch(
            {"shard": range(len(shards)), "counts": list(map(bytes, shards))}
        )

    def merge_counts(partials: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(partial.as_buffer(), np.int32)
            for partial in partials["counts"]
        )
        return pa.table({"shard": partials["shard"][:1], "counts": [total.tobytes()]})

    schema = "shard long, counts binary"
    # Each task emits a full count matrix, so coalesce to at most one partition per core.
    coalesced = examples.coalesce(examples.sparkSession.sparkContext.defaultParallelism)
    by_shard = coalesced.mapInArrow(count_partition, schema).groupBy("shard")
    totals = np.zeros(shape, np.int32)
    for shard, counts in store(by_shard.applyInArrow(merge_counts, schema)).collect():
        totals.reshape(_COUNT_SHARDS, -1)[shard] = np.frombuffer(counts, np.int32)
    return totals


def _feature_indices(
    texts: pa.Array, features: np.ndarray, settings: ToxicitySettings
) -> Iterator[np.ndarray]:
    """Yield the distinct indices into ``features`` of the features present in each text."""
    index_by_hash = np.full(2**settings.hash_bits, -1, np.int32)
    index_by_hash[features] = np.arange(len(features))
    is_selected = index_by_hash >= 0
    for text in texts.to_pylist():
        ngrams = ngram_features(text, settings)
        indices = np.sort(index_by_hash.take(ngrams[is_selected.take(ngrams)]))
        yield indices[np.diff(indices, prepend=-1) > 0]


def _feature_sets(
    examples: DataFrame, features: np.ndarray, settings: ToxicitySettings
) -> DataFrame:
    @F.arrow_udf("array<int>")
    def extract_features(texts: pa.Array) -> pa.Array:
        indices_per_text = list(_feature_indices(texts, features, settings))
        return as_lists(
            np.concatenate(indices_per_text),
            [len(indices) for indices in indices_per_text],
        )

    return store(examples.select("label", extract_features("text").alias("positions")))
