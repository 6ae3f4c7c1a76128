"""Temperature-based mixing: sample a token budget from sources using smoothed weights.

A source with a fraction ``p`` of the tokens gets a weight proportional to ``p ** exponent``. An
exponent of 1 keeps the natural distribution and 0 makes it uniform. Lowering the exponent increases
both the entropy of the weights and the repetition of the smallest source, so bisection can find
where each reaches its bound.

Each source is hashed into blocks. Every epoch orders the blocks by a new seeded permutation, and
the source's *stream* is its epochs concatenated and truncated at its token budget. Only block
totals are sorted within a source, so even a source with a third of the corpus causes no skew.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from leadcast.llm.frames import KEY, pack_with_key, store, unpack_rows
from leadcast.operators.projection import with_column_no_pushdown
from leadcast.operators.skew import lookup_join

_BISECTIONS = 60
_TOLERANCE = 1e-12


@dataclass(frozen=True)
class MixingSettings:
    """Constraints on the sampled mixture.

    Attributes:
        target_entropy: Target normalised entropy of the weights, from 0 to 1 (uniform).
            The weights are smoothed only as much as needed to reach it.
        max_repetition: Maximum number of epochs per source. Takes precedence over the entropy.
        budget: Number of tokens to sample, as a multiple of the corpus token count.
    """

    target_entropy: float = 0.999
    max_repetition: float = 1.25
    budget: float = 1.0
    seed: int = 42

    def __post_init__(self) -> None:
        if not 0 <= self.target_entropy <= 1:
            raise ValueError("target_entropy must be between 0 and 1")
        if not 0 < self.budget <= self.max_repetition:
            raise ValueError("budget must be above 0 and cannot exceed max_repetition")


@dataclass(frozen=True)
class Mixture:
    """A sampled data mixture.

    Attributes:
        sources: Each ``source`` with its ``tokens``, ``weight`` and token ``budget``.
        documents: The sampled rows, once per zero-based ``epoch`` they appear in, with their
            ``n_tokens``, ``source_weight`` and ``position`` (0 to 1) in the source's stream.
            Sorting by ``position`` interleaves the sources in proportion to their weights.
    """

    exponent: float
    sources: DataFrame
    documents: DataFrame


def mix_sources(
    docs: DataFrame,
    settings: MixingSettings = MixingSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    tokens_column: str | None = None,
) -> Mixture:
    """Compute source weights and sample whole documents from each source up to its token budget.

    A document is sampled if its midpoint falls within the budget, so each source meets its budget
    to within half a document. The sample depends only on the rows and seed, not on partitioning.

    Token counts come from ``tokens_column`` if given, and are word counts otherwise. Rows with no
    tokens (null or blank texts) are never sampled. Null is treated as a source of its own, and
    duplicate rows are separate documents. Added columns replace existing ones with the same name.
    Empty input produces empty output.
    """
    row = F.col("row")
    token_count = row[tokens_column] if tokens_column else word_count(row[text_column])
    max_docs = (
        docs.groupBy(F.col(source_column).alias("source"))
        .count()
        .agg(F.max("count"))
        .first()
    )
    # The square root bounds both the rows per block and the blocks per source.
    block_count = 1 + math.isqrt(max_docs[0] or 0)
    rows = pack_with_key(docs, id_column, text_column).withColumns(
        {
            # Wrap the source in a struct to make the join key null-safe.
            "origin": F.struct(row[source_column].alias("source")),
            "block": F.pmod(F.xxhash64(F.lit(settings.seed), *KEY), F.lit(block_count)),
        }
    )
    rows = with_column_no_pushdown(rows, "n_tokens", token_count.cast("long")).filter(
        "n_tokens > 0"
    )
    blocks = store(
        rows.groupBy("origin", "block").agg(F.sum("n_tokens").alias("block_tokens"))
    )
    exponent, sources = _compute_source_weights(
        blocks.groupBy("origin").agg(F.sum("block_tokens").alias("tokens")), settings
    )
    sampled = _sample_documents(
        rows, _permute_blocks(blocks, sources, settings.seed), settings.seed
    )
    return Mixture(
        exponent, sources.select("origin.source", "tokens", "weight", "budget"), sampled
    )


def word_count(text: Column) -> Column:
    """Count the words separated by ASCII whitespace."""
    return F.regexp_count(text, F.lit(r"\S+"))


def choose_exponent(
    sizes: np.ndarray, counts: np.ndarray, settings: MixingSettings
) -> float:
    """Return the largest exponent meeting the target entropy, raised if needed to cap repetition.

    Args:
        sizes: The distinct token totals of the sources.
        counts: The number of sources with each total.
    """
    proportions = sizes / (sizes @ counts)
    target_entropy = settings.target_entropy * math.log(counts.sum())

    def compute_weights(exponent: float) -> np.ndarray:
        return proportions**exponent / (proportions**exponent @ counts)

    def is_below_target_entropy(exponent: float) -> bool:
        weights = compute_weights(exponent)
        return -(weights * np.log(weights)) @ counts < target_entropy - _TOLERANCE

    def meets_repetition_limit(exponent: float) -> bool:
        repetition = settings.budget * (compute_weights(exponent) / proportions).max()
        return repetition <= settings.max_repetition + _TOLERANCE

    return max(
        _bisect_exponent(is_below_target_entropy),
        _bisect_exponent(meets_repetition_limit),
    )


def _bisect_exponent(predicate: Callable[[float], bool]) -> float:
    """Return the smallest exponent in [0, 1] that satisfies ``predicate``, or 1 if none does."""
    low, high = 0.0, 1.0
    for _ in range(_BISECTIONS):
        mid = (low + high) / 2
        low, high = (low, mid) if predicate(mid) else (mid, high)
    return high


def _compute_source_weights(
    sources: DataFrame, settings: MixingSettings
) -> tuple[float, DataFrame]:
    # Safe to collect: n tokens allow at most sqrt(2n) distinct totals, regardless of source count.
    histogram = sorted(sources.groupBy("tokens").count().collect()) or [(1, 1)]
    sizes, counts = np.array(histogram, float).T
    exponent = choose_exponent(sizes, counts, settings)
    weight = F.pow("tokens", F.lit(exponent)) / float(sizes**exponent @ counts)
    budget = F.round(weight * float(settings.budget * (sizes @ counts))).cast("long")
    return exponent, sources.withColumns({"weight": weight, "budget": budget})


def _permute_blocks(blocks: DataFrame, sources: DataFrame, seed: int) -> DataFrame:
    """Return each sampled block with its ``visits``: a list of (epoch, start offset) structs."""
    last_epoch = F.floor(F.col("budget") / F.col("tokens")).cast("int")
    window = Window.partitionBy("origin", "epoch").orderBy(
        F.xxhash64(F.lit(seed), "origin", "epoch", "block"), "block"
    )
    start = F.col("epoch") * F.col("tokens") + _exclusive_cumsum("block_tokens", window)
    return (
        lookup_join(blocks, sources, ["origin"], "inner", ["block"])
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), last_epoch)))
        .withColumn("start", start)
        .filter("start < budget")
        .groupBy("origin", "block", "weight", "budget")
        .agg(F.collect_list(F.struct("epoch", "start")).alias("visits"))
    )


def _sample_documents(rows: DataFrame, block_plan: DataFrame, seed: int) -> DataFrame:
    window = Window.partitionBy("origin", "block").orderBy(
        F.xxhash64(*KEY, F.lit(seed)), "n_tokens"
    )
    midpoint = F.col("start") + F.col("offset") + F.col("n_tokens") / 2
    sampled = (
        rows.withColumn("offset", _exclusive_cumsum("n_tokens", window))
        .join(block_plan, ["origin", "block"])
        .select("*", F.inline("visits"))
        .filter(midpoint < F.col("budget"))
    )
    extra_columns = {
        "epoch": F.col("epoch"),
        "n_tokens": F.col("n_tokens"),
        "source_weight": F.col("weight"),
        "position": midpoint / F.col("budget"),
    }
    return unpack_rows(sampled, extra_columns)


def _exclusive_cumsum(column: str, window: WindowSpec) -> Column:
    return F.sum(column).over(window.rowsBetween(Window.unboundedPreceding, 0)) - F.col(
        column
    )
