"""Train class-balanced gradient-boosted trees."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadcast.config import CATEGORICALS
from leadcast.features.vocabulary import Feature, indexed_rates, rate_vocabulary
from leadcast.functions.events import filled
from leadcast.functions.literals import look_up
from leadcast.models.encoding import LevelBins, learn_level_bins
from leadcast.models.export import read_trees, to_symmetric_trees
from leadcast.models.histograms import (
    Ensemble,
    BinLayout,
    fit_boosted_trees,
    learn_grid,
)
from leadcast.models.sampling import DEFAULT_SEED, ClassSizes
from leadcast.models.scoring import SCORE_DECIMALS
from leadcast.models.trees import CATEGORY, NUMERIC, TreeModel
from leadcast.session import materialize

MAX_BINS = 32

# Sentinel for numeric nulls. It is below every split threshold, matching how nulls are scored.
_NULL_NUMBER = -(2.0**64)


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for training the classifier.

    Attributes:
        max_depth: The depth of each tree.
        tree_count: The number of trees, or its upper bound when tuned on held-out data.
        seed: Seed for the train/test split. Fitting itself uses no randomness.
        step_size: Learning rate for each tree after the first. At even odds, 0.5 is a full Newton
            step.
        smoothing: Weight of the prior, in rows, in each category level's smoothed conversion rate.
        min_level_rows: Category levels with fewer training rows share one encoding, to prevent
            target leakage through rare levels.
        max_rows: Optional limit on labelled training rows. Larger inputs are downsampled to about
            this size using the seed. This bounds the model's rate and level vocabularies.
    """

    max_depth: int = 3
    tree_count: int = 100
    seed: int = DEFAULT_SEED
    step_size: float = 0.25
    smoothing: float = 100.0
    min_level_rows: int = 30
    max_rows: int | None = None


DEFAULT_SETTINGS = BoostingSettings()


@dataclass(frozen=True)
class FeatureEncoder:
    """Encodes feature rows as vectors, using encodings learned from training data.

    Every feature has an index in the sparse vector, regardless of how few rows contain it.
    """

    numbers: Sequence[str]
    level_bins: Mapping[str, LevelBins]
    rates: Sequence[Feature]
    sizes: ClassSizes

    @classmethod
    def learn(
        cls,
        train: DataFrame,
        numeric_columns: Sequence[str],
        settings: BoostingSettings,
    ) -> FeatureEncoder:
        """Learn class weights, category bins and, if the column exists, the ``rates`` vocabulary.

        Raises ``OneClassError`` if a class is missing.
        """
        sizes = ClassSizes.of(train).require_both()
        bins = learn_level_bins(
            train, sizes, MAX_BINS, settings.smoothing, settings.min_level_rows
        )
        rates = (
            rate_vocabulary(train.select(F.inline("rates")))
            if "rates" in train.columns
            else []
        )
        return cls(numeric_columns, bins, rates, sizes)

    @property
    def features(self) -> tuple[Feature, ...]:
        """The model's input features, in vector index order."""
        numeric_features = (Feature(NUMERIC, name) for name in self.numbers)
        return (
            *numeric_features,
            *(Feature(CATEGORY, name) for name in CATEGORICALS),
            *self.rates,
        )

    def encode(self, df: DataFrame, key: str, *extra_columns: str) -> DataFrame:
        """Encode and materialize ``df`` as ``key``, ``extra_columns``, ``is_action``, ``vector``.

        ``vector`` is a plain struct of ``size``, ``indices`` and ``values``, because building a
        ``pyspark.ml`` vector would require converting every number to a string and back.
        """
        feature_count = len(self.features)
        dense_count = feature_count - len(self.rates)
        indices = F.lit(list(range(dense_count)))
        values = self._column_values()
        if self.rates:
            df = df.withColumn(
                "entries", F.sort_array(indexed_rates(self.rates, dense_count))
            )
            indices = F.concat(indices, "entries.position")
            values = F.concat(values, "entries.value")
        fields = (
            F.lit(feature_count).alias("size"),
            indices.alias("indices"),
            values.alias("values"),
        )
        return materialize(
            df.select(
                key, *extra_columns, "is_action", F.struct(*fields).alias("vector")
            )
        )

    def grid(self, encoded: DataFrame) -> BinLayout:
        """Compute candidate split thresholds from the encoded training data."""
        return learn_grid(encoded, len(self.features), self.sizes, MAX_BINS)

    def _column_values(self) -> Column:
        values = [F.coalesce(F.col(name), F.lit(_NULL_NUMBER)) for name in self.numbers]
        for name in CATEGORICALS:
            encoding = self.level_bins[name]
            bins = {
                level: index
                for index, levels in enumerate(encoding.bins)
                for level in levels
            }
            values.append(
                F.coalesce(look_up(bins, filled(name), "int"), F.lit(encoding.rare_bin))
            )
        return F.array(*values).cast("array<double>")


@dataclass(frozen=True)
class Booster:
    """A fitted classifier that can be evaluated at any boosting iteration."""

    encoder: FeatureEncoder
    fitted: Ensemble

    @classmethod
    def fit(
        cls,
        encoder: FeatureEncoder,
        encoded: DataFrame,
        settings: BoostingSettings,
        bin_layout: BinLayout | None = None,
        concurrent_fits: int = 1,
    ) -> Booster:
        """Fit ``settings.tree_count`` trees to data encoded by ``encoder``.

        Args:
            bin_layout: The precomputed result of ``encoder.grid(encoded)``, if available.
            concurrent_fits: The number of fits sharing the cores, including this one.
        """
        bin_layout = bin_layout or encoder.grid(encoded)
        params = settings.tree_count, settings.max_depth, settings.step_size
        return cls(
            encoder,
            fit_boosted_trees(
                encoded, bin_layout, encoder.sizes, *params, concurrent_fits
            ),
        )

    def losses(self, encoded: DataFrame) -> list[float]:
        """Return the weighted mean log loss after each boosting iteration."""
        return self.fitted.losses(encoded)

    def staged_scores(
        self, encoded: DataFrame, tree_counts: Sequence[int]
    ) -> DataFrame:
        """Return each row once per ``tree_count``, with its ``score`` after that many trees."""
        score = F.round(2 * F.col("rawPrediction")[1], SCORE_DECIMALS).alias("score")
        staged = self.fitted.transform(encoded, tree_counts)
        return staged.select(*encoded.columns, "tree_count", score)

    def to_model(self) -> TreeModel:
        """Export an equivalent model for raw feature rows, with encodings built into its splits."""
        roots = read_trees(self.fitted)
        trees = to_symmetric_trees(
            roots, self.encoder.features, self.encoder.level_bins
        )
        return TreeModel(self.encoder.features, trees)
