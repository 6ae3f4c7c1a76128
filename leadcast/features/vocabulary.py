"""Feature identifiers, as Python values and as lookup keys in column expressions."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadcast.config import RATE_FAMILIES
from leadcast.features.rates import FEATURE_KEY_COLUMNS
from leadcast.functions.literals import look_up
from leadcast.operators.sequences import with_sequential_index


class Feature(NamedTuple):
    """A model input: a ``numeric`` or ``category`` column, or a rate from one of the rate families."""

    family: str
    name: str

    @property
    def key(self) -> str:
        """The feature's unique string key; :func:`rate_key` is the equivalent column expression."""
        return f"{self.family}:{self.name}"


def rate_key(entry: Column) -> Column:
    """Return the ``Feature.key`` of a struct with ``feature_family`` and ``feature_name``."""
    return F.concat_ws(":", entry["feature_family"], entry["feature_name"])


def filter_features(rates_df: DataFrame, features: Iterable[Feature]) -> DataFrame:
    """Filter long-format rates to the given features."""
    keys = {feature.key: True for feature in features}
    return rates_df.filter(
        look_up(keys, rate_key(F.struct(*FEATURE_KEY_COLUMNS)), "boolean")
    )


def indexed_rates(vocabulary: Sequence[Feature], start_index: int = 0) -> Column:
    """Map in-vocabulary ``rates`` to ``(position, value)`` structs, indexed from ``start_index``."""
    positions = {
        feature.key: index for index, feature in enumerate(vocabulary, start_index)
    }

    def to_indexed_entry(entry: Column) -> Column:
        position = look_up(positions, rate_key(entry), "int")
        return F.struct(position.alias("position"), entry["rate"].alias("value"))

    return F.filter(
        F.transform("rates", to_indexed_entry),
        lambda entry: entry["position"].isNotNull(),
    )


def rate_vocabulary(rates_df: DataFrame) -> list[Feature]:
    """Collect the distinct features in model order: sources, items, then brands, each sorted by name."""
    features = [Feature(*row) for row in _distinct_features(rates_df).collect()]
    return sorted(
        features,
        key=lambda feature: (RATE_FAMILIES.index(feature.family), feature.name),
    )


def index_features(rates_df: DataFrame) -> DataFrame:
    """Materialize the :func:`rate_vocabulary` as a table of any size, with a zero-based ``feature_no``."""
    family_no = F.array_position(F.lit(list(RATE_FAMILIES)), F.col("feature_family"))
    features_df = _distinct_features(rates_df).withColumn("family_no", family_no)
    return with_sequential_index(
        features_df, "feature_no", ["family_no", "feature_name"]
    ).drop("family_no")


def _distinct_features(rates_df: DataFrame) -> DataFrame:
    return (
        rates_df.filter(F.col("feature_family").isin(*RATE_FAMILIES))
        .select(*FEATURE_KEY_COLUMNS)
        .distinct()
    )
