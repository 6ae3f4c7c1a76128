"""The tree ensemble representation used to store and score both exported and trained models."""

from __future__ import annotations

from dataclasses import dataclass, replace

from leadcast.config import DEFAULT_RULES, MISSING, RATE_FAMILIES, FeatureRules
from leadcast.features.vocabulary import Feature

NUMERIC = "numeric"
CATEGORY = "category"


@dataclass(frozen=True)
class Split:
    """A split condition on a single feature.

    A categorical split is true if the value is in ``levels``, so unseen values evaluate to false.
    Any other split is true if the value exceeds the threshold ``border``, so nulls evaluate to false.
    """

    feature: Feature
    border: float | None = None
    levels: tuple[str, ...] | None = None

    @property
    def holds_when_blank(self) -> bool:
        """Whether the split is true for a missing value: a null number, ``(none)`` category or 0 rate."""
        if self.feature.family == CATEGORY:
            return MISSING in self.levels
        return self.feature.family != NUMERIC and self.border < 0


@dataclass(frozen=True)
class Tree:
    """A symmetric (oblivious) tree: bit ``i`` of a row's leaf index is set if split ``i`` is true.

    An asymmetric tree is represented as a sum of symmetric trees that share its ``number``.
    """

    number: int
    splits: tuple[Split, ...]
    leaves: tuple[float, ...]

    @property
    def blank_leaf(self) -> int:
        """The leaf index for a row whose features are all missing."""
        return sum(
            1 << bit for bit, split in enumerate(self.splits) if split.holds_when_blank
        )

    @property
    def bits_by_feature(self) -> dict[Feature, int]:
        """A mapping from each split feature to the mask of leaf index bits it determines."""
        masks: dict[Feature, int] = {}
        for bit, split in enumerate(self.splits):
            masks[split.feature] = masks.get(split.feature, 0) | 1 << bit
        return masks


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble classifier whose score (conversion log-odds) is the sum of its tree outputs.

    Scoring builds features with the model's own ``rules``, so that feature definitions match
    those used in training.
    """

    features: tuple[Feature, ...]
    trees: tuple[Tree, ...]
    rules: FeatureRules = DEFAULT_RULES

    @property
    def rate_features(self) -> list[Feature]:
        """The rate features, in model order."""
        return [feature for feature in self.features if feature.family in RATE_FAMILIES]

    @property
    def splits(self) -> list[Split]:
        """The distinct splits across all trees."""
        return list(
            dict.fromkeys(split for tree in self.trees for split in tree.splits)
        )

    @property
    def tree_count(self) -> int:
        """The number of boosting iterations."""
        return len({tree.number for tree in self.trees})

    def columns(self, family: str) -> list[str]:
        """Return the names of the ``numeric`` or ``category`` features, in model order."""
        return [feature.name for feature in self.features if feature.family == family]

    def first_trees(self, count: int) -> TreeModel:
        """Return the model truncated to its first ``count`` boosting iterations."""
        return replace(
            self, trees=tuple(tree for tree in self.trees if tree.number < count)
        )
