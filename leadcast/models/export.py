"""Convert a fitted ``Ensemble`` to the trees of a ``TreeModel``.

Unlike the fitted model, the result can be truncated to its best iteration, needs no separate
encoder, and uses the same scoring and explanation code as models exported by other tools.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from leadcast.features.vocabulary import Feature
from leadcast.models.encoding import LevelBins
from leadcast.models.histograms import Ensemble
from leadcast.models.trees import CATEGORY, Split, Tree


@dataclass(frozen=True)
class Node:
    """A leaf holding log-odds, or a split into ``low`` and ``high`` on one feature vector index."""

    value: float | None = None
    position: int | None = None
    border: float | None = None
    low: Node | None = None
    high: Node | None = None


def read_trees(ensemble: Ensemble) -> list[Node]:
    """Build each tree bottom-up and return the root nodes."""
    roots = []
    for tree in ensemble.trees:
        nodes = [Node(value) for value in tree.values.tolist()]
        for splits in reversed(tree.levels):
            next_node = iter(nodes).__next__
            nodes = [
                (
                    Node(None, split.position, split.border, next_node(), next_node())
                    if split
                    else next_node()
                )
                for split in splits
            ]
        roots += nodes
    return roots


def to_symmetric_trees(
    roots: Sequence[Node],
    features: Sequence[Feature],
    level_bins: Mapping[str, LevelBins],
) -> tuple[Tree, ...]:
    """Convert each tree to symmetric trees, one per internal node with a leaf child.

    Each symmetric tree outputs 0 for rows that do not reach one of that node's leaf children.
    """

    def convert_split(node: Node) -> tuple[Split, Node, Node]:
        """Return the node's split on the raw feature, followed by its false and true children."""
        feature = features[node.position]
        if feature.family != CATEGORY:
            return Split(feature, border=node.border), node.low, node.high
        # Unlisted levels always take the false branch, so list the side without the rare bin.
        binning = level_bins[feature.name]
        first_high_bin = math.floor(node.border) + 1
        if binning.rare_bin < first_high_bin:
            levels = binning.levels(range(first_high_bin, len(binning.bins)))
            return Split(feature, levels=levels), node.low, node.high
        return (
            Split(feature, levels=binning.levels(range(first_high_bin))),
            node.high,
            node.low,
        )

    def flatten(
        tree_id: int, node: Node, path: tuple[Split, ...], index: int
    ) -> Iterator[Tree]:
        split, *children = convert_split(node)
        leaves = [0.0] * (2 << len(path))
        for split_bit, child in enumerate(children):
            child_index = index | split_bit << len(path)
            if child.low:
                yield from flatten(tree_id, child, (*path, split), child_index)
            else:
                leaves[child_index] = child.value
        if not all(child.low for child in children):
            yield Tree(tree_id, (*path, split), tuple(leaves))

    trees: list[Tree] = []
    for tree_id, root in enumerate(roots):
        trees += (
            flatten(tree_id, root, (), 0)
            if root.low
            else [Tree(tree_id, (), (root.value,))]
        )
    return tuple(trees)
