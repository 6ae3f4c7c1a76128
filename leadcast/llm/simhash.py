"""Near-duplicate detection with SimHash (Charikar, STOC 2002) and a grid index of bit counts.

Each fingerprint is split into segments, whose popcounts form a point on an integer grid. Flipping
a bit moves the point by one, so the Manhattan distance between two points is a lower bound on the
Hamming distance between their fingerprints. Each point is replicated to all cells within half the
maximum distance. Points within that maximum then share a cell, where their bits are compared.
No match is missed, and exact duplicates add no cost because only distinct fingerprints are joined.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadcast.llm.frames import KEY, pack_with_key, store, unpack_rows, utf8
from leadcast.llm.linking import propagate_component_minima, forest_roots, assign_tiles
from leadcast.operators.skew import salted_join

BITS = 64
HASH_SEED = 42

# Sample one in this many fingerprints to detect skewed cells.
_SIZING_STRIDE = 32
_ENTRIES_PER_CALL = 10_000


@dataclass(frozen=True)
class SimHashSettings:
    """Matching and partitioning settings for SimHash deduplication.

    Attributes:
        shingle_words: Number of words per shingle used to compute a fingerprint.
        max_distance: Maximum Hamming distance at which two fingerprints match.
        segments: Number of grid dimensions. More give sparser cells but more cells per fingerprint:
            at a distance of 2, it is 33 of about 2^30 for 16 segments and 65 of 2^45 for 32.
        block_rows: Cells with more fingerprints are split across tasks in blocks of this size.
    """

    shingle_words: int = 3
    max_distance: int = 2
    segments: int = 16
    block_rows: int = 1024

    def __post_init__(self) -> None:
        if self.segments not in (2, 4, 8, 16, 32):
            raise ValueError("segments must be 2, 4, 8, 16 or 32")
        if self.shingle_words < 1 or self.max_distance < 0:
            raise ValueError(
                "shingle_words must be at least 1, and max_distance at least 0"
            )


def near_duplicate_classes(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (its component's minimum id).

    Words are split on ASCII whitespace, with A to Z lowercased. A text shorter than a shingle is
    treated as one shingle. Null and blank texts get fingerprint 0, which matches like any other.
    Every row is returned, including duplicates, and sharing an id does not connect rows. The
    minimum ignores nulls, so ``component_id`` is null only if every id in the component is null.
    """
    fingerprints = _fingerprints(
        pack_with_key(docs, id_column, text_column), id_column, text_column, settings
    )
    nodes = store(
        fingerprints.groupBy("node").agg(
            F.min("id").alias("component_id"), F.count("*").alias("count")
        )
    )
    components = propagate_component_minima(
        nodes, fingerprint_links(nodes, settings), ["component_id"]
    )
    return salted_join(
        fingerprints, components, ["node"], "inner", KEY, counts=nodes
    ).select(
        F.col("id").alias(id_column), F.col("node").alias("fingerprint"), "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    settings: SimHashSettings = SimHashSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the full row with the smallest id in each :func:`near_duplicate_classes` component.

    Null ids sort last. Exactly one row is kept among ties, including exact duplicates.
    """
    keyed_rows = pack_with_key(docs, id_column, text_column)
    fingerprints = _fingerprints(keyed_rows, id_column, text_column, settings)
    nodes = store(
        fingerprints.groupBy("node").agg(F.min(F.struct(*KEY)).alias("first"))
    )
    edges = fingerprint_links(nodes, settings)
    components = propagate_component_minima(
        nodes.withColumn("own", F.col("first")), edges, ["first"]
    )
    canonical_keys = components.filter("own = first").select("first.*")
    row_number = F.row_number().over(
        Window.partitionBy(*KEY).orderBy(F.hash(F.to_json("row")))
    )
    deduplicated = keyed_rows.withColumn("repeat_no", row_number).filter(
        "repeat_no = 1"
    )
    return unpack_rows(deduplicated.join(canonical_keys, KEY, "left_semi"))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Return the SimHash as a signed long: the bits set in over half the XXH64 shingle hashes."""
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[i:] for i in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), "<u8"
    )
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return int.from_bytes(
        np.packbits(bit_counts > len(hashes) // 2).tobytes(), "little", signed=True
    )


def fingerprint_links(fingerprints: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return edges (``a``, ``b``) between the distinct fingerprints in ``node``.

    The edges form the same connected components as the full set of matching pairs.
    """
    offsets = _neighbour_offsets(settings)

    def explode_to_cells(nodes: DataFrame) -> DataFrame:
        points = nodes.select(
            "node", _grid_point(F.col("node"), settings).alias("point")
        )
        exploded = points.withColumn("step", F.explode(F.lit(np.array(offsets))))
        return exploded.select("node", (F.col("point") + F.col("step")).alias("cell"))

    def verify_candidates(tiles: pa.Table) -> pa.Table:
        return _close_pairs(tiles, settings.max_distance)

    sample = fingerprints.filter(F.xxhash64("node") % _SIZING_STRIDE == 0)
    cell_counts = (
        explode_to_cells(sample)
        .groupBy("cell")
        .agg((F.count("*") * _SIZING_STRIDE).alias("count"))
    )
    call_count = 1 + fingerprints.count() * len(offsets) // _ENTRIES_PER_CALL
    return (
        assign_tiles(explode_to_cells(fingerprints), cell_counts, settings.block_rows)
        .select("node", "tile", F.pmod("tile", F.lit(call_count)).alias("call"))
        .groupBy("call")
        .applyInArrow(verify_candidates, "a long, b long")
    )


def _fingerprints(
    keyed_rows: DataFrame, id_column: str, text_column: str, settings: SimHashSettings
) -> DataFrame:
    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        fingerprints = [
            fingerprint(text, settings.shingle_words) for text in texts.to_pylist()
        ]
        return pa.array(fingerprints, pa.int64())

    node = simhash(utf8(F.col("row")[text_column])).alias("node")
    return store(keyed_rows.select(*KEY, F.col("row")[id_column].alias("id"), node))


def _axis_strides(settings: SimHashSettings) -> list[int]:
    """Return the strides that encode a grid point as one integer, with one digit per segment."""
    return [
        (BITS // settings.segments + 1) ** axis for axis in range(settings.segments)
    ]


def _grid_point(bits: Column, settings: SimHashSettings) -> Column:
    width = BITS // settings.segments
    return sum(
        F.bit_count(F.shiftright(bits, axis * width).bitwiseAND(2**width - 1)).cast(
            "long"
        )
        * stride
        for axis, stride in enumerate(_axis_strides(settings))
    )


def _neighbour_offsets(settings: SimHashSettings) -> list[int]:
    """Return the offsets to all cells within half of ``max_distance``, rounded up.

    An offset that goes out of bounds only adds false-positive candidates.
    """
    unit_steps = [
        sign * stride for stride in _axis_strides(settings) for sign in (-1, 1)
    ]
    offsets = {0}
    for _ in range(math.ceil(settings.max_distance / 2)):
        offsets |= {offset + step for offset in offsets for step in unit_steps}
    return sorted(offsets)


def _close_pairs(tiles: pa.Table, max_distance: int) -> pa.Table:
    """Compare fingerprints pairwise within each tile and return a spanning forest of the matches."""
    tiles = tiles.sort_by("tile")
    tile_ids = tiles["tile"].to_numpy()
    bits = tiles["node"].to_numpy().view(np.uint64)
    tile_end = np.searchsorted(tile_ids, tile_ids, "right")
    left = np.arange(len(tile_ids))
    offset = 0
    pairs = []
    while len(left):
        offset += 1
        left = left[left + offset < tile_end[left]]
        matched = left[
            np.bitwise_count(bits[left] ^ bits[left + offset]) <= max_distance
        ]
        pairs.append(np.stack([bits[matched], bits[matched + offset]]))
    nodes, endpoints = np.unique(np.hstack(pairs).view(np.int64), return_inverse=True)
    roots = nodes[forest_roots(len(nodes), *endpoints.reshape(2, -1))]
    return pa.table({"a": nodes[nodes != roots], "b": roots[nodes != roots]})
