"""Candidate generation: use all of a text's seeds to find earlier texts that may share a passage.

Consecutive seeds with the same occurrence pattern are merged into a *piece*, so a copied span is
one piece regardless of length. An alignment begins and ends with a shared seed, a passage length
apart. Texts are therefore matched on pairs of neighbouring pieces, so a single frequent line
produces no candidates, although two frequent lines do. The texts containing such a *hot* piece are
compared in tiles by their word sets, and each task emits only the pairs that could share a passage.
Hot pieces that occur in mostly the same texts, such as the fragments of one line, are grouped into
a *family* and use the same tiles.

Texts are identified by a ``number`` that increases in corpus order. A piece's ``start`` and
``last`` are the positions of its first and last seeds. A *candidate* consists of a text, a
``source`` text, and such a position range in the source. The ``asks`` flag marks the *probe* side
of a match, which looks up earlier sources.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextvars import copy_context
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from leadcast.llm.arrays import as_binaries, as_lists
from leadcast.llm.chaining import (
    WORD_BYTES,
    PassageSettings,
    find_candidate_sources,
    find_seeds,
    concat_ranges,
)
from leadcast.llm.frames import store, store_by_key
from leadcast.operators.skew import lookup_join, salted_join
from leadcast.session import get_shuffle_partitions, temporary_tables

_SEEDS_PER_BUCKET = 250_000
# Seeds are several times larger than their texts, so only one shard is shuffled at a time.
_SEEDS_PER_SHARE = 16_000_000
_MAX_SHARDS = 8
# Shared seeds are fewer, so one shuffle can regroup this many shards' worth of them by text.
_SHARES_PER_SHELVING = 3
_PIECES_PER_SHARE = 1_000_000
_WORDS_PER_GROUP = 1_000_000
_HOT_PIECE_PAIR_THRESHOLD = 300
# With at most this many sources, aligning a text directly is cheaper than replicating it to tiles.
_FEW_SOURCES_THRESHOLD = 2
_ANCHOR_BYTES = 24
_BYTES_PER_PART = 4_000_000
_TEXTS_PER_PART = 2_000
# The number of texts per part scales with the square root of the family size, up to this factor.
_MAX_PART_GROWTH = 4
_WORD_SLOTS = 8192
_SLOT = np.dtype("<u2")
_DELTA_ESCAPE = 255
# Budget for replicated texts in one shuffle: (bytes per corpus word, minimum bytes).
_COPIED_BYTES = (3, 64_000_000)
_PIECES_PER_BUCKET = 10_000
_PAIRS_PER_BATCH = 500_000
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_ALL_BITS = ~np.uint64(0)
# The low bits of a piece id store the log2 of its occurrence count.
_FREQUENCY_MASK = 63

_SEED = np.dtype([("hash", "<u4"), ("number", "<i8"), ("position", "<i4")])
_SHARED_SEED = np.dtype([("number", "<i8"), ("position", "<i4"), ("piece", "<i8")])
_NEIGHBOUR = np.dtype(
    [("hash", "<u4"), ("least", "<i2"), ("most", "<i2"), ("asks", "?")]
)
_CANDIDATE_SCHEMA = pa.schema(
    dict(number=pa.int64(), source=pa.int64(), start=pa.int32(), last=pa.int32())
)
_CANDIDATE_OR_ANCHOR_SCHEMA = pa.schema(
    [
        *_CANDIDATE_SCHEMA,
        ("piece", pa.int64()),
        ("neighbours", pa.binary()),
        ("asks", pa.bool_()),
    ]
)

# Tests whether a row or struct belongs to a shard, given a function that gets its fields by name.
ShardPredicate = Callable[[Callable[[str], Column]], Column]


def shared_pieces(texts: DataFrame, settings: PassageSettings) -> DataFrame:
    """Return each text's shared pieces as parallel ``piece``, ``start`` and ``last`` arrays."""
    total = texts.agg(F.sum("size")).first()[0] or 1
    num_shards = min(math.ceil(total / _SEEDS_PER_SHARE), _MAX_SHARDS)
    num_buckets = _bucket_count(texts, total // num_shards, _SEEDS_PER_BUCKET)
    num_text_buckets = _bucket_count(texts, total, _WORDS_PER_GROUP)

    # There is one seed per word, so seeds are packed into binary values for both shuffles: first
    # by seed hash, and then, for shared seeds only, by text.
    def bucket_seeds(
        shard: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [np.frombuffer(blob, "<u4") for blob in batch["words"].to_pylist()]
            found = find_seeds(words, settings, shard, num_shards)
            bucket = (
                (found["hash"] >> 32) * (num_shards * num_buckets) >> 32
            ) - shard * num_buckets
            seeds = np.empty(len(bucket), _SEED)
            seeds["hash"], seeds["position"] = found["hash"], found["position"]
            seeds["number"] = batch["number"].to_numpy()[found["text"]]
            yield _pack_seeds(seeds, bucket, rising=True)

    def filter_shared_seeds(parts: pa.Table) -> pa.Table:
        shared = _shared_seeds(_unpack_seeds(parts, _SEED, rising=True))
        return pa.table(
            _pack_seeds(shared, _mix_hash(shared["number"]) % num_text_buckets)
        )

    def merge_seeds(parts: pa.Table) -> pa.Table:
        seeds = _unpack_seeds(parts, _SHARED_SEED)
        numbers, text_idx = np.unique(seeds["number"], return_inverse=True)
        sort_key = text_idx << 32 | seeds["position"]
        order = np.argsort(sort_key)
        sort_key = sort_key[order]
        piece = seeds["piece"][order]
        starts, sizes = _group_runs(piece, sort_key - np.arange(len(sort_key)))
        position = sort_key.astype(np.int32)
        counts = np.bincount(sort_key[starts] >> 32)
        flat = dict(
            piece=piece[starts],
            start=position[starts],
            last=position[starts + sizes - 1],
        )
        list_columns = {name: as_lists(values, counts) for name, values in flat.items()}
        return pa.table({"number": numbers} | list_columns)

    shard_dfs = (
        store(
            texts.select("number", "words")
            .mapInArrow(partial(bucket_seeds, shard), "bucket long, seeds binary")
            .groupBy("bucket")
            .applyInArrow(filter_shared_seeds, "bucket long, seeds binary")
        )
        for shard in range(num_shards)
    )
    schema = "number long, piece array<long>, start array<int>, last array<int>"
    # Store only the pieces in the outer context, so that they outlive the temporary tables.
    outer_context = copy_context()
    with temporary_tables(texts.sparkSession):
        shared = reduce(DataFrame.unionByName, shard_dfs)
        num_passes = math.ceil(num_shards / _SHARES_PER_SHELVING)
        pass_dfs = (
            shared.where(F.col("bucket") % num_passes == i) for i in range(num_passes)
        )
        piece_dfs = (
            df.groupBy("bucket").applyInArrow(merge_seeds, schema) for df in pass_dfs
        )
        return reduce(
            DataFrame.unionByName, (outer_context.run(store, df) for df in piece_dfs)
        )


def explode_pieces(pieces: DataFrame) -> DataFrame:
    """Explode the piece arrays into one row per piece of each text."""
    return pieces.select("number", F.inline(F.arrays_zip("piece", "start", "last")))


def repeated_pieces(pieces: DataFrame) -> DataFrame:
    """Return pieces that occur in an earlier text, with their span in the ``first`` such text."""
    rows = explode_pieces(pieces)
    first_span = F.struct(
        "head.number", "head.start", (-F.col("tail.back")).alias("last")
    )
    first_seen = store(
        rows.withColumn("back", -F.col("last"))
        .groupBy("piece")
        .agg(
            F.min(F.struct("number", "start")).alias("head"),
            F.min(F.struct("number", "back")).alias("tail"),
            F.count("*").alias("count"),
        )
        .select("piece", first_span.alias("first"), "count")
    )
    lookup = first_seen.drop("count")
    matched = salted_join(
        rows, lookup, ["piece"], "inner", ["number", "start"], counts=first_seen
    )
    return store(matched.where("number > first.number"))


def first_source_candidates(
    repeated: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return the sources in which much of a text first occurred.

    These candidates resolve most duplicates cheaply.
    """
    return (
        repeated.groupBy("number", F.col("first.number").alias("source"))
        .agg(
            F.min("first.start").alias("start"),
            F.max("first.last").alias("last"),
            F.sum(F.col("last") - F.col("start") + 1).alias("seeds"),
            (F.max("last") - F.min("start") + settings.seed_words).alias("span"),
        )
        .where(
            (F.col("seeds") > settings.seed_words)
            & (F.col("span") >= settings.min_matches)
        )
        .drop("seeds", "span")
    )


def paired_candidates(
    pieces: DataFrame, uncut: DataFrame, settings: PassageSettings
) -> tuple[DataFrame, DataFrame]:
    """Match each ``uncut`` piece and neighbour to the first text with both, if similarly spaced.

    Returns the candidates and the anchors for :func:`remaining_candidates`. The anchors are the
    few pieces that recur together with a neighbour.
    """
    probes = uncut.select("number", "start", F.lit(True).alias("asks"))
    latest = store(uncut.groupBy("piece").agg(F.max("number").alias("latest")))
    selected = store(
        salted_join(
            explode_pieces(pieces), latest, ["piece"], "inner", ["number", "start"]
        )
        .where("number <= latest")
        .select("number", "start", F.lit(False).alias("asks"))
        .unionByName(probes)
        .groupBy("number")
        .agg(
            F.collect_set("start").alias("wanted"),
            F.collect_list(F.when(F.col("asks"), F.col("start"))).alias("asking"),
        )
        .join(pieces, "number")
    )
    total = selected.agg(F.sum(F.size("wanted"))).first()[0] or 1
    num_shards = min(math.ceil(total / _PIECES_PER_SHARE), _MAX_SHARDS)

    def add_neighbours(
        shard: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from _with_neighbours(batch, settings, shard, num_shards)

    def match(anchors: pa.Table) -> pa.Table:
        return _earliest_pairs(anchors, settings)

    schema = "piece long, number long, start int, last int, neighbours binary"
    shard_dfs = (
        _by_piece(
            selected.mapInArrow(partial(add_neighbours, shard), schema),
            total // num_shards,
            match,
        )
        for shard in range(num_shards)
    )
    matched = reduce(DataFrame.unionByName, shard_dfs)
    return _select_candidates(matched), matched.where("source IS NULL").drop(
        "source", "asks"
    )


def remaining_candidates(
    texts: DataFrame, anchors: DataFrame, uncut: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Find all earlier texts with a still ``uncut`` anchor and a similarly spaced neighbour."""

    def match(bucket_anchors: pa.Table) -> pa.Table:
        return _matching_pairs(bucket_anchors, settings)

    probes = uncut.select("number", "start", F.lit(True).alias("uncut"))
    flagged = anchors.join(probes, ["number", "start"], "left").fillna({"uncut": False})
    matched = _by_piece(flagged, anchors.count(), match)
    return _select_candidates(matched).unionByName(
        _hot_piece_candidates(texts, matched, settings)
    )


def in_shares(
    texts: DataFrame,
    copied_bytes: int,
    key: Sequence[str],
    step: Callable[[ShardPredicate, int], DataFrame],
) -> DataFrame:
    """Run a step that replicates texts in shards, bounding each shuffle relative to corpus size.

    ``step`` receives a shard predicate on the ``key`` fields and the shard's estimated size in
    bytes. Each shard is materialised, which frees its shuffle files before the next one starts.
    Returns the union of all shards.
    """
    bytes_per_word, byte_budget = _COPIED_BYTES
    if copied_bytes > byte_budget:
        byte_budget = max(
            byte_budget, bytes_per_word * texts.agg(F.sum("size")).first()[0]
        )
    num_shards = max(math.ceil(copied_bytes / byte_budget), 1)

    def in_shard(shard: int, get_field: Callable[[str], Column]) -> Column:
        return F.pmod(F.xxhash64(*map(get_field, key)), F.lit(num_shards)) == shard

    dfs = (
        store(step(partial(in_shard, i), copied_bytes // num_shards))
        for i in range(num_shards)
    )
    return reduce(DataFrame.unionByName, dfs)


def _by_piece(
    anchors: DataFrame, total: int, match: Callable[[pa.Table], pa.Table]
) -> DataFrame:
    num_buckets = _bucket_count(anchors, total, _PIECES_PER_BUCKET)
    return store(
        anchors.withColumn("bucket", F.pmod(F.xxhash64("piece"), F.lit(num_buckets)))
        .groupBy("bucket")
        .applyInArrow(match, from_arrow_schema(_CANDIDATE_OR_ANCHOR_SCHEMA))
    )


def _select_candidates(matched: DataFrame) -> DataFrame:
    return matched.where("source IS NOT NULL").select(*_CANDIDATE_SCHEMA.names)


def _hot_piece_candidates(
    texts: DataFrame, matched: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Generate candidates for hot pieces with a tiled self-join.

    Each family's texts are hash-partitioned into parts, and a pair of parts forms a tile. Probe
    texts are packed into as few parts as possible, and source-only texts are replicated only to
    those parts' tiles. A source carries just the word set of its referenced span, in ``held``.
    """

    @F.arrow_udf("binary")
    def encode_slots(words: pa.Array) -> pa.Array:
        slots = (np.frombuffer(blob, "<u4") % _WORD_SLOTS for blob in words.to_pylist())
        return pa.array([row.astype(_SLOT).tobytes() for row in slots], pa.binary())

    @F.arrow_udf("binary")
    def encode_slot_set(words: pa.Array) -> pa.Array:
        return pa.array(
            [_delta_encode_slots(blob) for blob in words.to_pylist()], pa.binary()
        )

    def compare_tile(tile: pa.Table) -> pa.Table:
        candidates = _find_tile_candidates(tile, settings)
        return pa.concat_tables(
            [_CANDIDATE_SCHEMA.empty_table(), *candidates]
        ).combine_chunks()

    spans = matched.groupBy(F.coalesce("source", "number").alias("number")).agg(
        F.greatest(F.min("start") - settings.reach, F.lit(0)).alias("start"),
        (F.max("last") + settings.seed_words + settings.reach).alias("end"),
        F.max("asks").alias("asks"),
    )
    anchors = matched.where("source IS NULL")
    is_probe = F.col("asks")
    if anchors.isEmpty():
        return _select_candidates(matched).limit(0)
    start = F.col("start") * WORD_BYTES
    end = F.col("end") * WORD_BYTES
    words = store_by_key(
        texts.join(
            spans.where(is_probe.isNotNull()).hint("shuffle_hash"), "number"
        ).select(
            "number",
            encode_slots(F.when(is_probe, F.col("words")).otherwise(b"")).alias(
                "slots"
            ),
            encode_slot_set(F.substring("words", start + 1, end - start)).alias("held"),
        ),
        "number",
    )
    sizes = words.select(
        "number", *(F.length(name).alias(name) for name in ("slots", "held"))
    )
    # MinHash: the more texts two pieces have in common, the likelier they share a minimum hash.
    families = store(
        anchors.groupBy("piece").agg(F.min(F.xxhash64("number")).alias("family"))
    )
    members = store(
        lookup_join(anchors, families, ["piece"], "inner", ["number", "start"])
        .groupBy("family", "number")
        .agg(
            F.collect_list(
                F.struct("piece", "number", "start", "last", "neighbours")
            ).alias("own"),
            F.sum(F.length("neighbours") + _ANCHOR_BYTES).alias("bytes"),
            F.max("asks").alias("asks"),
        )
        .join(sizes, "number")
        .withColumn("bytes", F.expr("bytes + held + IF(asks, slots, 0)"))
    )
    growth = F.least(
        F.floor(F.sqrt(F.count("*") / _TEXTS_PER_PART + 1)), F.lit(_MAX_PART_GROWTH)
    )

    def count_parts(size: Column) -> Column:
        by_count = F.count(size) / (_TEXTS_PER_PART * growth)
        return F.ceil(F.greatest(F.sum(size) / _BYTES_PER_PART, by_count))

    part_counts = store(
        members.groupBy("family").agg(
            count_parts(F.col("bytes")).alias("parts"),
            count_parts(F.when(is_probe, F.col("bytes"))).alias("asking_parts"),
        )
    )
    num_parts = F.when(is_probe, F.col("asking_parts")).otherwise(F.col("parts"))
    assigned = lookup_join(
        members, part_counts, ["family"], "inner", ["number"]
    ).withColumns(
        {
            "part": F.pmod(F.xxhash64("number"), num_parts),
            "tiles": F.when(is_probe, F.col("parts")).otherwise(F.col("asking_parts")),
        }
    )
    total_bytes = assigned.agg(F.sum(F.col("tiles") * F.col("bytes"))).first()[0]
    member = F.struct("family", "part", "tiles", "asking_parts", "asks", "own")
    by_text = store(
        assigned.groupBy("number")
        .agg(F.collect_list(member).alias("families"))
        .join(words, "number")
    )
    tile_key = ["family", "low", "high"]

    def compare_shard(in_shard: ShardPredicate, shard_bytes: int) -> DataFrame:
        num_tasks = _bucket_count(texts, shard_bytes, 2 * _BYTES_PER_PART)
        tiles = (
            _replicate_to_tiles(by_text, in_shard)
            .repartition(num_tasks, *tile_key)
            .groupBy(*tile_key)
        )
        return tiles.applyInArrow(compare_tile, from_arrow_schema(_CANDIDATE_SCHEMA))

    return in_shares(texts, total_bytes, tile_key, compare_shard)


def _replicate_to_tiles(by_text: DataFrame, in_shard: ShardPredicate) -> DataFrame:
    """Replicate each text to each of its tiles in a shard.

    ``slots`` is kept only where the text is a probe, and ``held`` only where it can be a source.
    """

    def replicate(member: Column) -> Column:
        def assign_tile(other: Column) -> Column:
            low = F.least(member["part"], other)
            high = F.greatest(member["part"], other)
            return (
                member.dropFields("tiles").withField("low", low).withField("high", high)
            )

        replicas = F.transform(F.sequence(F.lit(0), member["tiles"] - 1), assign_tile)
        return F.filter(replicas, lambda replica: in_shard(replica.getField))

    shard_replicas = F.inline(F.flatten(F.transform("families", replicate)))
    other_part = F.col("low") + F.col("high") - F.col("part")
    return by_text.select("number", "slots", "held", shard_replicas).withColumns(
        {
            "slots": F.when(F.col("asks"), F.col("slots")),
            "held": F.when(other_part < F.col("asking_parts"), F.col("held")),
        }
    )


def _delta_encode_slots(words: bytes) -> bytes:
    """Delta-encode the words' distinct slots. The escape byte 255 advances without marking one."""
    is_present = np.zeros(_WORD_SLOTS, bool)
    is_present[np.frombuffer(words, "<u4") % _WORD_SLOTS] = True
    deltas = is_present.nonzero()[0]
    deltas[1:] -= deltas[:-1].copy()
    byte_counts = deltas // _DELTA_ESCAPE + 1
    encoded = np.full(byte_counts.sum(), _DELTA_ESCAPE, np.uint8)
    encoded[byte_counts.cumsum() - 1] = deltas % _DELTA_ESCAPE
    return encoded.tobytes()


def _decode_slot_bitmaps(held: bytes) -> np.ndarray:
    deltas = np.frombuffer(held, np.uint8)
    is_present = np.zeros(_WORD_SLOTS, bool)
    is_present[deltas.cumsum(dtype=np.intp)[deltas < _DELTA_ESCAPE]] = True
    return np.packbits(is_present, bitorder="little")


def _pack_seeds(
    seeds: np.ndarray, bucket: np.ndarray, rising: bool = False
) -> pa.RecordBatch:
    """Serialise ``seeds`` into one row per ``bucket``, transposed into byte planes.

    Set ``rising`` to delta-encode text numbers that are mostly increasing, for better compression.
    """
    bucket = bucket.astype(np.min_scalar_type(bucket.max(initial=0)))
    seeds = seeds.take(np.argsort(bucket, kind="stable"))
    sizes = np.bincount(bucket)
    non_empty, packed = np.flatnonzero(sizes), []
    for part in np.split(seeds, np.cumsum(sizes[non_empty]))[:-1]:
        if rising:
            part["number"][1:] = np.diff(part["number"])
        packed.append(part.view(np.uint8).reshape(-1, seeds.itemsize).T.tobytes())
    return pa.record_batch(
        {"bucket": non_empty, "seeds": pa.array(packed, pa.binary())}
    )


def _unpack_seeds(parts: pa.Table, kind: np.dtype, rising: bool = False) -> np.ndarray:
    planes = [np.frombuffer(part, np.uint8) for part in parts["seeds"].to_pylist()]
    seeds = (
        np.hstack([part.reshape(kind.itemsize, -1) for part in planes])
        .T.ravel()
        .view(kind)
    )
    if rising:
        ends = np.cumsum([len(part) for part in planes]) // kind.itemsize
        for numbers in np.split(seeds["number"], ends[:-1]):
            numbers[:] = numbers.cumsum()
    return seeds


def _shared_seeds(seeds: np.ndarray) -> np.ndarray:
    """Keep seeds found in multiple texts, hashing each one's occurrence pattern into a piece id."""
    keys = np.sort(
        seeds["hash"].astype(np.uint64) << 32 | np.arange(len(seeds), dtype=np.uint64)
    )
    same_hash = (keys[1:] ^ keys[:-1]) < 2**32
    seeds = seeds.take(
        keys[np.r_[False, same_hash] | np.r_[same_hash, False]].astype(np.uint32)
    )
    number = seeds["number"].copy()
    position = seeds["position"].copy()
    starts, sizes = _group_runs(seeds["hash"])
    offset = position - np.repeat(np.minimum.reduceat(position, starts), sizes)
    pattern = np.add.reduceat(
        _mix_hash(_mix_hash(number) + offset.astype(np.uint64)), starts
    )
    piece = (pattern >> 16).astype(np.int64) & ~_FREQUENCY_MASK | np.log2(sizes).astype(
        np.int64
    )
    is_shared = np.minimum.reduceat(number, starts) < np.maximum.reduceat(
        number, starts
    )
    result = np.empty(len(seeds), _SHARED_SEED)
    result["number"], result["position"], result["piece"] = (
        number,
        position,
        np.repeat(piece, sizes),
    )
    return result.compress(np.repeat(is_shared, sizes))


def _with_neighbours(
    batch: pa.RecordBatch, settings: PassageSettings, shard: int, num_shards: int
) -> Iterator[pa.RecordBatch]:
    """Yield a shard's ``wanted`` pieces with their neighbours and the min/max offset to each."""

    def flatten_keys(name: str) -> np.ndarray:
        row_idx = batch[name].value_parent_indices().to_numpy().astype(np.int64)
        return row_idx << 32 | batch[name].flatten().to_numpy()

    piece = batch["piece"].flatten().to_numpy()
    start = flatten_keys("start")
    last = flatten_keys("last")
    hashes = _mix_hash(piece)
    is_probe = np.isin(start, flatten_keys("asking"))
    # A passage's seeds never all fit in a window of this size, so probing can skip the window
    # around each anchor that has the highest total piece frequency.
    window_size = settings.min_matches - settings.seed_words
    cum_freq = np.r_[0, np.cumsum(1 << (piece & _FREQUENCY_MASK))]
    window_end = np.searchsorted(last, start + window_size)

    selected = np.searchsorted(start, np.sort(flatten_keys("wanted")))
    selected = selected[hashes[selected] % num_shards == shard]
    chunk_size = max(_PAIRS_PER_BATCH // (2 * settings.reach), 1)
    for i in range(0, len(selected), chunk_size):
        chunk = selected[i : i + chunk_size]
        low = np.searchsorted(last, start[chunk] - settings.reach)
        sizes = np.searchsorted(start, last[chunk] + settings.reach, "right") - low
        anchor = np.repeat(chunk, sizes)
        other = concat_ranges(low, sizes)
        offsets = np.r_[0, np.cumsum(sizes)]
        contains_anchor = (other <= anchor) & (anchor < window_end[other])
        window_freq = np.where(
            contains_anchor, cum_freq[window_end[other]] - cum_freq[other], 0
        )
        is_hottest = window_freq == np.repeat(
            np.maximum.reduceat(window_freq, offsets[:-1]), sizes
        )
        hottest = np.repeat(
            np.maximum.reduceat(other * is_hottest, offsets[:-1]), sizes
        )

        neighbours = np.empty(len(other), _NEIGHBOUR)
        neighbours["hash"] = hashes[other]
        neighbours["least"] = (start[other] - last[anchor]).clip(-(2**15), 2**15 - 1)
        neighbours["most"] = (last[other] - start[anchor]).clip(-(2**15), 2**15 - 1)
        neighbours["asks"] = is_probe[anchor] & (
            (other < hottest) | (other >= window_end[hottest])
        )
        yield pa.record_batch(
            {
                "piece": piece[chunk],
                "number": batch["number"].take(start[chunk] >> 32),
                "start": start[chunk].astype(np.int32),
                "last": last[chunk].astype(np.int32),
                "neighbours": as_binaries(neighbours, sizes),
            }
        )


class _AnchorPairIndex:
    """An index with one entry per (anchor, neighbour) pair, sorted by pair key and then by text."""

    def __init__(self, anchors: pa.Table) -> None:
        self.anchors = anchors.sort_by(
            [("number", "ascending"), ("start", "ascending")]
        )
        packed = self.anchors["neighbours"].to_pylist()
        neighbours = np.frombuffer(b"".join(packed), _NEIGHBOUR)
        anchor_idx = np.repeat(
            np.arange(len(packed)),
            [len(blob) // neighbours.itemsize for blob in packed],
        )
        key = (
            _mix_hash(self.anchors["piece"].to_numpy())[anchor_idx] + neighbours["hash"]
        )
        order = np.argsort(key, kind="stable")
        neighbours, self.owner, key = (
            neighbours.take(order),
            anchor_idx[order],
            key[order],
        )
        self.near = neighbours
        self.least = neighbours["least"].astype(np.int32)
        self.most = neighbours["most"].astype(np.int32)
        self.numbers, text_idx = np.unique(
            self.anchors["number"].to_numpy(), return_inverse=True
        )
        self.text = text_idx[self.owner]
        self.asking = np.flatnonzero(neighbours["asks"])
        self.start, self.last = (
            self.anchors[name].to_numpy() for name in ("start", "last")
        )
        # For each entry, the range [first, own) holds the same piece pair in earlier texts.
        self.first, self.own = np.repeat(*_group_runs(key)), np.repeat(
            *_group_runs(key, self.text)
        )

    def leads(
        self, probes: np.ndarray, sources: np.ndarray, ends: np.ndarray, max_drift: int
    ) -> Iterator[pa.Table]:
        """Yield candidates matching ``probes`` to similarly spaced ``sources`` before ``ends``."""
        lows = sources.searchsorted(self.first[probes])
        counts = sources.searchsorted(ends) - lows
        splits, _ = _group_runs(np.cumsum(counts) // _PAIRS_PER_BATCH)
        for chunk, low, sizes in zip(
            *(np.split(x, splits[1:]) for x in (probes, lows, counts))
        ):
            probe = np.repeat(chunk, sizes)
            source = sources[concat_ranges(low, sizes)]
            within_drift = self.least[probe] - self.most[source] <= max_drift
            within_drift &= self.least[source] - self.most[probe] <= max_drift
            probe = probe[within_drift]
            source = source[within_drift]
            pair = self.text[probe] << 32 | self.text[source]
            order = np.argsort(pair)
            run_starts, _ = _group_runs(pair[order])
            pair = pair[order[run_starts]]
            anchor = self.owner[source[order]]
            texts = self.numbers[pair >> 32], self.numbers[pair.astype(np.int32)]
            start = np.minimum.reduceat(self.start[anchor], run_starts)
            yield pa.table(
                [*texts, start, np.maximum.reduceat(self.last[anchor], run_starts)],
                _CANDIDATE_SCHEMA,
            )

    def anchors_of(self, probes: np.ndarray, settings: PassageSettings) -> pa.Table:
        """Return anchors pruned to ``probes`` and their possible matches, with an ``asks`` flag."""

        def to_bitmask(min_offset: np.ndarray, max_offset: np.ndarray) -> np.ndarray:
            """Encode ranges as 64-bit masks, such that overlapping ranges have a bit in common."""
            width = math.ceil((settings.reach + settings.max_drift) / 32)
            low, high = (
                (x // width + 32).clip(0, 63).astype(np.uint64)
                for x in (min_offset, max_offset)
            )
            return (_ALL_BITS << low) & (_ALL_BITS >> (63 - high))

        first = self.first[probes]
        drift = settings.max_drift
        max_ends = np.zeros_like(self.own)
        pair_masks = np.zeros(len(self.own), np.uint64)
        np.maximum.at(max_ends, first, self.own[probes])
        probe_masks = to_bitmask(self.least[probes] - drift, self.most[probes] + drift)
        np.bitwise_or.at(pair_masks, first, probe_masks)
        earlier = np.flatnonzero(np.arange(len(max_ends)) < max_ends[self.first])
        overlap = (
            to_bitmask(self.least[earlier], self.most[earlier])
            & pair_masks[self.first[earlier]]
        )

        is_probe = np.zeros(len(max_ends), bool)
        is_probe[probes] = True
        selected = np.r_[probes, earlier[(overlap != 0) & ~is_probe[earlier]]]
        selected = selected[np.argsort(self.owner[selected], kind="stable")]
        neighbours, (starts, sizes) = self.near.take(selected), _group_runs(
            self.owner[selected]
        )
        neighbours["asks"] = is_probe[selected]
        return (
            self.anchors.drop_columns("neighbours")
            .take(self.owner[selected[starts]])
            .append_column("neighbours", as_binaries(neighbours, sizes))
            .append_column(
                "asks", pa.array(np.logical_or.reduceat(is_probe[selected], starts))
            )
        )


def _earliest_pairs(anchors: pa.Table, settings: PassageSettings) -> pa.Table:
    """Return candidates from each piece pair's first text, plus anchors that could yield more."""
    index = _AnchorPairIndex(anchors)
    probes = index.asking
    entries = np.arange(len(index.owner))
    probes = probes[index.first[probes] < index.own[probes]]
    candidates = index.leads(
        probes, entries, index.first[probes] + 1, settings.max_drift
    )
    return _concat_candidates_and_anchors(
        *candidates, index.anchors_of(probes, settings)
    )


def _matching_pairs(anchors: pa.Table, settings: PassageSettings) -> pa.Table:
    """Return candidates, deferring hot pieces by returning their anchors with a null source."""
    index = _AnchorPairIndex(anchors)
    probes = index.asking
    entries = np.arange(len(index.owner))
    probes = probes[index.anchors["uncut"].to_numpy()[index.owner[probes]]]
    probes = probes[index.first[probes] < index.own[probes]]
    first = index.first[probes]
    ends = index.own[probes]
    pieces = index.anchors["piece"].to_numpy()[index.owner[probes]]
    _, piece_idx = np.unique(pieces, return_inverse=True)
    is_hot = (
        np.bincount(piece_idx, ends - first - 1)[piece_idx] > _HOT_PIECE_PAIR_THRESHOLD
    )
    is_hot &= ends - first > _FEW_SOURCES_THRESHOLD
    candidates = index.leads(
        probes[~is_hot], entries, ends[~is_hot], settings.max_drift
    )
    return _concat_candidates_and_anchors(
        *candidates, index.anchors_of(probes[is_hot], settings)
    )


def _concat_candidates_and_anchors(*candidates_and_anchors: pa.Table) -> pa.Table:
    tables = [_CANDIDATE_OR_ANCHOR_SCHEMA.empty_table(), *candidates_and_anchors]
    return pa.concat_tables(tables, promote_options="default").select(
        _CANDIDATE_OR_ANCHOR_SCHEMA.names
    )


def _find_tile_candidates(
    tile: pa.Table, settings: PassageSettings
) -> Iterator[pa.Table]:
    """Yield a tile's candidates, pruning sources with too little word overlap for a passage."""
    tile = tile.sort_by("number")
    index = _AnchorPairIndex(
        pa.Table.from_struct_array(tile["own"].combine_chunks().flatten())
    )
    slots = tile["slots"].to_pylist()
    bitmaps = np.zeros((len(tile), _WORD_SLOTS // 8), np.uint8)
    for text_idx, slot_set in enumerate(tile["held"].to_pylist()):
        if slot_set:
            bitmaps[text_idx] = _decode_slot_bitmaps(slot_set)
    part = tile["part"].to_numpy()
    is_diagonal = tile["low"][0] == tile["high"][0]

    starts, sizes = _group_runs(index.own)
    probes = index.asking[index.first[index.asking] < index.own[index.asking]]
    probes = probes[np.argsort(index.text[probes], kind="stable")]
    for offset, count in zip(*_group_runs(index.text[probes])):
        text_probes = probes[offset : offset + count]
        text_idx = index.text[text_probes[0]]
        ends = np.unique(index.own[text_probes])
        low = starts.searchsorted(index.first[ends])
        earlier_runs = concat_ranges(low, starts.searchsorted(ends) - low)
        run_texts = index.text[starts[earlier_runs]]
        sources = np.flatnonzero(np.bincount(run_texts))
        sources = sources[is_diagonal | (part[sources] != part[text_idx])]
        if not len(sources):
            continue
        words = np.frombuffer(slots[text_idx], _SLOT)
        byte_idx = words >> 3
        bit_mask = (1 << (words & 7)).astype(np.uint8)
        is_candidate = np.zeros(len(slots), bool)
        chunk_size = _PAIRS_PER_BATCH // len(byte_idx) + 1
        for i in range(0, len(sources), chunk_size):
            chunk = sources[i : i + chunk_size]
            is_present = (bitmaps[chunk].take(byte_idx, axis=1) & bit_mask) != 0
            is_candidate[chunk[find_candidate_sources(is_present, settings)]] = True
        earlier_runs = earlier_runs[is_candidate[run_texts]]
        if len(earlier_runs):
            entries = concat_ranges(starts[earlier_runs], sizes[earlier_runs])
            yield from index.leads(
                text_probes, entries, index.own[text_probes], settings.max_drift
            )


def _bucket_count(df: DataFrame, total: int, per_bucket: int) -> int:
    return max(get_shuffle_partitions(df.sparkSession), total // per_bucket)


def _group_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of consecutive equal rows."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.any([column[1:] != column[:-1] for column in columns], axis=0)
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(is_start))


def _mix_hash(values: np.ndarray) -> np.ndarray:
    values = (values.astype(np.uint64) + 1) * _MULTIPLIER
    values = (values ^ values >> 32) * _MULTIPLIER
    return values ^ values >> 29
