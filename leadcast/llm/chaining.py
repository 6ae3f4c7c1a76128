"""Seeding, collinear chaining and alignment of word sequences, run in tasks to find duplicate passages.

This follows the seed-chain-align approach of read mappers (Li, Bioinformatics 2018), with words in
place of bases.
"""

from __future__ import annotations

import math
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np

WORD_BYTES = 4

_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_SLOT_BITS = 16
# X-drop threshold: an alignment path is pruned once it falls this many edits below the best score.
_MAX_STALLED_EDITS = 5


@dataclass(frozen=True)
class PassageSettings:
    """Thresholds for detecting duplicate passages. Lengths are in words.

    Attributes:
        passage_words: An exact duplicate of this length is always detected.
        min_similarity: The minimum fraction of matching words in an alignment. A passage must match
            at least this fraction of ``passage_words``, so shorter duplicates are never removed.
        seed_words: The length of the seeds that are chained into passages.
        gap_cost: The penalty for each word between a chain's seeds, in either text.
        max_gap: The longest gap of mismatched words that is bridged within a passage.
    """

    passage_words: int = 50
    min_similarity: float = 0.8
    seed_words: int = 5
    gap_cost: float = 1 / 16
    max_gap: int = 12

    def __post_init__(self) -> None:
        if not 0.5 <= self.min_similarity < 1:
            raise ValueError("min_similarity must be at least 0.5 and below 1")
        if not 0 < 2 * self.seed_words <= self.min_matches:
            raise ValueError(
                "The matching words of a passage must have room for two seeds"
            )

    @cached_property
    def min_matches(self) -> int:
        """The minimum number of matching words in a passage."""
        return math.ceil(round(self.passage_words * self.min_similarity, 9))

    @property
    def edit_cost(self) -> float:
        """The edit penalty at which an alignment's score breaks even at ``min_similarity``."""
        return self.min_similarity / (1 - self.min_similarity)

    @property
    def reach(self) -> int:
        """The search radius around a seed for the rest of its passage."""
        return 2 * self.passage_words

    @property
    def max_drift(self) -> int:
        """The maximum number of words a sufficiently similar text can insert or delete within ``reach``."""
        return max(math.ceil(self.reach * (1 / self.min_similarity - 1)), self.max_gap)


class Run(NamedTuple):
    """An exact match of consecutive words between a text and its source."""

    start: int
    source_start: int
    length: int

    @property
    def end(self) -> int:
        return self.start + self.length

    @property
    def source_end(self) -> int:
        return self.source_start + self.length


class Alignment(NamedTuple):
    """A text span and its aligned source span, with match and edit counts."""

    start: int
    end: int
    source_start: int
    source_end: int
    matches: int
    edits: int

    @property
    def similarity(self) -> float:
        return self.matches / max(self.matches + self.edits, 1)


class _Extension(NamedTuple):
    words: int
    source_words: int
    matches: int
    edits: int


class PrefixMaxTree:
    """A Fenwick tree for prefix-maximum queries over ``(score, run_index)`` entries."""

    def __init__(self, size: int) -> None:
        self._tree = [(-math.inf, -1)] * (size + 1)

    def offer(self, index: int, entry: tuple[float, int]) -> None:
        tree, size = self._tree, len(self._tree)
        index += 1
        # Each node on the update path covers the previous one, so stop at the first that is not improved.
        while index < size and tree[index] < entry:
            tree[index] = entry
            index += index & -index

    def best(self, prefix_length: int) -> tuple[float, int]:
        tree = self._tree
        best = tree[prefix_length]
        while prefix_length := prefix_length & (prefix_length - 1):
            if best < tree[prefix_length]:
                best = tree[prefix_length]
        return best


class AlignmentBounds:
    """Bounds on where a text can align with a source, computed without chaining their runs.

    An alignment starts and ends with a seed, or with enough matching words to offset an edit. It
    cannot cross a sequence of words missing from the source that exceeds the longest bridgeable gap.
    """

    def __init__(self, words: np.ndarray, settings: PassageSettings) -> None:
        self._settings = settings
        self._run = min(settings.seed_words, math.floor(settings.edit_cost) + 1)
        self._runs = _seed_hashes(words, self._run)
        self._word_slots, self._run_slots = _hash_slots(words), _hash_slots(self._runs)
        self._barrier = bytes(max(settings.max_gap, _MAX_STALLED_EDITS + 1) + 1)

    def stretches(self, source: np.ndarray) -> Iterator[slice]:
        """Yield candidate spans of the text; every alignment with ``source`` lies within one of them."""
        if len(source) < self._settings.min_matches:
            return
        source_hashes = _seed_hashes(source, self._run)
        is_shared = _in_slots(self._run_slots, source_hashes)
        candidates = is_shared.nonzero()[0]
        source_hashes.sort()
        is_shared[candidates] = _isin_sorted(self._runs[candidates], source_hashes)
        run_mask = is_shared.tobytes()
        word_mask = _in_slots(self._word_slots, source).tobytes() + self._barrier
        gap_start = 0
        while (start := run_mask.find(1, gap_start)) >= 0:
            gap_start = word_mask.find(self._barrier, start + 1)
            end = run_mask.rfind(1, start, gap_start) + self._run
            if word_mask.count(1, start, end) >= self._settings.min_matches:
                yield slice(start, end)


def hash_words(text: bytes) -> np.ndarray:
    """Split on ASCII whitespace and hash each word, ignoring ASCII case."""
    return np.fromiter(map(zlib.crc32, text.lower().split()), "<u4")


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by ``starts`` and ``sizes``."""
    offsets = (starts - sizes.cumsum() + sizes).repeat(sizes)
    return offsets + np.arange(len(offsets))


def find_seeds(
    texts: Sequence[np.ndarray],
    settings: PassageSettings,
    shard: int = 0,
    num_shards: int = 1,
) -> dict[str, np.ndarray]:
    """Return the ``text`` index, ``position`` and ``hash`` of every k-mer in a batch of hashed texts.

    The hash space is split into ``num_shards`` ranges, and only the k-mers in ``shard`` are returned.
    """
    lengths = np.array([len(words) for words in texts])
    ends = np.cumsum(lengths)
    hashes = _seed_hashes(np.concatenate(texts), settings.seed_words)
    hash_start, hash_end = (
        math.ceil(boundary * 2**32 / num_shards) << 32
        for boundary in (shard, shard + 1)
    )
    positions = np.flatnonzero((hashes >= hash_start) & (hashes <= hash_end - 1))
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(positions.searchsorted(ends), prepend=0)
    )
    is_within_text = positions + settings.seed_words <= ends[text_idx]
    positions = positions[is_within_text]
    text_idx = text_idx[is_within_text]
    return {
        "text": text_idx,
        "position": positions - (ends - lengths)[text_idx],
        "hash": hashes[positions],
    }


def candidate_word_mask(
    words: np.ndarray, sorted_other_words: np.ndarray, settings: PassageSettings
) -> np.ndarray:
    """Return a mask of the words in spans that could be a passage shared with the other text.

    A word missing from the other text costs an edit, so no alignment extends beyond the mask.
    """
    prefix_scores = np.zeros(len(words) + 1)
    np.cumsum(
        _isin_sorted(words, sorted_other_words) - settings.min_similarity + 1e-6,
        out=prefix_scores[1:],
    )
    ends = len(words) - np.maximum.accumulate(prefix_scores[::-1]).searchsorted(
        prefix_scores[:-1]
    )
    positions = np.arange(len(words))
    return (
        np.maximum.accumulate(ends * (ends - positions >= settings.min_matches))
        > positions
    )


def find_candidate_sources(
    word_masks: np.ndarray, settings: PassageSettings
) -> np.ndarray:
    """Return the indices of sources that match enough of a text's words, densely enough, for a passage.

    ``word_masks`` has one row per source, marking which of the text's words that source contains. A
    missing word costs an edit, so the filter has no false negatives.
    """
    candidates = _prefilter_sources(word_masks, settings)
    if not len(candidates):
        return candidates
    word_masks = word_masks[candidates]
    length = word_masks.shape[1]
    lag = settings.min_matches - 1
    positions = np.flatnonzero(word_masks)
    source_idx = np.repeat(
        np.arange(len(word_masks)), np.count_nonzero(word_masks, axis=1)
    )
    # The score drops between sources by more than any span can recover, so spans never cross sources.
    prefix_scores = (
        np.arange(len(positions))
        - source_idx * 2 * length
        - settings.min_similarity * positions
    )
    thresholds = np.minimum.accumulate(prefix_scores[:-lag]) - (
        1 - settings.min_similarity + 1e-6
    )
    return candidates[np.unique(source_idx[lag:][prefix_scores[lag:] >= thresholds])]


def exact_runs(words: np.ndarray, source: np.ndarray, seed_words: int) -> list[Run]:
    """Find all maximal exact matches of at least ``seed_words`` words between two texts.

    Repetitive texts match at very many positions, so only run endpoints are enumerated: the
    matching seeds whose adjacent words differ.
    """
    text_hashes = _seed_hashes(words, seed_words)
    source_hashes = _seed_hashes(source, seed_words)
    text_pos, source_pos = (
        _in_slots(_hash_slots(text_hashes), source_hashes).nonzero()[0],
        source_hashes.argsort(),
    )
    source_hashes = source_hashes[source_pos]
    low = source_hashes.searchsorted(text_hashes[text_pos])
    is_shared = source_hashes.take(low, mode="clip") == text_hashes[text_pos]
    text_pos, low = text_pos[is_shared], low[is_shared]
    if not len(text_pos):
        return []
    group_starts = source_hashes.searchsorted(source_hashes)
    high = low + np.bincount(group_starts)[low]

    def find_endpoints(neighbour_offset: int) -> tuple[np.ndarray, np.ndarray]:
        """Return endpoint positions in both texts, sorted by diagonal. Out-of-bounds words never match."""
        text_keys = (
            low << 33 | np.concatenate((words, [2**32]))[text_pos + neighbour_offset]
        )
        source_keys = (
            group_starts << 33
            | np.concatenate((source, [2**32 + 1]))[source_pos + neighbour_offset]
        )
        order = source_keys.argsort(kind="stable")
        source_keys = source_keys[order]
        endpoints = (
            (source_keys[low] != text_keys) | (source_keys[high - 1] != text_keys)
        ).nonzero()[0]
        starts = np.concatenate(
            (low[endpoints], source_keys.searchsorted(text_keys[endpoints], "right"))
        )
        sizes = (
            np.concatenate(
                (source_keys.searchsorted(text_keys[endpoints]), high[endpoints])
            )
            - starts
        )
        i = text_pos[np.concatenate((endpoints, endpoints))].repeat(sizes)
        j = source_pos[order[concat_ranges(starts, sizes)]]
        diagonal_order = np.lexsort((i, j - i))
        return i[diagonal_order], j[diagonal_order]

    (start, source_start), (last_seed_start, _) = find_endpoints(-1), find_endpoints(
        seed_words
    )
    fields = np.array((start, source_start, last_seed_start - start + seed_words))
    return list(map(Run._make, fields.T[np.lexsort((source_start, start))].tolist()))


def collinear_chains(runs: Sequence[Run], gap_cost: float) -> Iterator[list[Run]]:
    """Group runs, sorted by start, into chains that advance in both texts, highest score first.

    A chain's score is its matched word count minus ``gap_cost`` per word skipped in either text. The
    penalty separates into one term for each end of a gap, so a sweep over the text can keep completed
    runs in a Fenwick tree, keyed by source end, and find the best predecessor in logarithmic time.
    """
    ends = [start + length for start, _, length in runs]
    source_ends = [source_start + length for _, source_start, length in runs]
    sorted_source_ends = sorted(set(source_ends))
    tree = PrefixMaxTree(len(sorted_source_ends))
    pending = sorted(range(len(runs)), key=ends.__getitem__, reverse=True)
    scores, predecessors = [], []
    for start, source_start, length in runs:
        while ends[pending[-1]] <= start:
            run_idx = pending.pop()
            adjusted_score = scores[run_idx] + gap_cost * (
                ends[run_idx] + source_ends[run_idx]
            )
            tree.offer(
                bisect_left(sorted_source_ends, source_ends[run_idx]),
                (adjusted_score, run_idx),
            )
        adjusted_score, run_idx = tree.best(
            bisect_right(sorted_source_ends, source_start)
        )
        gain = adjusted_score - gap_cost * (start + source_start)
        scores.append(length + gain if gain > 0 else length)
        predecessors.append(run_idx if gain > 0 else None)

    unassigned = set(range(len(runs)))
    for run_idx in sorted(unassigned, key=scores.__getitem__, reverse=True):
        chain = []
        while run_idx in unassigned:
            unassigned.remove(run_idx)
            chain.append(runs[run_idx])
            run_idx = predecessors[run_idx]
        if chain:
            yield chain[::-1]


def align_chain(
    chain: Iterable[Run],
    words: Sequence[int],
    source: Sequence[int],
    settings: PassageSettings,
) -> list[Alignment]:
    """Return the alignments along a chain that meet the length and similarity thresholds.

    Each run not yet covered by an alignment is extended word by word in both directions. It is merged
    into the previous alignment if the gap is short and the result still meets ``min_similarity``.
    """
    edit_cost, alignments = settings.edit_cost, []
    start = end = source_start = source_end = matches = edits = 0
    for i, j, length in chain:
        overlap = max(end - i, source_end - j, 0)
        if overlap >= length:
            continue
        i, j = i + overlap, j + overlap
        left = _extend_alignment(
            words[end:i][::-1], source[source_end:j][::-1], edit_cost
        )
        right = _extend_alignment(words[i:], source[j:], edit_cost, length - overlap)
        run_matches = left.matches + right.matches
        run_edits = left.edits + right.edits
        gap = max(i - left.words - end, j - left.source_words - source_end)
        is_within_max_gap = matches and gap <= settings.max_gap
        matches = matches + run_matches
        edits = edits + gap + run_edits
        if is_within_max_gap and matches / (matches + edits) >= settings.min_similarity:
            alignments.pop()
        else:
            start = i - left.words
            source_start = j - left.source_words
            matches, edits = run_matches, run_edits
        end = i + right.words
        source_end = j + right.source_words
        alignments.append(
            Alignment(start, end, source_start, source_end, matches, edits)
        )
    return [
        alignment
        for alignment in alignments
        if alignment.matches >= settings.min_matches
    ]


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return sorted_values.take(sorted_values.searchsorted(values), mode="clip") == values


def _hash_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 8 * hashes.itemsize - _SLOT_BITS).astype(np.intp)


def _in_slots(slots: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Approximate :func:`_isin_sorted` with a fast lookup; slot collisions cause a few false positives."""
    is_occupied = np.zeros(2**_SLOT_BITS, bool)
    is_occupied[_hash_slots(hashes)] = True
    return is_occupied.take(slots)


def _prefilter_sources(word_masks: np.ndarray, settings: PassageSettings) -> np.ndarray:
    """Return a superset of :func:`find_candidate_sources` by counting matches in eight-word blocks.

    A passage consists of full blocks plus up to seven words on each side, which are assumed to match.
    """
    min_blocks = (settings.min_matches - 7) // 8
    if min_blocks < 1:
        return np.arange(len(word_masks))
    counts = np.bitwise_count(np.packbits(word_masks, axis=1))
    prefix_scores = np.zeros((len(counts), counts.shape[1] + 1))
    np.cumsum(counts - 8 * settings.min_similarity, axis=1, out=prefix_scores[:, 1:])
    span_scores = prefix_scores[:, min_blocks:] - np.minimum.accumulate(
        prefix_scores[:, :-min_blocks], axis=1
    )
    return (
        (span_scores >= 14 * (settings.min_similarity - 1) - 1e-3)
        .any(axis=1)
        .nonzero()[0]
    )


def _seed_hashes(words: np.ndarray, seed_words: int) -> np.ndarray:
    hashes = np.zeros(max(len(words) - seed_words + 1, 0), np.uint64)
    words = words.astype(np.uint64)
    for offset in range(seed_words):
        hashes += words[offset : offset + len(hashes)]
        hashes *= _MULTIPLIER
    return hashes


def _extend_alignment(
    words: Sequence[int], source: Sequence[int], edit_cost: float, prefix_hint: int = 0
) -> _Extension:
    """Find the best alignment from the start of both sequences, expanding a wavefront one edit at a time."""
    size = len(words)
    source_size = len(source)
    x_drop = _MAX_STALLED_EDITS * edit_cost
    prefix_length = (
        prefix_hint
        if prefix_hint and words[:prefix_hint] == source[:prefix_hint]
        else 0
    )
    while (
        prefix_length < size
        and prefix_length < source_size
        and words[prefix_length] == source[prefix_length]
    ):
        prefix_length += 1
    best = (prefix_length, prefix_length, prefix_length, 0)
    best_score = prefix_length
    # Fast path: the texts usually diverge here, and every path would be pruned before its next match.
    lookahead = slice(prefix_length, prefix_length + _MAX_STALLED_EDITS + 2)
    if set(words[lookahead]).isdisjoint(source[lookahead]):
        return _Extension(*best)

    # Map each diagonal to the furthest position reachable with this many edits, and its match count.
    wavefront = {0: (prefix_length, prefix_length)}
    edits = 0
    while wavefront:
        next_wavefront: dict[int, tuple[int, int]] = {}
        cost = edit_cost * edits
        for diagonal, (i, matches) in wavefront.items():
            limit = source_size - diagonal if source_size - diagonal < size else size
            while i < limit and words[i] == source[i + diagonal]:
                i += 1
                matches += 1
            score = matches - cost
            if score > best_score:
                best = (i, i + diagonal, matches, edits)
                best_score = score
            if i < limit and score > best_score - x_drop:
                advanced_state = (i + 1, matches)
                current_state = (i, matches)
                if next_wavefront.setdefault(diagonal, advanced_state) < advanced_state:
                    next_wavefront[diagonal] = advanced_state
                if (
                    next_wavefront.setdefault(diagonal - 1, advanced_state)
                    < advanced_state
                ):
                    next_wavefront[diagonal - 1] = advanced_state
                if (
                    next_wavefront.setdefault(diagonal + 1, current_state)
                    < current_state
                ):
                    next_wavefront[diagonal + 1] = current_state
        wavefront, edits = next_wavefront, edits + 1
    return _Extension(*best)
