"""A SentencePiece tokeniser as a weighted finite-state transducer from characters to piece ids.

The transducer is a cascade of three stages:

- the *normaliser*, which applies longest-match rewrite rules and escapes spaces;
- the *lexicon*, a looped trie that emits a piece with its weight, or uses byte fallback for an
  unknown character;
- for BPE, a *pair acceptor*. BPE scores are merge ranks and are not additive. However, the BPE
  encoding is the only sequence in which every adjacent pair is unchanged when encoded on its own
  (Berglund, Martens and van der Merwe, CIAA 2024), so all other pairs get infinite weight.

Composing a text with the cascade gives a lattice whose shortest path in the tropical semiring
(min, +) is the encoding. Every path passes through the *cut nodes*, which no arc spans, so the
segments between them are solved independently, vectorised across many words.

User-defined pieces, such as chat template tokens, are not normalised. BPE never splits or merges
them, and a unigram model weights them so that they are always preferred over their substrings.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from leadcast.llm.arrays import as_lists
from leadcast.llm.piece_model import (
    BPE,
    BYTE,
    NORMAL,
    UNKNOWN,
    USER_DEFINED,
    PieceModel,
)

SPACE = "▁"

_LABELS = 0x110001
_END_OF_WORD = 0x110000
_INVALID_UTF8 = b"\xff"
_UNKNOWN_PENALTY = 10.0
_USER_BONUS_PER_BYTE = 0.1
_MAX_CACHE_BYTES = 4_000_000
_WORDS_PER_LATTICE = 12_000
_FEW_PAIRS, _REMEMBERED_PAIRS = 64, 100_000


class Trie:
    """A deterministic transducer that maps string keys to integers, one code point per arc."""

    def __init__(self, outputs: Mapping[str, int]) -> None:
        arcs: dict[int, int] = {}
        final_outputs = {}
        for key, output in outputs.items():
            state = 0
            for character in key:
                state = arcs.setdefault(state * _LABELS + ord(character), len(arcs) + 1)
            final_outputs[state] = output
        self._arcs = pd.Index(list(arcs), np.int64)
        self._outputs = np.full(len(arcs) + 1, -1, np.int32)
        self._outputs[list(final_outputs)] = list(final_outputs.values())

    def compose(
        self, codes: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the starts, ends and outputs of all key matches in the input, shortest first."""
        codes = np.append(codes, _END_OF_WORD)
        starts = np.arange(len(codes), dtype=np.int32)
        states, length = np.zeros(len(codes), np.int64), 0
        while len(starts):
            states = (
                self._arcs.get_indexer(states * _LABELS + codes[starts + length]) + 1
            )
            active = np.flatnonzero(states)
            starts = starts[active]
            states = states[active]
            length = length + 1
            outputs = self._outputs[states]
            matched = np.flatnonzero(outputs >= 0)
            yield starts[matched], starts[matched] + length, outputs[matched]

    def longest_matches(self, codes: np.ndarray) -> dict[int, tuple[int, int]]:
        """Map each matching start position to the end and output of its longest match."""
        longest = {}
        for starts, ends, outputs in self.compose(codes) if len(self._arcs) else ():
            longest.update(zip(starts.tolist(), zip(ends.tolist(), outputs.tolist())))
        return longest


class Normaliser:
    """Applies the model's rewrite rules and whitespace handling."""

    def __init__(self, model: PieceModel) -> None:
        protected = list(model.ids_of(USER_DEFINED)) if model.rewrites else []
        self._rules = Trie({source: n for n, source in enumerate(model.rewrites)})
        self._protected = Trie(
            {text: n for n, text in enumerate(protected, len(model.rewrites))}
        )
        self._targets = [*model.rewrites.values(), *protected]
        self._prefix = SPACE if model.add_dummy_prefix else ""
        self._trims = model.remove_extra_spaces

    def __call__(self, text: str) -> str:
        if not text:
            return ""
        rewritten = "".join(self._rewritten(text)) if self._targets else text
        if self._trims:
            return (
                self._prefix + SPACE.join(filter(None, rewritten.split(" ")))
            ).rstrip(SPACE)
        return self._prefix + rewritten.replace(" ", SPACE)

    def _rewritten(self, text: str) -> Iterator[str]:
        codes, cursor = _code_points(text), 0
        matches = self._rules.longest_matches(codes) | self._protected.longest_matches(
            codes
        )
        for start, end, rule in _leftmost_matches(matches):
            yield text[cursor:start] + self._targets[rule]
            cursor = end
        yield text[cursor:]


class PairAcceptor:
    """Determines which BPE pieces can be adjacent, based on each piece's merge sequence."""

    def __init__(self, ids: Mapping[str, int], scores: np.ndarray) -> None:
        if not set("".join(ids)) <= ids.keys():
            raise ValueError("Every character of a BPE piece must be a piece itself")
        self._size = len(scores)
        self._known: dict[int, bool] = {}
        merges = {
            ids[text[:split]] * self._size + ids[text[split:]]: scores[piece]
            for text, piece in ids.items()
            for split in range(1, len(text))
            if text[:split] in ids and text[split:] in ids
        }
        self._merges = pd.Index(list(merges), np.int64)
        self._merge_scores = np.array([*merges.values(), -np.inf], np.float32)

        # Per piece and merge step: the first and last symbols before the merge, and its score.
        shape = (self._size, max(map(len, ids)))
        self._first = np.zeros(shape, np.int32)
        self._last = np.zeros(shape, np.int32)
        self._step = np.full(shape, -np.inf, np.float32)
        self.reachable = {
            text: n for text, n in ids.items() if self._trace(text, ids, scores)
        }

    def accepts(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return a mask of the pairs whose pieces both form before any cross-boundary merge."""
        pairs = left.astype(np.int64) * self._size + right
        if len(pairs) > _FEW_PAIRS:
            inverse, unique_pairs = pd.factorize(pairs)
            return self._replay(unique_pairs)[inverse]
        # Cache results: a long segment with no cut node checks the same few pairs per character.
        pair_keys = pairs.tolist()
        if not self._known.keys() >= set(pair_keys):
            if len(self._known) > _REMEMBERED_PAIRS:
                self._known.clear()
            self._known.update(zip(pair_keys, self._replay(pairs)))
        return np.fromiter(map(self._known.get, pair_keys), bool)

    def _replay(self, pairs: np.ndarray) -> np.ndarray:
        i, j = (piece * self._step.shape[1] for piece in np.divmod(pairs, self._size))
        accepted = np.zeros(len(pairs), bool)
        pending = np.arange(len(pairs))
        while len(pending):
            boundary_pair = self._last.take(i).astype(
                np.int64
            ) * self._size + self._first.take(j)
            boundary_score = self._merge_scores[self._merges.get_indexer(boundary_pair)]
            left_score = self._step.take(i)
            right_score = self._step.take(j)
            # On equal scores, the leftmost merge is applied first.
            is_valid = (boundary_score <= left_score) | (boundary_score < right_score)
            is_complete = np.maximum(left_score, right_score) == -np.inf
            accepted[pending[is_valid & is_complete]] = True
            left_first = left_score >= right_score
            active = np.flatnonzero(is_valid & ~is_complete)
            pending = pending[active]
            i = (i + left_first)[active]
            j = (j + ~left_first)[active]
        return accepted

    def _trace(self, text: str, ids: Mapping[str, int], scores: np.ndarray) -> bool:
        """Record a piece's merge sequence and return whether the merges produce that piece."""
        piece, symbols = ids[text], list(text)
        for step in range(len(text)):
            self._first[piece, step], self._last[piece, step] = (
                ids[symbols[0]],
                ids[symbols[-1]],
            )
            bigrams = map(str.__add__, symbols, symbols[1:])
            candidates = {
                n: scores[ids[pair]] for n, pair in enumerate(bigrams) if pair in ids
            }
            if not candidates:
                break
            best_index = max(candidates, key=candidates.get)
            self._step[piece, step] = candidates[best_index]
            symbols[best_index : best_index + 2] = [
                symbols[best_index] + symbols[best_index + 1]
            ]
        return len(symbols) == 1


class PieceTransducer:
    """The compiled transducer cascade, with a bounded cache of word encodings."""

    def __init__(self, model: PieceModel) -> None:
        ids = model.ids_of(NORMAL)
        user_ids = model.ids_of(USER_DEFINED)
        scores = np.array([piece.score for piece in model.pieces], np.float32)
        self._normaliser = Normaliser(model)
        self._pairs = PairAcceptor(ids, scores) if model.algorithm == BPE else None
        self._lexicon = Trie(self._pairs.reachable if self._pairs else ids | user_ids)
        self._frozen = Trie(user_ids if self._pairs else {})

        self._unknown = [piece.kind for piece in model.pieces].index(UNKNOWN)
        self._byte_ids = {
            int(text[1:-1], 16): n for text, n in model.ids_of(BYTE).items()
        }
        self._weights = np.ones(len(scores)) if self._pairs else -scores.astype(float)
        self._weights[self._unknown] = (
            self._weights[list(ids.values())].max() + _UNKNOWN_PENALTY
        )
        for text, n in user_ids.items():
            self._weights[n] = -_USER_BONUS_PER_BYTE * (len(text.encode()) - 1)

        # If no piece spans a word boundary, every path passes through the start of each word.
        spans_words = any(SPACE in text.lstrip(SPACE) for text in ids | user_ids)
        self._by_word = SPACE in ids and not spans_words
        self._known_words = pa.array([], pa.binary())
        self._paths = pa.array([], pa.list_(pa.int32()))

    def encode(self, texts: Sequence[str]) -> pa.ListArray:
        """Encode each text as a list of piece ids."""
        words = self._words([self._normaliser(text).encode() for text in texts])
        dict_encoded = words.flatten().dictionary_encode()
        paths = self._paths_of(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(paths.offsets.take(words.offsets), paths.values)

    def _words(self, texts: list[bytes]) -> pa.ListArray:
        """Split each text before every run of spaces, if the model allows per-word encoding."""
        space = SPACE.encode()
        if self._by_word:
            texts = [
                t.replace(space, _INVALID_UTF8 + space).replace(
                    space + _INVALID_UTF8, space
                )
                for t in texts
            ]
        return pc.split_pattern(pa.array(texts, pa.binary()), _INVALID_UTF8)

    def _paths_of(self, unique_words: pa.Array) -> pa.ListArray:
        is_hit = pc.is_in(self._known_words, unique_words)
        cached_words = self._known_words.filter(is_hit)
        cached_paths = self._paths.filter(is_hit)
        new_words = unique_words.filter(pc.invert(pc.is_in(unique_words, cached_words)))
        new_paths = [
            self._shortest_paths(
                new_words.slice(start, _WORDS_PER_LATTICE).cast(pa.string())
            )
            for start in range(0, len(new_words), _WORDS_PER_LATTICE)
        ]
        if self._known_words.nbytes < _MAX_CACHE_BYTES:
            self._known_words = pa.concat_arrays([self._known_words, new_words])
            self._paths = pa.concat_arrays([self._paths, *new_paths])
        indices = pc.index_in(unique_words, pa.concat_arrays([cached_words, new_words]))
        return pa.concat_arrays([cached_paths, *new_paths]).take(indices)

    def _shortest_paths(self, words: pa.Array) -> pa.ListArray:
        """Return each word's piece ids. A word has a node before each character and at its end."""
        node_counts = pc.utf8_length(words).to_numpy() + 1
        final_nodes = np.cumsum(node_counts) - 1
        codes = _code_points(
            " ".join([*words.to_numpy(zero_copy_only=False), ""])
        ).copy()
        codes[final_nodes] = _END_OF_WORD
        arcs = self._freeze(self._lattice(codes), codes)
        opened, closed = (
            np.bincount(pos, minlength=len(codes)) for pos in (arcs[0] + 1, arcs[1])
        )
        is_cut = np.cumsum(opened - closed) == 0
        predecessors, best_pieces = self._relax(arcs, is_cut)

        on_path = is_cut & (predecessors >= 0)
        nodes = predecessors[on_path]
        while len(nodes := nodes[~is_cut[nodes]]):
            on_path[nodes] = True
            nodes = predecessors[nodes]
        nodes, ids = self._fall_back(
            np.flatnonzero(on_path), best_pieces[on_path], codes
        )
        return as_lists(
            ids, np.diff(nodes.searchsorted(final_nodes, "right"), prepend=0)
        )

    def _lattice(self, codes: np.ndarray) -> list[np.ndarray]:
        """Build the arc starts, ends and pieces. Out-of-vocabulary characters get unknown arcs."""
        arcs = list(self._lexicon.compose(codes))
        is_unknown = codes != _END_OF_WORD
        is_unknown[arcs[0][0]] = False
        starts = np.flatnonzero(is_unknown).astype(np.int32)
        arcs.insert(0, (starts, starts + 1, np.full_like(starts, self._unknown)))
        return [np.concatenate(column) for column in zip(*arcs)]

    def _freeze(self, arcs: list[np.ndarray], codes: np.ndarray) -> list[np.ndarray]:
        """Add arcs for a BPE model's user-defined pieces and drop all arcs that overlap them."""
        matches = list(_leftmost_matches(self._frozen.longest_matches(codes)))
        if not matches:
            return arcs
        starts, ends, _ = user_arcs = np.array(matches, np.int32).T
        is_disjoint = ends.searchsorted(arcs[0], "right") == starts.searchsorted(
            arcs[1], "left"
        )
        return [
            np.r_[existing[is_disjoint], added]
            for existing, added in zip(arcs, user_arcs)
        ]

    def _relax(
        self, arcs: list[np.ndarray], is_cut: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's predecessor and incoming piece on its shortest path.

        One path per node is sufficient, since the pair acceptor allows only one to reach it. Ties
        are broken in favour of the longest final piece.
        """
        nodes = np.arange(len(is_cut))
        segment_offsets = nodes - np.maximum.accumulate(nodes * is_cut)
        depths = segment_offsets.astype(np.min_scalar_type(segment_offsets.max()))[
            arcs[1] - 1
        ]
        distance = np.full(len(nodes), np.inf)
        predecessors = np.full(len(nodes), -1, np.int32)
        best_pieces = np.full(len(nodes), self._unknown, np.int32)
        for layer in np.split(
            np.argsort(depths, kind="stable"), np.cumsum(np.bincount(depths))
        ):
            starts, ends, pieces = (column[layer] for column in arcs)
            interior = np.flatnonzero(~is_cut[starts])
            path_costs = np.zeros(len(layer))
            path_costs[interior] = distance[starts[interior]]
            path_costs += self._weights[pieces]
            if self._pairs:
                is_accepted = self._pairs.accepts(
                    best_pieces[starts[interior]], pieces[interior]
                )
                path_costs[interior[~is_accepted]] = np.inf
            np.minimum.at(distance, ends, path_costs)
            best = np.flatnonzero(path_costs == distance[ends])
            predecessors[ends[best]], best_pieces[ends[best]] = (
                starts[best],
                pieces[best],
            )
        return predecessors, best_pieces

    def _fall_back(
        self, nodes: np.ndarray, ids: np.ndarray, codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply byte fallback, or collapse consecutive unknowns if the model has no byte pieces."""
        unknown_indices = np.flatnonzero(ids == self._unknown)
        if not self._byte_ids:
            repeat_indices = unknown_indices[1:][np.diff(nodes[unknown_indices]) == 1]
            return np.delete(nodes, repeat_indices), np.delete(ids, repeat_indices)
        utf8_chars = [chr(code).encode() for code in codes[nodes[unknown_indices] - 1]]
        widths = np.ones(len(ids), int)
        widths[unknown_indices] = [len(character) for character in utf8_chars]
        nodes, ids = nodes.repeat(widths), ids.repeat(widths)
        ids[ids == self._unknown] = [
            self._byte_ids[byte] for byte in b"".join(utf8_chars)
        ]
        return nodes, ids


def _leftmost_matches(
    matches: Mapping[int, tuple[int, int]],
) -> Iterator[tuple[int, int, int]]:
    """Yield the start, end and output of non-overlapping matches, scanning left to right."""
    cursor = 0
    for start, (end, output) in sorted(matches.items()):
        if start >= cursor:
            yield start, end, output
            cursor = end


def _code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<u4")
