from __future__ import annotations

import random
from unittest.mock import Mock

import numpy as np
import pytest

from leadcast.llm import chaining, passages
from leadcast.llm.chaining import PassageSettings

SETTINGS = [
    PassageSettings(),
    PassageSettings(30, 0.5, max_gap=2),
    PassageSettings(12, 0.9, 3),
]


def test_skips_chaining_for_already_removed_passage(monkeypatch):
    words = np.r_[np.full(60, 7), 100:160].astype("<u4")
    sources = [
        {"doc": n, "excerpt": np.full(60 + n, 7, "<u4").tobytes()} for n in range(20)
    ]
    chains_spy = Mock(wraps=passages.collinear_chains)
    monkeypatch.setattr(passages, "collinear_chains", chains_spy)
    assert passages._align_text(words.tobytes(), sources, None, SETTINGS[0]) == [
        (0, 60, 0, 1.0)
    ]
    assert chains_spy.call_count == 1


@pytest.mark.parametrize("settings", SETTINGS)
def test_every_alignment_is_within_bounds(settings):
    rng, num_alignments = random.Random(1), 0
    for _ in range(200):
        vocabulary = range(rng.choice([4, 30, 10_000]))
        source = rng.choices(vocabulary, k=150)
        words = list(source)
        for _ in range(rng.randint(0, 15)):
            offset, num_deleted, num_inserted = rng.randrange(150), *rng.choices(
                [0, 1, 1, 5, 12, 13], k=2
            )
            words[offset : offset + num_deleted] = rng.choices(
                vocabulary, k=num_inserted
            )
        words_array = np.array(words, "<u4")
        source_array = np.array(source, "<u4")
        bounds = list(
            chaining.AlignmentBounds(words_array, settings).stretches(source_array)
        )
        runs = chaining.exact_runs(words_array, source_array, settings.seed_words)
        for chain in chaining.collinear_chains(runs, settings.gap_cost):
            for alignment in chaining.align_chain(chain, words, source, settings):
                assert any(
                    s.start <= alignment.start < alignment.end <= s.stop for s in bounds
                )
                num_alignments += 1
    assert num_alignments > 100


@pytest.mark.parametrize("settings", SETTINGS)
def test_candidate_filter_keeps_only_sources_with_dense_match_span(settings):
    match_mask = (
        np.random.default_rng(1).random((400, 93)) < np.linspace(0.1, 0.9, 400)[:, None]
    )

    def has_dense_span(positions: list[int]) -> bool:
        return any(
            last - first + 1
            >= settings.min_similarity * (positions[last] - positions[first] + 1) - 1e-6
            for first in range(len(positions))
            for last in range(first + settings.min_matches - 1, len(positions))
        )

    expected = [
        n
        for n, row in enumerate(match_mask)
        if has_dense_span(np.flatnonzero(row).tolist())
    ]
    assert (
        expected
        and list(chaining.find_candidate_sources(match_mask, settings)) == expected
    )
