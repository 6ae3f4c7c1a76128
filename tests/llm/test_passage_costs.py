from __future__ import annotations

import random
from unittest.mock import Mock

import numpy as np
import pytest

from leadcast.llm import chaining, passages, seeding
from leadcast.llm.chaining import PassageSettings, hash_words
from tests.llm.corpus import get_physical_plan, generate_text
from tests.support import table

SETTINGS = PassageSettings()


def test_alignment_bounds_are_computed_once_per_source(monkeypatch):
    words = np.full(300, 7, "<u4")
    source = {"doc": 1, "excerpt": np.full(60, 7, "<u4").tobytes()}
    bounds_spy = Mock(wraps=chaining.AlignmentBounds.stretches)
    monkeypatch.setattr(
        chaining.AlignmentBounds, "stretches", lambda *args: bounds_spy(*args)
    )

    spans = passages._align_text(words.tobytes(), [source], None, SETTINGS)
    assert spans == [(start, start + 60, 1, 1.0) for start in range(241)]
    assert bounds_spy.call_count == 1


def test_exact_runs_match_brute_force_on_repetitive_text():
    rng = random.Random(1)
    for _ in range(100):
        words, source = (
            rng.choices([0, 0, 0, 2**32 - 1], k=rng.randrange(60)) for _ in "ab"
        )
        expected = []
        for i, j in np.ndindex(len(words), len(source)):
            length = [*(a == b for a, b in zip(words[i:], source[j:])), False].index(
                False
            )
            if length >= 5 and not (i and j and words[i - 1] == source[j - 1]):
                expected.append((i, j, length))
        assert (
            chaining.exact_runs(np.array(words, "<u4"), np.array(source, "<u4"), 5)
            == expected
        )


@pytest.mark.parametrize("slots", [[], [0], [254, 509, 1019, 8191], list(range(8192))])
def test_slot_delta_encoding_deduplicates_and_round_trips(slots):
    encoded = seeding._delta_encode_slots(np.array(slots * 50, "<u4").tobytes())
    assert (
        np.unpackbits(seeding._decode_slot_bitmaps(encoded), bitorder="little")
        .nonzero()[0]
        .tolist()
        == slots
    )
    assert len(encoded) <= len(slots) + 32


@pytest.mark.parametrize("ids", [(-5, 2, 9), (-5, 2, 2)])
def test_hashed_texts_are_numbered_in_order_and_joined_without_a_shuffle(
    spark, as_if_large, ids
):
    rows = [(doc, variant, b"a b c") for variant, doc in enumerate(ids)]
    texts_df = passages._hash_documents(
        table(spark, "doc long, variant long, text binary", rows[::-1] * 2)
    )

    assert [row["variant"] for row in texts_df.orderBy("number").collect()] == [0, 1, 2]
    assert "Exchange" not in get_physical_plan(
        texts_df.join(texts_df.select("number"), "number")
    )
    assert not spark.catalog.listTables(pattern="leadcast_*")


def test_batched_shuffles_produce_the_same_candidate_pairs(spark, monkeypatch):
    # Synthetic pages that all share the same header and footer.
    pages = (
        f"{generate_text('header', 12)} {generate_text(n, 31)} {generate_text('footer', 12)}"
        for n in range(20)
    )
    rows = [
        (n, hash_words(f"{generate_text(-n, n)} {page}".encode()))
        for n, page in enumerate(pages)
    ]
    rows.append((20, hash_words(generate_text("header", 12).encode())))
    rows_with_size = [(n, words.tobytes(), len(words)) for n, words in rows]
    texts_df = spark.createDataFrame(
        rows_with_size, "number long, words binary, size long"
    ).coalesce(1)
    shuffle_spy = Mock(wraps=seeding._by_piece)
    monkeypatch.setattr(seeding, "_by_piece", shuffle_spy)
    monkeypatch.setattr(seeding, "_SEEDS_PER_SHARE", 700)
    monkeypatch.setattr(seeding, "_SHARES_PER_SHELVING", 1)
    monkeypatch.setattr(seeding, "_PIECES_PER_SHARE", 15)

    pieces = seeding.shared_pieces(texts_df, SETTINGS)
    candidates_df, _ = seeding.paired_candidates(
        pieces, seeding.repeated_pieces(pieces), SETTINGS
    )
    assert {tuple(row[:2]) for row in candidates_df.collect()} == {
        (n, 0) for n in range(1, 20)
    }
    assert shuffle_spy.call_count == 3
