from __future__ import annotations

from unittest.mock import Mock

import numpy as np

from leadcast import filesystem
from leadcast.llm import passages, seeding
from leadcast.llm.chaining import PassageSettings, find_seeds, hash_words
from tests.llm.corpus import generate_text

SETTINGS = PassageSettings()


def test_each_seed_is_in_exactly_one_batch():
    texts = [
        hash_words(generate_text(size, size).encode())
        for size in (0, 300, 4, 5, 0, 41, 2)
    ]

    def get_seeds(*batch_args: int) -> list[tuple]:
        return list(zip(*find_seeds(texts, SETTINGS, *batch_args).values()))

    assert len(get_seeds()) == 296 + 1 + 37
    assert (
        sorted(seed for batch in range(7) for seed in get_seeds(batch, 7))
        == get_seeds()
    )


def test_seed_batches_have_fewer_rows_than_input_and_are_cleaned_up(spark, monkeypatch):
    rows = [
        (n, hash_words(generate_text(n // 2, 60).encode()).tobytes(), 60)
        for n in range(400)
    ]
    texts_df = spark.createDataFrame(
        rows, "number long, words binary, size long"
    ).coalesce(1)
    original_store, stored_outputs = seeding.store, []

    def store_spy(df):
        stored_df = original_store(df)
        stored_outputs.append((stored_df.count(), stored_df.inputFiles()[0]))
        return stored_df

    monkeypatch.setattr(seeding, "store", store_spy)
    monkeypatch.setattr(seeding, "_SEEDS_PER_SHARE", 12_000)

    assert seeding.shared_pieces(texts_df, SETTINGS).count() == len(rows)
    assert len(stored_outputs) == 2 + 1
    for row_count, path in stored_outputs[:-1]:
        assert row_count < len(rows) / 4 and not filesystem.exists(spark, path)


def test_repetitive_passage_is_aligned_once_and_exact_copy_skips_alignment(monkeypatch):
    repeated_words = np.tile(np.arange(7), 40).astype("<u4")
    sources = [{"doc": 1, "excerpt": repeated_words.tobytes()}]
    align_spy = Mock(wraps=passages.align_chain)
    monkeypatch.setattr(passages, "align_chain", align_spy)

    for words, expected_calls in (
        (repeated_words, 0),
        (np.r_[repeated_words, 100:130].astype("<u4"), 1),
    ):
        assert passages._align_text(words.tobytes(), sources, None, SETTINGS) == [
            (0, 280, 1, 1.0)
        ]
        assert align_spy.call_count == expected_calls
