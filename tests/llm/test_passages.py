from __future__ import annotations

import random
from itertools import combinations, pairwise
from unittest.mock import Mock

from leadcast.llm import passages, queries, seeding
from leadcast.llm.chaining import (
    PassageSettings,
    Run,
    align_chain,
    collinear_chains,
    find_seeds,
    hash_words,
)
from leadcast.llm.passages import remove_repeated_passages
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    data_dir,
    to_records,
    run_duckdb_query,
    to_sorted_tuples,
)

SETTINGS = PassageSettings()


def pad_with_unique_text(doc_id: int, passage: str) -> str:
    return " ".join(
        filter(
            None,
            [
                generate_text(f"before {doc_id}", 30),
                passage,
                generate_text(f"after {doc_id}", 30),
            ],
        )
    )


def apply_word_edits(text: str, interval: int) -> str:
    """Apply one edit per ``interval`` words, cycling through substitution, deletion and insertion."""
    edits = ("other", "", "{} extra")
    words = [
        edits[i // interval % 3].format(word) if i % interval == interval // 2 else word
        for i, word in enumerate(text.split())
    ]
    return " ".join(filter(None, words))


def word_shingles(text: str, size: int) -> set[str]:
    words = text.encode().lower().split()
    return {b" ".join(words[i : i + size]) for i in range(len(words) - size + 1)}


def test_removes_duplicate_passages_except_from_first_document(spark, as_if_large):
    shared, fuzzy, short, split = (
        generate_text(*args) for args in zip("abcd", (50, 120, 39, 60))
    )
    split_words = split.split()
    retained = {1: shared, 2: fuzzy, 3: short, 4: split, 5: short}
    duplicates = {
        **dict.fromkeys(range(100, 160), shared),
        10: shared.upper().replace(" ", " \n"),
        11: apply_word_edits(fuzzy, 15),
        12: " ".join([*split_words[:30], generate_text("aside", 8), *split_words[30:]]),
    }
    docs_df = documents(
        spark,
        [
            (n, pad_with_unique_text(n, passage))
            for n, passage in (retained | duplicates).items()
        ],
    )
    rows = {row["doc_id"]: row for row in to_records(remove_repeated_passages(docs_df))}

    expected = {n: pad_with_unique_text(n, retained.get(n, "")) for n in rows}
    assert {n: row["text"] for n, row in rows.items()} == expected
    assert {n: row["removed_words"] for n, row in rows.items()} == {
        n: len(duplicates.get(n, "").split()) for n in rows
    }
    (removed,) = rows[11]["passages"]
    assert (
        pad_with_unique_text(11, duplicates[11])[removed["start"] : removed["end"]]
        == f"{duplicates[11]} "
    )
    assert removed["source_id"] == 2 and 0.9 < removed["similarity"] < 0.95


def test_detects_duplicate_when_earlier_documents_contain_all_its_seeds(spark):
    words = generate_text("stolen", 50).split()
    fragments = [
        (i, pad_with_unique_text(i, " ".join(words[i : i + 25]))) for i in range(50)
    ]
    full_copies = [(n, " ".join(words)) for n in (100, 101)]
    deduped_df = remove_repeated_passages(
        documents(spark, fragments + full_copies)
    ).select("doc_id", "text")
    assert_same_rows(deduped_df, [*fragments, full_copies[0], (101, "")])


def test_detects_near_duplicate_when_earlier_documents_contain_its_fragments(spark):
    # The fragments and the edited copy are synthetic.
    words = generate_text("stolen", 50).split()
    fragments = [
        (i, pad_with_unique_text(i, " ".join(words[i : i + 25]))) for i in range(50)
    ]
    earlier_docs = [*fragments, (100, " ".join(words))]
    edited_doc = (101, " ".join([*words[:25], "other", *words[26:]]))
    deduped_df = remove_repeated_passages(documents(spark, [*earlier_docs, edited_doc]))
    assert_same_rows(deduped_df.select("doc_id", "text"), [*earlier_docs, (101, "")])


def test_detects_near_duplicate_when_earlier_documents_contain_every_seed_pair(spark):
    # The partial copies and the edited copy are synthetic.
    words = generate_text("quoted", 53).split()

    def make_partial_copy(segments: tuple[int, ...]) -> str:
        filler = generate_text(segments, len(words)).split()
        copied_indices = {
            i for segment in segments for i in range(9 * segment, 9 * segment + 8)
        }
        return " ".join(
            word if i in copied_indices else filler[i] for i, word in enumerate(words)
        )

    earlier_docs = list(
        enumerate([*map(make_partial_copy, combinations(range(6), 2)), " ".join(words)])
    )
    deduped_df = remove_repeated_passages(
        documents(spark, [*earlier_docs, (99, make_partial_copy(tuple(range(6))))])
    )
    assert_same_rows(deduped_df.select("doc_id", "text"), [*earlier_docs, (99, "")])


def test_removes_short_passages_with_every_seventh_word_replaced(spark):
    # The edited copies are synthetic.
    sources, copies = [], []
    for n in range(100):
        words = generate_text(f"dense {n}", 55).split()
        edited_words = ["other" if i % 7 == 6 else word for i, word in enumerate(words)]
        sources.append((n, pad_with_unique_text(n, " ".join(words))))
        copies.append((n + 100, pad_with_unique_text(n + 100, " ".join(edited_words))))
    deduped_df = remove_repeated_passages(documents(spark, sources + copies)).select(
        "doc_id", "text"
    )
    assert_same_rows(
        deduped_df, sources + [(n, pad_with_unique_text(n, "")) for n, _ in copies]
    )


def test_shared_header_and_footer_do_not_trigger_all_pairs_alignment(
    spark, monkeypatch
):
    # The pages and the edited copy are synthetic. The edits break every seed in the copy's body.
    header = generate_text("header", 12)
    footer = generate_text("footer", 12)
    pages = [
        (n, f"{header} {generate_text(f'body {n}', 31)} {footer}") for n in range(120)
    ]
    body = [
        "other" if i % 5 == 0 else word
        for i, word in enumerate(pages[70][1].split()[12:43])
    ]
    docs_df = documents(spark, [*pages, (999, " ".join([header, *body, footer]))])
    align_spy = Mock(wraps=passages._aligned)
    monkeypatch.setattr(passages, "_aligned", align_spy)
    monkeypatch.setattr(seeding, "_TEXTS_PER_PART", 30)

    assert_same_rows(
        remove_repeated_passages(docs_df).select("doc_id", "text"), [*pages, (999, "")]
    )
    assert align_spy.call_args.args[0].select(
        "number", "source"
    ).distinct().count() < len(pages)


def test_batched_seed_shuffle_matches_unbatched_result(spark, monkeypatch):
    word_hashes = [
        hash_words(pad_with_unique_text(n, generate_text(n % 3, 20 + n)).encode())
        for n in range(12)
    ]
    rows = [(n, words.tobytes(), len(words)) for n, words in enumerate(word_hashes)]
    texts_df = spark.createDataFrame(
        rows, "number long, words binary, size long"
    ).coalesce(1)
    unbatched = sorted(seeding.shared_pieces(texts_df, SETTINGS).collect())
    store_spy = Mock(wraps=seeding.store)
    monkeypatch.setattr(seeding, "store", store_spy)
    monkeypatch.setattr(seeding, "_SEEDS_PER_SHARE", 400)

    assert (
        unbatched
        and sorted(seeding.shared_pieces(texts_df, SETTINGS).collect()) == unbatched
    )
    assert store_spy.call_count == 3 + 1


def test_handles_edge_case_rows(spark):
    long = generate_text("long", 60_000)
    own = generate_text("own", 60)
    chant = "la " * 3000
    cases = [
        (1, long, long),
        (2, f"é😀 {long} ß", "é😀 ß"),
        (2, f"é😀 {long} ß", "é😀 ß"),
        (None, long, ""),
        (3, None, None),
        (4, "", ""),
        (5, " \n", " \n"),
        (6, f"{own} {own}", f"{own} {own}"),
        (6, f"{own} {own}", f"{own} {own}"),
        (6, "another text", "another text"),
        (7, chant, chant),
        (8, f"{chant}{chant}end", "end"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [case[:2] for case in cases]), "passages"
    )
    rows = to_records(remove_repeated_passages(docs_df))
    assert_same_rows(
        [(row["doc_id"], row["text"]) for row in rows], [case[::2] for case in cases]
    )
    assert_conflicting_columns_preserved(rows)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_removes_only_long_duplicate_passages_from_sample_documents(spark):
    folder = data_dir("sf0.01")
    deduped_by_id = {
        row["doc_id"]: row
        for row in to_records(queries.deduplicated_passages(spark, folder))
    }
    texts = dict(
        to_sorted_tuples(run_duckdb_query("SELECT doc_id, text FROM documents", folder))
    )
    seen_shingles: set[str] = set()
    for doc_id, text in sorted(texts.items()):
        row = deduped_by_id[doc_id]
        assert not word_shingles(row["text"], 50) & seen_shingles
        assert row["passages"] or row["text"] == text
        for passage in row["passages"]:
            words = text[passage["start"] : passage["end"]].encode().lower().split()
            source_words = word_shingles(texts[passage["source_id"]], 1)
            assert passage["source_id"] < doc_id
            assert sum(word in source_words for word in words) >= max(
                40, 0.8 * len(words)
            )
        seen_shingles |= word_shingles(text, 50)


def test_shared_passage_has_matching_seed_at_every_offset():
    for case in range(300):
        passage = generate_text(case, SETTINGS.passage_words)
        texts = [
            hash_words(text.encode())
            for text in (passage, "", pad_with_unique_text(case, passage))
        ]
        seeds = find_seeds(texts, SETTINGS)
        standalone, embedded = (
            set(seeds["hash"][seeds["text"] == text_index]) for text_index in (0, 2)
        )
        assert (
            len(standalone & embedded)
            == SETTINGS.passage_words - SETTINGS.seed_words + 1
        )


def test_first_chain_score_matches_quadratic_search():
    def gap_penalty(a: Run, b: Run) -> float:
        gaps = (b.start - a.end, b.source_start - a.source_end)
        return 0.1 * sum(gaps) if min(gaps) >= 0 else float("inf")

    rng = random.Random(1)
    for _ in range(200):
        runs = sorted(
            {Run(*rng.sample(range(200), 2), rng.randint(5, 20)) for _ in range(30)}
        )
        best_scores: dict[Run, float] = {}
        for run in runs:
            best_scores[run] = run.length + max(
                [0, *(score - gap_penalty(a, run) for a, score in best_scores.items())]
            )
        chains = list(collinear_chains(runs, 0.1))
        score = sum(run.length for run in chains[0]) - sum(
            gap_penalty(*pair) for pair in pairwise(chains[0])
        )
        assert abs(score - max(best_scores.values())) < 1e-9
        assert sorted(run for chain in chains for run in chain) == runs


def test_alignment_verifies_words_and_excludes_long_gap_between_passages():
    source = list(range(130))
    words = [*source[:50], *range(1000, 1030), *source[80:]]
    chain = [Run(10, 10, 5), Run(100, 100, 5)]
    assert [
        alignment[:2] for alignment in align_chain(chain, words, source, SETTINGS)
    ] == [(0, 50), (80, 130)]
    assert align_chain(chain, list(range(500, 630)), source, SETTINGS) == []


def test_shuffles_replicated_texts_in_bounded_batches_without_missing_duplicates(
    spark, monkeypatch
):
    # The pages and the edited copies are synthetic. The edits break every seed in each copy's body.
    header = generate_text("header", 12)
    footer = generate_text("footer", 12)
    pages = [
        (n, f"{header} {generate_text(f'body {n}', 31)} {footer}") for n in range(60)
    ]
    copies = []
    for n, text in pages[10:]:
        body = [
            "other" if i % 5 == 0 else word
            for i, word in enumerate(text.split()[12:43])
        ]
        copies.append((n + 100, " ".join([header, *body, footer])))
    original_in_shares = seeding.in_shares
    step_spies = []

    def in_shares_spy(texts_df, replicated_bytes, key, step):
        step_spies.append(Mock(wraps=step))
        return original_in_shares(texts_df, replicated_bytes, key, step_spies[-1])

    for module in (seeding, passages):
        monkeypatch.setattr(module, "in_shares", in_shares_spy)
    monkeypatch.setattr(seeding, "_TEXTS_PER_PART", 60)
    monkeypatch.setattr(seeding, "_COPIED_BYTES", (1, 30_000))

    deduped_df = remove_repeated_passages(documents(spark, pages + copies)).select(
        "doc_id", "text"
    )
    assert_same_rows(deduped_df, pages + [(n, "") for n, _ in copies])
    assert all(spy.call_count > 1 for spy in step_spies[-2:])
    assert all(
        call.args[1] <= 30_000 for spy in step_spies for call in spy.call_args_list
    )
