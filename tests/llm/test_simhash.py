from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
import xxhash

from leadcast.llm import queries
from leadcast.llm.simhash import (
    SimHashSettings,
    drop_near_duplicates,
    fingerprint_links,
    near_duplicate_classes,
)
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    generate_text,
    min_component_ids,
    with_conflicting_columns,
)
from tests.support import (
    assert_same_rows,
    data_dir,
    to_records,
    run_duckdb_query,
    table,
    to_sorted_tuples,
)

LONG_TEXT = generate_text("long", 30_000)
EDGE_CASE_ROWS = [
    (9, LONG_TEXT),
    (4, f"{LONG_TEXT} and more"),
    (None, LONG_TEXT.upper()),
    (5, None),
    (6, ""),
    (7, " \t\n"),
    (8, "one"),
    (8, "one"),
    (8, "Two  words"),
    (10, "two\vWORDS"),
    (11, "É\u00a0é ß"),
    (12, "a b c d"),
    (None, generate_text("alone", 20)),
    (None, generate_text("alone", 20)),
]


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64_intdigest(shingle.encode(), 42):064b}" for shingle in shingles
    ]
    bits = ["01"[2 * column.count("1") > len(hashes)] for column in zip(*hashes)]
    return int("".join(bits) or "0", 2)


def find_near_duplicate_pairs(
    fingerprints: list[int], max_distance: int = 2
) -> list[tuple[int, int]]:
    pairs = combinations(range(len(fingerprints)), 2)
    return [
        (a, b)
        for a, b in pairs
        if ((fingerprints[a] ^ fingerprints[b]) % 2**64).bit_count() <= max_distance
    ]


def reference_clusters(rows: list[tuple]) -> list[tuple]:
    ids = [row[0] for row in rows]
    fingerprints = [reference_simhash(row[1]) for row in rows]
    return list(
        zip(
            ids,
            fingerprints,
            min_component_ids(ids, find_near_duplicate_pairs(fingerprints)),
        )
    )


def test_sample_document_clusters_match_brute_force(spark):
    folder = data_dir("sf0.01")
    expected = reference_clusters(
        to_sorted_tuples(run_duckdb_query("SELECT doc_id, text FROM documents", folder))
    )
    assert_same_rows(
        queries.simhash_classes(spark, folder),
        [(doc_id, f"{bits:016x}", component) for doc_id, bits, component in expected],
    )


def test_edge_case_clusters_match_brute_force(spark):
    clusters_df = near_duplicate_classes(
        with_conflicting_columns(documents(spark, EDGE_CASE_ROWS), "fingerprint")
    )
    unsigned_rows = [
        (doc_id, bits % 2**64, component)
        for doc_id, bits, component in clusters_df.collect()
    ]
    assert_same_rows(unsigned_rows, reference_clusters(EDGE_CASE_ROWS))


@pytest.mark.parametrize(
    ("distance", "segments"), [(0, 16), (1, 32), (2, 16), (3, 8), (4, 4)]
)
def test_tiling_skewed_buckets_preserves_connected_components(
    spark, distance, segments
):
    rng = random.Random(distance)
    fingerprints = [0, 2**64 - 1, rng.getrandbits(64)]
    for _ in range(700):
        flipped_bits = rng.sample([*range(8), *range(52, 64)], rng.randint(1, 6))
        fingerprints.append(
            rng.choice(fingerprints) ^ sum(1 << bit for bit in flipped_bits)
        )
    fingerprints = sorted({bits - 2**64 * (bits >> 63) for bits in fingerprints})

    settings = SimHashSettings(max_distance=distance, segments=segments, block_rows=16)
    edges = fingerprint_links(
        table(spark, "node long", zip(fingerprints)), settings
    ).collect()
    actual_pairs = [
        (fingerprints.index(a), fingerprints.index(b)) for a, b in set(edges)
    ]
    expected = min_component_ids(
        fingerprints, find_near_duplicate_pairs(fingerprints, distance)
    )
    assert min_component_ids(fingerprints, actual_pairs) == expected


def test_keeps_one_complete_row_per_cluster(spark, as_if_large):
    duplicates = [(100 + n, "the same few words") for n in range(60)]
    deduped_rows = to_records(
        drop_near_duplicates(
            with_conflicting_columns(documents(spark, EDGE_CASE_ROWS + duplicates))
        )
    )
    assert_same_rows(
        [(row["doc_id"], row["text"]) for row in deduped_rows],
        [duplicates[0], *(EDGE_CASE_ROWS[i] for i in (1, 3, 6, 8, 10, 11, 12))],
    )
    assert_conflicting_columns_preserved(deduped_rows)


def test_empty_input_returns_no_clusters(spark):
    assert near_duplicate_classes(documents(spark, [])).collect() == []
