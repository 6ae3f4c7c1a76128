from __future__ import annotations

from collections import Counter

import numpy as np
import pytest

from leadcast.llm.mixing import MixingSettings, choose_exponent, mix_sources
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_records, table

SCHEMA = "doc_id long, text string, source string"
SIZES = np.array([10.0, 100.0, 5000.0])
SOURCES = np.array([1.0, 3.0, 1.0])
SKEWED_DOCS = [
    (n, generate_text(n, 1 + n % 20), source)
    for n, source in enumerate(["web"] * 900 + ["books"] * 120 + [None] * 40)
]


def entropy_and_repetition(exponent: float) -> tuple[float, float]:
    sizes = np.repeat(SIZES, SOURCES.astype(int))
    weights = sizes**exponent / (sizes**exponent).sum()
    return (
        -weights @ np.log(weights) / np.log(len(sizes)),
        (weights * sizes.sum() / sizes).max(),
    )


def test_exponent_meets_target_entropy_or_stops_at_repetition_limit():
    uncapped = choose_exponent(SIZES, SOURCES, MixingSettings(0.8, max_repetition=1000))
    capped = choose_exponent(SIZES, SOURCES, MixingSettings(0.8, max_repetition=4))
    assert entropy_and_repetition(uncapped)[0] == pytest.approx(0.8)
    assert entropy_and_repetition(capped)[1] == pytest.approx(4)
    assert choose_exponent(SIZES, SOURCES, MixingSettings(0.1)) == 1
    assert choose_exponent(SIZES[:1], SOURCES[:1], MixingSettings()) == 1
    assert choose_exponent(SIZES[1:2], SOURCES[1:2], MixingSettings(1.0)) == 1


def test_each_source_fills_token_budget_with_full_epochs_and_one_partial_epoch(
    spark, as_if_large
):
    mixture = mix_sources(
        table(spark, SCHEMA, SKEWED_DOCS), MixingSettings(0.95, max_repetition=3.5)
    )
    rows = to_records(mixture.documents)
    sources = to_records(mixture.sources)
    raw_weights = {
        source["source"]: source["tokens"] ** mixture.exponent for source in sources
    }
    assert max(s["budget"] / s["tokens"] for s in sources) == pytest.approx(
        3.5, abs=0.01
    )
    for source in sources:
        source_rows = sorted(
            (r for r in rows if r["source"] == source["source"]),
            key=lambda r: r["position"],
        )
        assert source["weight"] == pytest.approx(
            raw_weights[source["source"]] / sum(raw_weights.values())
        )
        tokens = np.array([len(row["text"].split()) for row in source_rows])
        assert abs(tokens.sum() - source["budget"]) <= 10
        positions = (np.cumsum(tokens) - tokens / 2) / source["budget"]
        assert [row["position"] for row in source_rows] == pytest.approx(positions)

        sample_counts = Counter(row["doc_id"] for row in source_rows)
        full_epochs = source["budget"] // source["tokens"]
        input_ids = [
            doc_id for doc_id, _, name in SKEWED_DOCS if name == source["source"]
        ]
        assert {sample_counts[doc_id] for doc_id in input_ids} == {
            full_epochs,
            full_epochs + 1,
        }
        first_epoch, second_epoch = (
            [row["doc_id"] for row in source_rows if row["epoch"] == epoch]
            for epoch in (0, 1)
        )
        assert first_epoch not in (second_epoch, sorted(first_epoch))


def test_sampling_depends_on_seed_but_not_on_partitioning(spark):
    docs_df = table(spark, SCHEMA, SKEWED_DOCS)
    sampled = mix_sources(docs_df).documents.toArrow()
    assert_same_rows(mix_sources(docs_df.repartition(5)).documents, sampled)
    reseeded = mix_sources(docs_df, MixingSettings(seed=1)).documents.toArrow()
    assert set(reseeded["doc_id"].to_pylist()) != set(sampled["doc_id"].to_pylist())


def test_single_source_is_sampled_once_excluding_blank_rows(spark):
    non_blank_rows = [
        (1, "a b", None),
        (1, "a b", None),
        (None, generate_text(0, 50_000), None),
    ]
    docs_df = table(
        spark, SCHEMA, [*non_blank_rows, (2, None, "x"), (3, "", "x"), (4, " \n", None)]
    )
    rows = to_records(mix_sources(with_conflicting_columns(docs_df, "epoch")).documents)
    assert_same_rows(
        [(row["doc_id"], row["text"], row["source"]) for row in rows], non_blank_rows
    )
    assert {(row["epoch"], row["source_weight"]) for row in rows} == {(0, 1.0)}
    assert_conflicting_columns_preserved(rows)


def test_empty_input_returns_empty_mixture_and_infeasible_budget_raises(spark):
    assert mix_sources(table(spark, SCHEMA, [])).documents.collect() == []
    with pytest.raises(ValueError, match="cannot exceed"):
        MixingSettings(budget=2, max_repetition=1.5)
