"""Substring deduplication: remove passages that appear, verbatim or edited, in an earlier document.

1. *Seed.* Use every k-mer as a seed, and keep those shared by at least two texts.
2. *Join.* Match each text with earlier texts that share two of its seeds, far enough apart.
3. *Chain.* Group the matches with each source into collinear chains, with a gap penalty.
4. *Align.* Align the chains at word level, and remove spans that meet the similarity threshold.

Steps 2 to 4 run in three passes: against the first source of each seed, the first source of each
seed pair, and all earlier sources. Only seeds not yet covered by a removed span go on to the next
pass. A passage shared by a million documents thus yields a million matches rather than all pairs.

The hashed texts are bucketed and never reshuffled; only source excerpts are shuffled to them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextvars import copy_context

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from leadcast.llm.arrays import as_tuples
from leadcast.llm.chaining import (
    WORD_BYTES,
    Alignment,
    AlignmentBounds,
    PassageSettings,
    align_chain,
    collinear_chains,
    exact_runs,
    hash_words,
    candidate_word_mask,
)
from leadcast.llm.frames import (
    KEY,
    UNNUMBERED,
    pack_with_key,
    store,
    store_by_key,
    unpack_rows,
    utf8,
)
from leadcast.llm.seeding import (
    ShardPredicate,
    first_source_candidates,
    in_shares,
    paired_candidates,
    remaining_candidates,
    repeated_pieces,
    shared_pieces,
)
from leadcast.operators.skew import lookup_join, salted_join
from leadcast.session import get_shuffle_partitions, temporary_tables

_WORD_AND_SPACE = re.compile(r"\S+\s*", re.ASCII)

_PASSAGE = pa.struct(
    {
        "start": pa.int32(),
        "end": pa.int32(),
        "source_id": pa.int64(),
        "similarity": pa.float64(),
    }
)
_PASSAGES = pa.list_(_PASSAGE)
_REMOVAL_RESULT = pa.struct(
    {"text": pa.string(), "removed_words": pa.int32(), "passages": _PASSAGES}
)


def remove_repeated_passages(
    docs: DataFrame,
    settings: PassageSettings = PassageSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove passages that also appear in a document with a smaller id, returning every row.

    ``removed_words`` counts the words removed. ``passages`` lists each removed span's ``start`` and
    ``end`` (zero-based character offsets in the original text), the ``source_id`` it duplicates and
    the ``similarity``. Spans include trailing whitespace and may overlap. Word comparison ignores
    whitespace and ASCII case. Repeats within a single text are kept.

    Null, blank and short texts are returned unchanged; a full duplicate becomes blank. Null ids
    sort last. Rows with the same id and text are treated as one document and get the same result.
    Added columns replace existing ones with the same name.
    """
    rows = pack_with_key(docs, id_column, text_column)
    text = F.col("row")[text_column]
    spans_by_key = _repeated_spans(
        rows.select(*KEY, utf8(text).alias("text")), settings
    )

    @F.arrow_udf(from_arrow_type(_REMOVAL_RESULT))
    def remove_spans_udf(raw_texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        pairs = zip(raw_texts.to_pylist(), as_tuples(span_lists))
        return pa.array(
            [_remove_spans(raw, spans) if spans else None for raw, spans in pairs],
            _REMOVAL_RESULT,
        )

    # Avoid sending texts with no spans to the Python worker.
    udf_input = F.when(F.size("spans") > 0, utf8(text))
    result = rows.join(spans_by_key, KEY, "left").withColumn(
        "cut", remove_spans_udf(udf_input, "spans")
    )
    output_columns = {
        text_column: F.coalesce("cut.text", text),
        "removed_words": F.coalesce("cut.removed_words", F.lit(0)),
        "passages": F.coalesce("cut.passages", F.array()),
    }
    return unpack_rows(result, output_columns)


def _repeated_spans(raw_texts: DataFrame, settings: PassageSettings) -> DataFrame:
    """Find and materialize the word ``spans`` to remove for each document ``KEY``.

    The intermediate word and piece tables are larger than the corpus and are dropped on return.
    Only the small pair and span tables are materialized outside the ``temporary_tables`` scope.
    """
    outer_context = copy_context()
    with temporary_tables(raw_texts.sparkSession):
        texts = _hash_documents(raw_texts)
        pieces = shared_pieces(texts, settings)
        uncovered = repeated_pieces(pieces)
        first_pairs = outer_context.run(
            _source_ranges, first_source_candidates(uncovered, settings), settings
        )
        spans = _aligned(first_pairs, texts, None, settings)

        uncovered = _uncovered_pieces(uncovered, spans, settings)
        candidates, anchors = paired_candidates(pieces, uncovered, settings)
        second_pairs = outer_context.run(
            _source_ranges, candidates, settings, first_pairs
        )
        spans = _aligned(second_pairs, texts, spans, settings)

        candidates = remaining_candidates(
            texts, anchors, _uncovered_pieces(uncovered, spans, settings), settings
        )
        third_pairs = outer_context.run(
            _source_ranges, candidates, settings, first_pairs.unionByName(second_pairs)
        )
        spans = _aligned(third_pairs, texts, spans, settings)
        return outer_context.run(
            store, spans.join(texts.select("number", *KEY), "number")
        )


def _hash_documents(texts: DataFrame) -> DataFrame:
    """Return one row per document with its ``number``, hashed ``words`` and ``size`` in words.

    The document id is used as ``number`` unless any id has multiple distinct texts.
    """

    @F.arrow_udf("binary")
    def hash_words_udf(raw_texts: pa.Array) -> pa.Array:
        return pa.array(
            [hash_words(text).tobytes() for text in raw_texts.to_pylist()], pa.binary()
        )

    def has_duplicate_ids(rows: DataFrame) -> bool:
        return not rows.groupBy("doc").count().where("count > 1").isEmpty()

    hashed = texts.select(*KEY, hash_words_udf("text").alias("words"))
    if has_duplicate_ids(texts) and has_duplicate_ids(
        keys := store(texts.select(*KEY).distinct())
    ):
        surrogate_keys = store(
            keys.orderBy(*KEY).withColumn("number", F.monotonically_increasing_id())
        )
        numbered = hashed.join(surrogate_keys, KEY)
    else:
        numbered = hashed.withColumn("number", F.col("doc"))
    partitioned = numbered.repartition(
        get_shuffle_partitions(texts.sparkSession), "number"
    )
    size = F.expr(f"length(words) DIV {WORD_BYTES}")
    return store_by_key(
        partitioned.dropDuplicates(["number"]).withColumn("size", size), "number"
    )


def _uncovered_pieces(
    pieces: DataFrame, spans: DataFrame, settings: PassageSettings
) -> DataFrame:
    """Return the pieces with at least one word not covered by any span."""
    covered_end = F.aggregate(
        F.coalesce("spans", F.array()),
        F.col("start"),
        lambda acc, span: F.when(
            span["start"] <= acc, F.greatest(acc, span["end"])
        ).otherwise(acc),
    )
    return store(
        pieces.join(spans, "number", "left")
        .where(covered_end < F.col("last") + settings.seed_words)
        .select("number", "piece", "start", "last")
    )


def _source_ranges(
    leads: DataFrame, settings: PassageSettings, aligned: DataFrame | None = None
) -> DataFrame:
    """Return the source's ``start`` and ``end`` per candidate pair, skipping ``aligned`` ranges."""
    pairs = leads.groupBy("number", "source").agg(
        F.greatest(F.min("start") - settings.reach, F.lit(0)).alias("start"),
        (F.max("last") + settings.seed_words + settings.reach).alias("end"),
    )
    return store(
        pairs if aligned is None else pairs.join(aligned, pairs.columns, "left_anti")
    )


def _aligned(
    pairs: DataFrame,
    texts: DataFrame,
    known: DataFrame | None,
    settings: PassageSettings,
) -> DataFrame:
    """Align ``pairs`` and return each text's sorted word ``spans``, including ``known`` spans."""

    @F.arrow_udf(from_arrow_type(_PASSAGES))
    def align_udf(words: pa.Array, sources: pa.Array, spans: pa.Array) -> pa.Array:
        rows = zip(words.to_pylist(), sources.to_pylist(), as_tuples(spans))
        return pa.array([_align_text(*row, settings) for row in rows], _PASSAGES)

    start_byte = F.col("start") * WORD_BYTES
    end_byte = F.col("end") * WORD_BYTES
    excerpt = F.substring("words", start_byte + 1, end_byte - start_byte).alias(
        "excerpt"
    )

    def lookup_texts(shard_pairs: DataFrame, column: str) -> DataFrame:
        join_keys = shard_pairs.select(F.col(column).alias("number")).distinct()
        return lookup_join(texts, join_keys, ["number"], "left_semi", ["number"])

    def align_shard(in_shard: ShardPredicate, _: int) -> DataFrame:
        shard_pairs = pairs.where(in_shard(F.col))
        sources = lookup_texts(shard_pairs, "source").withColumnRenamed(
            "number", "source"
        )
        grouped = (
            salted_join(shard_pairs, sources, ["source"], "inner", ["number"])
            .groupBy("number")
            .agg(
                F.sort_array(F.collect_list(F.struct("source", "doc", excerpt))).alias(
                    "sources"
                )
            )
            .join(lookup_texts(shard_pairs, "number"), "number")
        )
        if known is None:
            grouped = grouped.withColumn(
                "spans", F.lit(None).cast(from_arrow_type(_PASSAGES))
            )
        else:
            grouped = grouped.join(known.where(in_shard(F.col)), "number", "full")
        return grouped.select(
            "number", align_udf("words", "sources", "spans").alias("spans")
        )

    total_bytes = pairs.agg(F.sum(end_byte - start_byte)).first()[0] or 0
    return in_shares(texts, total_bytes, ["number"], align_shard)


def _align_text(
    word_hashes: bytes | None,
    sources: list[dict] | None,
    known: list[tuple] | None,
    settings: PassageSettings,
) -> list[tuple]:
    spans = list(known or ())
    if not sources:
        return spans
    words = np.frombuffer(word_hashes, "<u4")
    keep_mask, bounds = bytearray([True]) * len(words), None
    for start, end, *_ in spans:
        keep_mask[start:end] = bytes(end - start)

    for source in sources:
        if True not in keep_mask:
            break
        source_id = None if source["doc"] == UNNUMBERED else source["doc"]
        if source["excerpt"] == word_hashes and len(words) >= settings.min_matches:
            spans.append((0, len(words), source_id, 1.0))
            break
        bounds = bounds or AlignmentBounds(words, settings)
        excerpt = np.frombuffer(source["excerpt"], "<u4")
        if regions := [
            region for region in bounds.stretches(excerpt) if True in keep_mask[region]
        ]:
            alignments = _find_new_alignments(
                words, excerpt, keep_mask, regions, settings
            )
            spans += [
                (match.start, match.end, source_id, match.similarity)
                for match in alignments
            ]
    return sorted(spans, key=lambda span: span[:2])


def _find_new_alignments(
    words: np.ndarray,
    source: np.ndarray,
    keep_mask: bytearray,
    regions: list[slice],
    settings: PassageSettings,
) -> Iterator[Alignment]:
    """Yield the alignments in ``regions`` that cover at least one word still set in ``keep_mask``.

    The words of each yielded alignment are cleared from ``keep_mask`` in place.
    """
    source_mask = candidate_word_mask(source, np.sort(words), settings).tobytes()
    if True not in source_mask:
        return
    candidate_mask = candidate_word_mask(words, np.sort(source), settings)
    removable_mask = bytearray(candidate_mask & np.frombuffer(keep_mask, bool))
    if True not in removable_mask:
        return
    active_mask = bytearray(len(words))
    for region in regions:
        active_mask[region] = candidate_mask[region].tobytes()

    words_view = memoryview(words)
    source_view = memoryview(source)
    runs = exact_runs(words, source, settings.seed_words)
    for chain in collinear_chains(runs, settings.gap_cost):
        if removable_mask.find(True, chain[0].start, chain[-1].end) < 0:
            continue
        # Every alignment contains the last word of one of its chain's runs.
        if not any(
            active_mask[i + size - 1] and source_mask[j + size - 1]
            for i, j, size in chain
        ):
            continue
        for alignment in align_chain(chain, words_view, source_view, settings):
            span = slice(alignment.start, alignment.end)
            if True not in keep_mask[span]:
                continue
            keep_mask[span] = removable_mask[span] = bytes(
                alignment.end - alignment.start
            )
            yield alignment
            for region in regions:
                if (
                    region.start <= alignment.start < region.stop
                    and True not in keep_mask[region]
                ):
                    active_mask[region] = keep_mask[region]
        # Exit early: repetitive texts have many chains, and the first usually covers every match.
        if True not in active_mask:
            return


def _remove_spans(raw_text: bytes, spans: list[tuple]) -> dict:
    text = raw_text.decode(errors="replace")
    word_lengths = np.fromiter(map(len, _WORD_AND_SPACE.findall(text)), int)
    removed_mask = np.zeros(len(word_lengths) + 2, bool)
    for start, end, *_ in spans:
        removed_mask[start + 1 : end + 1] = True
    offsets = np.concatenate(([len(text) - word_lengths.sum()], word_lengths)).cumsum()
    boundaries = [
        0,
        *offsets[removed_mask[1:] != removed_mask[:-1]].tolist(),
        len(text),
    ]
    return {
        "text": "".join(
            text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
        ),
        "removed_words": np.count_nonzero(removed_mask),
        "passages": [
            (offsets.item(low), offsets.item(high), *rest) for low, high, *rest in spans
        ],
    }
