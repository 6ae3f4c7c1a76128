"""Compare the transducer with the sentencepiece library on the public model and variants of it."""

from __future__ import annotations

import math
import os
import random
import struct
from pathlib import Path

import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from leadcast.llm import piece_model, queries
from leadcast.llm.piece_model import Piece, PieceModel
from leadcast.llm.tokenizer import DEFAULT_MODEL, Tokenizer
from leadcast.llm.transducer import PieceTransducer
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    get_physical_plan,
    generate_text,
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

EDGE_CASE_TEXTS = [
    "",
    " ",
    " " * 77,
    "  two  spaces  ",
    "a" * 5001,
    "=" * 100 + "-" * 57,
    "\0\t\r\n",
    "<s></s><unk><0x41>",
    "日本語のテキスト𝔘😀" * 20,
    "ｆｕｌｌ ﬁ e\u0301 ㍿ \u200b\u00a0x",
    "a▁b ▁",
]


def field(field_number: int, value: bytes | int | float) -> bytes:
    def encode_varint(n: int) -> bytes:
        return (
            bytes([n]) if n < 128 else bytes([n % 128 + 128]) + encode_varint(n // 128)
        )

    if isinstance(value, bytes):
        return encode_varint(8 * field_number + 2) + encode_varint(len(value)) + value
    if isinstance(value, float):
        return encode_varint(8 * field_number + 5) + struct.pack("<f", value)
    return encode_varint(8 * field_number) + encode_varint(value)


def serialize_model(
    pieces: list[Piece], algorithm: int, normalizer: bytes = b""
) -> bytes:
    entries = (
        field(1, p.text.encode()) + field(2, p.score) + field(3, p.kind) for p in pieces
    )
    byte_fallback = any(piece.kind == piece_model.BYTE for piece in pieces)
    trainer_spec = field(3, algorithm) + field(35, int(byte_fallback))
    return (
        b"".join(field(1, entry) for entry in entries)
        + field(2, trainer_spec)
        + normalizer
    )


def rescore_pieces(model_proto: bytes) -> list[Piece]:
    """Return the model's pieces with synthetic scores that sum without rounding error."""
    return [
        piece._replace(score=-round(256 * math.log(2 + n)) / 256)
        for n, piece in enumerate(PieceModel.parse(model_proto).pieces)
    ]


def compatibility_rules() -> bytes:
    normalizer = sentencepiece.SentencePieceNormalizer(
        rule_name="nmt_nfkc",
        add_dummy_prefix=True,
        escape_whitespaces=True,
        remove_extra_whitespaces=True,
    )
    return normalizer.serialized_model_proto()


def assert_encoding_matches_reference(model_proto: bytes, texts: list[str]) -> None:
    encoded = PieceTransducer(PieceModel.parse(model_proto)).encode(texts)
    expected = sentencepiece.SentencePieceProcessor(model_proto=model_proto).encode(
        texts
    )
    assert encoded.to_pylist() == expected


@pytest.fixture(scope="module")
def public() -> bytes:
    return Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL).read_bytes()


@pytest.fixture(scope="module")
def library(public):
    return sentencepiece.SentencePieceProcessor(model_proto=public)


@pytest.fixture(scope="module")
def transducer(public):
    return PieceTransducer(PieceModel.parse(public))


def test_sample_documents_match_sentencepiece_and_round_trip(spark, library):
    folder = data_dir("sf0.01")
    texts = dict(
        to_sorted_tuples(run_duckdb_query("SELECT doc_id, text FROM documents", folder))
    )
    encoded_df = queries.encoded_documents(spark, folder)
    assert get_physical_plan(encoded_df).count("encode_pieces") == 1
    rows = to_records(encoded_df)
    expected = {doc_id: library.encode(text) for doc_id, text in texts.items()}
    assert {row["doc_id"]: row["token_ids"] for row in rows} == expected
    assert all(
        row["round_trip"] and row["n_tokens"] == len(row["token_ids"]) for row in rows
    )


def test_edge_case_encoding_and_decoding_match_sentencepiece(spark, library):
    texts = [
        None,
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        generate_text("long", 100_000),
        "没有空格" * 100_000,
    ]
    tokenizer = Tokenizer.load()
    encoded_df = tokenizer.encode(
        with_conflicting_columns(
            documents(spark, [(None, t) for t in texts]), "token_ids"
        )
    )
    rows = to_records(tokenizer.decode(encoded_df, text_column="decoded"))
    assert len(rows) == len(texts)
    for row in rows:
        assert row["token_ids"] == library.encode(row["text"] or "")
        assert row["decoded"] == library.decode(row["token_ids"])
    assert_conflicting_columns_preserved(rows)

    assert tokenizer.decode(tokenizer.encode(documents(spark, []))).collect() == []
    invalid_utf8_df = spark.range(1).select(
        F.lit(b"a\xff").cast("string").alias("text")
    )
    assert tokenizer.encode(invalid_utf8_df).select("token_ids").first()[
        0
    ] == library.encode("a\ufffd")


def test_decoding_arbitrary_ids_matches_sentencepiece(spark, library):
    rng = random.Random(0)
    id_sequences = [
        [rng.randrange(rng.choice([3, 400, 32_000])) for _ in range(n % 9)]
        for n in range(500)
    ]
    expected = [
        *((ids, library.decode(ids)) for ids in id_sequences),
        (None, ""),
        ([None, -1, 32_000], " ⁇ " * 3),
    ]
    decoded_df = Tokenizer.load().decode(
        table(spark, "token_ids array<int>", [row[:1] for row in expected])
    )
    assert_same_rows(decoded_df, expected)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(st.lists(st.text() | st.text("ab e▁\n=-ation", max_size=60), min_size=1))
def test_encoding_arbitrary_text_matches_sentencepiece(transducer, library, texts):
    assert transducer.encode(texts).to_pylist() == library.encode(texts)


def test_bpe_with_random_merge_order_and_ties_matches_sentencepiece():
    for seed in range(60):
        rng = random.Random(seed)
        # Synthetic vocabulary with no byte fallback and some pieces that no merge can produce.
        letters, vocab = "aab▁" if seed % 2 else "aab", {"a", "b", "▁"}
        vocab |= {"".join(rng.choices(letters, k=rng.randint(2, 5))) for _ in range(40)}
        pieces = [
            Piece(text, float(-rng.randrange(8)), piece_model.NORMAL)
            for text in sorted(vocab)
        ]
        model_proto = serialize_model(
            [Piece("<unk>", 0.0, piece_model.UNKNOWN), *pieces], piece_model.BPE
        )
        assert_encoding_matches_reference(
            model_proto, ["".join(rng.choices("aaaabbb x", k=40)) for _ in range(50)]
        )


def test_unigram_with_normalization_rules_matches_sentencepiece(public):
    model_proto = serialize_model(
        rescore_pieces(public), piece_model.UNIGRAM, compatibility_rules()
    )
    texts = run_duckdb_query(
        "SELECT text FROM documents WHERE n_chars < 3000", data_dir("sf0.001")
    )
    assert_encoding_matches_reference(
        model_proto, EDGE_CASE_TEXTS + texts["text"].to_pylist()
    )


@pytest.mark.parametrize("algorithm", [piece_model.BPE, piece_model.UNIGRAM])
@pytest.mark.parametrize("rewrites", [False, True])
def test_encoding_user_defined_pieces_matches_sentencepiece(
    public, algorithm, rewrites
):
    # Synthetic symbols that nest, overlap, occur inside words or are subject to normalization.
    symbols = ["<turn>", "<turn>user", "n>ok", "tionx", "▁<end>", "ｆｕ", "[日本]"]
    pieces = rescore_pieces(public) + [
        Piece(text, 0.0, piece_model.USER_DEFINED) for text in symbols
    ]
    model_proto = serialize_model(
        pieces, algorithm, compatibility_rules() if rewrites else b""
    )
    rng = random.Random(0)
    fragments = [*symbols, " ", " ", "<", "tur", "ok", "na", "<end>", "ｆ", "𝔘"]
    texts = ["".join(rng.choices(fragments, k=12)) for _ in range(500)]
    assert_encoding_matches_reference(model_proto, EDGE_CASE_TEXTS + texts)


def test_unused_pieces_are_skipped_by_unigram_and_rejected_by_bpe(public):
    pieces = [
        (
            piece._replace(kind=piece_model.UNUSED)
            if piece.text in ("▁the", "ing", "q")
            else piece
        )
        for piece in rescore_pieces(public)
    ]
    assert_encoding_matches_reference(
        serialize_model(pieces, piece_model.UNIGRAM), ["the zqzing thing", "q"]
    )
    with pytest.raises(ValueError, match="unused"):
        PieceModel.parse(serialize_model(pieces, piece_model.BPE))
