"""SentencePiece encoding and decoding for DataFrames.

The model is compiled once into a transducer, bounded in size by the vocabulary, and serialised
with the job. Encoding and decoding are then map-only transformations that need no shuffle.
"""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadcast.llm.arrays import as_lists, list_lengths
from leadcast.llm.frames import limit_arrow_batch_size, utf8
from leadcast.llm.piece_model import BYTE, CONTROL, UNKNOWN, Piece, PieceModel
from leadcast.llm.transducer import SPACE, PieceTransducer
from leadcast.operators.projection import with_column_no_pushdown

DEFAULT_MODEL = "piece_bpe_32k.model"

_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


class BatchCodec:
    """Executor-side codec that converts between Arrow arrays of texts and token ids."""

    def __init__(self, model: PieceModel) -> None:
        self._transducer = PieceTransducer(model)
        self._surfaces = pa.array(
            [_surface(piece, model) for piece in model.pieces], pa.binary()
        )
        self._unknown = [piece.kind for piece in model.pieces].index(UNKNOWN)
        quantifier = (
            "*" if model.remove_extra_spaces else f"{{0,{model.add_dummy_prefix:d}}}"
        )
        self._added_prefix = re.compile(SPACE + quantifier)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        return self._transducer.encode(
            [_decode_utf8(text) for text in texts.to_pylist()]
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(self._unknown).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        joined = pc.binary_join(
            as_lists(self._surfaces.take(ids), list_lengths(id_lists)), b""
        )
        raw_texts = map(_decode_utf8, joined.to_pylist())
        texts = (text[self._added_prefix.match(text).end() :] for text in raw_texts)
        return pa.array([text.replace(SPACE, " ") for text in texts], pa.string())


class Tokenizer:
    """DataFrame tokenizer backed by a unigram or BPE model."""

    def __init__(self, model: PieceModel) -> None:
        self._codec = BatchCodec(model)

    @classmethod
    def load(cls, path: str | None = None) -> Tokenizer:
        """Load a model from a local file, by default ``DEFAULT_MODEL`` in ``$TOKENIZER_DIR``."""
        with open(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb"
        ) as file:
            return cls(PieceModel.parse(file.read()))

    def encode(
        self, docs: DataFrame, text_column: str = "text", ids_column: str = "token_ids"
    ) -> DataFrame:
        """Add a column with each text's token ids, without truncation or BOS/EOS tokens.

        Null and empty texts produce no ids. Invalid UTF-8 is read as U+FFFD, and control piece
        names are treated as plain text. An existing ``ids_column`` is overwritten.
        """
        codec = self._codec

        @F.arrow_udf("array<int>")
        def encode_pieces(texts: pa.Array) -> pa.Array:
            return codec.encode(texts)

        return with_column_no_pushdown(
            limit_arrow_batch_size(docs), ids_column, encode_pieces(utf8(text_column))
        )

    def decode(
        self, docs: DataFrame, ids_column: str = "token_ids", text_column: str = "text"
    ) -> DataFrame:
        """Add a column with each list of token ids decoded back to normalised text.

        Null lists and control pieces decode to an empty string. Null and out-of-vocabulary ids
        decode to the unknown piece, and each invalid UTF-8 byte to U+FFFD.
        """
        codec = self._codec

        @F.arrow_udf("string")
        def decode_pieces(id_lists: pa.Array) -> pa.Array:
            return codec.decode(id_lists)

        return limit_arrow_batch_size(docs).withColumn(
            text_column, decode_pieces(ids_column)
        )

    def encode_and_verify(
        self, docs: DataFrame, text_column: str = "text"
    ) -> DataFrame:
        """Encode like :meth:`encode`, and also add ``n_tokens`` and ``round_trip`` columns.

        ``round_trip`` is true if decoding reproduces the input text. Encoding and decoding run in
        the same Python worker, so the ids are transferred only once.
        """
        codec = self._codec

        @F.arrow_udf("ids array<int>, is_intact boolean")
        def encode_pieces(texts: pa.Array) -> pa.Array:
            ids = codec.encode(texts)
            is_intact = pc.equal(codec.decode(ids).cast(texts.type), texts)
            return pa.StructArray.from_arrays([ids, is_intact], ["ids", "is_intact"])

        encoded = encode_pieces(utf8(text_column))
        return limit_arrow_batch_size(docs).withColumns(
            {
                "token_ids": encoded.ids,
                "n_tokens": F.size(encoded.ids),
                "round_trip": encoded.is_intact,
            }
        )


def _surface(piece: Piece, model: PieceModel) -> bytes:
    if piece.kind == BYTE:
        return bytes([int(piece.text[1:-1], 16)])
    return (
        {CONTROL: "", UNKNOWN: model.unknown_surface}
        .get(piece.kind, piece.text)
        .encode()
    )


def _decode_utf8(data: bytes) -> str:
    try:
        return data.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub("�", data.decode(errors="surrogateescape"))
