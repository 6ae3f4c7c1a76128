"""Parse the vocabulary and normalisation rules from a SentencePiece ``.model`` file."""

from __future__ import annotations

import io
import struct
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

# Piece type and model type enum values from the SentencePiece protobuf schema.
NORMAL = 1
UNKNOWN = 2
CONTROL = 3
USER_DEFINED = 4
UNUSED = 5
BYTE = 6
UNIGRAM, BPE = 1, 2


class Piece(NamedTuple):
    """A vocabulary entry. Its score is a log-probability (unigram) or a merge priority (BPE)."""

    text: str
    score: float
    kind: int


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary ordered by token id, with the settings that affect encoding."""

    pieces: list[Piece]
    algorithm: int
    rewrites: dict[str, str]
    add_dummy_prefix: bool
    remove_extra_spaces: bool
    unknown_surface: str

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a serialized model, rejecting any whose behaviour cannot be reproduced exactly."""
        fields = list(_fields(content))
        trainer, normaliser = (
            dict(_fields(dict(fields).get(number, b""))) for number in (2, 3)
        )
        entries = (dict(_fields(value)) for number, value in fields if number == 1)
        model = cls(
            pieces=[
                Piece(e[1].decode(), e.get(2, 0.0), e.get(3, NORMAL)) for e in entries
            ],
            algorithm=trainer.get(3, UNIGRAM),
            rewrites=dict(_parse_charsmap(normaliser.get(2, b""))),
            add_dummy_prefix=bool(normaliser.get(3, True)),
            remove_extra_spaces=bool(normaliser.get(4, True)),
            unknown_surface=trainer.get(44, " ⁇ ".encode()).decode(),
        )
        space_as_suffix = trainer.get(24, False)
        escapes_spaces = normaliser.get(5, True)
        if (
            model.algorithm not in (UNIGRAM, BPE)
            or space_as_suffix
            or not escapes_spaces
        ):
            raise ValueError(
                "Only unigram and BPE models that mark word starts are supported"
            )
        if model.algorithm == BPE and model.ids_of(UNUSED):
            raise ValueError("BPE models with unused pieces are not supported")
        return model

    def ids_of(self, kind: int) -> dict[str, int]:
        """Return a mapping from piece text to token id for pieces of the given kind."""
        return {
            piece.text: i for i, piece in enumerate(self.pieces) if piece.kind == kind
        }


def _fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield ``(field_number, value)`` pairs from a serialized protobuf message."""
    stream = io.BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 128 else byte - 128 + 128 * read_varint()

    readers_by_wire_type = {
        0: read_varint,
        1: lambda: stream.read(8),
        2: lambda: stream.read(read_varint()),
        5: lambda: struct.unpack("<f", stream.read(4))[0],
    }
    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, readers_by_wire_type[wire_type]()


def _parse_charsmap(charsmap: bytes) -> Iterator[tuple[str, str]]:
    """Yield the rules in a character map: a double-array trie followed by replacement strings."""
    if not charsmap:
        return
    (size,) = struct.unpack_from("<I", charsmap)
    units = struct.unpack_from(f"<{size // 4}I", charsmap, 4)
    replacements = charsmap[4 + size :]
    children = defaultdict(list)
    for node, unit in enumerate(units):
        if 0 < (label := unit & 0x800000FF) < 256:
            children[node ^ label].append(label)

    stack = [(0, b"")]
    while stack:
        node, key = stack.pop()
        unit = units[node]
        base = node ^ (unit >> 10 << ((unit & 0x200) >> 6))
        if unit & 0x100:
            start = units[base] & 0x7FFFFFFF
            yield key.decode(), replacements[
                start : replacements.index(0, start)
            ].decode()
        stack += [
            (base ^ label, key + bytes([label])) for label in children.get(base, ())
        ]
