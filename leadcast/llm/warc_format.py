"""Serialise and parse WARC 1.1 records and the Zstandard frames of a ``.warc.zst`` file."""

from __future__ import annotations

import struct
from collections.abc import Iterator, Mapping

import zstandard

# Magic number of the dictionary frame. The other fifteen skippable frame types are extensions.
DICTIONARY_MAGIC = 0x184D2A5D
SKIPPABLE_MAGIC = 0x184D2A50
EMPTY_FRAME = struct.pack("<II", SKIPPABLE_MAGIC, 0)

_BLANK_LINE = b"\r\n\r\n"
_RUN_LENGTH_BLOCK = 1


class DamagedArchiveError(ValueError):
    """Raised when an archive is truncated, fails a checksum or contains invalid records."""


def build_message(start_line: str, headers: Mapping[str, object], body: bytes) -> bytes:
    """Serialise a message as its start line, non-null headers, a blank line and the body."""
    lines = [f"{name}: {value}" for name, value in headers.items() if value is not None]
    return "\r\n".join([start_line, *lines]).encode() + _BLANK_LINE + body


def parse_message(data: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC or HTTP message into its headers, keyed by lowercase name, and its body."""
    head, _, body = data.partition(_BLANK_LINE)
    lines = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip(" \t") for name, _, value in lines}, body


def build_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Build a complete WARC record from its headers and content block."""
    return build_message(
        "WARC/1.1", {**headers, "Content-Length": len(block)}, block + _BLANK_LINE
    )


def build_dictionary_frame(dictionary: bytes) -> bytes:
    """Build an archive's first frame, a skippable frame containing the compressed dictionary."""
    compressed = zstandard.ZstdCompressor(write_checksum=True).compress(dictionary)
    return struct.pack("<II", DICTIONARY_MAGIC, len(compressed)) + compressed


def iter_archive_records(
    archive: bytes,
) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Yield the frame offset, frame length, headers and content block of each record."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while offset < len(archive):
            magic, size = struct.unpack_from("<II", archive, offset)
            if magic & ~0xF == SKIPPABLE_MAGIC:
                length = 8 + size
                (content,) = struct.unpack_from(f"{size}s", archive, offset + 8)
                if magic == DICTIONARY_MAGIC:
                    decompressor = _create_decompressor(content)
            else:
                length = _frame_length(archive, offset)
                data = decompressor.decompress(archive[offset : offset + length])
                yield offset, length, *_parse_record(data)
            offset += length
    except (struct.error, zstandard.ZstdError, KeyError, ValueError) as error:
        raise DamagedArchiveError(
            f"No whole record at byte {offset}: {error}"
        ) from error


def _create_decompressor(dictionary: bytes) -> zstandard.ZstdDecompressor:
    if dictionary.startswith(zstandard.FRAME_HEADER):
        dictionary = zstandard.decompress(dictionary)
    return zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(dictionary))


def _frame_length(archive: bytes, offset: int) -> int:
    """Compute a frame's length by scanning its block headers (RFC 8878, section 3.1.1)."""
    frame_header = archive[offset : offset + 18]
    end = offset + zstandard.frame_header_size(frame_header)
    is_last = False
    while not is_last:
        block_header = int.from_bytes(
            struct.unpack_from("3s", archive, end)[0], "little"
        )
        is_last = block_header & 1
        block_type = (block_header >> 1) & 3
        size = block_header >> 3
        end += 3 + (1 if block_type == _RUN_LENGTH_BLOCK else size)
    return end - offset + 4 * zstandard.get_frame_parameters(frame_header).has_checksum


def _parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    headers, body = parse_message(data)
    length = int(headers["content-length"])
    if not data.startswith(b"WARC/") or body[length:] != _BLANK_LINE:
        raise ValueError("the frame holds something else")
    return headers, body[:length]
