"""Read and write ``.warc.zst`` web archives, compressed per record with a shared dictionary.

Each record is a separate Zstandard frame, which allows random access by offset. Individual pages
compress poorly because most redundancy is across pages. A dictionary trained on a sample of the
records recovers that compression. It is stored in a skippable frame at the start of every archive,
so each file is self-contained.

Archives are written with Spark's built-in file writer, so they work on any Hadoop file system and
failed or retried tasks leave no partial or duplicate output. The writer appends a separator to
every row, which is set to an empty skippable frame that readers ignore.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from leadcast import filesystem
from leadcast.llm.frames import bounded_sample, store, unpack_rows, utf8
from leadcast.llm.warc_format import (
    EMPTY_FRAME,
    DamagedArchiveError,
    iter_archive_records,
    build_dictionary_frame,
    build_message,
    parse_message,
    build_record,
)
from leadcast.operators.skew import lookup_join, salted_join

SUFFIX = ".warc.zst"
NO_URL = "about:invalid"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "captured_at": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "stored_bytes": pa.int64(),
    }
)

_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")
_SAMPLED_BYTES_PER_RECORD = 16 * 1024
_MIN_SAMPLES = 16
_BYTES_PER_BATCH = 2 * 1024 * 1024


@dataclass(frozen=True)
class WarcSettings:
    """Settings for writing WARC archives.

    Attributes:
        min_revisit_bytes: Payloads of at least this size are deduplicated.
        sampled_records: Maximum number of records, sampled by hash, used to train the dictionary.
            Each payload is truncated to 16 KB for training. This only affects archive size.
        archive_bytes: Size at which the writer rolls over to a new archive. Each task buffers one
            archive at a time.
    """

    min_revisit_bytes: int = 1000
    dictionary_bytes: int = 110 * 1024
    sampled_records: int = 2000
    level: int = 3
    archive_bytes: int = 32 * 1024 * 1024


def write_warc(
    pages: DataFrame,
    output_dir: str,
    settings: WarcSettings = WarcSettings(),
    captured_at: datetime | None = None,
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> None:
    """Write every row to WARC archives in ``output_dir``, which must not already exist.

    The payload is the UTF-8 encoded HTML. Among pages with the same large payload, the one with the
    highest id is written as a ``response`` and the rest as ``revisit`` records that refer to it.
    Null ids sort lowest, and rows tied for the highest id are all written as responses.

    Null HTML becomes an empty payload. A null URL is written as ``about:invalid``, and spaces and
    control characters in URLs are percent-encoded. Other columns are ignored. Empty input produces
    no archives.
    """
    spark = pages.sparkSession
    capture_time = (captured_at or datetime.now(timezone.utc)).astimezone(timezone.utc)
    date = capture_time.strftime("%Y-%m-%dT%H:%M:%SZ")
    captures_df = pages.select(
        F.col(id_column).cast("long").alias("page_id"),
        F.coalesce(F.make_valid_utf8(url_column), F.lit(NO_URL)).alias("url"),
        utf8(html_column).alias("payload"),
    )
    dictionary = _train_dictionary(captures_df, date, settings)
    run_id = uuid.uuid4()

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_id = uuid.uuid5(run_id, str(TaskContext.get().partitionId()))
        captures = (capture for batch in batches for capture in batch.to_pylist())
        records = (
            _build_page_record(uuid.uuid5(task_id, str(n)), date, **c)
            for n, c in enumerate(captures)
        )
        for archive in _build_archives(records, dictionary, date, settings):
            yield pa.record_batch({"archive": [archive]})

    archives = _with_originals(captures_df, settings).mapInArrow(
        encode_partition, "archive binary"
    )
    writer = archives.select(F.col("archive").cast("string")).write.option(
        "maxRecordsPerFile", 1
    )
    writer.text(output_dir, compression="none", lineSep=EMPTY_FRAME.decode())
    _rename_part_files(spark, output_dir)


def read_warc(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read the ``response`` and ``revisit`` records in ``input_dir`` as ``RECORD_SCHEMA`` rows.

    A response's size and SHA-1 are computed from its payload. A revisit has a null ``payload`` and
    reports the size and SHA-1 of the payload it refers to. ``offset`` and ``stored_bytes`` locate
    the record's frame in its ``archive``. A corrupt archive fails the job with an error that
    includes its path.
    """

    def decode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for file in (file for batch in batches for file in batch.to_pylist()):
            for capture in _read_captures(**file):
                buffer.append(capture)
                buffered_bytes += capture["stored_bytes"] + len(
                    capture["payload"] or b""
                )
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)
                    buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, RECORD_SCHEMA)

    files = spark.read.format("binaryFile").load(input_dir, pathGlobFilter=f"*{SUFFIX}")
    return files.select("path", "content").mapInArrow(
        decode_partition, from_arrow_schema(RECORD_SCHEMA)
    )


def restore_payloads(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload from its response, given the output of :func:`read_warc`.

    The payload stays null if the referenced response is not in ``records``.
    """
    responses = records.where(F.col("record_type") == "response").select(
        F.col("page_id").alias("refers_to"),
        "payload_digest",
        F.col("payload").alias("original"),
    )
    join_keys = ["refers_to", "payload_digest"]
    packed = records.select(F.struct("*").alias("row"), "archive", "offset", *join_keys)
    joined = salted_join(
        packed,
        responses.dropDuplicates(join_keys),
        join_keys,
        "left",
        ["archive", "offset"],
    )
    return unpack_rows(joined, {"payload": F.coalesce("row.payload", "original")})


def _with_originals(df: DataFrame, settings: WarcSettings) -> DataFrame:
    """Add the id and URL of each revisit's ``original``, grouping by digest rather than payload."""
    is_large = F.length("payload") >= settings.min_revisit_bytes
    hashed = df.withColumn("digest", F.when(is_large, F.sha2("payload", 256)))
    duplicate_digests = store(
        hashed.groupBy("digest")
        .agg(
            F.max(F.struct("page_id", "url")).alias("original"),
            F.count("*").alias("count"),
        )
        .where("count > 1")
        .drop("count")
    )
    joined = lookup_join(
        hashed, duplicate_digests, ["digest"], "left", ["page_id", "url"]
    )
    is_revisit = ~F.col("page_id").eqNullSafe(F.col("original.page_id"))
    return joined.select(
        *df.columns, F.when(is_revisit, F.col("original")).alias("original")
    )


def _train_dictionary(df: DataFrame, date: str, settings: WarcSettings) -> bytes:
    truncated = df.withColumn(
        "payload", F.substring("payload", 1, _SAMPLED_BYTES_PER_RECORD)
    )
    sample = bounded_sample(
        truncated, settings.sampled_records, "page_id", "url"
    ).collect()
    # Training needs a minimum number of samples, so pad small inputs with empty captures.
    sample += [(None, NO_URL, b"")] * (_MIN_SAMPLES - len(sample))
    records = [_build_page_record(uuid.uuid4(), date, *capture) for capture in sample]
    dictionary = zstandard.train_dictionary(
        settings.dictionary_bytes, records, k=1024, d=8
    )
    return dictionary.as_bytes()


def _build_page_record(
    record_id: uuid.UUID,
    date: str,
    page_id: int | None,
    url: str,
    payload: bytes,
    original: dict | None = None,
) -> bytes:
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{record_id.urn}>",
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_url(url),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(hashlib.sha1(payload).digest()).decode()}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To-Target-URI": _escape_header_url(original["url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": original["page_id"],
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return build_record(
        headers,
        build_message("HTTP/1.1 200 OK", http_headers, b"" if original else payload),
    )


def _escape_header_url(url: str) -> str:
    return _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), url)


def _build_archives(
    records: Iterator[bytes], dictionary: bytes, date: str, settings: WarcSettings
) -> Iterator[bytes]:
    compressor = zstandard.ZstdCompressor(
        settings.level, zstandard.ZstdCompressionDict(dictionary), write_checksum=True
    )
    archive = bytearray()
    for record in records:
        if not archive:
            archive += build_dictionary_frame(dictionary) + compressor.compress(
                _warcinfo(date)
            )
        archive += compressor.compress(record)
        if len(archive) >= settings.archive_bytes:
            yield bytes(archive)
            archive.clear()
    if archive:
        yield bytes(archive)


def _warcinfo(date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": date,
        "Content-Type": "application/warc-fields",
    }
    return build_record(
        headers, b"software: leadcast\r\nformat: WARC File Format 1.1\r\n"
    )


def _rename_part_files(spark: SparkSession, output_dir: str) -> None:
    """Rename the non-empty ``.txt`` part files to use the archive suffix."""
    fs, output_path = filesystem.resolve(spark, output_dir)
    for status in fs.listStatus(output_path):
        name = status.getPath().getName()
        if name.endswith(".txt") and status.getLen():
            _, target = filesystem.resolve(
                spark, f"{output_dir}/{name.removesuffix('.txt')}{SUFFIX}"
            )
            if not fs.rename(status.getPath(), target):
                raise OSError(f"Could not rename {name} in {output_dir}")


def _read_captures(path: str, content: bytes) -> Iterator[dict]:
    try:
        for offset, stored_bytes, headers, block in iter_archive_records(content):
            if headers.get("warc-type") in ("response", "revisit"):
                location = {
                    "archive": path,
                    "offset": offset,
                    "stored_bytes": stored_bytes,
                }
                yield _parse_capture(headers, block) | location
    except DamagedArchiveError as error:
        raise DamagedArchiveError(f"{path}: {error}") from error


def _parse_capture(headers: dict[str, str], block: bytes) -> dict:
    def parse_int(text: str | None) -> int | None:
        return int(text) if text else None

    http_headers, payload = parse_message(block)
    if headers["warc-type"] == "response":
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    else:
        algorithm, _, encoded_digest = headers.get("warc-payload-digest", "").partition(
            ":"
        )
        digest = base64.b32decode(encoded_digest).hex() if algorithm == "sha1" else None
        payload = None
        size = parse_int(http_headers.get("content-length"))
    url = headers.get("warc-target-uri")
    return {
        "page_id": parse_int(headers.get("page-id")),
        "url": None if url == NO_URL else url,
        "record_type": headers["warc-type"],
        "refers_to": parse_int(headers.get("refers-to-page-id")),
        "payload": payload,
        "payload_bytes": size,
        "payload_digest": digest,
        "captured_at": headers.get("warc-date"),
    }
