"""Ingest drop folders, where trackers write one JSON envelope per date and record type.

``ga_sessions_new_<date>.json`` and ``ga_hits_new_<date>.json`` each contain
``{"<date>": [record, ...]}``. The files for one date, across all folders, form one batch. Parsing
operates on a DataFrame of ``file_path`` and ``body``, so the source can be a folder, a stream or
an archive table.
"""

from __future__ import annotations

import datetime
import re
from collections.abc import Iterable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StructField, StructType

from leadcast import filesystem, schemas
from leadcast.functions.metrics import total
from leadcast.functions.parsing import parse_as
from leadcast.operators.bounded import (
    MAX_CALENDAR_DAYS,
    collect_bounded,
    create_local_table,
)
from leadcast.operators.skew import ensure_min_partitions
from leadcast.schemas import BIGINT, BOOLEAN, DATE, STRING, TIMESTAMP, build_schema
from leadcast.session import materialize

# Matches a data file name, capturing the file kind and the batch date.
DATA_FILE_PATTERN = r"\Aga_(sessions|hits)_new_([0-9]{4}-[0-9]{2}-[0-9]{2})\.json\z"

ALL_FIELDS = (*schemas.SESSION_RECORD_SCHEMA.names, *schemas.HIT_RECORD_SCHEMA.names)
SCORING_FIELDS = (*schemas.SESSION_INPUT_COLUMNS, *schemas.HIT_INPUT_COLUMNS)

REJECTS_SCHEMA = build_schema(
    *schemas.RECORD_LINEAGE_SCHEMA, file_kind=STRING, reason=STRING, content=STRING
)

_FILE_METADATA_SCHEMA = build_schema(
    *REJECTS_SCHEMA, status=STRING, record_count=BIGINT
)
_BINARY_FILE_SCHEMA = build_schema(
    path=STRING, modificationTime=TIMESTAMP, length=BIGINT, content=BinaryType()
)
_COLON_PATTERN = r"[ \t\r\n]*+:[ \t\r\n]*+"
_JSON_NUMBER_PATTERN = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
_RECORDS_KEY = "leadcast_records_"
_END_KEY = "leadcast_end"
# Prefix for non-string JSON values. Unicode reserves these code points for internal use.
_NON_STRING_MARKER = "\ufdd0\ufdd1"
_MAX_FILE_LENGTH_KEY = "spark.sql.sources.binaryFile.maxLength"


@dataclass(frozen=True)
class BatchSummary:
    """Counts of accepted files and records for one batch date."""

    date: datetime.date
    session_files: int
    hit_files: int
    session_records: int
    hit_records: int

    @property
    def can_be_scored(self) -> bool:
        """Whether the date has both sessions and hits."""
        return self.session_records > 0 and self.hit_records > 0


@dataclass(frozen=True)
class ParsedFiles:
    """Parsed files: ``entries`` has one row per record, plus one per file with no records."""

    entries: DataFrame

    @property
    def files(self) -> DataFrame:
        """One row per file, with its ``status``: ``accepted``, ``rejected`` or ``ignored``."""
        return self.entries.filter(_is_first_file_entry()).select(
            "file_path", "file_kind", "batch_date", "status", "record_count"
        )

    @property
    def sessions(self) -> DataFrame:
        """Session records that have a ``session_id``, with their source file, position and date."""
        return self._records("sessions", schemas.DAILY_SESSIONS_SCHEMA)

    @property
    def hits(self) -> DataFrame:
        """Hit records that have a ``session_id``, with their source file, position and date."""
        return self._records("hits", schemas.DAILY_HITS_SCHEMA)

    @property
    def rejects(self) -> DataFrame:
        """Rejected files and records without a ``session_id``, with ``reason`` and ``content``."""
        return self.entries.filter(F.col("reason").isNotNull()).select(
            *REJECTS_SCHEMA.names
        )

    @cached_property
    def batches(self) -> list[BatchSummary]:
        """A summary of each date that has a data file, accepted or not, in ascending date order."""
        data_df = self.entries.filter(F.col("batch_date").isNotNull())
        counts = (
            data_df.groupBy("batch_date").agg(*_arrival_counts()).drop("rejected_files")
        )
        return [
            BatchSummary(*row)
            for row in sorted(collect_bounded(counts, MAX_CALENDAR_DAYS, "dates"))
        ]

    @property
    def dates(self) -> list[datetime.date]:
        """The dates of :attr:`batches`."""
        return [batch.date for batch in self.batches]

    def _records(self, kind: str, schema: StructType) -> DataFrame:
        parsed_columns = set(self.entries.columns)
        records = self.entries.filter(
            (F.col("file_kind") == kind) & F.col("session_id").isNotNull()
        )
        return records.select(
            *(name for name in schema.names if name in parsed_columns)
        )


def read_drop_folder(
    spark: SparkSession,
    folder: str,
    first_date: datetime.date | None = None,
    last_date: datetime.date | None = None,
) -> DataFrame:
    """Read all files under ``folder`` as ``file_path``, ``modified_at`` and ``body``.

    Hidden files are included. Data files outside the date range are filtered out by name, and only
    the remaining data files are opened. ``body`` is null for unopened files, including those too
    large to fit in one row.
    """
    hidden = dict(filesystem.hidden_entries(spark, folder))
    roots = [re.sub(r"[][{}*?\\]", r"\\\g<0>", path) for path in hidden if hidden[path]]
    binary_files = spark.read.format("binaryFile").load(
        [folder, *roots], recursiveFileLookup=True
    )

    def is_in_date_range(path_column: str) -> Column:
        date = _extract_batch_date(F.col(path_column))
        return date.between(F.lit(first_date or date), F.lit(last_date or date))

    # These predicates use only file metadata, so Spark applies them before opening any file.
    within_size_limit = F.col("_metadata.file_size") <= int(
        spark.conf.get(_MAX_FILE_LENGTH_KEY)
    )
    should_read = (
        is_in_date_range("_metadata.file_name") & within_size_limit
    ).eqNullSafe(True)
    skipped_files = _decode_binary_files(
        binary_files.withColumn("content", F.lit(None)).filter(~should_read)
    )
    # Spark lists zero-byte files but returns no rows for them, and they must still be reported.
    listed_files = filesystem.input_files(binary_files).select(
        _normalize_uri(F.col("file_path"))
    )
    empty_files = listed_files.join(
        _decode_binary_files(binary_files), "file_path", "left_anti"
    ).withColumn("body", F.lit(""))
    unlisted_files = create_local_table(
        spark, [[p] for p in hidden if not hidden[p]], build_schema(file_path=STRING)
    )

    files = _decode_binary_files(binary_files.filter(should_read))
    for extra_files in (skipped_files, empty_files, unlisted_files):
        files = files.unionByName(extra_files, allowMissingColumns=True)
    return files.filter(F.coalesce(is_in_date_range("file_path"), F.lit(True)))


def stream_drop_folder(
    spark: SparkSession, folder: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the files that land under ``folder``, with the schema of :func:`read_drop_folder`."""
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _decode_binary_files(reader.option("recursiveFileLookup", True).load(folder))


def parse_files(
    files: DataFrame, fields: Iterable[str] = ALL_FIELDS, file_kind: str | None = None
) -> ParsedFiles:
    """Run :func:`unpack_envelopes` and materialize the result so each file is parsed only once."""
    return ParsedFiles(materialize(unpack_envelopes(files, fields, file_kind)))


def unpack_envelopes(
    files: DataFrame, fields: Iterable[str] = ALL_FIELDS, file_kind: str | None = None
) -> DataFrame:
    """Validate the envelopes in ``files`` and explode them into :class:`ParsedFiles` entries.

    A data file is accepted if it is one complete JSON object with an array of objects keyed by its
    own date; otherwise the whole file is rejected. A value that is missing, a bare ``NaN`` or
    invalid for its type becomes null, and the rest of the record is kept. Numbers are invalid in
    string fields, except in ID fields, which preserve every digit.

    Args:
        fields: The record fields to keep. The parser skips all others.
        file_kind: ``sessions`` or ``hits``, to filter out all other files.
    """
    record_schema = _record_schema(fields)
    classified = _add_file_metadata(
        ensure_min_partitions(files.select("file_path", "body"), "file_path")
    )
    if file_kind:
        classified = classified.filter(F.col("file_kind") == file_kind)

    is_data_file = F.col("file_kind").isNotNull()
    parsed = classified.withColumn(
        "envelope", F.when(is_data_file, _parse_envelope(record_schema.names))
    )
    validated = parsed.withColumn(
        "reason", F.when(is_data_file, _envelope_validation_error())
    )
    is_rejected = F.col("reason").isNotNull()
    records = F.when(is_data_file & ~is_rejected, _envelope_records())
    status = (
        F.when(is_rejected, "rejected")
        .when(is_data_file, "accepted")
        .otherwise("ignored")
    )
    per_file = validated.select(
        "file_path",
        "file_kind",
        "batch_date",
        status.alias("status"),
        F.array_size(records).cast("bigint").alias("record_count"),
        "reason",
        F.when(is_rejected, F.col("body")).alias("content"),
        records.alias("records"),
    )

    typed_columns = {
        field.name: _cast_field(F.col("record")[field.name], field)
        for field in record_schema
    }
    is_missing_id = F.col("record").isNotNull() & F.col("session_id").isNull()
    record_json = F.to_json(F.struct(*typed_columns))
    return (
        per_file.select("*", F.posexplode_outer("records").alias("record_no", "record"))
        .withColumns(typed_columns)
        .withColumns(
            {
                "reason": F.when(is_missing_id, "record without session_id").otherwise(
                    F.col("reason")
                ),
                "content": F.when(is_missing_id, record_json).otherwise(
                    F.col("content")
                ),
            }
        )
        .drop("records", "record")
    )


def entry_schema(fields: Iterable[str]) -> StructType:
    """Return the output schema of :func:`unpack_envelopes` for the given record fields."""
    return build_schema(*_FILE_METADATA_SCHEMA, *_record_schema(fields))


def summarize_batches(parsed_files: ParsedFiles) -> DataFrame:
    """Summarize each date's file and record counts, unmatched sessions and hits, and outcome.

    ``outcome`` is ``no_sessions`` if no sessions file was accepted, ``empty`` if there are no
    session records or no hit records, and ``score`` otherwise.
    """
    per_session = (
        parsed_files.entries.filter(F.col("batch_date").isNotNull())
        .groupBy("batch_date", "session_id")
        .agg(*_arrival_counts())
    )
    no_sessions = F.col("session_records") == 0
    no_hits = F.col("hit_records") == 0
    per_date = per_session.groupBy("batch_date").agg(
        *(F.sum(name).alias(name) for name in per_session.columns[2:]),
        F.count_if(~no_sessions & no_hits).alias("sessions_without_hits"),
        total(F.when(no_sessions, F.col("hit_records"))).alias("orphan_hits"),
    )
    no_files = F.col("session_files") == 0
    outcome = F.when(no_files, "no_sessions").when(no_sessions | no_hits, "empty")
    return per_date.withColumn("outcome", outcome.otherwise("score"))


def _record_schema(fields: Iterable[str]) -> StructType:
    fields_by_name = {
        field.name: field
        for field in (*schemas.SESSION_RECORD_SCHEMA, *schemas.HIT_RECORD_SCHEMA)
    }
    return build_schema(
        *(fields_by_name[name] for name in dict.fromkeys(["session_id", *fields]))
    )


def _arrival_counts() -> list[Column]:
    is_sessions = F.col("file_kind") == "sessions"
    is_accepted = F.col("status") == "accepted"
    is_record = F.col("session_id").isNotNull()
    conditions = {
        "session_files": _is_first_file_entry() & is_accepted & is_sessions,
        "hit_files": _is_first_file_entry() & is_accepted & ~is_sessions,
        "rejected_files": ~is_accepted,
        "session_records": is_record & is_sessions,
        "hit_records": is_record & ~is_sessions,
    }
    return [F.count_if(condition).alias(name) for name, condition in conditions.items()]


def _decode_binary_files(binary_files: DataFrame) -> DataFrame:
    return binary_files.select(
        _normalize_uri(F.col("_metadata.file_path")),
        F.col("modificationTime").alias("modified_at"),
        F.col("content").cast("string").alias("body"),
    )


def _normalize_uri(uri: Column) -> Column:
    """Normalize ``file:///a`` to ``file:/a``, since Spark uses both forms for the same path."""
    return F.regexp_replace(uri, r"^([^:/]+):///", "$1:/").alias("file_path")


def _is_first_file_entry() -> Column:
    return F.col("record_no").isNull() | (F.col("record_no") == 0)


def _add_file_metadata(files: DataFrame) -> DataFrame:
    """Add ``file_kind`` and ``batch_date`` from the file name; both are null for non-data files."""
    date = _extract_batch_date(F.col("file_path"))
    kind = F.regexp_extract(
        F.substring_index("file_path", "/", -1), DATA_FILE_PATTERN, 1
    )
    return files.withColumns(
        {"file_kind": F.when(date.isNotNull(), kind), "batch_date": date}
    )


def _extract_batch_date(path: Column) -> Column:
    return parse_as(
        F.regexp_extract(F.substring_index(path, "/", -1), DATA_FILE_PATTERN, 2), DATE
    )


def _cast_field(value: Column, field: StructField) -> Column:
    accepts_numbers = field.dataType != STRING or field.name.endswith("_id")
    digits = F.nullif(F.substr(value, F.lit(len(_NON_STRING_MARKER) + 1)), F.lit(""))
    text = F.when(~value.startswith(_NON_STRING_MARKER), value).when(
        F.lit(accepts_numbers), digits
    )
    return parse_as(text, field.dataType)


def _parse_envelope(fields: Iterable[str]) -> Column:
    """Parse ``body`` in one pass, reading every record field as a string.

    ``from_json`` stops after the first value and ignores trailing content. To detect it, the body
    is wrapped in an array whose second element is an end sentinel.
    """
    record_schema = build_schema(**dict.fromkeys(fields, STRING))
    document_schema = build_schema(
        **{_RECORDS_KEY: ArrayType(record_schema), _END_KEY: BOOLEAN}
    )
    wrapped_body = F.concat(
        F.lit('{"parts":['), _normalized_body(), F.lit(f',{{"{_END_KEY}":true}}]}}')
    )
    options = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "true"}
    return F.from_json(
        wrapped_body, build_schema(parts=ArrayType(document_schema)), options
    )["parts"]


def _normalized_body() -> Column:
    """Rewrite ``body`` so that it parses losslessly with a fixed, all-string record schema.

    Quotes inside JSON strings are always backslash-escaped, so these patterns match only real
    keys. The rewrites never change whether a document is valid JSON.
    """
    # The records are keyed by the file's date, any character of which may be a \u escape.
    date_pattern = F.regexp_replace(
        F.col("batch_date").cast("string"), "[0-9]", r"(?:\\\\u003)?$0"
    )
    date_pattern = F.replace(date_pattern, F.lit("-"), F.lit(r"(?:-|\\u002[dD])"))
    date_key_pattern = F.concat(F.lit('"'), date_pattern, F.lit(f'"{_COLON_PATTERN}'))
    body = F.regexp_replace("body", date_key_pattern, F.lit(f'"{_RECORDS_KEY}":'))
    # Read as strings, NaN and "NaN" are indistinguishable, and numbers round-trip through a double.
    # Replace each non-string, non-null value with a marker string (plus the digits, for a number)
    # and move the original to a dummy key. Field keys, escaped or not, end in a letter or digit.
    non_string_pattern = (
        rf'"(?<=[A-Za-z0-9]")(?={_COLON_PATTERN}(?:({_JSON_NUMBER_PATTERN})|[^"n]))'
    )
    return F.regexp_replace(body, non_string_pattern, f'":"{_NON_STRING_MARKER}$1","?"')


def _envelope_records() -> Column:
    return F.get("envelope", 0)[_RECORDS_KEY]


def _envelope_validation_error() -> Column:
    is_complete = (F.array_size("envelope") == 2) & F.get("envelope", 1)[_END_KEY]
    has_record_array = F.forall(_envelope_records(), lambda record: record.isNotNull())
    return (
        F.when(F.col("body").isNull(), "too large to be read")
        .when(~F.coalesce(is_complete, F.lit(False)), "not one complete JSON object")
        .when(
            ~F.coalesce(has_record_array, F.lit(False)),
            "no array of records under the file's date",
        )
    )
