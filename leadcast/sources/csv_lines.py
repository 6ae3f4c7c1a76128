"""Parse raw session and hit CSV exports: one record per line, starting with an unnamed row number.

Spark's CSV reader supports only one null token, accepts unclosed quotes and does not report why a
line is malformed. Exports are therefore read as text, which is equally splittable, and each line
is validated against the declared schema.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadcast.functions.parsing import parse_as
from leadcast.operators.projection import with_column_no_pushdown
from leadcast.operators.skew import ensure_min_partitions
from leadcast.schemas import STRING
from leadcast.session import materialize

# Strings that are parsed as null.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

HEADER_START = ",session_id,"
REQUIRED_FIELDS = ("row_no", "session_id")

# A field is either quoted, with inner quotes doubled, or runs up to the next comma.
_FIELD_PATTERN = r'"(?:[^"]++|"")*+"|(?!")[^,]*+'


@dataclass(frozen=True)
class ParsedLines:
    """Parsed lines of an export, each with a ``status`` of ``good``, ``bad`` or ``skipped``."""

    lines: DataFrame
    columns: Sequence[str]

    @property
    def good(self) -> DataFrame:
        """The valid, typed records. Duplicates are preserved."""
        return self.lines.filter(F.col("status") == "good").select(*self.columns)

    @property
    def bad(self) -> DataFrame:
        """The ``line_text`` and rejection ``reason`` of each invalid line."""
        return self.lines.filter(F.col("status") == "bad").select("line_text", "reason")

    def stored(self, columns: Sequence[str] | None = None) -> ParsedLines:
        """Materialize the lines to avoid reparsing, keeping only the given record columns."""
        columns = columns or self.columns
        projected = self.lines.select("status", "reason", "line_text", *columns)
        return ParsedLines(materialize(projected), columns)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, or all files in a directory, into a ``line_text`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line_text")


def parse_lines(lines: DataFrame, schema: StructType) -> ParsedLines:
    """Parse each ``line_text`` and validate it against ``schema``.

    Empty lines and headers are skipped wherever they appear. A line is marked ``bad`` if it has
    malformed quoting, the wrong field count, a missing required field or a value that cannot be
    parsed as its type. Strings are kept verbatim, so numeric-looking ids lose no digits.
    """
    line = F.col("line_text")
    lines = ensure_min_partitions(lines.select(line))
    raw_fields = with_column_no_pushdown(lines, "fields", _split_fields(line)).select(
        line,
        F.array_size("fields").alias("field_count"),
        *(
            _normalize_null_tokens(F.get("fields", i)).alias(name)
            for i, name in enumerate(schema.names)
        ),
    )
    is_skipped = (line == "") | line.startswith(HEADER_START)
    validated = raw_fields.withColumn(
        "reason", F.when(~is_skipped, _first_validation_error(schema))
    )
    is_invalid = F.col("reason").isNotNull()
    parsed = validated.select(
        F.when(is_skipped, "skipped")
        .when(is_invalid, "bad")
        .otherwise("good")
        .alias("status"),
        "reason",
        F.when(is_invalid, line).alias("line_text"),
        *(
            parse_as(F.col(field.name), field.dataType).alias(field.name)
            for field in schema
        ),
    )
    return ParsedLines(parsed, schema.names)


def _split_fields(line: Column) -> Column:
    """A line's fields without their quotes; null if a quoted field is not closed properly."""

    def unquote(field: Column) -> Column:
        inner = field.substr(F.lit(2), F.length(field) - 2)
        unescaped = F.replace(inner, F.lit('""'), F.lit('"'))
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    terminated = F.concat(line, F.lit(","))
    fields = F.regexp_extract_all(terminated, F.lit(f"({_FIELD_PATTERN}),"), 1)
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        terminated.rlike(rf"\A(?:(?:{_FIELD_PATTERN}),)*+\z"),
        F.transform(fields, unquote),
    )


def _normalize_null_tokens(field: Column) -> Column:
    return F.when(~field.isin(*NULL_TOKENS), field)


def _first_validation_error(schema: StructType) -> Column:
    num_fields = F.col("field_count")
    error = F.when(num_fields.isNull(), "a quoted field is not closed").when(
        num_fields != len(schema),
        F.format_string(f"%d fields instead of {len(schema)}", num_fields),
    )
    for field in schema:
        raw_value = F.col(field.name)
        if field.name in REQUIRED_FIELDS:
            error = error.when(raw_value.isNull(), f"{field.name} is missing")
        if field.dataType != STRING:
            parse_failed = (
                raw_value.isNotNull() & parse_as(raw_value, field.dataType).isNull()
            )
            error = error.when(
                parse_failed, f"{field.name} is no {field.dataType.simpleString()}"
            )
    return error
