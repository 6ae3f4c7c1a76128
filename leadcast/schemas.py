"""Schema definitions for the library's input and output tables."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from leadcast.config import CATEGORICALS

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()


class SchemaError(ValueError):
    """Raised when a required input column is missing or has the wrong type."""


def build_schema(*fields: StructField, **columns: DataType) -> StructType:
    """Build a schema from ``fields``, followed by one nullable column per keyword argument."""
    return StructType(
        [*fields, *(StructField(name, dtype) for name, dtype in columns.items())]
    )


def select_fields(schema: StructType, names: Iterable[str]) -> StructType:
    """Return a schema with only the fields in ``names``, in that order."""
    return StructType([schema[name] for name in names])


SESSION_RECORD_SCHEMA = build_schema(
    session_id=STRING,
    client_id=STRING,
    visit_date=DATE,
    visit_time=STRING,
    visit_number=INT,
    **dict.fromkeys(CATEGORICALS, STRING),
)

HIT_RECORD_SCHEMA = build_schema(
    session_id=STRING,
    hit_date=DATE,
    hit_time=DOUBLE,
    hit_number=INT,
    hit_type=STRING,
    hit_referer=STRING,
    hit_page_path=STRING,
    event_category=STRING,
    event_action=STRING,
    event_label=STRING,
    event_value=DOUBLE,
)

SESSIONS_SCHEMA = build_schema(*build_schema(row_no=BIGINT), *SESSION_RECORD_SCHEMA)
HITS_SCHEMA = build_schema(*build_schema(row_no=BIGINT), *HIT_RECORD_SCHEMA)

RECORD_LINEAGE_SCHEMA = build_schema(file_path=STRING, record_no=INT, batch_date=DATE)
DAILY_SESSIONS_SCHEMA = build_schema(*RECORD_LINEAGE_SCHEMA, *SESSION_RECORD_SCHEMA)
DAILY_HITS_SCHEMA = build_schema(*RECORD_LINEAGE_SCHEMA, *HIT_RECORD_SCHEMA)

RATE_LIST_TYPE = ArrayType(
    build_schema(feature_family=STRING, feature_name=STRING, rate=DOUBLE)
)

PREDICTIONS_SCHEMA = build_schema(session_id=STRING, prediction=INT)
PREDICTION_LOG_SCHEMA = build_schema(
    id=BIGINT, session_id=STRING, prediction=INT, date_time=TIMESTAMP
)

# The only columns used for feature engineering, training and scoring.
SESSION_INPUT_COLUMNS = ("session_id", "visit_number", *CATEGORICALS)
HIT_INPUT_COLUMNS = ("session_id", "hit_page_path", "event_action")


def require_columns(
    df: DataFrame, table_name: str, expected_schema: StructType
) -> None:
    """Raise :class:`SchemaError` listing any expected columns that are missing or mistyped.

    Integral types are compatible regardless of width. Extra columns are allowed.
    """
    actual_types = {field.name: field.dataType for field in df.schema}
    errors = []
    for field in expected_schema:
        actual_type = actual_types.get(field.name)
        if actual_type is None:
            errors.append(f"column '{field.name}' is missing")
        elif not _is_compatible_type(actual_type, field.dataType):
            errors.append(
                f"column '{field.name}' is {actual_type.simpleString()}, "
                f"expected {field.dataType.simpleString()}"
            )
    if errors:
        raise SchemaError(f"{table_name}: {'; '.join(errors)}")


def _is_compatible_type(actual: DataType, expected: DataType) -> bool:
    return actual == expected or all(
        isinstance(t, IntegralType) for t in (actual, expected)
    )
