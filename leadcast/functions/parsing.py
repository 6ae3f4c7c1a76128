"""Strict parsing of strings into typed values.

Spark's casts are lenient: they trim whitespace and accept ``2024-7`` as a date and ``1d`` as a
number. Such malformed input must be detected, so the format is validated before casting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
)

_DATE = r"\A((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})\z"
_WHOLE_NUMBER = r"\A([+-]?[0-9]++)(?:\.0++)?\z"
_NUMBER = r"\A([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\z"

_PATTERNS_BY_TYPE = {
    DateType(): _DATE,
    IntegerType(): _WHOLE_NUMBER,
    LongType(): _WHOLE_NUMBER,
    DoubleType(): _NUMBER,
}


def parse_as(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` as ``data_type``, returning null if it is not a valid value of that type."""
    if data_type == StringType():
        return text
    return F.regexp_extract(text, _PATTERNS_BY_TYPE[data_type], 1).try_cast(data_type)
