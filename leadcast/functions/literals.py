"""Constant lookup tables embedded in expressions, such as a model's leaves or a vocabulary.

Each is passed to Spark as a single JSON string, which the optimizer constant-folds into a literal.
Using one ``lit`` per element would cost a JVM call and a plan node for every element.
"""

from __future__ import annotations

import json
import zlib
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_KEYS_PER_BUCKET = 4


def array_literal(value: list, ddl: str) -> Column:
    """Convert a nested Python list to a literal of the array type ``ddl``."""
    return F.from_json(F.lit(json.dumps(value)), ddl)


def look_up(mapping: Mapping[str, object], key: Column, value_ddl: str) -> Column:
    """Build a constant-time lookup expression equivalent to ``mapping.get(key)``.

    Spark map lookups are linear scans, so the keys are hash-bucketed into many small maps.
    """
    buckets: list[dict] = [{} for _ in range(len(mapping) // _KEYS_PER_BUCKET + 1)]
    for map_key, value in mapping.items():
        buckets[zlib.crc32(map_key.encode()) % len(buckets)][map_key] = value
    maps = array_literal(buckets, f"array<map<string, {value_ddl}>>")
    return F.try_element_at(maps[F.crc32(key.cast("binary")) % len(buckets)], key)


def sql_array(numbers: Iterable[float], element_type: str) -> str:
    """Return the SQL expression for a numeric array literal."""
    return f"CAST(split('{','.join(map(str, numbers))}', ',') AS ARRAY<{element_type}>)"
