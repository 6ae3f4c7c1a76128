"""Sparse ``pyspark.ml`` vectors built in the JVM."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql import functions as F

from leadcast.schemas import build_schema


def sparse_vector(size: int, entries: Column) -> Column:
    """Build a sparse vector from an array of ``struct<position, value>`` with distinct positions.

    ``array_to_vector`` only creates dense vectors, and a struct cannot be cast to a vector. The
    JSON parser can deserialize one from its storage schema, which avoids a Python UDF.
    """
    sorted_entries = F.sort_array(entries)
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        sorted_entries["position"].alias("indices"),
        sorted_entries["value"].alias("values"),
    )
    vector_json = F.to_json(F.struct(vector_struct.alias("vector")))
    return F.from_json(vector_json, build_schema(vector=VectorUDT()))["vector"]
