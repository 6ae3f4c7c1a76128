"""Add expensive columns without predicate pushdown causing them to be recomputed."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_no_pushdown(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent downstream filters from recomputing it.

    Predicate pushdown inlines a column's expression once per reference in the filter. The optimizer
    cannot do that across a generator, so exploding a single-element array acts as a barrier.
    """
    return df.withColumn(name, expr).withColumn(name, F.explode(F.array(name)))
