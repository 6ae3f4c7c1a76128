"""Column expressions for embedding vectors."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(vector: Column) -> Column:
    """Return whether a vector is non-null and has no null, NaN or infinite components."""
    # Spark orders NaN above infinity.
    all_finite = F.forall(vector, lambda x: F.abs(x.cast("double")) < math.inf)
    return F.coalesce(all_finite, F.lit(False))


def euclidean_length(vector: Column) -> Column:
    """Compute the L2 norm of a vector in double precision."""
    return F.sqrt(
        F.aggregate(
            vector.cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
        )
    )


def quantised(vector: Column, scale: int) -> Column:
    """Quantise each component to ``floor(scale * x)`` as a long. Null for a non-finite vector."""
    quantised_vector = F.transform(vector, lambda x: F.floor(x.cast("double") * scale))
    return F.when(is_finite(vector), quantised_vector)
