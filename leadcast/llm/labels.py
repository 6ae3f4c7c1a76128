"""Training label cleanup and a deterministic 20% holdout split of the documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FOLDS = 5


def is_held_out(doc_id: Column) -> Column:
    """Return whether the CRC-32 of the id, as a string, is divisible by 5. False for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % FOLDS == 0, F.lit(False))


def clean_labels(labels: DataFrame, id_column: str, label_column: str) -> DataFrame:
    """Return one ``label`` (0.0 or 1.0) per ``id`` by majority vote, resolving ties to 1.0.

    Rows with a null id, or with a label that is neither 0 nor 1, are ignored.
    """
    raw_labels = labels.select(id_column, F.col(label_column).cast("double")).toDF(
        "id", "y"
    )
    valid_labels = raw_labels.filter(F.col("id").isNotNull() & F.col("y").isin(0, 1))
    return valid_labels.groupBy("id").agg(
        (F.avg("y") >= 0.5).cast("double").alias("label")
    )
