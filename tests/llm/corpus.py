"""Synthetic text and small DataFrames for testing the corpus operators."""

from __future__ import annotations

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "row",
    "doc",
    "variant",
    "id",
    "node",
    "count",
    "label",
    "score",
    "block",
    "cell",
    "vector",
    "length",
    "origin",
    "chains",
    "cut",
    "others",
    "draw",
    "digest",
    "_salt",
    "with.dot",
)


def generate_text(seed: object, num_words: int) -> str:
    """Generate random text whose word sequences do not recur under other seeds."""
    rng = random.Random(str(seed))
    return " ".join(f"w{rng.randrange(10**6)}" for _ in range(num_words))


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, "doc_id long, text string", rows)


def vectors(
    spark: SparkSession, rows: Iterable[tuple], element_type: str = "double"
) -> DataFrame:
    return table(spark, f"vec_id long, embedding array<{element_type}>", rows)


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Add ``CONFLICTING_COLUMNS`` and ``extra_columns``, all set to the literal ``mine``."""
    return df.select(
        "*",
        *(F.lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def assert_conflicting_columns_preserved(
    rows: Iterable[dict], but: Iterable[str] = ()
) -> None:
    assert {
        row[name] for row in rows for name in set(CONFLICTING_COLUMNS).difference(but)
    } == {"mine"}


def min_component_ids(ids: list, edges: Iterable[tuple[int, int]]) -> list:
    """Return the smallest non-null id in each row's connected component."""
    components = [{node} for node in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            for node in components[b]:
                components[node] = components[a]
    return [
        min((ids[node] for node in component if ids[node] is not None), default=None)
        for component in components
    ]


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
