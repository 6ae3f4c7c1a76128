"""The wide session table, with one column per source, item and brand, for tools that need wide input.

URLs can produce any number of feature names, and Spark cannot plan queries over very wide tables.
The stored table is therefore split into column groups that share the join key ``row_no``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadcast.features.rates import FEATURE_KEY_COLUMNS
from leadcast.features.sessions import join_on_session, fill_categoricals
from leadcast.features.vocabulary import (
    Feature,
    index_features,
    indexed_rates,
    rate_vocabulary,
)
from leadcast.operators.bounded import create_local_table
from leadcast.operators.skew import lookup_join
from leadcast.schemas import INT, STRING, build_schema
from leadcast.sinks.stages import overwrite_table

COLUMNS_PER_TABLE = 1_000
WIDE_TABLE = "wide_sessions"
MAPPING_TABLE = "wide_columns"


def column_name() -> Column:
    """Build a sanitized column name that depends only on the row's feature.

    Spark column names are case-insensitive, and a dot is parsed as field access. Names that need
    sanitizing therefore get a hash of the original, so ``Google`` and ``google`` do not collide.
    """
    name = F.col("feature_name")
    sanitized = F.left(F.regexp_replace(F.lower(name), "[^a-z0-9]", "_"), F.lit(60))
    digest = F.when(
        (sanitized != name) | sanitized.contains("__"),
        F.left(F.sha2(name, 256), F.lit(12)),
    )
    return F.concat_ws("__", "feature_family", sanitized, digest).alias("column_name")


def with_dense_rates(df: DataFrame, vocabulary: Sequence[Feature]) -> DataFrame:
    """Replace ``rates`` with ``rate_values``: one value per ``vocabulary`` feature, 0 if absent."""
    rate_map_df = df.withColumn("rates", F.map_from_entries(indexed_rates(vocabulary)))
    return _densify_rate_map(rate_map_df, len(vocabulary))


def attach_dense_rates(
    sessions_df: DataFrame, rates_df: DataFrame, features_df: DataFrame
) -> DataFrame:
    """Add ``rate_values`` to each session: one rate per feature in ``features_df``, 0 if absent.

    Only positive rates are joined. Zeros are filled in after the join.

    Args:
        features_df: Materialized features with a zero-based ``feature_no``, as from ``index_features``.
    """
    nonzero_df = lookup_join(
        rates_df.filter(F.col("rate") > 0),
        features_df,
        FEATURE_KEY_COLUMNS,
        "inner",
        ["session_id"],
    )
    rate_map = F.map_from_entries(F.collect_list(F.struct("feature_no", "rate")))
    session_rates_df = nonzero_df.groupBy("session_id").agg(rate_map.alias("rates"))
    return _densify_rate_map(
        join_on_session(sessions_df, session_rates_df), features_df.count()
    )


def widen(
    sessions_df: DataFrame, rates_df: DataFrame, vocabulary: Sequence[Feature]
) -> DataFrame:
    """Fill null categoricals in ``sessions_df`` and add one non-null rate column per feature."""
    features_df = _vocabulary_to_df(sessions_df.sparkSession, vocabulary)
    return _expand_rate_columns(
        attach_dense_rates(fill_categoricals(sessions_df), rates_df, features_df),
        features_df,
    )


def wide_features(
    features_df: DataFrame, vocabulary: Sequence[Feature] | None = None
) -> DataFrame:
    """Replace a feature table's ``rates`` with one column per rate.

    If no ``vocabulary`` is given, such as a model's ``rate_features``, it is derived from the table.
    """
    if vocabulary is None:
        vocabulary = rate_vocabulary(features_df.select(F.inline("rates")))
    vocabulary_df = _vocabulary_to_df(features_df.sparkSession, vocabulary)
    return _expand_rate_columns(
        with_dense_rates(features_df, vocabulary), vocabulary_df
    )


def column_mapping(
    rates_df: DataFrame, columns_per_table: int = COLUMNS_PER_TABLE
) -> DataFrame:
    """Map each feature in ``rates_df`` to its ``feature_no``, ``column_name`` and ``table_name``."""
    table_index = F.floor(F.col("feature_no") / columns_per_table)
    table_name = F.concat_ws("_", F.lit(WIDE_TABLE), F.nullif(table_index, F.lit(0)))
    return index_features(rates_df).select(
        "*", column_name(), table_name.alias("table_name")
    )


def write_wide_table(
    sessions_df: DataFrame,
    rates_df: DataFrame,
    output_dir: str,
    columns_per_table: int = COLUMNS_PER_TABLE,
) -> tuple[dict[str, DataFrame], DataFrame]:
    """Overwrite the wide table in ``output_dir``; return its column groups by name, and its mapping.

    ``wide_sessions`` holds the session columns and the first group of rates. ``wide_sessions_1``
    and later tables hold ``row_no`` and the remaining rates. ``wide_columns``, the
    :func:`column_mapping`, is written last and lists the tables that belong to this run.
    """
    mapping_df = column_mapping(rates_df, columns_per_table)
    tables = {}
    offsets = dict(mapping_df.groupBy("table_name").agg(F.min("feature_no")).collect())
    for table_name, offset in ({WIDE_TABLE: 0} | offsets).items():
        table_mapping_df = mapping_df.filter(F.col("table_name") == table_name)
        features_df = table_mapping_df.select(
            *FEATURE_KEY_COLUMNS, (F.col("feature_no") - offset).alias("feature_no")
        )
        base_df = (
            sessions_df.select("row_no", "session_id")
            if offset
            else fill_categoricals(sessions_df)
        )
        wide_df = _expand_rate_columns(
            attach_dense_rates(base_df, rates_df, features_df), features_df
        )
        tables[table_name] = overwrite_table(wide_df, output_dir, table_name)
    return tables, overwrite_table(mapping_df, output_dir, MAPPING_TABLE)


def describe_rate_columns(
    tables: dict[str, DataFrame], mapping_df: DataFrame
) -> DataFrame:
    """Return the column mapping with each rate column's non-null count, non-zero count and sum."""

    def describe_table(table_name: str, wide_df: DataFrame) -> DataFrame:
        table_mapping_df = mapping_df.filter(F.col("table_name") == table_name)
        rate_columns = sorted(
            table_mapping_df.select("feature_no", "column_name").collect()
        )
        array_expr = f"CAST(array({', '.join(column for _, column in rate_columns)}) AS ARRAY<DOUBLE>)"
        rate = F.col("rate")
        # Nearly all values are 0. The rest are partially aggregated in each task before the shuffle.
        stats_df = (
            wide_df.select(
                F.posexplode_outer(F.expr(array_expr)).alias("place", "rate")
            )
            .filter(~rate.eqNullSafe(0))
            .groupBy(
                (F.col("place") + min(rate_columns, default=[0])[0]).alias("feature_no")
            )
            .agg(
                F.count_if(rate.isNull()).alias("null_rows"),
                F.count_if(rate > 0).alias("nonzero_rows"),
                F.sum(rate).alias("rate_sum"),
            )
        )
        summary_df = table_mapping_df.join(stats_df, "feature_no", "left").fillna(0)
        return summary_df.withColumn("row_count", wide_df.count() - F.col("null_rows"))

    return reduce(DataFrame.union, map(describe_table, tables, tables.values())).select(
        *FEATURE_KEY_COLUMNS,
        "feature_no",
        "column_name",
        "row_count",
        "nonzero_rows",
        "rate_sum",
    )


def _densify_rate_map(df: DataFrame, width: int) -> DataFrame:
    """Replace the nullable, position-keyed ``rates`` map with a ``rate_values`` array of size ``width``."""
    zeros = F.array_repeat(F.lit(0.0), width)
    rates = F.col("rates")
    values = F.transform(
        zeros, lambda zero, index: F.ifnull(F.try_element_at(rates, index), zero)
    )
    dense = F.when(F.size(rates) > 0, values).otherwise(zeros)
    return df.withColumn("rate_values", dense).drop("rates")


def _vocabulary_to_df(spark: SparkSession, vocabulary: Sequence[Feature]) -> DataFrame:
    schema = build_schema(feature_family=STRING, feature_name=STRING, feature_no=INT)
    return create_local_table(
        spark, [(*feature, index) for index, feature in enumerate(vocabulary)], schema
    )


def _expand_rate_columns(dense_df: DataFrame, features_df: DataFrame) -> DataFrame:
    rate_columns = sorted(features_df.select("feature_no", column_name()).collect())
    rate_exprs = [f"rate_values[{index}] AS {name}" for index, name in rate_columns]
    return dense_df.selectExpr("*", *rate_exprs).drop("rate_values")
