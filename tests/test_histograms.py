from __future__ import annotations

import pickle

import numpy as np
import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql import functions as F

from leadcast import BoostingSettings
from leadcast.functions.vectors import sparse_vector
from leadcast.models import histograms, training
from leadcast.models.sampling import ClassSizes, with_class_weights
from leadcast.session import materialize

VALUES_EXPR = "array(id % 7, pmod(hash(id), 90) - 20, if(id % 3 = 0, pmod(hash(id, 1), 9) / 9, 0))"


def vectors(spark, row_count: int, values_expr: str = VALUES_EXPR):
    entries_expr = (
        f"transform({values_expr}, (value, position) -> struct(position, value))"
    )
    vector = sparse_vector(
        4, F.expr(f"filter({entries_expr}, entry -> entry.value != 0)")
    )
    label = F.expr(
        f"int(pmod(hash(id, 2), 20) < 2 + id % 7 + 8 * {VALUES_EXPR}[2]) AS is_action"
    )
    return materialize(
        spark.range(0, row_count, 1, 1).select(label, vector.alias("vector"))
    )


def fit(df, tree_count: int, depth: int = 3, width: int = 4):
    class_sizes = ClassSizes.of(df)
    grid = histograms.learn_grid(df, width, class_sizes, 32)
    return histograms.fit_boosted_trees(df, grid, class_sizes, tree_count, depth, 0.25)


def margins(scored_df) -> list[float]:
    return [row.rawPrediction[1] for row in scored_df.collect()]


def spark_ml_margins(df, tree_count: int, depth: int) -> list[float]:
    column_params = dict(featuresCol="vector", labelCol="is_action", weightCol="weight")
    classifier = GBTClassifier(
        maxDepth=depth, maxIter=tree_count, stepSize=0.25, **column_params
    )
    return margins(classifier.fit(with_class_weights(df)).transform(df))


@pytest.fixture(scope="module")
def rows(spark):
    return vectors(spark, 3000)


def test_margins_match_spark_ml_gbt(rows):
    actual = margins(fit(rows, 7).transform(rows))
    np.testing.assert_allclose(actual, spark_ml_margins(rows, 7, 3), rtol=0, atol=1e-10)


def test_unused_features_do_not_affect_block_size_or_splits(rows):
    narrow_model, wide_model = (fit(rows, 1, width=width) for width in (4, 20_000))
    assert narrow_model.trees[0].levels == wide_model.trees[0].levels
    blocks = histograms._spread_blocks(rows, wide_model.grid, 3000).collect()
    assert len(pickle.dumps(blocks)) < 20 * 3000


def test_fit_is_independent_of_partitioning_and_unpersists_rdds(spark, rows):
    get_cached_rdds = spark.sparkContext._jsc.getPersistentRDDs
    cached_before = set(get_cached_rdds())
    model = fit(rows, 6, depth=2)
    repartitioned_model = fit(rows.repartition(3), 6, depth=2)
    for expected, actual in zip(model.trees, repartitioned_model.trees, strict=True):
        assert expected.levels == actual.levels and list(expected.values) == list(
            actual.values
        )
    assert set(get_cached_rdds()) <= cached_before


def test_does_not_downsample_by_default(spark):
    large_df = spark.range(0, 11_000_000, 1, 2).toDF("row_no")
    assert training._downsample(large_df, BoostingSettings()).count() == 11_000_000


def test_staged_predictions_of_deep_trees_match_spark_ml(rows):
    staged_df = fit(rows, 2, depth=5).transform(rows, [2, 1])
    for tree_count in (1, 2):
        actual = margins(staged_df.filter(F.col("tree_count") == tree_count))
        np.testing.assert_allclose(
            actual, spark_ml_margins(rows, tree_count, 5), rtol=0, atol=1e-10
        )


def test_rare_value_gets_bin_boundary(spark):
    large_df = vectors(spark, 60_000, "array(if(id = 777, 0.5D, 0D))")
    grid = histograms.learn_grid(large_df, 4, ClassSizes.of(large_df), 32)
    assert list(grid.borders) == [0.25, *[np.inf] * 4]


def test_partition_count_scales_with_row_count(rows, monkeypatch):
    grid = histograms.learn_grid(rows, 4, ClassSizes.of(rows), 32)
    monkeypatch.setattr(histograms, "_ROWS_PER_TASK", (100, 100))
    assert histograms._spread_blocks(rows, grid, 3000).getNumPartitions() == 30


def test_non_root_levels_aggregate_at_most_half_of_rows(rows, monkeypatch):
    original_summed_nodes = histograms._summed_nodes
    row_counts = []

    def spy_summed_nodes(*args):
        sums = original_summed_nodes(*args)
        row_counts.append(sums[:, :2, -1].sum())
        return sums

    monkeypatch.setattr(histograms, "_summed_nodes", spy_summed_nodes)
    fit(rows, 1, depth=4)
    root_count, *level_counts = row_counts
    assert (
        root_count == 3000
        and len(level_counts) == 3
        and all(0 < count <= 1500 for count in level_counts)
    )
