"""Tests for the optimisations that keep training time proportional to row count."""

from __future__ import annotations

import math
import tracemalloc
from unittest.mock import Mock

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from leadcast import BoostingSettings
from leadcast.config import CATEGORICALS
from leadcast.models import boosting, histograms, training
from leadcast.session import materialize

RATES_EXPR = """transform(
    slice(array('b', 'a'), 1, int(id % 3)),
    name -> struct('item' AS feature_family, name AS feature_name, ascii(name) / 300D AS rate)
)"""


@pytest.fixture(scope="module")
def labelled(spark):
    return materialize(
        spark.range(0, 300, 1, 1).select(
            F.col("id").alias("row_no"),
            F.expr("int(id % 5) AS visit_number"),
            *(F.lit("any").alias(name) for name in CATEGORICALS),
            F.expr("int(id % 3 = 2) AS is_action"),
            F.expr(RATES_EXPR).alias("rates"),
        )
    )


def test_rows_are_encoded_as_plain_arrays(labelled):
    encoder = boosting.FeatureEncoder.learn(
        labelled, training.NUMERIC_FEATURES, BoostingSettings()
    )
    encoded = {
        row.row_no: row.vector for row in encoder.encode(labelled, "row_no").collect()
    }
    assert encoded[3].asDict() == dict(
        size=16, indices=[*range(14)], values=[3, *[0] * 13]
    )
    assert encoded[2].asDict() == dict(
        size=16, indices=[*range(16)], values=[2, *[0] * 13, 97 / 300, 98 / 300]
    )


def test_binning_skips_bin_edges_of_absent_features():
    offsets = np.arange(0, 300_001, 3)
    layout = histograms.BinLayout(
        np.tile([0.5, 1.5, np.inf], 100_000), offsets, offsets[:-1]
    )
    vectors = pa.array(
        [dict(indices=[0, 2], values=values) for values in ([0.5, 9.0], [1.5, 0.6])]
    )
    tracemalloc.start()
    try:
        block = layout.block(vectors)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert (list(block.cells), list(block.rows)) == ([1, 7, 8], [1, 1, 0])
    assert peak_bytes < layout.borders.nbytes / 4


def test_grid_search_shares_cores_and_per_fold_bin_edges(spark, labelled, monkeypatch):
    learn_grid_spy = Mock(wraps=boosting.learn_grid)
    original_spread_blocks = histograms._spread_blocks
    partition_counts = []

    def spread_blocks_spy(*args):
        blocks = original_spread_blocks(*args)
        partition_counts.append(blocks.getNumPartitions())
        return blocks

    monkeypatch.setattr(boosting, "learn_grid", learn_grid_spy)
    monkeypatch.setattr(histograms, "_spread_blocks", spread_blocks_spy)
    monkeypatch.setattr(histograms, "_ROWS_PER_TASK", (1, 1000))
    assert [row.f1 for row in training.tune(labelled, (1, 2), (1,), 2).collect()] == [
        1,
        1,
    ]
    assert learn_grid_spy.call_count == 2
    assert (
        partition_counts == [math.ceil(spark.sparkContext.defaultParallelism / 4)] * 4
    )
