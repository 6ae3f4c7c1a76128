from __future__ import annotations

import pytest

from leadcast.llm import queries
from tests.support import assert_same_rows, data_dir


@pytest.mark.parametrize("query", [queries.source_mixture, queries.nearest_vectors])
def test_result_is_unchanged_after_shuffle_output_loss(spark, as_if_large, query):
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    shuffle_server_id = spark_env.blockManager().shuffleServerId()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keySet().mkString(" ").split()))

    result_df = query(spark, data_dir("sf0.001"))
    existing_ids = get_shuffle_ids()
    expected = result_df.collect()
    new_ids = [
        shuffle_id
        for shuffle_id in get_shuffle_ids() - existing_ids
        if tracker.getNumAvailableOutputs(shuffle_id)
    ]
    for shuffle_id in new_ids:
        tracker.unregisterMapOutput(shuffle_id, 0, shuffle_server_id)
    assert new_ids
    assert_same_rows(result_df.collect(), expected)
