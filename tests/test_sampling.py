from __future__ import annotations

from collections import Counter
from statistics import mean

import pytest

from leadcast.models import queries, sampling
from leadcast.sql_twins import load_sql
from tests.support import assert_same_rows, data_dir, to_records, run_duckdb_query


@pytest.fixture
def labelled(spark):
    return spark.range(1003).selectExpr("id AS row_no", "int(id < 98) AS is_action")


def test_stratified_split_holds_out_20_percent_per_class(spark):
    input_dir = data_dir("sf0.01")
    split_df = queries.stratified_split(spark, input_dir)
    expected = run_duckdb_query(
        f"FROM ({load_sql('attach_label')}) WHERE is_action IS NOT NULL", input_dir
    )
    assert_same_rows(split_df.drop("split_name"), expected)
    rows = to_records(split_df)
    test_counts = Counter(
        row["is_action"] for row in rows if row["split_name"] == "test"
    )
    class_counts = Counter(row["is_action"] for row in rows)
    assert test_counts == {
        label: round(count / 5) for label, count in class_counts.items()
    }


def test_stratified_split_depends_on_seed_not_partitioning(labelled, configure):
    def get_test_ids(df, seed: int) -> set[int]:
        split_df = sampling.stratified_split(df, seed=seed)
        return {row.row_no for row in split_df.filter("split_name = 'test'").collect()}

    test_ids = get_test_ids(labelled, 42)
    other_seed_ids = get_test_ids(labelled, 43)
    configure("spark.sql.shuffle.partitions", 37)
    assert (
        get_test_ids(labelled.orderBy(-labelled.row_no).repartition(5), 42) == test_ids
    )
    assert len(test_ids) == len(other_seed_ids) == 20 + 181
    assert len(test_ids & other_seed_ids) < 70
    assert mean(test_ids) == pytest.approx(501, abs=60)


def test_folds_are_balanced_within_each_class(labelled):
    fold_sizes = Counter(
        (row.is_action, row.fold)
        for row in sampling.assign_stratified_folds(labelled, 3).collect()
    )
    assert fold_sizes == {
        (0, 0): 302,
        (0, 1): 302,
        (0, 2): 301,
        (1, 0): 33,
        (1, 1): 33,
        (1, 2): 32,
    }


def test_single_class_has_weight_one(labelled):
    weighted_df = sampling.with_class_weights(labelled.filter("is_action = 1"))
    assert_same_rows(weighted_df.select("class_rows", "weight").distinct(), [(98, 1.0)])
