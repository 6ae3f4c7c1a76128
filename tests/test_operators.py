from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from leadcast.operators.bounded import TooManyRowsError, collect_bounded
from leadcast.operators.components import connected_components
from leadcast.operators.cooccurrence import count_item_pairs
from leadcast.operators.markov import solve_chain
from leadcast.operators.sequences import (
    SLICE_COLUMN,
    with_running_sums_and_lags,
    with_shuffled_index,
    slice_by_range,
    slice_hot_groups,
)
from leadcast.operators.skew import ROWS_PER_SLICE_CONF, lookup_join, salted_join
from tests.support import assert_same_rows, table


@pytest.fixture
def skewed(spark):
    """Return 600 rows: half with key 0, a sixth with a null key, the rest across many keys."""
    return spark.range(600).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 0 WHEN id % 3 != 0 THEN id % 97 END AS key"
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_regular_join(spark, as_if_large, skewed, how):
    lookup_df = table(
        spark, "key bigint, name string", [(0, "a"), (0, "b"), (5, "c"), (None, "d")]
    )
    assert_same_rows(
        salted_join(skewed, lookup_df, ["key"], how, ["id"]),
        skewed.join(lookup_df, "key", how),
    )


def test_salted_join_distributes_hot_and_null_keys(as_if_large, skewed):
    joined_df = salted_join(
        skewed, skewed.groupBy("key").count(), ["key"], "left", ["id"]
    )
    partition_sizes = Counter(
        pid for pid, in joined_df.select(F.spark_partition_id()).collect()
    )
    assert sum(partition_sizes.values()) == 600
    assert max(partition_sizes.values()) < 150


def test_lookup_join_broadcasts_only_small_tables(spark, as_if_large, skewed):
    for keys, is_salted in (([0], False), ([0, 5], True)):
        joined_df = lookup_join(
            skewed, table(spark, "key bigint", zip(keys)), ["key"], "inner", ["id"]
        )
        assert ("_salt" in joined_df._jdf.queryExecution().toString()) == is_salted
        assert joined_df.count() == skewed.filter(F.col("key").isin(keys)).count()


@pytest.mark.parametrize("descending", [False, True])
def test_sliced_running_sums_and_lags_match_window_functions(
    as_if_large, skewed, descending
):
    df = skewed.dropna()
    sliced_df = slice_hot_groups(df, ["key"], ["id"])
    assert (
        sliced_df.groupBy("key", SLICE_COLUMN).count().agg(F.max("count")).first()[0]
        < 30
    )

    value = F.col("id")
    window = Window.partitionBy("key").orderBy(value.desc() if descending else value)
    assert_same_rows(
        with_running_sums_and_lags(
            sliced_df, ["key"], ["id"], {"sum": value}, {"last": value}, descending
        ).drop(SLICE_COLUMN),
        df.select("key", "id").withColumns(
            {
                "sum": F.sum(value).over(window) - value,
                "last": F.lag(value).over(window),
            }
        ),
    )


@pytest.mark.parametrize("count", [2000, 4000])
def test_in_place_slice_size_is_bounded_for_sparse_keys(spark, configure, count):
    configure(ROWS_PER_SLICE_CONF[0], 100)
    configure("spark.sql.shuffle.partitions", 64)
    numbers = [
        None,
        None,
        -(2**63),
        2**63 - 1,
        *((n // 2) ** 5 for n in range(count - 4)),
    ]
    df = table(spark, "number bigint", [(number,) for number in numbers]).repartition(5)
    sorted_rows = (
        slice_by_range(df, ["number"], in_place=True).orderBy("number").collect()
    )

    slice_ids = [row[SLICE_COLUMN] for row in sorted_rows]
    assert slice_ids == sorted(slice_ids) and len(slice_ids) == count
    assert len(set(sorted_rows)) == len(set(numbers))
    assert max(Counter(slice_ids).values()) <= 110


def test_results_are_deterministic_after_shuffle_output_loss(
    spark, as_if_large, skewed
):
    joined_df = salted_join(
        skewed, skewed.groupBy("key").count(), ["key"], "left", ["id"]
    )
    indexed_df = with_shuffled_index(joined_df, "position", ["id"])
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    tracker = spark_env.mapOutputTracker()
    server_id = spark_env.blockManager().shuffleServerId()

    def get_shuffle_ids() -> set[int]:
        return set(map(int, tracker.shuffleStatuses().keySet().mkString(" ").split()))

    existing_shuffle_ids = get_shuffle_ids()
    expected = indexed_df.collect()
    new_shuffle_ids = get_shuffle_ids() - existing_shuffle_ids
    for shuffle_id in new_shuffle_ids:
        tracker.unregisterMapOutput(shuffle_id, 0, server_id)
    assert new_shuffle_ids
    assert_same_rows(indexed_df.collect(), expected)


def test_shuffled_index_is_contiguous_with_duplicate_keys(skewed):
    indexed_df = with_shuffled_index(skewed, "position", ["key"])
    assert sorted(row.position for row in indexed_df.collect()) == list(range(600))


def test_connected_components_finds_chain_star_and_pair(spark):
    chain = [f"c{n}" for n in random.Random(0).sample(range(150), 150)]
    star = [f"s{n}" for n in range(60)]
    edges = [
        *zip(chain, chain[1:]),
        *((star[7], node) for node in star if node != star[7]),
        ("x", "y"),
    ]
    groups: dict[str, set[str]] = {}
    components_df = connected_components(table(spark, "a string, b string", edges))
    for row in components_df.collect():
        groups.setdefault(row.component, set()).add(row.node)
    assert sorted(groups.values(), key=len) == [{"x", "y"}, set(star), set(chain)]
    assert all(component in nodes for component, nodes in groups.items())


def test_connected_components_ignores_self_loops_and_null_endpoints(spark):
    edges_df = table(spark, "a long, b long", [(1, 1), (None, 2), (3, None)])
    assert connected_components(edges_df).collect() == []


@pytest.mark.parametrize("items_per_block", [7, 512])
def test_item_pair_counts_match_brute_force(spark, items_per_block):
    rng = random.Random(2)
    items = [f"i{n}" for n in range(38)] + ["I1", "я"]
    baskets = [items] + [rng.sample(items, rng.randint(1, 5)) for _ in range(25_000)]
    entries = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    entries_df = table(spark, "basket int, item string", entries)
    pair_counts_df = count_item_pairs(
        entries_df, "basket", len(items), 600_000, items_per_block
    )
    expected = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    assert_same_rows(
        pair_counts_df, [(*pair, count) for pair, count in expected.items()]
    )


@pytest.mark.parametrize("states_per_block", [1, 10])
def test_markov_chain_matches_analytical_solution(spark, states_per_block):
    # "a" self-loops with probability 1/1000 and transitions to "b" with probability 1/2.
    # "b" converts with probability 1/5; "c" never converts.
    counts = [
        (None, "a", 999),
        ("a", "a", 1),
        ("a", "b", 500),
        ("b", None, 100),
        ("b", "c", 250),
    ]
    transitions_df = table(spark, "origin string, target string, count bigint", counts)
    assert_same_rows(
        solve_chain(transitions_df, states_per_block),
        [
            ("a", 1000, 0.1 / 0.999, 1.75 / 0.999, 1 / 0.999),
            ("b", 500, 0.2, 1.5, 1.0),
            ("c", 250, 0.0, 1.0, 1.0),
        ],
    )


def test_collect_bounded_raises_instead_of_truncating(skewed):
    assert len(collect_bounded(skewed, 600, "rows")) == 600
    with pytest.raises(TooManyRowsError, match="more than 599 rows"):
        collect_bounded(skewed, 599, "rows")
