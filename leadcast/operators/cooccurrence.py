"""Item co-occurrence counts, computed without enumerating the pairs in each basket.

The counts are ``X.T @ X`` for the basket-item matrix ``X``. Items are hashed into blocks, and each
task multiplies a pair of blocks over a bounded shard of the baskets. Each row holds a basket's items
for a single block, so very large baskets are distributed across many tasks. Tasks emit only
aggregated pair counts.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadcast.operators.skew import task_count
from leadcast.session import materialize

ITEMS_PER_BLOCK = 512
MIN_ENTRIES_PER_TASK = 20_000
MAX_ENTRIES_PER_TASK = 500_000
_BASKETS_PER_PRODUCT = 8_192


def count_item_pairs(
    entries: DataFrame,
    basket_column: str,
    item_count: int,
    entry_count: int,
    items_per_block: int = ITEMS_PER_BLOCK,
) -> DataFrame:
    """Return each co-occurring pair (``item_a`` < ``item_b``) with its basket count as ``together``.

    Args:
        entries: Distinct rows with ``basket_column`` and a string ``item`` column.
        item_count: Approximate number of distinct items, used only to size tasks.
        entry_count: Approximate number of rows in ``entries``, used only to size tasks.
    """
    num_blocks = max(1, math.ceil(item_count / items_per_block))
    num_shards = task_count(
        entries, entry_count, MIN_ENTRIES_PER_TASK, MAX_ENTRIES_PER_TASK
    )

    def multiply_blocks(tile: pa.Table) -> pa.Table:
        def encode_block(block_column: str):
            block_rows = tile.filter(
                pc.field("block") == pc.field(block_column)
            ).sort_by(basket_column)
            item_lists = block_rows["items"].combine_chunks()
            encoded = item_lists.flatten().dictionary_encode()
            rows = pc.list_parent_indices(item_lists).to_numpy()
            columns = encoded.indices.to_numpy()

            def build_dense_batch(start: int) -> np.ndarray:
                batch_size = min(_BASKETS_PER_PRODUCT, len(item_lists) - start)
                batch_slice = slice(*np.searchsorted(rows, [start, start + batch_size]))
                matrix = np.zeros((batch_size, len(encoded.dictionary)), np.float32)
                matrix[rows[batch_slice] - start, columns[batch_slice]] = 1
                return matrix

            return encoded.dictionary, map(
                build_dense_batch, range(0, len(item_lists), _BASKETS_PER_PRODUCT)
            )

        (left_items, left), (right_items, right) = encode_block(
            "left_block"
        ), encode_block("right_block")
        counts = np.zeros((len(left_items), len(right_items)), np.int64)
        for left_batch, right_batch in zip(left, right):
            counts += (left_batch.T @ right_batch).astype(np.int64)
        if tile["left_block"][0] == tile["right_block"][0]:
            counts = np.triu(counts, 1)
        a, b = np.nonzero(counts)
        return pa.table(
            {"a": left_items.take(a), "b": right_items.take(b), "n": counts[a, b]}
        )

    block = F.pmod(F.xxhash64("item"), F.lit(num_blocks)).alias("block")
    basket_blocks = materialize(
        entries.groupBy(basket_column, block).agg(F.collect_list("item").alias("items"))
    )
    block_ids_by_basket = (
        basket_blocks.groupBy(basket_column)
        .agg(
            F.collect_list("block").alias("partners"),
            F.sum(F.size("items")).alias("size"),
        )
        .filter("size > 1")
    )
    tiles = (
        basket_blocks.join(block_ids_by_basket, basket_column)
        # Spread each basket's blocks across partitions before the explode to avoid skew.
        .repartition(num_shards, basket_column, "block")
        .withColumn("partner", F.explode("partners"))
        .select(
            *basket_blocks.columns,
            F.least("block", "partner").alias("left_block"),
            F.greatest("block", "partner").alias("right_block"),
            F.pmod(F.xxhash64(basket_column), F.lit(num_shards)).alias("shard"),
        )
    )
    return (
        tiles.groupBy("left_block", "right_block", "shard")
        .applyInArrow(multiply_blocks, "a string, b string, n bigint")
        .groupBy(
            F.least("a", "b").alias("item_a"), F.greatest("a", "b").alias("item_b")
        )
        .agg(F.sum("n").alias("together"))
    )
