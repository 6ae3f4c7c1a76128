"""Car recommendations using item-based collaborative filtering on co-views.

A client's affinity for a candidate item is the sum, over the items it has viewed, of the fraction
of their viewers who also viewed the candidate. A small popularity term ranks the items with no
co-views, so that every client gets a full list. Candidates are never pruned before scoring.

Each task ranks one block of the catalog for one shard of the clients, and returns only each
client's top items in that block.
"""

from __future__ import annotations

import datetime
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from leadcast.features.hits import item_hits
from leadcast.features.sessions import current_sessions
from leadcast.functions.metrics import total
from leadcast.operators.cooccurrence import count_item_pairs
from leadcast.session import materialize

ITEMS_PER_BLOCK = 256
VIEWS_PER_SHARD = 20_000

# Added to an item's viewer count to down-weight co-view rates based on very few viewers.
SHRINKAGE = 10
POPULARITY_WEIGHT = 1e-3

_CANDIDATES_SCHEMA = pa.schema(
    {"client_id": pa.string(), "item": pa.string(), "affinity": pa.float64()}
)


def get_client_views(
    sessions: DataFrame, hits: DataFrame, cutoff_date: datetime.date
) -> DataFrame:
    """Return the distinct ``client_id`` and ``item`` pairs from hits before ``cutoff_date``."""
    session_items = item_hits(hits.where(F.col("hit_date") < cutoff_date)).distinct()
    clients = current_sessions(sessions, "client_id").where(
        F.col("client_id").isNotNull()
    )
    return (
        session_items.join(clients, "session_id").select("client_id", "item").distinct()
    )


def recommend(
    views: DataFrame, top_k: int = 10, items_per_block: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """Return the ``top_k`` unviewed items by ``affinity`` for each client in ``views``."""
    views = materialize(views)
    viewer_counts = materialize(
        views.groupBy("item").agg(F.count("*").alias("viewers"))
    )
    item_count, view_count = viewer_counts.agg(F.count("*"), total("viewers")).first()
    block_count = 1 + item_count // items_per_block
    shard_count = 1 + view_count // VIEWS_PER_SHARD

    def group_by_block(links: DataFrame, *keys: str) -> DataFrame:
        block = F.pmod(F.xxhash64("linked"), F.lit(block_count)).alias("block")
        link_list = F.collect_list(F.struct("linked", "affinity")).alias("links")
        return links.groupBy(*keys, block).agg(link_list)

    symmetric_pairs = count_item_pairs(
        views, "client_id", item_count, view_count
    ).selectExpr(
        "stack(2, item_a, item_b, item_b, item_a) AS (item, linked)", "together"
    )
    coview_rate = F.col("together") / (F.col("viewers") + SHRINKAGE)
    links = group_by_block(
        symmetric_pairs.join(viewer_counts, "item").withColumn("affinity", coview_rate),
        "item",
    )
    popularity_score = F.col("viewers") * (POPULARITY_WEIGHT / max(view_count, 1))
    popularity = group_by_block(
        viewer_counts.select(
            F.col("item").alias("linked"), popularity_score.alias("affinity")
        )
    )

    def explode_range(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(n - 1)))

    sharded_views = views.withColumn(
        "shard", F.pmod(F.xxhash64("client_id"), F.lit(shard_count))
    )
    shard_links = sharded_views.select("shard", "item").distinct().join(links, "item")
    replicated_popularity = popularity.withColumn("shard", explode_range(shard_count))
    block_links = shard_links.unionByName(
        replicated_popularity, allowMissingColumns=True
    )
    replicated_views = sharded_views.withColumn("block", explode_range(block_count))
    # Re-alias the columns to avoid ambiguous references, since both cogroup sides share lineage.
    block_links = block_links.toDF(*block_links.columns)
    cogrouped = replicated_views.groupBy("shard", "block").cogroup(
        block_links.groupBy("shard", "block")
    )

    rank_window = Window.partitionBy("client_id").orderBy(F.desc("affinity"), "item")
    return (
        cogrouped.applyInArrow(
            _make_block_ranker(top_k), from_arrow_schema(_CANDIDATES_SCHEMA)
        )
        .select(
            "client_id",
            F.row_number().over(rank_window).alias("item_rank"),
            "item",
            "affinity",
        )
        .where(F.col("item_rank") <= top_k)
    )


def _make_block_ranker(top_k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def rank_block(views: pa.Table, block_links: pa.Table) -> pa.Table:
        """Return each client's top unviewed items in one block.

        ``block_links`` holds each viewed item's affinities to the items in the block. Its row with
        a null ``item`` holds the popularity scores.
        """
        if not len(views) or not len(block_links):
            return _CANDIDATES_SCHEMA.empty_table()
        link_lists = block_links["links"].combine_chunks()
        linked_items, weights = link_lists.flatten().flatten()
        items = linked_items.unique().sort()
        # The extra all-zero row is used for viewed items that have no links into the block.
        matrix = np.zeros((len(block_links) + 1, len(items)))
        matrix[pc.list_parent_indices(link_lists), pc.index_in(linked_items, items)] = (
            weights
        )

        views = views.sort_by([("client_id", "ascending"), ("item", "ascending")])
        clients = views["client_id"].combine_chunks().dictionary_encode()
        client_codes = clients.indices.to_numpy()
        row_idx = pc.index_in(views["item"], block_links["item"]).fill_null(
            len(block_links)
        )
        affinity = np.add.reduceat(
            matrix[row_idx], np.flatnonzero(np.diff(client_codes, prepend=-1))
        )
        affinity += matrix[pc.index(block_links["item"].is_null(), True).as_py()]
        viewed_idx = pc.index_in(views["item"], items)
        affinity[
            client_codes[viewed_idx.is_valid()], viewed_idx.drop_null().to_numpy()
        ] = -np.inf

        top_idx = np.argsort(-affinity, axis=1, kind="stable")[:, :top_k]
        client_idx, rank = np.nonzero(
            np.isfinite(np.take_along_axis(affinity, top_idx, axis=1))
        )
        item_idx = top_idx[client_idx, rank]
        columns = [
            clients.dictionary.take(client_idx),
            items.take(item_idx),
            affinity[client_idx, item_idx],
        ]
        return pa.table(columns, schema=_CANDIDATES_SCHEMA)

    return rank_block
