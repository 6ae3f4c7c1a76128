"""First-order Markov chains, estimated from observed paths that end in a win or a loss.

The transition matrix is stored as a DataFrame of square tiles. Blocks of states are eliminated
one at a time (Kleene's algorithm): each iteration updates every tile with the paths that pass
through one more block. Entry (i, j) of the result is the expected number of arrivals at state j
on a path from state i. There is one iteration per block regardless of path length, and because
the algorithm never subtracts, entries for unreachable states stay exactly 0.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadcast.operators.sequences import with_sequential_index
from leadcast.operators.skew import lookup_join
from leadcast.session import materialize

STATES_PER_BLOCK = 256

_TILE_KEYS = ["row_block", "column_block"]


def solve_chain(
    transitions: DataFrame, states_per_block: int = STATES_PER_BLOCK
) -> DataFrame:
    """Compute the win probability and expected visit counts for each state.

    Returns ``state``, ``occurrences``, ``win_probability``, ``expected_moves`` and ``own_visits``.
    ``own_visits`` is the expected number of visits to a state on a path that starts there.

    Args:
        transitions: Materialized transition counts with ``origin``, ``target`` and ``count``. A
            null origin marks the start of a path and a null target marks a win. Visits with no
            outgoing transition count as losses.
    """
    by_target = transitions.filter(F.col("target").isNotNull()).groupBy(
        F.col("target").alias("state")
    )
    states = with_sequential_index(
        by_target.agg(F.sum("count").alias("occurrences")), "state_no", ["state"]
    )
    win_index = states.count()
    num_blocks = win_index // states_per_block + 1

    tiles = materialize(
        _build_tiles(
            _build_transition_matrix(transitions, states, win_index),
            num_blocks,
            states_per_block,
        )
    )
    for block_index in range(num_blocks):
        tiles = materialize(_eliminate_block(tiles, block_index, states_per_block))
    return states.join(
        _compute_row_totals(tiles, win_index, states_per_block), "state_no"
    ).select(
        "state",
        "occurrences",
        F.least("wins", F.lit(1.0)).alias("win_probability"),
        (1 + F.col("arrivals")).alias("expected_moves"),
        (1 + F.col("returns")).alias("own_visits"),
    )


def _build_transition_matrix(
    transitions: DataFrame, states: DataFrame, win_index: int
) -> DataFrame:
    """Return the transition matrix in coordinate format, with an extra absorbing state for wins."""
    origins = states.selectExpr("state AS origin", "state_no AS row_no", "occurrences")
    targets = states.selectExpr("state AS target", "state_no AS column_no")
    outgoing = lookup_join(transitions, origins, ["origin"], "inner", ["target"])
    return lookup_join(outgoing, targets, ["target"], "left", ["origin"]).selectExpr(
        "row_no",
        f"coalesce(column_no, {win_index}) AS column_no",
        "count / occurrences AS share",
    )


def _build_tiles(entries: DataFrame, num_blocks: int, block_size: int) -> DataFrame:
    def to_dense_tile(group: pa.Table) -> pa.Table:
        tile = np.zeros((block_size, block_size))
        indices = tuple(
            group[name].to_numpy() % block_size for name in ("row_no", "column_no")
        )
        np.add.at(tile, indices, group["share"].to_numpy())
        return group.select(_TILE_KEYS)[:1].append_column("tile", [[tile.tobytes()]])

    # Empty tiles can become nonzero during elimination, so add a zero entry to ensure each exists.
    zero_entries = entries.sparkSession.range(num_blocks**2).selectExpr(
        f"id DIV {num_blocks} * {block_size}", f"id % {num_blocks} * {block_size}", "0D"
    )
    return (
        entries.union(zero_entries)
        .selectExpr(
            "*",
            f"row_no DIV {block_size} AS row_block",
            f"column_no DIV {block_size} AS column_block",
        )
        .groupBy(*_TILE_KEYS)
        .applyInArrow(to_dense_tile, "row_block long, column_block long, tile binary")
    )


def _eliminate_block(tiles: DataFrame, block_index: int, block_size: int) -> DataFrame:
    """Update each tile with the paths that pass through the given block of states."""

    def deserialize_tile(serialized: pa.Scalar) -> np.ndarray:
        return np.frombuffer(serialized.as_py()).reshape(block_size, block_size)

    @F.arrow_udf("binary")
    def compute_closure(diagonal_tile: pa.Array) -> pa.Array:
        # Sum I + A + A^2 + ... by repeated squaring. Each iteration doubles the path length
        # covered, until the probability of staying inside the block is negligible.
        series_sum = np.eye(block_size)
        power = deserialize_tile(diagonal_tile[0])
        for _ in range(64):
            if power.max() < 1e-30:
                break
            series_sum = series_sum + series_sum @ power
            power = power @ power
        return pa.array([series_sum.tobytes()])

    @F.arrow_udf("binary")
    def update_tiles(
        current: pa.Array, incoming: pa.Array, closure: pa.Array, outgoing: pa.Array
    ) -> pa.Array:
        operands = (
            map(deserialize_tile, row)
            for row in zip(current, incoming, closure, outgoing)
        )
        return pa.array([(a + b @ c @ d).tobytes() for a, b, c, d in operands])

    incoming = tiles.filter(F.col("column_block") == block_index).selectExpr(
        "row_block", "tile AS `into`"
    )
    outgoing = tiles.filter(F.col("row_block") == block_index).selectExpr(
        "column_block", "tile AS onward"
    )
    (closure,) = (
        outgoing.filter(F.col("column_block") == block_index)
        .select(compute_closure("onward"))
        .first()
    )
    # Force sort-merge joins: all-zero tiles are tiny on disk, so Spark could underestimate their
    # size and broadcast them.
    joined = tiles.join(incoming.hint("merge"), "row_block").join(
        outgoing.hint("merge"), "column_block"
    )
    return joined.select(
        *_TILE_KEYS,
        update_tiles("tile", "into", F.lit(closure), "onward").alias("tile"),
    )


def _compute_row_totals(tiles: DataFrame, win_index: int, block_size: int) -> DataFrame:
    """Sum each start state's expected ``wins``, non-win ``arrivals`` and ``returns`` to itself."""

    def summarize_tile(group: pa.Table) -> pa.Table:
        (record,) = group.to_pylist()
        tile = np.frombuffer(record["tile"]).reshape(block_size, block_size)
        row_indices, column_indices = (
            record[name] * block_size + np.arange(block_size) for name in _TILE_KEYS
        )
        return pa.table(
            {
                "state_no": row_indices,
                "wins": tile @ (column_indices == win_index),
                "arrivals": tile @ (column_indices != win_index),
                "returns": tile.diagonal() * (row_indices == column_indices),
            }
        )

    schema = "state_no long, wins double, arrivals double, returns double"
    partial_sums = tiles.groupBy(*_TILE_KEYS).applyInArrow(summarize_tile, schema)
    return partial_sums.groupBy("state_no").agg(
        *(F.sum(name).alias(name) for name in partial_sums.columns[1:])
    )
