"""Session path analysis, with hits ordered by ``hit_number`` and then ``row_no``."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadcast.config import MISSING
from leadcast.functions import urls
from leadcast.functions.events import action_flag
from leadcast.operators.markov import solve_chain
from leadcast.operators.sequences import (
    SLICE_COLUMN,
    with_running_sums_and_lags,
    slice_hot_groups,
)
from leadcast.session import materialize

HIT_ORDER = ("hit_number", "row_no")

# Path columns in reverse order, starting from the target action.
PATH_STEPS = ("target_action", "last_action", "second_last", "third_last")


def landing_page_report(hits: DataFrame) -> DataFrame:
    """Compute the session count, bounces, conversions and mean depth per landing page.

    A session's depth is its number of distinct hit numbers, and a bounce has depth 1.
    """
    hit_number = F.col("hit_number")
    page = F.coalesce(urls.page(F.col("hit_page_path")), F.lit(MISSING)).alias("page")
    # Pack hit numbers into 64-bit bitmaps, one per row, so most sessions shuffle a single row.
    hit_bitmaps = (
        hits.dropna(subset=["session_id", "hit_number"])
        .groupBy("session_id", F.shiftright(hit_number, 6))
        .agg(
            F.min(F.struct(*HIT_ORDER, page)).alias("first_hit"),
            F.bit_or(F.expr("shiftleft(1L, pmod(hit_number, 64))")).alias("numbers"),
            F.max(action_flag()).alias("is_action"),
        )
    )
    session_stats = hit_bitmaps.groupBy("session_id").agg(
        F.min("first_hit")["page"].alias("landing_page"),
        F.sum(F.bit_count("numbers")).alias("depth"),
        F.max("is_action").alias("is_action"),
    )
    return session_stats.groupBy("landing_page").agg(
        F.count("*").alias("session_count"),
        F.count_if(F.col("depth") == 1).alias("bounces"),
        F.sum("is_action").alias("conversions"),
        F.avg("depth").alias("mean_depth"),
    )


def paths_to_conversion(hits: DataFrame) -> DataFrame:
    """Count sessions by the path of up to three actions preceding their first target action.

    Consecutive duplicate actions count once. Shorter paths are padded with nulls.
    """
    deduped_hits = _truncate_at_first_conversion(hits).filter(
        ~F.col("event_action").eqNullSafe(F.col("previous_action"))
    )
    # Trimming within slices avoids a shuffle and limits each session to a few rows per slice.
    reverse_window = Window.partitionBy("session_id", SLICE_COLUMN).orderBy(
        *map(F.desc, HIT_ORDER)
    )
    steps = F.sort_array(
        F.collect_list(F.struct(*HIT_ORDER, "event_action")), asc=False
    )
    paths = materialize(
        deduped_hits.withColumn("steps_back", F.row_number().over(reverse_window))
        .filter(F.col("steps_back") <= len(PATH_STEPS))
        .groupBy("session_id")
        .agg(steps["event_action"].alias("steps"), F.max("is_action").alias("converts"))
        .filter(F.col("converts") == 1)
        .groupBy(
            *(
                F.get("steps", offset).alias(name)
                for offset, name in enumerate(PATH_STEPS)
            )
        )
        .agg(F.count("*").alias("session_count"))
    )
    share = F.col("session_count") / paths.agg(F.sum("session_count")).scalar()
    return paths.select(
        *reversed(PATH_STEPS), "session_count", share.alias("session_share")
    )


def action_conversion_odds(hits: DataFrame) -> DataFrame:
    """Estimate the probability of eventually converting from each action, and the expected number
    of steps until conversion or exit, using a Markov chain of the observed transitions.
    """
    target = F.when(F.col("is_action") == 0, F.col("event_action")).alias("target")
    transition_counts = (
        _truncate_at_first_conversion(hits)
        .groupBy(F.col("previous_action").alias("origin"), target)
        .count()
    )
    state_metrics = solve_chain(materialize(transition_counts)).drop("own_visits")
    return state_metrics.withColumnRenamed("state", "event_action")


def _truncate_at_first_conversion(hits: DataFrame) -> DataFrame:
    """Return each session's hits up to and including its first target action, with ``previous_action``."""
    valid_hits = hits.dropna(
        subset=["session_id", "hit_number", "event_action"]
    ).select("session_id", *HIT_ORDER, "event_action", action_flag().alias("is_action"))
    ordered_hits = with_running_sums_and_lags(
        slice_hot_groups(valid_hits, ["session_id"], HIT_ORDER, sized_like=hits),
        ["session_id"],
        HIT_ORDER,
        sums={"earlier_targets": F.col("is_action")},
        previous={"previous_action": F.col("event_action")},
    )
    return ordered_hits.filter(F.col("earlier_targets") == 0)
