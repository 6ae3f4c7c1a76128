"""Lead scoring report that ranks sessions for follow-up."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadcast.config import CATEGORICALS
from leadcast.features.sessions import client_visits, require_session_inputs
from leadcast.models.scoring import score_features
from leadcast.models.trees import TreeModel
from leadcast.schemas import RATE_LIST_TYPE


def top_leads_per_day(
    sessions: DataFrame, hits: DataFrame, model: TreeModel, count: int = 20
) -> DataFrame:
    """Return each day's highest-scoring sessions that have a client id and did not convert.

    Sessions without a target action have no rate above 0, so URL parsing is skipped. Each task
    emits only its local top ``count`` rows per day, so a high-volume day does not cause skew.
    """
    require_session_inputs(sessions)
    candidates = (
        client_visits(sessions, hits, "visit_number", *CATEGORICALS)
        .filter(F.col("is_action") == 0)
        .withColumn("rates", F.array().cast(RATE_LIST_TYPE))
    )
    rank_window = Window.partitionBy("visit_date").orderBy(
        F.desc("score"), "session_id"
    )
    return (
        score_features(candidates, model)
        .withColumn("lead_rank", F.row_number().over(rank_window))
        .filter(F.col("lead_rank") <= count)
        .select("visit_date", "lead_rank", "session_id", "client_id", "score")
    )
