"""Models that predict conversion at the start of a visit, with out-of-time validation.

A session's own hits are used only to derive its label, so unlike the rate-based classifier,
these models measure true predictive performance.
"""

from __future__ import annotations

import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadcast.config import CATEGORICALS
from leadcast.features.history import HISTORY_FEATURES, with_client_history
from leadcast.features.hits import session_labels
from leadcast.features.sessions import current_sessions, labelled_sessions
from leadcast.functions.events import category_levels
from leadcast.functions.metrics import sigmoid, total
from leadcast.models.boosting import DEFAULT_SETTINGS, BoostingSettings
from leadcast.models.encoding import smoothed_rate
from leadcast.models.scoring import score_features
from leadcast.models.store import validate_model_name, save_model
from leadcast.models.training import NUMERIC_FEATURES, fit_best
from leadcast.operators.bounded import (
    MAX_CALENDAR_DAYS,
    collect_bounded,
    create_local_table,
)
from leadcast.operators.skew import lookup_join
from leadcast.schemas import BIGINT, DATE, DOUBLE, build_schema
from leadcast.session import materialize

VISIT_START_MODEL = "visit_start"


def train_at_visit_start(
    sessions: DataFrame,
    hits: DataFrame,
    test_start_date: datetime.date,
    model_dir: str,
    model_name: str = VISIT_START_MODEL,
    settings: BoostingSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Train and save boosted trees on the sessions before ``test_start_date``, and score the rest.

    Features are session attributes and client history. Encodings and the tree count are learned
    from the training period only. Returns ``is_action``, ``probability`` and ``prediction`` for
    each test session.
    """
    validate_model_name(model_name)
    columns = ("row_no", "client_id", "visit_date", *NUMERIC_FEATURES, *CATEGORICALS)
    labels = session_labels(hits).select("session_id", "is_action")
    # Sessions without hits have no label to train on, but still count towards client history.
    visits = materialize(
        current_sessions(sessions, *columns).join(labels, "session_id", "left")
    )
    df = materialize(
        with_client_history(visits).dropna(subset=["is_action", "visit_date"])
    )

    train = df.filter(F.col("visit_date") < test_start_date)
    result = fit_best(train, (*NUMERIC_FEATURES, *HISTORY_FEATURES), settings=settings)
    save_model(df.sparkSession, result.model, result.scores, model_dir, model_name)

    probability = sigmoid(F.col("score"))
    return score_features(
        df.filter(F.col("visit_date") >= test_start_date), result.model
    ).select(
        "session_id",
        "is_action",
        probability.alias("probability"),
        (probability > 0.5).cast("int").alias("prediction"),
    )


def run_monthly_backtest(
    sessions: DataFrame, hits: DataFrame, smoothing: float = 100.0
) -> DataFrame:
    """Score each month with a model trained on all earlier months, if they contain both classes.

    The model is naive Bayes with equal class priors, over the categoricals and the log2-bucketed
    visit number. It needs only counts, so every month's model comes from running sums over a
    single aggregation and no month is read twice.
    """
    labelled = labelled_sessions(
        sessions, hits, "visit_date", "visit_number", *CATEGORICALS
    )
    df = materialize(
        labelled.dropna(subset=["visit_date"]).withColumns(
            {
                "visit_month": F.trunc("visit_date", "month"),
                "visit_band": F.floor(F.log2("visit_number")).cast("string"),
            }
        )
    )
    months = F.broadcast(_get_training_periods(df))
    base_columns = ["session_id", "visit_month", "is_action"]
    levels = df.select(*base_columns, category_levels((*CATEGORICALS, "visit_band")))

    level_keys = ["feature_name", "level_value"]
    month_window = Window.partitionBy(*level_keys).orderBy("visit_month")
    train_positives, train_rows = (
        F.sum(column).over(month_window.rowsBetween(Window.unboundedPreceding, -1))
        for column in ("positives", "seen")
    )
    rate = smoothed_rate(F.col("positives"), F.col("seen"), F.col("prior"), smoothing)
    evidence_weights = (
        levels.groupBy(*level_keys, "visit_month")
        .agg(F.count("*").alias("seen"), F.sum("is_action").alias("positives"))
        .withColumns({"positives": train_positives, "seen": train_rows})
        .filter(F.col("seen") > 0)
        .join(months, "visit_month")
        # Decimal sums are order-independent, so identical inputs get identical probabilities.
        .withColumn(
            "evidence",
            (_log_odds(rate) - _log_odds(F.col("prior"))).cast("decimal(8, 6)"),
        )
        .select(*level_keys, "visit_month", "evidence")
    )
    test_levels = levels.join(
        months.select("visit_month", "train_sessions"), "visit_month"
    )
    return (
        lookup_join(
            test_levels,
            evidence_weights,
            [*level_keys, "visit_month"],
            "left",
            ["session_id"],
        )
        .groupBy("session_id", "visit_month", "train_sessions", "is_action")
        .agg(sigmoid(total("evidence").cast("double")).alias("probability"))
    )


def _get_training_periods(df: DataFrame) -> DataFrame:
    """Return each scorable month with the row count and conversion rate of all earlier months."""
    monthly_counts = df.groupBy("visit_month").agg(F.count("*"), F.sum("is_action"))
    months = collect_bounded(monthly_counts, MAX_CALENDAR_DAYS, "months")
    periods, train_rows, train_positives = [], 0, 0
    for month, month_rows, month_positives in sorted(months):
        if 0 < train_positives < train_rows:
            periods.append((month, train_rows, train_positives / train_rows))
        train_rows = train_rows + month_rows
        train_positives = train_positives + month_positives
    schema = build_schema(visit_month=DATE, train_sessions=BIGINT, prior=DOUBLE)
    return create_local_table(df.sparkSession, periods, schema)


def _log_odds(probability: Column) -> Column:
    return F.log(probability / (1 - probability))
