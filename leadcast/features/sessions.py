"""Build the feature table by joining session attributes with labels and action rates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadcast import schemas
from leadcast.config import (
    CATEGORICALS,
    DEFAULT_RULES,
    MISSING,
    RATE_FAMILIES,
    FeatureRules,
)
from leadcast.features.hits import converting_sessions, session_labels
from leadcast.features.rates import (
    FEATURE_KEY_COLUMNS,
    LABEL_FAMILY,
    active_rates,
    explode_feature_counts,
)
from leadcast.features.vocabulary import Feature, filter_features
from leadcast.operators.latest import latest_per_key
from leadcast.operators.skew import salted_join
from leadcast.schemas import select_fields, require_columns

# Client ID and visit timestamp columns, which must not be used as model features.
NON_FEATURE_COLUMNS = ("client_id", "visit_date", "visit_time")


def require_session_inputs(sessions: DataFrame) -> None:
    """Raise ``SchemaError`` unless ``sessions`` has ``session_id`` and all model input columns."""
    require_columns(
        sessions,
        "sessions",
        select_fields(schemas.SESSIONS_SCHEMA, schemas.SESSION_INPUT_COLUMNS),
    )


def fill_categoricals(sessions: DataFrame) -> DataFrame:
    """Fill nulls with ``(none)`` in the categorical columns present in ``sessions``."""
    return sessions.fillna(
        MISSING, [name for name in CATEGORICALS if name in sessions.columns]
    )


def project_features(sessions: DataFrame) -> DataFrame:
    """Fill null categoricals and drop the non-feature columns."""
    require_session_inputs(sessions)
    return fill_categoricals(sessions).drop(*NON_FEATURE_COLUMNS)


def join_on_session(
    sessions: DataFrame, per_session: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``per_session`` to ``sessions`` on ``session_id``, salting to handle skewed IDs."""
    salt_columns = ["row_no"] if "row_no" in sessions.columns else sessions.columns
    added_columns = [name for name in per_session.columns if name != "session_id"]
    joined = salted_join(sessions, per_session, ["session_id"], how, salt_columns)
    return joined.select(*sessions.columns, *added_columns)


def attach_label(
    sessions: DataFrame,
    hits: DataFrame,
    rules: FeatureRules = DEFAULT_RULES,
    how: str = "left",
) -> DataFrame:
    """Add ``is_action``. Sessions without hits get null, or are dropped if ``how="inner"``."""
    return join_on_session(sessions, _labels(hits, rules), how)


def collect_session_rates(rates: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Collect each session's positive rates into a ``rates`` array, sorted by family and name.

    The array has at most one entry per feature, so its length does not grow with the hit count.
    """
    return (
        rates.filter(F.col("feature_family").isin(*RATE_FAMILIES) & (F.col("rate") > 0))
        .groupBy(*scope, "session_id")
        .agg(
            F.sort_array(F.collect_list(F.struct(*FEATURE_KEY_COLUMNS, "rate"))).alias(
                "rates"
            )
        )
    )


def aggregate_session_hits(
    hits: DataFrame,
    rules: FeatureRules = DEFAULT_RULES,
    with_label: bool = True,
    wanted: Sequence[Feature] | None = None,
) -> DataFrame:
    """Aggregate hits into each session's ``is_action`` label and its ``rates``, if any.

    Args:
        with_label: Whether to include the label. If false, only sessions with rates are returned.
        wanted: Keep only the rates of these features, such as those in a model's vocabulary.
    """
    positive_rates = active_rates(explode_feature_counts(hits, rules), rules)
    rates = collect_session_rates(
        positive_rates if wanted is None else filter_features(positive_rates, wanted)
    )
    return (
        _labels(hits, rules).join(rates, "session_id", "left") if with_label else rates
    )


def join_features(sessions: DataFrame, hit_aggregates: DataFrame) -> DataFrame:
    """Join session features with :func:`aggregate_session_hits` output; null ``rates`` become empty."""
    features = join_on_session(project_features(sessions), hit_aggregates)
    return features.withColumn("rates", F.coalesce("rates", F.array()))


def session_features(
    sessions: DataFrame, hits: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Build the feature table: visit number, filled categoricals, ``is_action`` and ``rates``.

    The result has one row per ``sessions`` row. Features absent from ``rates`` have a rate of 0.
    Hits with no matching session produce no row, but still count toward source pruning.
    """
    require_session_inputs(sessions)
    return join_features(sessions, aggregate_session_hits(hits, rules))


def features_from_stored(sessions: DataFrame, hit_features: DataFrame) -> DataFrame:
    """Build the same table as :func:`session_features` from stored ``hit_features`` output."""
    labels = hit_features.filter(F.col("feature_family") == LABEL_FAMILY).select(
        "session_id", F.col("rate").cast("int").alias("is_action")
    )
    return join_features(
        sessions, labels.join(collect_session_rates(hit_features), "session_id", "left")
    )


def split_label(features: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a feature table into inputs and labels, keeping the key columns in both."""
    keys = [name for name in ("row_no", "session_id") if name in features.columns]
    return features.drop("is_action"), features.select(*keys, "is_action")


def current_sessions(sessions: DataFrame, *columns: str) -> DataFrame:
    """Return the given columns from the latest record for each ``session_id``."""
    return latest_per_key(sessions, ["session_id"], ["row_no"], columns)


def labelled_sessions(
    sessions: DataFrame,
    hits: DataFrame,
    *columns: str,
    rules: FeatureRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the latest record per session that has hits, with filled categoricals and ``is_action``."""
    latest_sessions = fill_categoricals(current_sessions(sessions, *columns))
    return latest_sessions.join(_labels(hits, rules), "session_id")


def session_outcomes(
    sessions: DataFrame,
    hits: DataFrame,
    *columns: str,
    rules: FeatureRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the latest record per session, with filled categoricals and ``is_action`` (0 if no hits)."""
    conversions = converting_sessions(hits, rules).withColumn("is_action", F.lit(1))
    latest_sessions = fill_categoricals(current_sessions(sessions, *columns))
    return latest_sessions.join(conversions, "session_id", "left").fillna(
        {"is_action": 0}
    )


def client_visits(
    sessions: DataFrame,
    hits: DataFrame,
    *columns: str,
    rules: FeatureRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the :func:`session_outcomes` rows with a non-null ``client_id`` and ``visit_date``."""
    outcomes = session_outcomes(
        sessions, hits, "client_id", "visit_date", *columns, rules=rules
    )
    return outcomes.dropna(subset=["client_id", "visit_date"])


def _labels(hits: DataFrame, rules: FeatureRules) -> DataFrame:
    return session_labels(hits, rules).select("session_id", "is_action")
