"""Feature queries over a data folder. Each takes ``(spark, data_dir)`` and returns a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from leadcast.features import history, hits, rates, sessions, wide
from leadcast.features.vocabulary import index_features
from leadcast.operators.skew import ensure_min_partitions
from leadcast.session import materialize, scratch_folder
from leadcast.sinks.stages import overwrite_table
from leadcast.sources.tables import read_history, read_table

ROW_KEY_COLUMNS = ("row_no", "session_id")


def extract_item_brand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the item (car) and brand from each hit's URL."""
    parsed = hits.with_item_and_brand(read_table(spark, data_dir, "hits"))
    return parsed.select(*ROW_KEY_COLUMNS, "item", "brand")


def extract_utm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the traffic source and medium from each hit's URL."""
    return hits.with_campaign(read_table(spark, data_dir, "hits")).select(
        *ROW_KEY_COLUMNS, *hits.CAMPAIGN_TAGS
    )


def extract_query_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the query parameter keys from each hit's URL."""
    return hits.with_query_keys(read_table(spark, data_dir, "hits")).select(
        *ROW_KEY_COLUMNS, "query_keys"
    )


def query_key_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the hits and sessions for each query parameter key."""
    return hits.query_key_vocabulary(read_table(spark, data_dir, "hits"))


def query_key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the query key variants of each campaign tag."""
    return hits.query_key_variants(read_table(spark, data_dir, "hits"))


def flag_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the hits that are target actions."""
    return hits.flag_actions(read_table(spark, data_dir, "hits")).select(
        *ROW_KEY_COLUMNS, "is_action"
    )


def dedupe_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate hits to one row per event."""
    return hits.dedupe_hits(read_table(spark, data_dir, "hits"))


def session_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's conversion label, hit count and target action count."""
    return hits.session_labels(read_table(spark, data_dir, "hits"))


def source_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's action rate per traffic source, without merging aliases."""
    return _family_rates(spark, data_dir, "source")


def item_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's action rate per item (car)."""
    return _family_rates(spark, data_dir, "item")


def brand_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's action rate per brand, from hits rather than from item rates."""
    return _family_rates(spark, data_dir, "brand")


def merge_source_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute source rates, adding each alias's rate to its canonical source."""
    return rates.source_rates(read_table(spark, data_dir, "hits"))


def prune_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged source rates, excluding sources that rarely convert."""
    return rates.prune_sources(materialize(merge_source_aliases(spark, data_dir)))


def drop_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the merged source rates, excluding denylisted sources."""
    return rates.drop_sources(merge_source_aliases(spark, data_dir))


def hit_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return session labels and source, item and brand rates, partitioned by family."""
    features = rates.hit_features(read_table(spark, data_dir, "hits"))
    return overwrite_table(
        features, scratch_folder(spark, "rates"), "hit_features", "feature_family"
    )


def daily_source_pruning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sources are kept by pruning per day and over the full history."""
    return rates.daily_source_pruning(read_table(spark, data_dir, "hits"))


def pre_action_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each session's source, item and brand hit shares before its first target action."""
    return rates.pre_action_features(read_table(spark, data_dir, "hits"))


def fill_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill null categorical values in the sessions table with ``(none)``."""
    return sessions.fill_categoricals(read_table(spark, data_dir, "sessions"))


def project_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the session columns that can be used as model features."""
    return sessions.project_features(read_table(spark, data_dir, "sessions"))


def attach_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the label for each session row, or null if the session has no hits."""
    sessions_df, hits_df = read_history(spark, data_dir)
    return sessions.attach_label(sessions_df.select(*ROW_KEY_COLUMNS), hits_df)


def densify_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dense brand rates for each session row, ordered by brand name."""
    brand_rates_df = materialize(brand_rates(spark, data_dir))
    sessions_df = read_table(spark, data_dir, "sessions").select(*ROW_KEY_COLUMNS)
    return wide.attach_dense_rates(
        sessions_df, brand_rates_df, index_features(brand_rates_df)
    )


def join_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table by joining sessions with stored hit features."""
    sessions_df = read_table(spark, data_dir, "sessions")
    return sessions.features_from_stored(sessions_df, hit_features(spark, data_dir))


def session_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the feature table directly from raw sessions and hits."""
    return sessions.session_features(*read_history(spark, data_dir))


def enrich_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide session table from stored rates, and describe each of its rate columns."""
    sessions_df = ensure_min_partitions(
        read_table(spark, data_dir, "sessions"), "row_no"
    )
    stored_rates = hit_features(spark, data_dir)
    tables, mapping = wide.write_wide_table(
        sessions_df, stored_rates, scratch_folder(spark, "wide")
    )
    return wide.describe_rate_columns(tables, mapping)


def client_history_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute client history features for each session from earlier days' visits and conversions."""
    outcomes = sessions.session_outcomes(
        *read_history(spark, data_dir), "client_id", "visit_date"
    )
    with_history = history.with_client_history(materialize(outcomes))
    return with_history.select("session_id", *history.HISTORY_FEATURES)


def _family_rates(spark: SparkSession, data_dir: str, family: str) -> DataFrame:
    feature_counts = rates.explode_feature_counts(
        read_table(spark, data_dir, "hits"), families=[family]
    )
    return rates.action_rates(feature_counts)
