"""Action rates: the fraction of a session's hits on a source, item or brand that are target actions.

Rates are stored in long format, one row per session, ``feature_family`` and ``feature_name``. This
keeps the schema fixed and the table sparse regardless of feature cardinality.

A rate above 0 implies that the session has a target action, so rates leak the label. They describe
a completed visit and cannot predict its outcome; see :func:`pre_action_features` for features that
can.

Functions that take a ``scope`` use those columns as additional grouping keys. With
``["batch_date"]``, processing many days in one plan gives the same result as processing each day
separately.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadcast import schemas
from leadcast.config import DEFAULT_RULES, RATE_FAMILIES, FeatureRules
from leadcast.functions import urls
from leadcast.functions.events import action_flag
from leadcast.functions.metrics import ratio
from leadcast.operators.skew import lookup_join, salted_join, task_count
from leadcast.schemas import (
    BIGINT,
    STRING,
    select_fields,
    require_columns,
    build_schema,
)
from leadcast.session import materialize

FEATURE_KEY_COLUMNS = ("feature_family", "feature_name")
LABEL_FAMILY = "label"
ALL_FAMILIES = (*RATE_FAMILIES, LABEL_FAMILY)

COUNTS = build_schema(
    session_id=STRING,
    feature_family=STRING,
    feature_name=STRING,
    hit_count=BIGINT,
    action_count=BIGINT,
)

# Totals are rounded so that floating-point summation order cannot affect the threshold check.
_TOTAL_DECIMALS = 9

# Minimum and maximum hits per task when sorting and counting features.
_HITS_PER_TASK = (20_000, 250_000)


def explode_feature_counts(
    hits: DataFrame,
    rules: FeatureRules = DEFAULT_RULES,
    scope: Sequence[str] = (),
    families: Sequence[str] = RATE_FAMILIES,
) -> DataFrame:
    """Explode hits into one :data:`COUNTS` row per hit and feature.

    In the ``label`` family, every hit has the feature name ``is_action``. Hits with a null
    ``session_id`` are dropped.
    """
    require_columns(
        hits, "hits", select_fields(schemas.HITS_SCHEMA, schemas.HIT_INPUT_COLUMNS)
    )
    url = F.col("hit_page_path")
    name_exprs = {
        "source": urls.source(url),
        "item": F.col("item"),
        "brand": urls.brand(F.col("item")),
        LABEL_FAMILY: F.lit("is_action"),
    }
    return (
        hits.filter(F.col("session_id").isNotNull())
        .withColumns(
            {"item": urls.item(url), "action_count": action_flag(rules).cast("bigint")}
        )
        .select(
            "*",
            F.posexplode(F.array(*(name_exprs[f] for f in families))).alias(
                "place", "name"
            ),
        )
        .filter(F.col("name").isNotNull())
        .select(
            *scope,
            "session_id",
            F.lit(list(families))[F.col("place")].alias("feature_family"),
            F.col("name").alias("feature_name"),
            F.lit(1).cast("bigint").alias("hit_count"),
            "action_count",
        )
    )


def sum_counts(counts: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Sum per-hit or pre-aggregated counts to one row per session and feature."""
    return counts.groupBy(*scope, "session_id", *FEATURE_KEY_COLUMNS).agg(
        F.sum("hit_count").alias("hit_count"),
        F.sum("action_count").alias("action_count"),
    )


def action_rates(
    counts: DataFrame,
    scope: Sequence[str] = (),
    source_aliases: Sequence[tuple[str, str]] = (),
) -> DataFrame:
    """Compute the ``rate`` per session and feature from per-hit or pre-aggregated counts.

    Label rates are 0 or 1. A source alias's rate is added to that of its canonical source, so the
    sum can exceed 1. Each alias is aggregated conditionally within the canonical source's group,
    which avoids a second shuffle.
    """
    name = F.col("feature_name")
    alias_matches = [_is_source() & (name == alias) for alias, _ in source_aliases]
    canonical_names = [
        F.when(cond, canonical)
        for cond, (_, canonical) in zip(alias_matches, source_aliases)
    ]
    not_aliased = ~reduce(operator.or_, alias_matches, F.lit(False))
    partial_rates = [
        ratio(
            *(
                F.sum(F.when(cond, F.col(column)))
                for column in ("action_count", "hit_count")
            )
        )
        for cond in (not_aliased, *alias_matches)
    ]
    merged_name = F.coalesce(*canonical_names, name).alias("feature_name")
    rates = counts.groupBy(*scope, "session_id", "feature_family", merged_name).agg(
        reduce(operator.add, partial_rates).alias("rate")
    )
    is_label = F.col("feature_family") == LABEL_FAMILY
    return rates.withColumn(
        "rate", F.when(is_label, F.signum("rate")).otherwise(F.col("rate"))
    )


def source_rates(
    hits: DataFrame, rules: FeatureRules = DEFAULT_RULES, scope: Sequence[str] = ()
) -> DataFrame:
    """Compute rates for all traffic sources, with aliases merged and nothing pruned or dropped."""
    return action_rates(
        explode_feature_counts(hits, rules, scope, ["source"]),
        scope,
        rules.source_aliases,
    )


def source_totals(rates: DataFrame, scope: Sequence[str] = ()) -> DataFrame:
    """Compute each source's ``session_count`` and the sum of its rates as ``rate_total``."""
    return (
        rates.filter(_is_source())
        .groupBy(*scope, *FEATURE_KEY_COLUMNS)
        .agg(
            F.count("*").alias("session_count"),
            F.round(F.sum("rate"), _TOTAL_DECIMALS).alias("rate_total"),
        )
    )


def prune_sources(
    rates: DataFrame, rules: FeatureRules = DEFAULT_RULES, scope: Sequence[str] = ()
) -> DataFrame:
    """Remove sources whose total is at most ``rules.min_source_total`` from materialized rates."""
    join_keys = [*scope, *FEATURE_KEY_COLUMNS]
    retained_sources = _sources_above_threshold(rates, rules, scope)
    return (
        lookup_join(
            rates,
            retained_sources.withColumn("kept", F.lit(True)),
            join_keys,
            "left",
            ["session_id"],
        )
        .filter(~_is_source() | F.col("kept"))
        .select(*rates.columns)
    )


def drop_sources(rates: DataFrame, rules: FeatureRules = DEFAULT_RULES) -> DataFrame:
    """Remove the sources in ``rules.denied_sources``."""
    return rates.filter(~_is_denied(rules))


def hit_features(hits: DataFrame, rules: FeatureRules = DEFAULT_RULES) -> DataFrame:
    """Compute each session's label and rates, with sources merged and pruned.

    Observed zero rates are included. All families share one scan and one shuffle, so each URL is
    parsed only once.
    """
    return features_from_counts(
        explode_feature_counts(hits, rules, families=ALL_FAMILIES), rules
    )


def features_from_counts(
    counts: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Compute :func:`hit_features` from :data:`COUNTS` rows instead of raw hits."""
    rates = action_rates(counts, source_aliases=rules.source_aliases)
    return prune_sources(materialize(drop_sources(rates, rules)), rules)


def active_rates(
    counts: DataFrame, rules: FeatureRules = DEFAULT_RULES, scope: Sequence[str] = ()
) -> DataFrame:
    """Return the positive rates that remain after pruning, which are all a model needs.

    Only converting sessions have positive rates. This small table is materialized so that
    ``counts`` is computed once for both the source totals and the result.
    """
    rates = action_rates(counts, scope, rules.source_aliases).filter(F.col("rate") > 0)
    return prune_sources(materialize(drop_sources(rates, rules)), rules, scope)


def daily_source_pruning(
    hits: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Report each source's pruning status per ``hit_date`` and over the full history.

    A source that is ``kept_overall`` but ``pruned`` on a date indicates training-serving skew: the
    model was trained on the feature but receives 0 when that date is scored on its own.
    """
    date_scope = ["hit_date"]
    counts = materialize(
        sum_counts(
            explode_feature_counts(hits, rules, date_scope, ["source"]), date_scope
        )
    )
    daily_rates = action_rates(
        counts.filter(F.col("hit_date").isNotNull()), date_scope, rules.source_aliases
    )
    overall_rates = drop_sources(
        action_rates(counts, source_aliases=rules.source_aliases), rules
    )
    retained_sources = _sources_above_threshold(overall_rates, rules, ()).withColumn(
        "kept", F.lit(True)
    )
    status = F.when(_is_denied(rules), "denied").when(
        _is_above_threshold(rules), "kept"
    )
    return (
        source_totals(daily_rates, date_scope)
        .join(retained_sources, list(FEATURE_KEY_COLUMNS), "left")
        .select(
            "hit_date",
            F.col("feature_name").alias("source_name"),
            "session_count",
            "rate_total",
            status.otherwise("pruned").alias("verdict"),
            F.col("kept").isNotNull().alias("kept_overall"),
        )
    )


def pre_action_features(
    hits: DataFrame, rules: FeatureRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each session's hit count and share per feature before its first target action.

    Hits are ordered by ``hit_number``. ``hit_share`` is the feature's ``hit_count`` divided by the
    session's total pre-action hits. Unlike a rate, it uses no data from the conversion or later.
    Sources are not merged, pruned or dropped.

    There are nearly as many count rows as hits, so the number of tasks scales with the hit count.
    """
    join_keys = ["session_id"]
    num_tasks = task_count(hits, hits.count(), *_HITS_PER_TASK)
    valid_hits = hits.filter(
        F.col("session_id").isNotNull() & F.col("hit_number").isNotNull()
    )
    first_targets = (
        valid_hits.filter(F.col("event_action").isin(*rules.target_actions))
        .groupBy("session_id")
        .agg(F.min("hit_number").alias("first_target"))
    )
    exploded = explode_feature_counts(
        valid_hits, rules, ["row_no", "hit_number"], ALL_FAMILIES
    )
    # Use a sort-merge join: with a broadcast, every task needs a hash table that grows with the sessions.
    lookup = first_targets.hint("merge")
    pre_action = salted_join(
        exploded,
        lookup,
        join_keys,
        "left",
        ["row_no"],
        valid_hits,
        tasks=num_tasks,
        keep_salt=True,
    ).filter(
        F.col("first_target").isNull() | (F.col("hit_number") < F.col("first_target"))
    )
    partial_counts = sum_counts(
        pre_action, ["_salt"] if "_salt" in pre_action.columns else []
    )
    counts = materialize(
        sum_counts(
            partial_counts.repartition(num_tasks, *join_keys, *FEATURE_KEY_COLUMNS)
        )
    )

    is_total = F.col("feature_family") == LABEL_FAMILY
    totals = counts.filter(is_total).select(
        "session_id", F.col("hit_count").alias("early_hits")
    )
    hit_share = F.col("hit_count") / F.col("early_hits")
    feature_counts = counts.filter(~is_total)
    return salted_join(
        feature_counts,
        totals.hint("merge"),
        join_keys,
        "inner",
        FEATURE_KEY_COLUMNS,
        tasks=num_tasks,
    ).select(
        "session_id", *FEATURE_KEY_COLUMNS, "hit_count", hit_share.alias("hit_share")
    )


def _sources_above_threshold(
    rates: DataFrame, rules: FeatureRules, scope: Sequence[str]
) -> DataFrame:
    # Zero rates add nothing to a total, and filtering them keeps one-off sources out of the shuffle.
    candidate_rates = (
        rates.filter(F.col("rate") > 0) if rules.min_source_total >= 0 else rates
    )
    return (
        source_totals(candidate_rates, scope)
        .filter(_is_above_threshold(rules))
        .select(*scope, *FEATURE_KEY_COLUMNS)
    )


def _is_source() -> Column:
    return F.col("feature_family") == "source"


def _is_denied(rules: FeatureRules) -> Column:
    return _is_source() & F.col("feature_name").isin(*rules.denied_sources)


def _is_above_threshold(rules: FeatureRules) -> Column:
    return F.col("rate_total") > rules.min_source_total
