"""Column expressions for sessions and hits."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadcast.config import CATEGORICALS, DEFAULT_RULES, MISSING, FeatureRules

_CLOCK_TIME = r"\A(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


def is_target(rules: FeatureRules = DEFAULT_RULES) -> Column:
    """Return whether a hit's ``event_action`` is a target action; false if the action is null."""
    return F.coalesce(F.col("event_action").isin(*rules.target_actions), F.lit(False))


def action_flag(rules: FeatureRules = DEFAULT_RULES) -> Column:
    """Return 1 for a target action and 0 for any other hit."""
    return is_target(rules).cast("int")


def filled(name: str) -> Column:
    """Return the column ``name`` with nulls replaced by ``(none)``."""
    return F.coalesce(F.col(name), F.lit(MISSING)).alias(name)


def category_levels(columns: Sequence[str] = CATEGORICALS) -> Column:
    """Unpivot categorical columns into ``feature_name, level_value`` rows, with nulls filled."""
    pairs = ", ".join(f"'{name}', coalesce({name}, '{MISSING}')" for name in columns)
    return F.expr(f"stack({len(columns)}, {pairs})").alias(
        "feature_name", "level_value"
    )


def is_clock_time(text: Column) -> Column:
    """Return whether a string is exactly ``HH:mm:ss``, from 00:00:00 to 23:59:59; false for null."""
    return F.coalesce(text.rlike(_CLOCK_TIME), F.lit(False))


def utc_hour(date: Column, time_of_day: Column) -> Column:
    """Combine a date and a valid time into an hour-truncated UTC timestamp, in any session time zone."""
    epoch_hours = F.unix_date(date).cast("bigint") * 24 + F.substring(
        time_of_day, 1, 2
    ).try_cast("int")
    return F.timestamp_seconds(epoch_hours * 3600)
