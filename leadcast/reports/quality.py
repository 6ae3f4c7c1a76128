"""Data quality checks for the inputs and prediction log, to run before relying on a model or report."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadcast import schemas
from leadcast.config import CATEGORICALS
from leadcast.features.hits import session_labels
from leadcast.features.sessions import current_sessions
from leadcast.functions import urls
from leadcast.functions.events import category_levels, is_clock_time
from leadcast.functions.metrics import stability_index, total
from leadcast.operators.bounded import collect_bounded
from leadcast.operators.skew import lookup_join
from leadcast.schemas import require_columns
from leadcast.session import materialize

CLIENT_ID_PATTERN = r"\A[0-9]+\.[0-9]{10}\z"

# k distinct session sizes require at least k^2/2 hits, so this limit covers 50 trillion hits.
MAX_SESSION_SIZES = 10_000_000


def input_quality_report(sessions: DataFrame, hits: DataFrame) -> DataFrame:
    """Count the rows that fail each of twelve data quality checks. A row can fail several.

    Each table is scanned once. Raises ``SchemaError`` if a column is missing or has the wrong type.
    """
    require_columns(sessions, "sessions", schemas.SESSIONS_SCHEMA)
    require_columns(hits, "hits", schemas.HITS_SCHEMA)

    def count_failures(condition: Column) -> Column:
        return F.count_if(~F.coalesce(condition, F.lit(False)))

    session_checks = {
        "repeated_session_id": F.count("*") - 1,
        "null_visit_date": count_failures(F.col("visit_date").isNotNull()),
        "bad_visit_time": count_failures(is_clock_time(F.col("visit_time"))),
        "bad_visit_number": count_failures(F.col("visit_number") >= 1),
        "bad_client_id": count_failures(F.col("client_id").rlike(CLIENT_ID_PATTERN)),
    }
    has_session_id = F.col("session_id").isNotNull()
    hit_checks = {
        "null_session_id": count_failures(has_session_id),
        "repeated_hit_number": F.when(
            has_session_id & F.col("hit_number").isNotNull(), F.count("*") - 1
        ),
        "null_hit_date": count_failures(F.col("hit_date").isNotNull()),
        "missing_url": count_failures(F.col("hit_page_path") != ""),
        "missing_action": count_failures(F.col("event_action") != ""),
    }
    session_stats = sessions.groupBy("session_id").agg(
        F.count("*").alias("sessions"),
        *(c.alias(name) for name, c in session_checks.items()),
    )
    hit_stats = (
        hits.groupBy("session_id", "hit_number")
        .agg(
            F.count("*").alias("hits"),
            *(c.alias(name) for name, c in hit_checks.items()),
        )
        .groupBy("session_id")
        .agg(*(F.sum(name).alias(name) for name in ("hits", *hit_checks)))
    )

    failures = {
        **{("sessions", name): F.col(name) for name in session_checks},
        ("sessions", "no_hits"): F.when(F.col("hits").isNull(), F.col("sessions")),
        **{("hits", name): F.col(name) for name in hit_checks},
        ("hits", "orphan"): F.when(
            has_session_id & F.col("sessions").isNull(), F.col("hits")
        ),
    }
    report_rows = [
        F.struct(
            F.lit(table).alias("table_name"),
            F.lit(check).alias("check_name"),
            total(failure_count).alias("failed_rows"),
            total(table).alias("total_rows"),
        )
        for (table, check), failure_count in failures.items()
    ]
    joined_stats = session_stats.join(hit_stats, "session_id", "full")
    return joined_stats.agg(F.array(*report_rows).alias("lines")).select(
        F.inline("lines")
    )


def outlier_sessions(hits: DataFrame, percentile: int = 99) -> DataFrame:
    """Return sessions whose hit count exceeds ``cutoff``, the exact ``percentile`` across sessions.

    Distinct dates and pages are counted only after filtering down to the outliers.
    """
    session_sizes = materialize(session_labels(hits).drop("is_action"))
    histogram = session_sizes.groupBy("hit_count").count()
    size_counts = sorted(collect_bounded(histogram, MAX_SESSION_SIZES, "session sizes"))
    total_hits = sum(size * count for size, count in size_counts)
    cutoff = 0
    remaining_rank = percentile * sum(count for _, count in size_counts)
    for cutoff, count in size_counts:
        remaining_rank -= 100 * count
        if remaining_rank <= 0:
            break

    outliers = session_sizes.filter(F.col("hit_count") > cutoff)
    distinct_counts = (
        lookup_join(
            hits, outliers.select("session_id"), ["session_id"], "left_semi", ["row_no"]
        )
        .groupBy("session_id")
        .agg(
            F.count_distinct("hit_date").alias("date_count"),
            F.count_distinct(urls.page(F.col("hit_page_path"))).alias("page_count"),
        )
    )
    return outliers.join(distinct_counts, "session_id").select(
        "session_id",
        "hit_count",
        "date_count",
        "page_count",
        "action_count",
        (F.col("hit_count") / total_hits).alias("hit_share"),
        F.lit(cutoff).cast("bigint").alias("cutoff"),
    )


def feature_drift(sessions: DataFrame) -> DataFrame:
    """Compute each categorical's population stability index between consecutive calendar months.

    ``level_count`` counts the values seen in either month, and ``new_levels`` those seen only in
    the later one.
    """
    source_month = F.trunc("visit_date", "month").alias("own_month")
    is_current_month = F.col("visit_month") == F.col("own_month")
    current_count = F.col("now")
    previous_count = F.col("before")
    return (
        current_sessions(sessions, "visit_date", *CATEGORICALS)
        .filter(F.col("visit_date").isNotNull())
        .select(source_month, category_levels())
        .groupBy("own_month", "feature_name", "level_value")
        .count()
        # Explode each count into its own month and the next to compare months without a self-join.
        .withColumn(
            "visit_month", F.explode(F.array("own_month", F.add_months("own_month", 1)))
        )
        .groupBy("feature_name", "visit_month", "level_value")
        .agg(
            total(F.when(is_current_month, F.col("count"))).alias("now"),
            total(F.when(~is_current_month, F.col("count"))).alias("before"),
        )
        .groupBy("feature_name", "visit_month")
        .agg(
            F.count("*").alias("level_count"),
            F.count_if(previous_count == 0).alias("new_levels"),
            stability_index(current_count, previous_count).alias("psi"),
            F.least(F.sum(current_count), F.sum(previous_count)).alias("smaller_month"),
        )
        .filter(F.col("smaller_month") > 0)
        .drop("smaller_month")
    )


def prediction_log_audit(sessions: DataFrame, log: DataFrame) -> DataFrame:
    """Count sessions with missing, duplicate or conflicting logged predictions per visit date."""
    log_stats = (
        log.dropna(subset=["session_id", "prediction"])
        .groupBy("session_id")
        .agg(
            F.count("*").alias("entries"),
            (F.min("prediction") != F.max("prediction")).alias("conflicts"),
        )
    )
    return (
        current_sessions(sessions, "visit_date")
        .join(log_stats, "session_id", "left")
        .groupBy("visit_date")
        .agg(
            F.count("*").alias("session_count"),
            total("entries").alias("log_rows"),
            F.count_if(F.col("entries").isNull()).alias("unscored"),
            F.count_if(F.col("entries") > 1).alias("rescored"),
            F.count_if("conflicts").alias("conflicting"),
        )
    )
