"""Client reports: cohort retention, time to conversion and identity resolution."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from leadcast.features.sessions import client_visits
from leadcast.operators.bounded import (
    MAX_CALENDAR_DAYS,
    collect_bounded,
    create_local_table,
)
from leadcast.operators.components import connected_components
from leadcast.operators.skew import salted_join
from leadcast.schemas import BIGINT, DOUBLE, INT, build_schema
from leadcast.session import materialize

SURVIVAL_SCHEMA = build_schema(
    day_no=INT, at_risk=BIGINT, converted=BIGINT, censored=BIGINT, survival=DOUBLE
)


def cohort_retention(sessions: DataFrame, hits: DataFrame) -> DataFrame:
    """Count active and converting clients per week, in cohorts defined by week of first visit.

    Weeks start on Monday. Both windows run over one row per week, even for high-volume clients.
    """
    first_week = F.min("week").over(Window.partitionBy("client_id"))
    week_no = (F.datediff("week", "cohort_week") / 7).cast("int")
    # Every client is active in its cohort's first week, so the maximum equals the cohort size.
    cohort_size = F.max("active_clients").over(Window.partitionBy("cohort_week"))
    return (
        client_visits(sessions, hits)
        .groupBy("client_id", F.trunc("visit_date", "week").alias("week"))
        .agg(F.max("is_action").alias("converts"))
        .withColumn("cohort_week", first_week)
        .groupBy("cohort_week", week_no.alias("week_no"))
        .agg(
            F.count("*").alias("active_clients"),
            F.sum("converts").alias("converting_clients"),
        )
        .withColumn("cohort_size", cohort_size)
        .select(
            "cohort_week",
            "week_no",
            "cohort_size",
            "active_clients",
            "converting_clients",
        )
        .withColumn("retention", F.col("active_clients") / F.col("cohort_size"))
    )


def time_to_conversion(sessions: DataFrame, hits: DataFrame) -> DataFrame:
    """Compute the Kaplan-Meier curve of days from a client's first visit to its first conversion.

    Clients that have not converted are censored on the last day of the data. Spark aggregates the
    clients to daily counts, and the driver computes the cumulative product over that small result.
    """
    day = F.unix_date("visit_date")
    clients = (
        client_visits(sessions, hits)
        .groupBy("client_id")
        .agg(
            F.min(day).alias("first_day"),
            F.max(day).alias("last_day"),
            F.min(F.when(F.col("is_action") == 1, day)).alias("conversion_day"),
        )
    )
    days_to_convert = F.col("conversion_day") - F.col("first_day")
    censored_start_day = F.when(days_to_convert.isNull(), F.col("first_day"))
    daily_counts = clients.groupBy(
        days_to_convert.alias("waited"), censored_start_day.alias("waiting_since")
    ).agg(F.count("*").alias("clients"), F.max("last_day").alias("last_day"))
    rows = collect_bounded(daily_counts, 2 * MAX_CALENDAR_DAYS, "durations")

    last_observed_day = max((row.last_day for row in rows), default=0)
    converted = {row.waited: row.clients for row in rows if row.waited is not None}
    censored = {
        last_observed_day - row.waiting_since: row.clients
        for row in rows
        if row.waited is None
    }
    curve = []
    at_risk = sum(row.clients for row in rows)
    survival = 1.0
    for day_no in sorted(converted.keys() | censored.keys()):
        exit_counts = converted.get(day_no, 0), censored.get(day_no, 0)
        survival *= 1 - exit_counts[0] / at_risk
        curve.append((day_no, at_risk, *exit_counts, survival))
        at_risk -= sum(exit_counts)
    return create_local_table(sessions.sparkSession, curve, SURVIVAL_SCHEMA)


def stitch_client_ids(sessions: DataFrame) -> DataFrame:
    """Group client ids that are linked by a shared visitor number, directly or transitively.

    The visitor number is the ``session_id`` prefix before the first dot; it stays stable when a
    client id is corrupted or reissued. ``sessions`` is not deduplicated. Each client gets its group's
    minimum id as ``person_id``, along with the group's client and distinct session counts.
    """
    identified_sessions = sessions.filter(F.col("client_id").isNotNull())
    visitor = F.substring_index("session_id", ".", 1).alias("visitor")
    visitor_clients = identified_sessions.select(
        visitor, F.col("client_id").alias("a")
    ).distinct()
    # Linking a visitor's clients to the minimum id connects them all with one edge per client.
    min_client_ids = visitor_clients.groupBy("visitor").agg(
        F.min("a").alias("b"), F.count("*").alias("clients")
    )
    edges = salted_join(
        visitor_clients,
        min_client_ids.filter("clients > 1"),
        ["visitor"],
        "inner",
        ["a"],
    )
    components = connected_components(edges.filter("a != b")).withColumnRenamed(
        "node", "client_id"
    )

    # A session's clients share a component, so assigning it to one of them keeps the count exact.
    session_owners = identified_sessions.groupBy("session_id").agg(
        F.min("client_id").alias("client_id")
    )
    clients = materialize(
        session_owners.select("client_id", F.lit(1).alias("sessions"))
        .union(identified_sessions.select("client_id", F.lit(0)))
        .groupBy("client_id")
        .agg(F.sum("sessions").alias("sessions"))
        .join(components, "client_id", "left")
        .withColumn("component", F.coalesce("component", "client_id"))
    )
    persons = clients.groupBy("component").agg(
        F.min("client_id").alias("person_id"),
        F.count("*").alias("group_clients"),
        F.sum("sessions").alias("group_sessions"),
    )
    stitched = salted_join(clients, persons, ["component"], "inner", ["client_id"])
    return stitched.select("client_id", "person_id", "group_clients", "group_sessions")
