"""Jobs that deduplicate or join individual rows, however late a duplicate or match arrives.

Without a watermark, a state store would have to keep every row on the executors indefinitely.
These jobs keep rows in date-clustered tables on shared storage instead, and each micro-batch scans
only the dates it contains.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from leadcast import schemas
from leadcast.config import TARGET_ACTIONS
from leadcast.functions import urls
from leadcast.functions.events import filled, is_clock_time, utc_hour
from leadcast.operators.bounded import create_local_table
from leadcast.operators.skew import salted_join
from leadcast.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    STRING,
    TIMESTAMP,
    select_fields,
    build_schema,
)
from leadcast.sinks.batch_table import BatchTable, DateClusteredTable, KeyedTable
from leadcast.streaming.job import StreamJob, first_null_reason, filter_to_batch_dates


class DistinctHits(StreamJob):
    """Deduplicates hits on the ``EVENT`` columns, emitting each event once."""

    EVENT = select_fields(
        schemas.HITS_SCHEMA,
        ["session_id", "hit_date", "hit_number", "hit_page_path", "event_action"],
    )

    @cached_property
    def quarantine(self) -> BatchTable:
        """Hits missing a session ID, date or hit number, with the rejection ``reason``."""
        return self._table(
            "quarantine", build_schema(*schemas.HITS_SCHEMA, reason=STRING)
        )

    @cached_property
    def _events(self) -> DateClusteredTable:
        return self._dated_table("events", self.EVENT, "hit_date")

    def start(self, hits: DataFrame) -> list[StreamingQuery]:
        """Start consuming a stream of hits."""
        validated = hits.withColumn(
            "reason", first_null_reason("session_id", "hit_date", "hit_number")
        )
        return [self._start(validated, self._take)]

    def read(self) -> DataFrame:
        """Return all distinct events processed so far."""
        return self._events.read()

    def _take(self, batch_name: str, hits: DataFrame) -> None:
        dates_df = self._set_aside(batch_name, hits)
        _append_new_rows(
            self._events, batch_name, hits.filter(F.col("reason").isNull()), dates_df
        )

    def _set_aside(self, batch_name: str, hits: DataFrame) -> DataFrame:
        """Quarantine hits that have a ``reason``, and return the ``hit_date`` of the valid hits.

        Every Spark action rereads all columns of a micro-batch, so the dates are collected with an
        ``Observation`` during the write.
        """
        is_valid = F.col("reason").isNull()
        if batch_name in self.quarantine.batches():
            # This batch was written before the job stopped, so there is no write to observe.
            return hits.filter(is_valid).select("hit_date")
        observation = Observation()
        dates_metric = F.collect_set(F.when(is_valid, F.col("hit_date"))).alias("dates")
        self.quarantine.append(
            batch_name, hits.observe(observation, dates_metric).filter(~is_valid)
        )
        rows = [(date,) for date in observation.get["dates"]]
        return create_local_table(
            self.spark, rows, build_schema(hit_date=DATE)
        ).coalesce(1)


class HourlyTraffic(StreamJob):
    """Counts distinct sessions and distinct first visits per UTC hour and medium.

    A session that is resent with a different hour or medium is counted in both groups.
    """

    COUNTS = build_schema(
        hour_start=TIMESTAMP,
        utm_medium=STRING,
        session_count=BIGINT,
        first_visits=BIGINT,
    )
    _COUNTED = build_schema(
        visit_date=DATE,
        hour_start=TIMESTAMP,
        utm_medium=STRING,
        session_id=STRING,
        as_first_visit=BOOLEAN,
    )

    @cached_property
    def quarantine(self) -> BatchTable:
        """Session rows without a valid start date and time, with the rejection ``reason``."""
        return self._table(
            "quarantine", build_schema(*schemas.SESSIONS_SCHEMA, reason=STRING)
        )

    @cached_property
    def _counted(self) -> DateClusteredTable:
        return self._dated_table("counted", self._COUNTED, "visit_date")

    @cached_property
    def _counts(self) -> KeyedTable:
        def sum_counts(df: DataFrame) -> DataFrame:
            sums = (
                F.sum(name).alias(name) for name in ("session_count", "first_visits")
            )
            return df.groupBy("hour_start", "utm_medium").agg(*sums)

        return KeyedTable(self.spark, f"{self.folder}/counts", self.COUNTS, sum_counts)

    def start(self, sessions: DataFrame) -> list[StreamingQuery]:
        """Start consuming a stream of session rows."""
        time_error = F.when(
            ~is_clock_time(F.col("visit_time")), "visit_time is not HH:mm:ss"
        )
        validated = sessions.withColumn(
            "reason", F.coalesce(first_null_reason("visit_date"), time_error)
        )
        return [self._start(validated, self._take)]

    def read(self) -> DataFrame:
        """Return the counts as of the last completed micro-batch."""
        return self._counts.read()

    def _take(self, batch_name: str, sessions: DataFrame) -> None:
        self.quarantine.append(batch_name, sessions.filter(F.col("reason").isNotNull()))
        first_visit_flags = F.when(
            F.col("visit_number") == 1, F.lit([False, True])
        ).otherwise(F.lit([False]))
        candidate_rows = sessions.filter(F.col("reason").isNull()).select(
            "visit_date",
            utc_hour(F.col("visit_date"), F.col("visit_time")).alias("hour_start"),
            filled("utm_medium"),
            "session_id",
            F.explode(first_visit_flags).alias("as_first_visit"),
        )
        new_rows = _append_new_rows(self._counted, batch_name, candidate_rows)
        count_deltas = new_rows.groupBy("hour_start", "utm_medium").agg(
            F.count_if(~F.col("as_first_visit")).alias("session_count"),
            F.count_if("as_first_visit").alias("first_visits"),
        )
        self._counts.upsert(batch_name, count_deltas)


class SessionConversions(StreamJob):
    """Produces leads by joining each target action to the campaign of its session row.

    Rows match if they share a session ID and the action occurs on the visit date or the day after.
    Either side may arrive first, and each duplicate row on either side produces its own leads.
    """

    _ACTIONS = build_schema(
        session_id=STRING,
        visit_date=DATE,
        hit_row_no=BIGINT,
        event_action=STRING,
        item=STRING,
    )
    _CAMPAIGN = select_fields(
        schemas.SESSIONS_SCHEMA, ["utm_source", "utm_medium", "utm_campaign"]
    )
    _VISITS = build_schema(
        *_CAMPAIGN, session_id=STRING, visit_date=DATE, session_row_no=BIGINT
    )
    LEADS = select_fields(
        build_schema(*_ACTIONS, *_CAMPAIGN, session_row_no=BIGINT),
        [
            "hit_row_no",
            "session_row_no",
            "session_id",
            "event_action",
            "item",
            *_CAMPAIGN.names,
        ],
    )

    @cached_property
    def _actions(self) -> DateClusteredTable:
        return self._dated_table("actions", self._ACTIONS, "visit_date")

    @cached_property
    def _visits(self) -> DateClusteredTable:
        return self._dated_table("visits", self._VISITS, "visit_date")

    @cached_property
    def _leads(self) -> BatchTable:
        return self._table("leads", self.LEADS)

    def start(self, sessions: DataFrame, hits: DataFrame) -> list[StreamingQuery]:
        """Start consuming a stream of session rows and a stream of hits."""
        # Explode each action into both possible visit dates to allow an equi-join.
        actions = hits.filter(F.col("event_action").isin(*TARGET_ACTIONS)).select(
            "session_id",
            F.explode(F.array("hit_date", F.date_sub("hit_date", 1))).alias(
                "visit_date"
            ),
            F.col("row_no").alias("hit_row_no"),
            "event_action",
            urls.item(F.col("hit_page_path")).alias("item"),
        )
        visits = sessions.withColumnRenamed("row_no", "session_row_no").select(
            *self._VISITS.names
        )
        combined = actions.unionByName(visits, allowMissingColumns=True)
        return [
            self._start(
                combined.dropna(subset=["session_id", "visit_date"]), self._take
            )
        ]

    def read(self) -> DataFrame:
        """Return all leads produced so far."""
        return self._leads.read()

    def _take(self, batch_name: str, batch_df: DataFrame) -> None:
        is_action = F.col("hit_row_no").isNotNull()
        new_actions = self._actions.append(batch_name, batch_df.filter(is_action))
        new_visits = self._visits.append(batch_name, batch_df.filter(~is_action))
        all_visits = filter_to_batch_dates(
            self._visits.read(), new_actions, "visit_date"
        )
        existing_actions = filter_to_batch_dates(
            self._actions.read(without=batch_name), new_visits, "visit_date"
        )

        def join_visits(actions: DataFrame, visits: DataFrame) -> DataFrame:
            join_keys = ["session_id", "visit_date"]
            return salted_join(
                actions, visits, join_keys, "inner", spread_by=["hit_row_no"]
            )

        leads = join_visits(new_actions, all_visits).union(
            join_visits(existing_actions, new_visits)
        )
        self._leads.append(batch_name, leads)


def _append_new_rows(
    table: DateClusteredTable,
    batch_name: str,
    batch_df: DataFrame,
    dates_df: DataFrame | None = None,
) -> DataFrame:
    """Append and return the distinct rows not already in the table, using null-safe equality.

    Args:
        dates_df: A DataFrame with the same dates as ``batch_df`` that is cheaper to read.
    """
    columns = table.schema.names
    date_source = batch_df if dates_df is None else dates_df
    existing_rows = filter_to_batch_dates(
        table.read(without=batch_name), date_source, table.date_column
    )
    # A single aggregation replaces a distinct and an anti join, and drops duplicates early.
    new_rows = (
        existing_rows.select(*columns, F.lit(False).alias("is_new"))
        .union(batch_df.select(*columns, F.lit(True)))
        .groupBy(*columns)
        .agg(F.bool_and("is_new").alias("is_new"))
        .filter("is_new")
    )
    return table.append(batch_name, new_rows)
