from __future__ import annotations

import time
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from leadcast import BoostingSettings, save_model
from leadcast.features.vocabulary import Feature
from leadcast.models.drift import DEFAULT_POLICY
from leadcast.models.sampling import ClassSizes
from leadcast.models.trees import Split, Tree, TreeModel
from leadcast.schemas import HITS_SCHEMA
from leadcast.sinks.batch_table import DateClusteredTable
from leadcast.sources.drop_folder import stream_drop_folder
from leadcast.sources.tables import read_table
from leadcast.sql_twins import load_sql
from leadcast.streaming import queries
from leadcast.streaming.aggregates import (
    STATE_STORE_SETTINGS,
    LatestPredictions,
    SessionRates,
)
from leadcast.streaming.backfill import await_all, backfill
from leadcast.streaming.daily_files import DailyScoring
from leadcast.streaming.events import DistinctHits, HourlyTraffic, SessionConversions
from leadcast.streaming.job import StreamJob
from leadcast.streaming.retraining import DriftRetraining
from tests.support import (
    assert_same_rows,
    make_daily_file,
    hit,
    hits_table,
    july_date,
    sessions_table,
    run_duckdb_query,
    write_files,
)

# Job class, input tables, reference SQL query, and filter for the expected quarantined rows.
JOBS = [
    (SessionRates, ["hits"], "stream_session_rates", None),
    (SessionConversions, ["sessions", "hits"], "stream_session_conversions", None),
    (
        LatestPredictions,
        ["prediction_log"],
        "stream_latest_predictions",
        "session_id IS NULL OR prediction IS NULL OR date_time IS NULL",
    ),
    (
        DistinctHits,
        ["hits"],
        "stream_distinct_hits",
        "session_id IS NULL OR hit_date IS NULL OR hit_number IS NULL",
    ),
    (
        HourlyTraffic,
        ["sessions"],
        "stream_hourly_traffic",
        "visit_date IS NULL OR visit_time IS NULL OR visit_time IN ('24:00:00', '9:00', '')",
    ),
]


@pytest.fixture
def stop_after_second_batch(monkeypatch):
    """Fail a job once, after its second micro-batch is written but before Spark commits it."""
    original_start = StreamJob._start
    pending_errors = [InterruptedError("stopped for the test")]

    def start_with_failure(
        job, stream, handle, query_name="main", output_mode="append"
    ):
        def handle_then_fail(batch_id, batch_df):
            handle(batch_id, batch_df)
            if (query_name, batch_id) == ("main", "batch-1") and pending_errors:
                raise pending_errors.pop()

        return original_start(job, stream, handle_then_fail, query_name, output_mode)

    monkeypatch.setattr(StreamJob, "_start", start_with_failure)


def save_stump(spark, models_dir, feature: Feature) -> str:
    model = TreeModel(
        (feature,), (Tree(0, (Split(feature, border=0.0),), (-1.0, 1.0)),)
    )
    save_model(spark, model, {}, str(models_dir))
    return str(models_dir)


@pytest.mark.parametrize(("kind", "tables", "statement", "set_aside"), JOBS)
def test_results_are_unaffected_by_restart_and_arrival_order(
    spark,
    awkward,
    tmp_path,
    configure,
    stop_after_second_batch,
    kind,
    tables,
    statement,
    set_aside,
):
    configure("spark.sql.session.timeZone", "Asia/Kolkata")
    inputs = [read_table(spark, awkward, name) for name in tables]
    shuffled = [
        (df.withColumn("arrival", F.hash(df.columns[0])), "arrival") for df in inputs
    ]

    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        backfill(kind(spark, str(tmp_path)).start, shuffled, str(tmp_path / "landing"))
    job = kind(spark, str(tmp_path))
    backfill(job.start, shuffled, str(tmp_path / "landing"))

    assert_same_rows(job.read(), run_duckdb_query(load_sql(statement), awkward))
    if set_aside:
        assert_same_rows(
            job.quarantine.read().drop("reason"), inputs[0].filter(set_aside)
        )
    assert all(spark.conf.get(name, None) is None for name in STATE_STORE_SETTINGS)


def stream_hits(job: DistinctHits, landing_dir, hits: list[dict]) -> None:
    """Append a batch of hits to the landing directory and wait for the job to process it."""
    hits_table(job.spark, hits).write.parquet(str(landing_dir), mode="append")
    await_all(
        job.start(job.spark.readStream.schema(HITS_SCHEMA).parquet(str(landing_dir)))
    )


def test_hits_batch_is_read_once_per_output_table(spark, tmp_path):
    hits = [
        hit(f"s{n}" if n else None, hit_date=july_date(1 + n % 3)) for n in range(20)
    ]
    hits_table(spark, hits).write.parquet(str(tmp_path / "in"))
    job = DistinctHits(spark, str(tmp_path / "job"))
    (query,) = job.start(
        spark.readStream.schema(HITS_SCHEMA).parquet(str(tmp_path / "in"))
    )
    await_all([query])

    # A micro-batch's input rows are counted once for every action that reads them.
    assert sum(progress.numInputRows for progress in query.recentProgress) == 2 * len(
        hits
    )
    assert (job.read().count(), job.quarantine.read().count()) == (19, 1)


def test_deduplicates_across_empty_invalid_and_partially_written_batches(
    spark, tmp_path, monkeypatch
):
    job = DistinctHits(spark, str(tmp_path / "job"))
    landing_dir = tmp_path / "in"
    first_hit, second_hit, late_hit = (
        {"session_id": "a", "hit_number": 1, "hit_date": july_date(day)}
        for day in (2, 3, 1)
    )
    invalid_hits = [{**first_hit, name: None} for name in first_hit]
    for batch in ([], [first_hit, first_hit], invalid_hits, [first_hit, second_hit]):
        stream_hits(job, landing_dir, batch)

    with monkeypatch.context() as patch:
        patch.setattr(
            DateClusteredTable, "append", Mock(side_effect=InterruptedError("stopped"))
        )
        with pytest.raises(StreamingQueryException, match="stopped"):
            stream_hits(job, landing_dir, [second_hit, late_hit, invalid_hits[0]])
    stream_hits(job, landing_dir, [late_hit, first_hit])

    assert_same_rows(
        job.read(), [("a", july_date(day), 1, None, None) for day in (1, 2, 3)]
    )
    assert job.quarantine.read().count() == 4


def test_late_file_in_drop_folder_rewrites_only_its_date(spark, tmp_path):
    models_dir = save_stump(spark, tmp_path / "models", Feature("source", "mail"))
    job = DailyScoring(spark, str(tmp_path / "job"), models_dir, interval="1 second")
    initial_files = [
        make_daily_file("sessions", day, [{"session_id": "a"}]) for day in (1, 2)
    ]
    initial_files.append(
        make_daily_file("hits", 1, [hit("a", "mail", converts=True), {}])
    )
    (query,) = job.start(
        stream_drop_folder(spark, write_files(tmp_path / "in", initial_files))
    )
    try:
        query.processAllAvailable()
        assert_same_rows(
            job.read(), [(july_date(1), "a", 0), (july_date(2), None, None)]
        )
        other_date_files = set(tmp_path.glob("job/predictions/*07-02.json/*"))

        # A tracker uploads under a hidden name and renames the file when it is complete.
        path, body = make_daily_file(
            "hits", 1, [hit("b", "mail", converts=True)], folder="late"
        )
        write_files(tmp_path / "in", [("drop/late/.upload", body)])
        (tmp_path / "in/drop/late/.upload").rename(tmp_path / "in" / path)
        time.sleep(1)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.read(), [(july_date(1), "a", 1), (july_date(2), None, None)])
    assert set(tmp_path.glob("job/predictions/*07-02.json/*")) == other_date_files
    assert_same_rows(
        job.quarantine.read().select("reason"), [("record without session_id",)]
    )


def test_model_is_replaced_exactly_once_on_drift(
    spark, tmp_path, stop_after_second_batch
):
    def make_traffic(day: int, brand: str, count: int = 90) -> tuple[list, list]:
        ids = [f"{day}.{n}" for n in range(count)]
        hits = [
            hit(sid, item=f"{brand}/x", converts=n % 3 == 0)
            for n, sid in enumerate(ids)
        ]
        return [{"session_id": sid, "geo_city": brand} for sid in ids], hits

    sessions, hits = make_traffic(0, "old")
    history = sessions_table(spark, sessions), hits_table(spark, hits)
    models_dir = save_stump(spark, tmp_path / "models", Feature("brand", "old"))

    def ingest_day(day: int, *traffic_args) -> DriftRetraining:
        sessions, hits = make_traffic(day, *traffic_args)
        drop_dir = write_files(
            tmp_path / "in",
            [
                make_daily_file("sessions", day, sessions),
                make_daily_file("hits", day, hits),
            ],
        )
        settings = BoostingSettings(tree_count=3)
        job = DriftRetraining(
            spark, str(tmp_path / "job"), history, models_dir, settings=settings
        )
        await_all(job.start(stream_drop_folder(spark, drop_dir)))
        return job

    ingest_day(1, "new", 9)
    with pytest.raises(StreamingQueryException, match="stopped for the test"):
        ingest_day(2, "new")
    job = ingest_day(3, "new")

    assert_same_rows(
        job.decisions.read().select(
            "decision_no", "f1", "outcome", "challenger_f1", "model_after"
        ),
        [
            (1, None, "too_few_sessions", None, "last"),
            (2, 0.0, "switched", 1.0, "challenger-batch-1"),
            (3, 1.0, "no_drift", None, "challenger-batch-1"),
        ],
    )
    assert_same_rows(
        job.decisions.read().filter("psi > 0.2").select("most_shifted_input"),
        [("geo_city",)],
    )
    daily_totals_df = job.read().groupBy("batch_date").sum("prediction")
    assert_same_rows(
        daily_totals_df, [(july_date(1), 0), (july_date(2), 30), (july_date(3), 30)]
    )


@pytest.mark.parametrize(("psi", "f1"), [(0.3, 0.9), (0.0, 0.8)])
def test_drift_detection_accounts_for_sample_size(psi, f1):
    assert DEFAULT_POLICY.has_drifted(
        ClassSizes(20_000, 2_000), psi, f1, expected_f1=0.9
    )
    assert not DEFAULT_POLICY.has_drifted(ClassSizes(200, 20), psi, f1, expected_f1=0.9)
