from __future__ import annotations

import datetime
import json
from unittest.mock import Mock

import pyarrow as pa
import pytest

from leadcast import schemas
from leadcast.features.vocabulary import Feature
from leadcast.models.store import save_model
from leadcast.models.trees import Split, Tree, TreeModel
from leadcast.plans import csv_pair, daily, queries, upserts
from leadcast.plans.queries import RUN_TIME
from leadcast.sinks.prediction_log import open_log
from leadcast.sinks.predictions import read_csv, read_daily_json
from leadcast.sql_twins import load_sql
from tests.support import (
    TARGET_ACTION,
    assert_same_rows,
    data_dir,
    make_daily_file,
    files_table,
    hit,
    hits_table,
    july_date,
    sessions_table,
    run_duckdb_query,
    table,
    to_sorted_tuples,
    write_files,
)


@pytest.fixture
def supplied() -> str:
    return data_dir("sf0.01")


@pytest.fixture
def mail_model(spark, tmp_path) -> str:
    """Return the path of a saved model that predicts 1 iff the "mail" source rate is above 0."""
    mail_feature = Feature("source", "mail")
    model = TreeModel(
        (mail_feature,), (Tree(0, (Split(mail_feature, border=0.0),), (-1.0, 1.0)),)
    )
    save_model(spark, model, {}, str(tmp_path / "models"))
    return str(tmp_path / "models")


def assert_appended(log_df, folder: str, expected_entries: list[tuple]) -> None:
    existing_rows = to_sorted_tuples(run_duckdb_query("FROM prediction_log", folder))
    rows = to_sorted_tuples(log_df)
    assert rows[: len(existing_rows)] == existing_rows
    appended_rows = rows[len(existing_rows) :]
    assert [row[0] - existing_rows[-1][0] for row in appended_rows] == list(
        range(1, len(expected_entries) + 1)
    )
    assert_same_rows(
        [row[1:] for row in appended_rows],
        [(*entry, RUN_TIME) for entry in expected_entries],
    )


def test_new_log_contains_latest_predictions(spark, supplied):
    log_df = queries.sink_table(spark, supplied)
    assert_same_rows(
        log_df.drop("id"), run_duckdb_query(load_sql("stamp_predictions"), supplied)
    )
    assert_same_rows(log_df.select("id"), zip(range(1, log_df.count() + 1)))


def test_sources_are_pruned_per_date_and_rerun_overwrites_only_its_dates(
    spark, mail_model, tmp_path
):
    sessions = [{"session_id": "a"}, {"session_id": "b"}]
    mail_hits = [hit("a", "mail", converts=True), hit("orphan", "mail", converts=True)]
    initial_files = [
        make_daily_file("sessions", 1, sessions),
        make_daily_file("hits", 1, mail_hits[:1]),
        make_daily_file("hits", 1, mail_hits[1:], folder="b"),
        make_daily_file("sessions", 2, sessions[:1]),
        make_daily_file("hits", 2, mail_hits[:1]),
        make_daily_file("sessions", 3, sessions),
        make_daily_file("hits", 4, mail_hits),
    ]
    expected = [(july_date(1), "a", 1), (july_date(1), "b", 0), (july_date(2), "a", 0)]

    def run(name: str, files: list):
        output_dir = str(tmp_path / "out")
        drop_dir = write_files(tmp_path / name, files)
        daily.score_files_to_json(
            spark, drop_dir, output_dir, str(tmp_path / "quarantine"), mail_model
        )
        return read_daily_json(spark, output_dir)

    assert_same_rows(
        run("first", initial_files), [*expected, (july_date(3), None, None)]
    )
    late_files = [
        make_daily_file("sessions", 3, sessions[:1]),
        make_daily_file("hits", 3, mail_hits),
    ]
    assert_same_rows(run("late", late_files), [*expected, (july_date(3), "a", 1)])


def test_ingest_quarantines_rejects_and_rerun_overwrites_partition(spark, tmp_path):
    def run(files: list):
        quarantine_dir = str(tmp_path / "quarantine")
        ingested_df = daily.ingest(
            spark,
            files_table(spark, files),
            "hits",
            str(tmp_path / "hits"),
            quarantine_dir,
        )
        rejects_df = spark.read.parquet(quarantine_dir).select("batch_date", "reason")
        return to_sorted_tuples(
            ingested_df.select("batch_date", "session_id")
        ), to_sorted_tuples(rejects_df)

    # The second file is deliberately truncated.
    truncated_file = make_daily_file("hits", 2, [])[0], '{"2024-07-02": [{"sess'
    missing_id_reject = (july_date(1), "record without session_id")
    assert run([make_daily_file("hits", 1, [hit("a"), {}]), truncated_file]) == (
        [(july_date(1), "a")],
        [missing_id_reject, (july_date(2), "not one complete JSON object")],
    )
    assert run([make_daily_file("hits", 2, [hit("b")])]) == (
        [(july_date(1), "a"), (july_date(2), "b")],
        [missing_id_reject],
    )


def test_session_and_hit_rejects_share_quarantine(spark, tmp_path):
    kinds = ("sessions", "hits")
    quarantine_dir = str(tmp_path / "quarantine")
    files = files_table(spark, [make_daily_file(kind, 1, [{}]) for kind in kinds])
    for kind in kinds:
        daily.ingest(spark, files, kind, str(tmp_path / kind), quarantine_dir)
    assert_same_rows(spark.read.parquet(quarantine_dir).select("file_kind"), zip(kinds))


def test_csv_job_resumes_after_last_completed_stage(
    spark, mail_model, tmp_path, monkeypatch
):
    sessions_csv = tmp_path / "sessions.csv"
    hits_csv = tmp_path / "hits.csv"
    sessions_csv.write_text(
        "\n".join(f"{n},{session_id}" + "," * 17 for n, session_id in enumerate("aab"))
    )
    hits_csv.write_text(
        "\n".join(
            f"1,{session_id},,,,,,x?utm_source=mail,,{TARGET_ACTION},,"
            for session_id in "az"
        )
    )
    staging_dir = str(tmp_path / "staging")
    log_dir = str(tmp_path / "log")

    def run(run_time: datetime.datetime, *failing_steps: str) -> list[tuple]:
        with monkeypatch.context() as patch:
            for step in failing_steps:
                patch.setattr(csv_pair, step, Mock(side_effect=InterruptedError(step)))
            csv_pair.csv_to_log(
                spark,
                str(sessions_csv),
                str(hits_csv),
                staging_dir,
                log_dir,
                run_time,
                mail_model,
            )
        return to_sorted_tuples(
            open_log(spark, log_dir).read().select("session_id", "prediction")
        )

    steps = ["hit_features", "features_from_stored", "score_features", "write_csv"]
    for i, failing_step in enumerate(steps[1:]):
        with pytest.raises(InterruptedError, match=failing_step):
            run(RUN_TIME, *steps[:i], failing_step)
    assert run(RUN_TIME, *steps[:3]) == run(RUN_TIME, *steps) == [("a", 1), ("b", 0)]
    assert_same_rows(read_csv(spark, staging_dir), [("a", 1), ("a", 1), ("b", 0)])

    hits_csv.write_text("")
    assert run(RUN_TIME.replace(day=2)) == [("a", 0), ("a", 1), ("b", 0), ("b", 0)]


def test_session_merge_is_order_independent(spark, tmp_path):
    history_df = sessions_table(
        spark, [{"session_id": s, "geo_city": c} for s, c in ("a0", "a1", "b1")]
    )
    files_by_day = {
        1: [
            make_daily_file(
                "sessions",
                1,
                [{"session_id": s, "geo_city": "early"} for s in "bc"],
                "z",
            )
        ],
        2: [
            make_daily_file(
                "sessions",
                2,
                [{"session_id": "b", "geo_city": "x"}, {"session_id": "b"}],
                "b",
            ),
            make_daily_file(
                "sessions", 2, [{}, {}, {"session_id": "b", "geo_city": "y"}], "a"
            ),
        ],
    }
    for day in (2, 1, 2):
        output_dirs = str(tmp_path / "table"), str(tmp_path / "quarantine")
        merged_df = upserts.merge_daily_sessions(
            history_df, files_table(spark, files_by_day[day]), *output_dirs
        )
    assert_same_rows(
        merged_df.select("session_id", "geo_city", "batch_date", "change_kind"),
        [
            ("a", "1", None, "kept"),
            ("b", None, july_date(2), "updated"),
            ("c", "early", july_date(1), "inserted"),
        ],
    )


def test_feature_refresh_restores_pruned_source_and_is_idempotent(spark, tmp_path):
    history_df = hits_table(spark, [hit("old", "mail", converts=True)])
    hits_by_day = {1: [hit("new", "mail", converts=True)], 2: [hit("old", "mail")]}

    def refresh_mail_rates(*days: int):
        files = files_table(
            spark, [make_daily_file("hits", day, hits_by_day[day]) for day in days]
        )
        output_dirs = str(tmp_path / "table"), str(tmp_path / "quarantine")
        features = upserts.refresh_hit_features(history_df, files, *output_dirs)
        return to_sorted_tuples(
            features.filter("feature_name = 'mail'").select("session_id", "rate")
        )

    assert refresh_mail_rates(2) == []
    assert refresh_mail_rates(1, 2) == [("new", 1.0), ("old", 0.5)]
    assert refresh_mail_rates(1, 2) == [("new", 1.0), ("old", 0.5)]


def test_prediction_upsert_is_idempotent_and_preserves_newer_rows(
    spark, mail_model, tmp_path
):
    earlier_time = RUN_TIME.replace(month=7)
    rows = [
        (1, "a", 0, earlier_time),
        (2, "a", 1, earlier_time),
        (3, "a", None, RUN_TIME),
        (4, "b", 1, RUN_TIME),
    ]
    sessions = [{"session_id": session_id} for session_id in "abc"]
    files = files_table(
        spark,
        [
            make_daily_file("sessions", 1, sessions),
            make_daily_file("hits", 1, sessions),
        ],
    )
    output_dirs = str(tmp_path / "table"), str(tmp_path / "quarantine")
    for _ in range(2):
        log_df = table(spark, schemas.PREDICTION_LOG_SCHEMA, rows)
        assert_same_rows(
            upserts.upsert_predictions(
                log_df, files, *output_dirs, RUN_TIME, mail_model
            ),
            [("a", 0, RUN_TIME, 1), ("b", 1, RUN_TIME, None), ("c", 0, RUN_TIME, None)],
        )
