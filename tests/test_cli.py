from __future__ import annotations

import json

import pytest

from leadcast.cli import main
from leadcast.registry import discover_queries
from leadcast.sinks.prediction_log import open_log
from leadcast.sinks.predictions import read_csv, read_daily_json
from tests.support import (
    assert_same_rows,
    data_dir,
    make_daily_file,
    hit,
    run_duckdb_query,
    to_sorted_tuples,
    write_files,
)


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to a directory containing the raw sample files."""
    dataset_dir = data_dir("sf0.001")
    write_files(
        tmp_path,
        to_sorted_tuples(
            run_duckdb_query("SELECT file_path, body FROM daily_files", dataset_dir)
        ),
    )
    for kind in ("sessions", "hits"):
        lines = run_duckdb_query(f"FROM {kind}_csv ORDER BY line_no", dataset_dir)[
            "line_text"
        ].to_pylist()
        write_files(tmp_path, [(f"{kind}.csv", "\n".join(lines))])

    def run_command(command: str) -> int:
        return main(
            [
                arg.replace("@", f"{tmp_path}/").replace("DATA", dataset_dir)
                for arg in command.split()
            ]
        )

    return run_command


def test_scoring_commands_produce_consistent_output(spark, run, tmp_path, capsys):
    history_args = "--sessions DATA/sessions.parquet --hits DATA/hits.parquet"
    assert run(f"train {history_args} --models @m --trees 2") == 0
    assert json.loads(capsys.readouterr().out).keys() == {
        "f1_train",
        "f1_test",
        "tree_count",
    }

    export_args = "--sessions-csv @sessions.csv --hits-csv @hits.csv --staging @staging --models @m"
    assert run(f"csv-to-csv {export_args} --output @out") == 0
    assert (
        run(f"csv-to-log {export_args} --log @log --run-time 2024-08-01T03:00+03:00")
        == 0
    )
    assert (
        run(
            "predict --sessions @sessions.csv --hits @hits.csv --models @m --output @out"
        )
        == 0
    )

    csv_df = read_csv(spark, str(tmp_path / "out"))
    assert_same_rows(
        csv_df, spark.read.parquet(str(tmp_path / "out/predictions")).drop("score")
    )
    log_df = (
        open_log(spark, str(tmp_path / "log")).read().filter("date_time = '2024-08-01'")
    )
    assert_same_rows(
        log_df.select("session_id"), csv_df.select("session_id").distinct()
    )


def test_model_trained_on_ingested_tables_scores_with_training_rules(
    spark, run, tmp_path
):
    # Synthetic data: under the default rules, none of these sessions would convert.
    sessions = [{"session_id": str(n)} for n in range(60)]
    hits = [
        hit(str(n), "vk", event_action="call" if n < 30 else "view") for n in range(60)
    ]
    write_files(
        tmp_path,
        [make_daily_file("sessions", 20, sessions), make_daily_file("hits", 20, hits)],
    )
    for kind in ("sessions", "hits"):
        date_args = "--first-date 2024-07-20 --last-date 2024-07-20"
        assert (
            run(
                f"ingest --drop @drop {date_args} --kind {kind} --table @{kind} --quarantine @bad"
            )
            == 0
        )
    table_args = "--sessions @sessions --hits @hits --models @m"
    rules = '{"target_actions":["call"],"denied_sources":[]}'
    assert run(f"train {table_args} --trees 1 --rules {rules}") == 0
    assert run(f"predict {table_args} --output @out") == 0
    predictions_df = spark.read.parquet(str(tmp_path / "out/predictions")).drop("score")
    assert_same_rows(predictions_df, [(str(n), int(n < 30)) for n in range(60)])


def test_watch_output_matches_batch_json(spark, run, tmp_path):
    assert (
        run("json-to-json --drop @drop --output @out --quarantine @bad --models DATA")
        == 0
    )
    assert run("watch --drop @drop --output @job --models DATA") == 0
    batch_df = read_daily_json(spark, str(tmp_path / "out"))
    assert not batch_df.isEmpty()
    assert_same_rows(
        batch_df, read_daily_json(spark, str(tmp_path / "job/predictions"))
    )
    assert run("publish-json --stored @out --output @site") == 0
    date_count = batch_df.select("batch_date").distinct().count()
    assert len(list(tmp_path.glob("site/*.json"))) == date_count


def test_queries_are_listed_and_run_by_name(spark, run, tmp_path, capsys):
    assert run("list") == 0
    query_names = [line.split()[0] for line in capsys.readouterr().out.splitlines()]
    assert query_names == sorted(discover_queries())
    assert run("query --name query_key_variants --data DATA --save-to @out") == 0
    assert spark.read.parquet(str(tmp_path / "out/query_key_variants")).count() == 2


@pytest.mark.parametrize(
    ("command", "written"),
    [
        ("ingest --kind hits --table @t", "t/batch_date=2024-07-01"),
        ("merge-sessions --sessions DATA/sessions.parquet --table @t", "t/*-files-*"),
        (
            "refresh-rates --hits DATA/hits.parquet --table @t --output @o",
            "o/hit_features/*=brand",
        ),
        (
            "json-to-log --log @t --run-time 2024-08-01 --models DATA",
            "t/*-daily-20240801T*",
        ),
    ],
)
def test_commands_write_to_specified_paths(run, tmp_path, command, written):
    assert run(f"{command} --drop @drop/*/*-07-01.json --quarantine @bad") == 0
    assert list(tmp_path.glob(f"{written}/*.parquet"))


@pytest.mark.parametrize(
    ("options", "message"),
    [
        ("--drop @drop --model x", "There is no model 'x'"),
        ("--drop @x", "Path does not exist"),
    ],
)
def test_invalid_arguments_print_error_and_exit_nonzero(run, capsys, options, message):
    assert (
        run(f"json-to-json {options} --output @out --quarantine @bad --models DATA")
        == 1
    )
    assert message in capsys.readouterr().err
