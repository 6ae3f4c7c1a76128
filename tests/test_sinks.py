from __future__ import annotations

import datetime
import json
from functools import partial
from unittest.mock import Mock

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter
from pyspark.sql import functions as F

from leadcast import filesystem, schemas
from leadcast.schemas import BIGINT, STRING, build_schema
from leadcast.session import run_concurrently
from leadcast.sinks import predictions
from leadcast.sinks.batch_table import BatchTable, DateClusteredTable, KeyedTable
from leadcast.sinks.prediction_log import open_log
from leadcast.sinks.stages import Staging, fingerprint
from tests.support import assert_same_rows, july_date, table

COUNTS = build_schema(key=STRING, n=BIGINT)
DAILY_PREDICTIONS_SCHEMA = "batch_date date, session_id string, prediction int"
EDGE_CASE_IDS = ["1.10", ' a,"b" ', "#c", "d\\", "{e}", "я😀", "f\r\ng", "NULL"]


def read_json_objects(output_dir) -> dict[str, dict]:
    return {
        partition_dir.name: json.loads(
            "".join(p.read_text("utf-8") for p in sorted(partition_dir.glob("part-*")))
        )
        for partition_dir in output_dir.glob("file=*")
    }


def test_batch_table_is_idempotent_and_ignores_uncommitted_batches(spark, tmp_path):
    batch_table = BatchTable(spark, str(tmp_path), COUNTS)
    assert batch_table.read().isEmpty()
    batch_table.append("a", table(spark, COUNTS, [("x", 1)]))
    assert_same_rows(
        batch_table.append("a", table(spark, COUNTS, [("x", 2)])), [("x", 1)]
    )

    # Simulate a write interrupted after moving its files into place but before creating _SUCCESS.
    no_marker_options = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
    table(spark, COUNTS, [("half", 0)]).write.options(**no_marker_options).parquet(
        str(tmp_path / "00000002-b")
    )
    assert_same_rows(batch_table.read(), [("x", 1)])
    batch_table.append("b", table(spark, COUNTS, [("y", 3)]))
    assert_same_rows(
        BatchTable(spark, str(tmp_path), COUNTS).read(), [("x", 1), ("y", 3)]
    )

    with pytest.raises(ValueError, match="name of a batch"):
        batch_table.append("../c", table(spark, COUNTS, []))


def test_compaction_preserves_rows_and_upsert_history(spark, tmp_path):
    def sum_by_key(df):
        return df.groupBy("key").agg(F.sum("n").alias("n"))

    keyed_table = KeyedTable(spark, str(tmp_path), COUNTS, sum_by_key, compact_after=2)
    for name in "abcdeab":
        keyed_table.upsert(name, table(spark, COUNTS, [("all", 1), (name, 1)]))
    assert_same_rows(keyed_table.read(), [("all", 5), *((name, 1) for name in "abcde")])
    assert keyed_table.applied() == list("abcde")
    assert all("snapshot" in path for path in keyed_table.read().inputFiles())


def test_date_clustered_table_compacts_old_batches_and_stays_idempotent(
    spark, tmp_path
):
    rows = [(july_date(1 + n % 3), str(n), 0) for n in range(8)]
    clustered_table = DateClusteredTable(
        spark,
        str(tmp_path),
        table(spark, DAILY_PREDICTIONS_SCHEMA, []).schema,
        "batch_date",
        2,
    )
    for n in [*range(8), 0, 7]:
        clustered_table.append(
            f"batch-{n}", table(spark, DAILY_PREDICTIONS_SCHEMA, rows[n : n + 1])
        )
    assert_same_rows(clustered_table.read(), rows)
    assert_same_rows(clustered_table.read(without="batch-7"), rows[:7])
    assert (
        len({path.rpartition("/")[0] for path in clustered_table.read().inputFiles()})
        == 4
    )


def test_stage_is_reused_only_when_inputs_match(spark, tmp_path):
    staging = Staging(spark, str(tmp_path))
    row_counts = [
        staging.stage("s", inputs, lambda: spark.range(size)).count()
        for size, inputs in enumerate("aab", 1)
    ]
    assert row_counts == [1, 1, 3]


def test_fingerprint_detects_row_and_file_changes(spark, tmp_path):
    def fingerprint_keys(*keys):
        return fingerprint(spark, table(spark, "key string", zip(keys)))

    assert fingerprint_keys("a", "b") == fingerprint_keys("b", "a")
    assert fingerprint_keys("a", "a", "b") != fingerprint_keys("a", "b", "b")
    csv_path = tmp_path / "export.csv"
    csv_path.write_text("a")

    def fingerprint_path_and_df() -> set[str]:
        return {
            fingerprint(spark, source)
            for source in (str(csv_path), spark.read.text(str(csv_path)))
        }

    original_fingerprints = fingerprint_path_and_df()
    assert fingerprint_path_and_df() == original_fingerprints
    csv_path.write_text("ab")
    assert not fingerprint_path_and_df() & original_fingerprints


def test_daily_part_files_form_single_json_object(spark, as_if_large, tmp_path):
    large_batch = {
        id_: len(id_) % 2 for id_ in [*EDGE_CASE_IDS, "", *map(str, range(300))]
    }
    rows = [
        *((july_date(1), *entry) for entry in large_batch.items()),
        (july_date(2), None, None),
        (july_date(3), "x", 1),
    ]
    predictions.write_daily_json(
        table(spark, DAILY_PREDICTIONS_SCHEMA, rows), str(tmp_path)
    )

    assert len(list(tmp_path.glob("*2024-07-01.json/part-*"))) > 4
    assert read_json_objects(tmp_path) == {
        "file=prediction_new_2024-07-01.json": large_batch,
        "file=prediction_new_2024-07-02.json": {},
        "file=prediction_new_2024-07-03.json": {"x": 1},
    }
    assert_same_rows(predictions.read_daily_json(spark, str(tmp_path)), rows)

    empty_day_row = (july_date(1), None, None)
    predictions.write_daily_json(
        table(spark, DAILY_PREDICTIONS_SCHEMA, [empty_day_row]), str(tmp_path)
    )
    assert_same_rows(
        predictions.read_daily_json(spark, str(tmp_path)), [empty_day_row, *rows[-2:]]
    )


def test_publish_writes_one_file_per_day_and_preserves_other_days_on_rerun(
    spark, as_if_large, tmp_path
):
    def publish(staging_dir: str, rows: list[tuple]) -> dict[str, dict]:
        predictions.write_daily_json(
            table(spark, DAILY_PREDICTIONS_SCHEMA, rows), str(tmp_path / staging_dir)
        )
        predictions.publish_daily_json(
            spark, str(tmp_path / staging_dir), str(tmp_path / "out")
        )
        return {
            path.name: json.loads(path.read_bytes())
            for path in (tmp_path / "out").iterdir()
        }

    large_batch = {
        id_: len(id_) % 2 for id_ in [*EDGE_CASE_IDS, "", *map(str, range(300))]
    }
    day1_file, day2_file = (
        predictions.JSON_NAME_TEMPLATE % july_date(day) for day in (1, 2)
    )
    rows = [
        *((july_date(1), *entry) for entry in large_batch.items()),
        (july_date(2), None, None),
    ]
    assert publish("none", []) == {}
    assert publish("all", rows) == {day1_file: large_batch, day2_file: {}}
    assert publish("late", [(july_date(2), "x", 1)]) == {
        day1_file: large_batch,
        day2_file: {"x": 1},
    }


def test_daily_json_round_trips_empty_dataframe(spark, tmp_path):
    predictions.write_daily_json(
        table(spark, DAILY_PREDICTIONS_SCHEMA, []), str(tmp_path)
    )
    assert_same_rows(
        predictions.read_daily_json(spark, str(tmp_path)),
        table(spark, DAILY_PREDICTIONS_SCHEMA, []),
    )


def test_write_csv_preserves_special_characters_and_sibling_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("mine")
    predictions.write_csv(
        table(spark, schemas.PREDICTIONS_SCHEMA, [("old", 0)]), str(tmp_path)
    )
    rows = [(id_, 1) for id_ in EDGE_CASE_IDS * 2]
    predictions.write_csv(table(spark, schemas.PREDICTIONS_SCHEMA, rows), str(tmp_path))

    assert_same_rows(predictions.read_csv(spark, str(tmp_path)), rows)
    headers = {
        part.read_text("utf-8").split("\n")[0]
        for part in tmp_path.glob("prediction.csv/part-*")
    }
    assert headers == {"session_id,prediction"}
    assert (tmp_path / "notes.txt").read_text() == "mine"


@pytest.mark.parametrize("in_catalog", [False, True])
def test_log_assigns_sequential_ids_and_is_idempotent(
    spark, configure, tmp_path, in_catalog
):
    configure("spark.sql.session.timeZone", "Asia/Kolkata")
    run_ts = datetime.datetime(2024, 8, 1, tzinfo=datetime.timezone.utc)
    df = table(spark, schemas.PREDICTIONS_SCHEMA, [("a", 1), ("a", 1), ("b", 0)])
    log = open_log(spark, "table:absent" if in_catalog else str(tmp_path / "absent"))
    log.append(df, "job", run_ts)
    log.append(df, "job", run_ts.replace(tzinfo=None))
    log.append(df, "job", run_ts.replace(day=2))

    expected = [(id_, run_ts.replace(day=1 if id_ <= 3 else 2)) for id_ in range(1, 7)]
    assert_same_rows(log.read().select("id", "date_time"), expected)


def test_catalog_log_retry_completes_partially_written_run(spark):
    rows = [("a", 1), ("a", 1), ("b", 0)]
    log = open_log(spark, "table:interrupted")
    for batch in (rows[:1], rows):
        log.append(
            table(spark, schemas.PREDICTIONS_SCHEMA, batch),
            "job",
            datetime.datetime(2024, 8, 1),
        )
    assert_same_rows(log.read().select("session_id", "prediction"), rows)
    assert_same_rows(log.read().select("id"), zip([1, 2, 3]))


def test_exactly_one_concurrent_claim_succeeds(spark, tmp_path):
    for claim_path in (str(tmp_path / str(n)) for n in range(10)):
        acquired = run_concurrently(
            spark,
            [partial(filesystem.claim, spark, claim_path, str(n)) for n in range(6)],
        )
        assert sum(acquired) == 1
        assert filesystem.read_text(spark, f"{claim_path}/note") == str(
            acquired.index(True)
        )


def test_log_allocates_next_id_range_after_write_conflict(spark, tmp_path, monkeypatch):
    def append(job: str) -> None:
        df = table(spark, schemas.PREDICTIONS_SCHEMA, [(job, 0), (job, 1)])
        open_log(spark, str(tmp_path)).append(df, job, datetime.datetime(2024, 8, 1))

    def claim_after_concurrent_write(*args) -> bool:
        monkeypatch.undo()
        append("fast")
        return filesystem.claim(*args)

    monkeypatch.setattr(filesystem, "claim", claim_after_concurrent_write)
    append("slow")
    append("slow")
    log_df = open_log(spark, str(tmp_path)).read().select("id", "session_id")
    assert_same_rows(log_df, enumerate(["fast", "fast", "slow", "slow"], 1))


@pytest.mark.parametrize(("prefix", "new_id"), [("", [91]), ("identity:", [])])
def test_jdbc_log_partitions_reads_and_supports_identity_column(
    spark, monkeypatch, prefix, new_id
):
    run_ts = datetime.datetime(2024, 8, 1, tzinfo=datetime.timezone.utc)
    existing_df = table(
        spark, schemas.PREDICTION_LOG_SCHEMA, [(11, "a", 1, run_ts), (90, "x", 0, None)]
    )
    bounds_df = existing_df.selectExpr("min(id)", "max(id)")
    written_dfs = []
    mock_load = Mock(
        side_effect=lambda **options: bounds_df if "query" in options else existing_df
    )
    monkeypatch.setattr(DataFrameReader, "load", mock_load)
    monkeypatch.setattr(
        DataFrameWriter, "save", lambda writer, **_: written_dfs.append(writer._df)
    )

    # Dummy JDBC URL; no connection is opened.
    log = open_log(spark, f"{prefix}jdbc:postgresql://db.example/leads")
    log.append(
        table(spark, schemas.PREDICTIONS_SCHEMA, [("a", 1), ("b", 0)]), "job", run_ts
    )

    assert_same_rows(written_dfs[-1], [(*new_id, "b", 0, run_ts)])
    bounds_options, scan_options = (
        call.kwargs for call in mock_load.call_args_list[:2]
    )
    assert (
        bounds_options["query"]
        == 'SELECT MIN("id") AS first_id, MAX("id") AS last_id FROM predictions'
    )
    expected_options = {
        "partitionColumn": "id",
        "lowerBound": 11,
        "upperBound": 91,
        "numPartitions": 8,
    }
    assert expected_options.items() <= scan_options.items()
