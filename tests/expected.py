"""Expected scoring job output, computed by running the full-table SQL on one batch at a time."""

from __future__ import annotations

from functools import cache

import pyarrow as pa

from leadcast.sql_twins import load_sql
from tests.support import to_records, run_duckdb_query


def query_with_row_no(
    query_name: str, folder: str, condition: str = "true"
) -> pa.Table:
    """Run a named query, filter it by ``condition`` and assign a new ``row_no``."""
    columns = "row_number() OVER () AS row_no, COLUMNS(lambda name: name != 'row_no')"
    return run_duckdb_query(
        f"SELECT {columns} FROM ({load_sql(query_name)}) WHERE {condition}", folder
    )


def predictions_by_row(
    folder: str, sessions: pa.Table, hits: pa.Table
) -> dict[int, int]:
    scored = run_duckdb_query(
        load_sql("predict_sessions"), folder, sessions=sessions, hits=hits
    )
    return {row["row_no"]: row["prediction"] for row in to_records(scored)}


@cache
def daily_predictions(folder: str) -> list[tuple]:
    """Return (date, session id, prediction) tuples, scoring each date independently.

    An empty date produces one row with a null session id and prediction.
    """
    expected = []
    for batch in to_records(run_duckdb_query(load_sql("pair_daily_batches"), folder)):
        date = batch["batch_date"]
        if batch["outcome"] == "empty":
            expected.append((date, None, None))
        if batch["outcome"] == "score":
            sessions, hits = (
                query_with_row_no(
                    f"ingest_daily_{table_name}", folder, f"batch_date = '{date}'"
                )
                for table_name in ("sessions", "hits")
            )
            predictions = predictions_by_row(folder, sessions, hits)
            sorted_sessions = sorted(
                to_records(sessions), key=lambda r: (r["file_path"], r["record_no"])
            )
            latest_by_session = {
                row["session_id"]: predictions[row["row_no"]] for row in sorted_sessions
            }
            expected += [(date, *entry) for entry in latest_by_session.items()]
    return expected


@cache
def csv_predictions(folder: str) -> list[tuple]:
    """Return (row number, session id, prediction) for each valid row of the sessions CSV."""
    valid_rows = run_duckdb_query(load_sql("scan_sessions_csv"), folder)
    sessions = valid_rows.set_column(0, "row_no", pa.array(range(valid_rows.num_rows)))
    predictions = predictions_by_row(
        folder, sessions, query_with_row_no("scan_hits_csv", folder)
    )
    return [
        (row["row_no"], row["session_id"], predictions[i])
        for i, row in enumerate(to_records(valid_rows))
    ]
