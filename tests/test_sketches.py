"""Tests that sketch estimates match exact results within their documented error bounds."""

from __future__ import annotations

from collections import defaultdict

import pytest

from leadcast.reports import queries, sketches
from leadcast.sources.tables import read_table
from leadcast.sql_twins import load_sql
from tests.support import (
    assert_same_rows,
    data_dir,
    run_duckdb_query,
    table,
    to_sorted_tuples,
)


@pytest.fixture
def folder() -> str:
    return data_dir("sf0.1")


def assert_estimates_close(estimated, exact) -> None:
    """Assert that the last column is within 3% and all other columns match exactly."""
    estimated, exact = to_sorted_tuples(estimated), to_sorted_tuples(exact)
    assert [row[:-1] for row in estimated] == [row[:-1] for row in exact]
    assert [row[-1] for row in estimated] == pytest.approx(
        [row[-1] for row in exact], rel=0.03
    )


def test_client_reach(spark, folder):
    exact_sql = """
        SELECT source, kind, start, count(*) AS n, count(DISTINCT client_id) AS clients
        FROM (
            SELECT client_id, coalesce(utm_source, '(none)') AS source,
                unnest(['day', 'month', 'all']) AS kind,
                unnest([visit_date, date_trunc('month', visit_date)::DATE, NULL]) AS start
            FROM sessions
            WHERE client_id IS NOT NULL AND visit_date IS NOT NULL
        )
        GROUP BY ALL
    """
    assert_estimates_close(
        queries.approx_client_reach(spark, folder), run_duckdb_query(exact_sql, folder)
    )


def test_column_profile(spark, folder):
    exact = []
    for table_name in ("sessions", "hits"):
        for column, values in (
            run_duckdb_query(f"FROM {table_name}", folder)
            .drop("row_no")
            .to_pydict()
            .items()
        ):
            counts = (
                len(values),
                values.count(None),
                values.count(""),
                len(set(values) - {None}),
            )
            exact.append((table_name, column, *counts))
    assert len(exact) == 29
    assert_estimates_close(queries.approx_column_profile(spark, folder), exact)


def test_profile_distinct_count_includes_empty_strings_but_not_nulls(spark):
    df = table(spark, "text string, nothing double", [("", None), ("", None)])
    assert_same_rows(
        sketches.profile_columns({"some": df, "none": df.select("text").limit(0)}),
        [
            ("some", "text", 2, 0, 2, 1),
            ("some", "nothing", 2, 2, 0, 0),
            ("none", "text", 0, 0, 0, 0),
        ],
    )


@pytest.mark.parametrize(("share", "tasks"), [(0.002, 1), (0.02, 7)])
def test_frequent_pages(spark, folder, share, tasks):
    pages_sql = "SELECT string_split(hit_page_path, '?')[1] AS page FROM hits WHERE page IS NOT NULL"
    exact_counts = dict(
        to_sorted_tuples(
            run_duckdb_query(
                f"SELECT page, count(*) FROM ({pages_sql}) GROUP BY page", folder
            )
        )
    )
    total_hits = sum(exact_counts.values())
    actual = to_sorted_tuples(
        sketches.find_frequent_pages(
            read_table(spark, folder, "hits").repartition(tasks), share
        )
    )

    frequent_pages = {
        page for page, count in exact_counts.items() if count >= share * total_hits
    }
    assert frequent_pages and frequent_pages <= {page for page, _, _ in actual}
    for page, estimate, total in actual:
        assert total == total_hits
        assert exact_counts[page] >= share / 2 * total_hits
        assert abs(estimate - exact_counts[page]) <= share / 4 * total_hits


def test_frequent_pages_handles_empty_and_unicode_paths(spark):
    hits_df = table(
        spark, "hit_page_path string", zip(["", "?a", "я😀?b", "Я😀", None])
    )
    assert_same_rows(
        sketches.find_frequent_pages(hits_df),
        [("", 2, 4), ("я😀", 1, 4), ("Я😀", 1, 4)],
    )


def test_session_depth(spark, folder):
    sessions_sql = f"SELECT device_category, is_action, hit_count FROM ({load_sql('current_sessions')})"
    depths = defaultdict(list)
    for device, label, depth in to_sorted_tuples(
        run_duckdb_query(f"{sessions_sql} WHERE hit_count > 0", folder)
    ):
        depths[device, label].append(depth)

    actual = to_sorted_tuples(queries.approx_session_depth(spark, folder))
    assert [row[:2] for row in actual] == list(depths)
    for device, label, count, *estimates, max_depth in actual:
        sorted_depths = depths[device, label]
        assert (count, max_depth) == (len(sorted_depths), sorted_depths[-1])
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            ranks = [
                rank for rank, depth in enumerate(sorted_depths, 1) if depth == estimate
            ]
            assert (
                min(abs(rank - quantile * count) for rank in ranks) <= 0.001 * count + 1
            )
