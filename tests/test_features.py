from __future__ import annotations

import pytest

from leadcast import (
    FeatureRules,
    SchemaError,
    hit_features,
    session_features,
    split_label,
)
from leadcast.features import queries, wide
from leadcast.features.hits import dedupe_hits
from leadcast.sql_twins import load_sql
from tests.support import (
    assert_same_rows,
    hit,
    hits_table,
    sessions_table,
    run_duckdb_query,
)

# Rates sum to exactly 1 for "outlook" and 0 for "yandex", so both are pruned; "vk" is denylisted.
# "mail" is retained only because of s9, which has no row in the sessions table.
HITS = [
    hit("s1", "google", "ab/cd", converts=True),
    hit("s1", "google", "ab/cd"),
    hit("s1", "google_poisk", "ab/ef", converts=True),
    hit("s2", "outlook", "ab/cd", converts=True),
    hit("s2", "vk", converts=True),
    hit("s3", "vk", converts=True),
    hit("s3", "mail", converts=True),
    hit("s3", "mail"),
    hit("s4", "yandex", "gh/x1"),
    hit("s9", "mail", converts=True),
    hit(None, "outlook", converts=True),
]


@pytest.fixture
def sessions(spark):
    return sessions_table(spark, [{"session_id": f"s{n}"} for n in (1, 2, 3, 3, 4, 5)])


def test_session_rates_match_expected_values(spark, sessions):
    features = session_features(sessions, hits_table(spark, HITS))
    s1_rates = [
        ("brand", "ab", 2 / 3),
        ("item", "ab/cd", 0.5),
        ("item", "ab/ef", 1.0),
        ("source", "google", 1.5),
    ]
    assert_same_rows(
        features.select("session_id", "geo_city", "is_action", "rates"),
        [
            ("s1", "(none)", 1, s1_rates),
            ("s2", "(none)", 1, [("brand", "ab", 1.0), ("item", "ab/cd", 1.0)]),
            ("s3", "(none)", 1, [("source", "mail", 0.5)]),
            ("s3", "(none)", 1, [("source", "mail", 0.5)]),
            ("s4", "(none)", 0, []),
            ("s5", "(none)", None, []),
        ],
    )
    inputs_df, labels_df = split_label(features)
    assert labels_df.columns == ["row_no", "session_id", "is_action"]
    assert set(features.columns) - set(inputs_df.columns) == {"is_action"}


def test_wide_features_pivots_rates_to_columns(spark, sessions):
    wide_df = wide.wide_features(session_features(sessions, hits_table(spark, HITS)))
    assert_same_rows(
        wide_df.select(
            "session_id", "is_action", "source__google", "source__mail", "brand__ab"
        ),
        [
            ("s1", 1, 1.5, 0, 2 / 3),
            ("s2", 1, 0, 0, 1),
            ("s3", 1, 0, 0.5, 0),
            ("s3", 1, 0, 0.5, 0),
            ("s4", 0, 0, 0, 0),
            ("s5", None, 0, 0, 0),
        ],
    )


def test_applies_custom_feature_rules(spark):
    rules = FeatureRules(
        source_aliases=(("outlook", "vk"),), min_source_total=2.5, denied_sources=()
    )
    sources = hit_features(hits_table(spark, HITS), rules).filter(
        "feature_family = 'source'"
    )
    assert_same_rows(
        sources, [("s2", "source", "vk", 2.0), ("s3", "source", "vk", 1.0)]
    )


def test_source_total_of_one_is_pruned_despite_rounding_error(spark):
    # Nine ninths add up to a little more than 1 in floating point.
    hits = [
        hit(f"s{n}", "mail", converts=position == 0)
        for n in range(9)
        for position in range(9)
    ]
    assert (
        hit_features(hits_table(spark, hits))
        .filter("feature_family = 'source'")
        .isEmpty()
    )


def test_schema_error_reports_missing_and_mistyped_columns(spark, sessions):
    hits = hits_table(spark, HITS)
    with pytest.raises(SchemaError, match="sessions: column 'geo_city' is missing"):
        session_features(sessions.drop("geo_city"), hits)
    with pytest.raises(
        SchemaError, match="hits: column 'session_id' is double, expected string"
    ):
        session_features(sessions, hits.withColumn("session_id", hits.hit_time))


def test_wide_table_avoids_column_name_collisions(spark, sessions, tmp_path):
    names = ["ab-cd", "AB-cd", "ab_cd/e", "ab-cd/e"]
    hits = hits_table(
        spark, [hit(f"s{n}", item=name, converts=True) for n, name in enumerate(names)]
    )
    tables, mapping = wide.write_wide_table(
        sessions, hit_features(hits), str(tmp_path), 4
    )
    wide_df = tables["wide_sessions"].join(
        tables["wide_sessions_1"], ["row_no", "session_id"]
    )
    summary_df = wide.describe_rate_columns(tables, mapping)
    assert_same_rows(
        summary_df.selectExpr("count(*)", "min(row_count)", "sum(rate_sum)"),
        [(7, 6, 8.0)],
    )

    columns = {
        (row.feature_family, row.feature_name): row.column_name
        for row in mapping.collect()
    }
    assert len({name.lower() for name in columns.values()}) == 7
    assert wide_df.columns[: len(sessions.columns)] == sessions.columns
    s1_row = wide_df.filter("session_id = 's1'").first()
    assert {
        key: s1_row[name] for key, name in columns.items() if s1_row[name] != 0
    } == {
        ("item", "AB-cd"): 1,
        ("brand", "AB-cd"): 1,
    }


def test_writes_wide_table_without_rate_columns(spark, sessions, tmp_path):
    rates = hit_features(hits_table(spark, [hit("s1")]))
    tables, mapping = wide.write_wide_table(sessions, rates, str(tmp_path))
    assert tables["wide_sessions"].count() == 6
    assert wide.describe_rate_columns(tables, mapping).isEmpty()


def test_column_mapping_covers_all_items_in_large_session(spark):
    items = sorted(f"junk/car{n}" for n in range(20_001))
    mapping = wide.column_mapping(
        hit_features(hits_table(spark, [hit("s", item=i) for i in items]))
    )
    assert_same_rows(
        mapping.select("feature_no", "feature_name"), enumerate([*items, "junk"])
    )
    assert mapping.select("table_name").distinct().count() == 21


@pytest.mark.parametrize("copies", [0, 2, 30], ids=["empty", "ordinary", "hot"])
def test_dedupe_hits_matches_sql_on_edge_cases(spark, as_if_large, tmp_path, copies):
    events = [
        *(
            hit("a", hit_number=number)
            for number in (-(2**31), -1, 0, 255, 256, 2**31 - 1, None)
        ),
        hit("a", "mail", hit_number=256),
        hit("a", hit_number=256, converts=True),
        hit("a", hit_number=256, hit_page_path=None, event_action=None),
        hit("a", hit_number=256, hit_page_path="", event_action=""),
        *(hit(session_id, hit_number=256) for session_id in ("A", "", None)),
    ]
    # hit_time and hit_referer are null in the first occurrence and set only in its duplicates.
    rows = [
        {**event, "hit_time": float(n) or None, "hit_referer": "r" * n or None}
        for n in range(copies)
        for event in events
    ]
    same_row_no = [
        hit(None, row_no=0, hit_number=1),
        hit("b", row_no=-1, hit_number=1),
    ] * copies
    hits = hits_table(spark, rows + same_row_no)
    expected = run_duckdb_query(
        load_sql("dedupe_hits"), str(tmp_path), hits=hits.toArrow()
    )
    assert_same_rows(dedupe_hits(hits), expected)
