from __future__ import annotations

import pytest

from leadcast.config import CATEGORICALS
from leadcast.models import queries
from leadcast.models.encoding import add_ordered_target_statistics
from leadcast.schemas import BIGINT, INT, STRING, build_schema
from tests.support import assert_same_rows, hit, hits_table, sessions_table, table

LABELLED_SCHEMA = build_schema(
    session_id=STRING,
    row_no=BIGINT,
    is_action=INT,
    **dict.fromkeys(CATEGORICALS, STRING),
)


def sessions(row_numbers: list[int | None]) -> list[tuple]:
    """Build sessions with duplicate and null IDs, some null labels and low-cardinality columns."""
    rows = []
    for n, row_no in enumerate(row_numbers):
        values = [
            "x" * (n % cardinality) for cardinality in range(2, 2 + len(CATEGORICALS))
        ]
        rows.append(
            (
                f"s{n % 50}" if n % 7 else None,
                row_no,
                (0, 1, 0, None, 1)[n % 5],
                *values,
            )
        )
    return rows


def reference_statistics(rows: list[tuple]) -> list[tuple]:
    """Compute ordered target statistics in plain Python.

    Sessions with a null ``row_no`` produce no output row but count as preceding all others.
    """
    result = []
    for row in (row for row in rows if row[1] is not None):
        preceding_rows = [
            other for other in rows if other[1] is None or other[1] < row[1]
        ]
        column_indices = range(3, len(row))
        labels_by_column = [
            [other[2] or 0 for other in preceding_rows if other[i] == row[i]]
            for i in column_indices
        ]
        result.append(
            (
                *row[:3],
                *(
                    (sum(labels) + 0.5) / (len(labels) + 1)
                    for labels in labels_by_column
                ),
            )
        )
    return result


@pytest.mark.parametrize(
    "row_numbers",
    [
        [],
        [7],
        [None] * 20,
        [
            None,
            None,
            *range(40, -40, -1),
            *(2**62 + n for n in range(10)),
            2**63 - 1,
            -(2**63),
        ],
    ],
    ids=["empty", "one row", "no numbers", "nulls and gaps"],
)
def test_ordered_statistics_match_reference_on_edge_cases(
    spark, as_if_large, row_numbers
):
    rows = sessions(row_numbers)
    encoded_df = add_ordered_target_statistics(
        table(spark, LABELLED_SCHEMA, rows).repartition(3)
    )
    assert_same_rows(encoded_df, reference_statistics(rows))


@pytest.mark.parametrize(
    "hits", [[], [hit(None), hit("other")]], ids=["none", "unrelated"]
)
def test_sessions_without_hits_produce_no_statistics(spark, tmp_path, hits):
    sessions_table(spark, [{"session_id": "a"}]).write.parquet(
        f"{tmp_path}/sessions.parquet"
    )
    hits_table(spark, hits).write.parquet(f"{tmp_path}/hits.parquet")
    assert queries.ordered_target_statistics(spark, str(tmp_path)).collect() == []
