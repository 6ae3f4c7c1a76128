from __future__ import annotations

import json
import random

from leadcast.sources.drop_folder import (
    summarize_batches,
    parse_files,
    read_drop_folder,
)
from tests.support import (
    assert_same_rows,
    make_daily_file,
    files_table,
    july_date,
    write_files,
)

NAME = "ga_hits_new_2024-07-01.json"

# Synthetic file bodies, most deliberately malformed, mapped to record counts (None if rejected).
RECORD_COUNTS_BY_BODY = {
    '{"2024-07-01": []}': 0,
    ' {\n "2024-07-01" :\t[ {} , {"a": NaN} ] }\n': 2,
    '{"records": 5, "x": {"2024-07-01": 1}, "2024-06-30": "no", "2024-07-01": [{}]}': 1,
    '{"\\u0032024\\u002d07-01": [{}]}': 1,
    '{"note": "\\"2024-07-01\\": [{}]"}': None,
    "": None,
    "null": None,
    '[{"2024-07-01": []}]': None,
    '{"2024-07-01": [{}]': None,
    '{"2024-07-01": [{"session_id": "1': None,
    '{"2024-07-01": []} x': None,
    '{"2024-07-01": []}}': None,
    '{"2024-07-01": []}]': None,
    '{"2024-07-01": []}, {}': None,
    '{"2024-07-01": []}{"2024-07-01": []}': None,
    '{"2024-07-01": [], "x": [1,]}': None,
    "{'2024-07-01': []}": None,
    '{"2024-07-02": [{}]}': None,
    '{"2024-07-01": null}': None,
    '{"2024-07-01": "pending"}': None,
    '{"2024-07-01": {}}': None,
    '{"2024-07-01": [{}, null]}': None,
    '{"2024-07-01": [{}, 1]}': None,
    '{"2024-07-01": [[{}]]}': None,
}


def parse(spark, bodies, fields):
    return parse_files(
        files_table(spark, [(f"{n}/{NAME}", body) for n, body in enumerate(bodies)]),
        fields,
    )


def record_counts(spark, bodies) -> dict[str, int | None]:
    files = parse(spark, bodies, ["hit_number"]).files.collect()
    assert all(
        (file.status == "rejected") == (file.record_count is None) for file in files
    )
    return {
        bodies[int(file.file_path.split("/")[0])]: file.record_count for file in files
    }


def test_ignores_files_with_invalid_names_or_dates(spark):
    names = [
        f"{NAME}.bak",
        f"old_{NAME}",
        NAME.upper(),
        f"{NAME}\n",
        f"{NAME}/notes.txt",
    ]
    names.append("ga_hits_new_2024-02-30.json")
    files = files_table(
        spark, [(f"drop/{name}", '{"2024-07-01": []}') for name in names]
    )
    expected = [(f"drop/{name}", None, None, "ignored", None) for name in names]
    assert_same_rows(parse_files(files).files, expected)


def test_file_is_accepted_or_rejected_as_a_whole(spark):
    assert record_counts(spark, list(RECORD_COUNTS_BY_BODY)) == RECORD_COUNTS_BY_BODY


def test_validation_of_fuzzed_files_matches_json_parser(spark):
    records_json = '[{"session_id": 10.5, "c": "\\n"}, {"hit_number": NaN}]'
    valid_body = '{"a": {"b": [true]}, "2024-07-01": ' + records_json + "}"
    rng = random.Random(3)
    bodies = {valid_body[:length] for length in range(len(valid_body) + 1)}
    for _ in range(1500):
        offset = rng.randrange(len(valid_body))
        bodies.add(
            valid_body[:offset]
            + rng.choice(["", *'{}[]",: \\0x'])
            + valid_body[offset + rng.randrange(3) :]
        )

    def reference_record_count(body: str) -> int | None:
        try:
            records = json.loads(body)["2024-07-01"]
        except (ValueError, KeyError, TypeError):
            return None
        return (
            len(records)
            if isinstance(records, list) and all(type(r) is dict for r in records)
            else None
        )

    assert record_counts(spark, sorted(bodies)) == {
        body: reference_record_count(body) for body in bodies
    }


def test_invalid_value_becomes_null_without_dropping_record(spark):
    body = """{"2024-07-01": [
        {"session_id": "1.20", "hit_date": "2024-07-02", "hit_number": 3, "hit_time": 4, "x": [{}]},
        {"session_id": NaN, "hit_type": "lost"},
        {"session_id": 12345678901234567890.1700000000, "hit_type": "\\u044f \\"a\\": NaN"},
        {"session_id": "NaN", "hit_date": "2024-13-45", "hit_number": 2.5, "hit_type": NaN},
        {"session_id": "", "hit_number": 3000000000, "hit_time": NaN, "hit_type": {"a": 1}},
        {"session_id": "s", "hit_date": 20240701, "hit_number": true, "hit_time": "soon"},
        {}
    ]}"""
    parsed = parse(spark, [body], ["hit_date", "hit_time", "hit_number", "hit_type"])
    assert_same_rows(
        parsed.hits.drop("file_path", "batch_date"),
        [
            (0, "1.20", july_date(2), 4.0, 3, None),
            (2, "12345678901234567890.1700000000", None, None, None, 'я "a": NaN'),
            (3, "NaN", None, None, None, None),
            (4, "", None, None, None, None),
            (5, "s", None, None, None, None),
        ],
    )
    assert_same_rows(
        parsed.rejects.select("record_no", "content"),
        [(1, '{"hit_type":"lost"}'), (6, "{}")],
    )


def test_value_types_are_checked_for_unicode_escaped_keys(spark):
    body = r"""{"2024-07-01": [
        {"session_i\u0064": NaN},
        {"session_i\u0064": 1.50, "hit_typ\u0065": NaN, "event_labe\u006C": [1], "hit_number": "7"},
        {"session_id": ":5", "hit_type": 1.50, "event_label": "1.50", "hit_numbe\u0072" : -2},
        {"session_id": "a\\", "hit_type": -Infinity, "event_label": "b\":1", "hit_number": null}
    ]}"""
    hits = parse(spark, [body], ["hit_number", "hit_type", "event_label"]).hits
    assert_same_rows(
        hits.drop("file_path", "batch_date"),
        [
            (1, "1.50", 7, None, None),
            (2, ":5", -2, None, "1.50"),
            (3, "a\\", None, None, 'b":1'),
        ],
    )


def test_files_are_batched_by_date_across_folders(spark):
    a, b = {"session_id": "a"}, {"session_id": "b"}
    files = [
        make_daily_file("sessions", 1, [a, a, b]),
        make_daily_file(
            "hits", 1, [a, {"session_id": "c"}, {"session_id": "c"}, {}], folder="b"
        ),
        make_daily_file("sessions", 2, [a]),
        make_daily_file("hits", 3, [a]),
        (make_daily_file("sessions", 3, [])[0], "{"),
    ]
    assert_same_rows(
        summarize_batches(parse_files(files_table(spark, files), ())),
        [
            (july_date(1), 1, 1, 0, 3, 3, 1, 2, "score"),
            (july_date(2), 1, 0, 0, 1, 0, 1, 0, "empty"),
            (july_date(3), 0, 1, 1, 0, 1, 0, 1, "no_sessions"),
        ],
    )


def test_folder_listing_includes_empty_files(spark, tmp_path):
    files = [
        make_daily_file("hits", 1, [{}], "feed 1%"),
        (f"drop/я/{NAME}", ""),
        ("drop/notes.txt", "hi"),
    ]
    listing_df = parse_files(
        read_drop_folder(spark, write_files(tmp_path, files)), ()
    ).files
    assert_same_rows(
        listing_df.select("status", "record_count"),
        [("accepted", 1), ("rejected", None), ("ignored", None)],
    )


def test_hidden_and_oversized_files_are_reported_without_failing(
    spark, configure, tmp_path
):
    configure("spark.sql.sources.binaryFile.maxLength", 100)
    files = [
        make_daily_file("hits", 1, [{}], "_eu [1]/.deep"),
        make_daily_file("hits", 2, [{}] * 100),
        (f"drop/{NAME}.bak", "x" * 1000),
        ("drop/_eu [1]/_SUCCESS", ""),
    ]
    parsed = parse_files(read_drop_folder(spark, write_files(tmp_path, files)), ())
    assert_same_rows(
        parsed.files.select("batch_date", "status"),
        [
            (july_date(1), "accepted"),
            (july_date(2), "rejected"),
            (None, "ignored"),
            (None, "ignored"),
        ],
    )
    assert parsed.rejects.filter("reason = 'too large to be read'").count() == 1


def test_files_outside_date_range_are_not_read(spark, tmp_path):
    folder = write_files(
        tmp_path, [make_daily_file("hits", day, [{}]) for day in (1, 2, 3, 4)]
    )
    # Write a corrupt checksum so that any attempt to read the first date's file fails.
    (tmp_path / f"drop/a/.{NAME}.crc").write_bytes(b"crc\0\0\0\2\0none")
    assert parse_files(
        read_drop_folder(spark, folder, july_date(2), july_date(3)), ()
    ).dates == [july_date(2), july_date(3)]
