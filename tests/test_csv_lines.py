from __future__ import annotations

import csv
import io
import random

from leadcast import schemas
from leadcast.plans.csv_pair import read_export
from leadcast.sources.csv_lines import NULL_TOKENS, parse_lines
from tests.support import assert_same_rows, july_date, table

FIELDS = [
    "7",
    "1.20",
    "2024-07-01",
    "1.5",
    "3",
    "event",
    "",
    "x/",
    "c",
    "view",
    "NA",
    "nan",
]


def make_csv_line(**overrides: str) -> str:
    return ",".join(
        {**dict(zip(schemas.HITS_SCHEMA.names, FIELDS)), **overrides}.values()
    )


def parse(spark, lines):
    return parse_lines(
        table(spark, "line_text string", zip(lines)), schemas.HITS_SCHEMA
    )


# Deliberately malformed lines, mapped to their expected rejection reasons.
BAD_LINES = {
    make_csv_line() + ",": "13 fields instead of 12",
    "7,1.20": "2 fields instead of 12",
    " ": "1 fields instead of 12",
    make_csv_line(hit_page_path='"x/'): "a quoted field is not closed",
    make_csv_line(event_value='"1""'): "a quoted field is not closed",
    make_csv_line(hit_page_path='"x"y'): "a quoted field is not closed",
    make_csv_line(row_no=""): "row_no is missing",
    make_csv_line(session_id='"NULL"'): "session_id is missing",
    make_csv_line(row_no="9" * 19): "row_no is no bigint",
    make_csv_line(hit_number="2147483648"): "hit_number is no int",
    make_csv_line(hit_number="2.5"): "hit_number is no int",
    make_csv_line(hit_number=" 2"): "hit_number is no int",
    make_csv_line(hit_time="1d"): "hit_time is no double",
    make_csv_line(hit_date="2023-02-29"): "hit_date is no date",
    make_csv_line(hit_date="2024-7-1"): "hit_date is no date",
    make_csv_line(hit_date="2024-07-01 10:00"): "hit_date is no date",
}


def test_valid_line_is_cast_to_schema_and_id_stays_string(spark):
    expected = (
        7,
        "1.20",
        july_date(1),
        1.5,
        3,
        "event",
        None,
        "x/",
        "c",
        "view",
        None,
        None,
    )
    assert_same_rows(
        parse(spark, [make_csv_line(), make_csv_line(hit_number='"3"')]).good,
        [expected] * 2,
    )


def test_lines_are_classified_as_good_bad_or_skipped(spark):
    header = ",".join(["", *schemas.HIT_RECORD_SCHEMA.names])
    parsed = parse(spark, [header, make_csv_line(), "", header, *BAD_LINES])
    assert dict(parsed.bad.collect()) == BAD_LINES
    counts = dict(parsed.lines.groupBy("status").count().collect())
    assert counts == {"good": 1, "skipped": 3, "bad": len(BAD_LINES)}


def test_csv_writer_output_round_trips(spark):
    rng = random.Random(1)
    texts = [
        "".join(rng.choices('",, \\#aя😀\t\r', k=rng.randrange(7))) for _ in range(500)
    ]
    texts += [*NULL_TOKENS, "None", " NA", 'x,"' * 100_000]
    lines = []
    for row_no, text in enumerate(texts):
        buffer = io.StringIO()
        writer = csv.writer(
            buffer, quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
        )
        writer.writerow([row_no, *FIELDS[1:7], text, *FIELDS[8:]])
        lines.append(buffer.getvalue().removesuffix("\r\n"))
    expected = [
        (row_no, None if text in NULL_TOKENS else text)
        for row_no, text in enumerate(texts)
    ]
    assert_same_rows(
        parse(spark, lines).good.select("row_no", "hit_page_path"), expected
    )


def test_read_export_quarantines_malformed_lines(spark, tmp_path):
    export_path = tmp_path / "hits.csv"
    export_path.write_bytes(
        "\r\n".join(["\ufeff,session_id,hit_date", make_csv_line(), "7,1.20"]).encode()
    )
    valid_df = read_export(
        spark, str(export_path), "hits", str(tmp_path / "quarantine")
    )
    assert valid_df.count() == 1
    quarantined_df = spark.read.parquet(str(tmp_path / "quarantine" / "hits"))
    assert_same_rows(quarantined_df, [("7,1.20", "2 fields instead of 12")])
