from __future__ import annotations

import datetime
import struct

import pytest
import zstandard
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from leadcast.llm import queries
from leadcast.llm.warc import WarcSettings, read_warc, restore_payloads, write_warc
from leadcast.llm.warc_format import DamagedArchiveError, iter_archive_records
from leadcast.sources.tables import read_table
from leadcast.sql_twins import load_sql
from tests.llm.corpus import generate_text, with_conflicting_columns
from tests.support import assert_same_rows, data_dir, run_duckdb_query, table

PAGES_SCHEMA = "page_id long, url string, html string"


@pytest.fixture(scope="module")
def archive(spark, tmp_path_factory) -> bytes:
    folder = tmp_path_factory.mktemp("warc") / "crawl"
    pages_df = read_table(spark, data_dir("sf0.01"), "pages").coalesce(1)
    capture_time = datetime.datetime.fromisoformat("2024-07-01T03:00+03:00")
    write_warc(pages_df, str(folder), WarcSettings(sampled_records=100), capture_time)
    (path,) = folder.glob("*.warc.zst")
    return path.read_bytes()


def test_archived_sample_pages_match_reference_sql(spark):
    folder = data_dir("sf0.01")
    assert_same_rows(
        queries.archived_pages(spark, folder),
        run_duckdb_query(load_sql("archived_pages"), folder),
    )


def test_edge_case_pages_round_trip_with_revisit_records(spark, as_if_large, tmp_path):
    large = "é" * 500
    small = "x" * 999
    huge = generate_text("huge", 400_000)
    # Synthetic payload that looks like a WARC record boundary.
    fake_boundary = "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
    rows = [
        *((n, f"http://a.net/{n}", large) for n in range(30)),
        (29, "http://a.net/29", large),
        (None, "http://a.net/ü", large),
        (40, "", small),
        (41, None, small),
        (42, "u", None),
        (43, "u", ""),
        (44, "u", fake_boundary),
        (45, "u", huge),
        (46, "u", "a" * 300_000),
    ]
    pages_df = table(spark, PAGES_SCHEMA, rows)
    folder = str(tmp_path / "crawl")
    write_warc(
        with_conflicting_columns(pages_df, "payload"),
        folder,
        WarcSettings(archive_bytes=4000),
    )
    records_df = read_warc(spark, folder)

    expected = run_duckdb_query(
        load_sql("archived_pages"), data_dir("sf0.001"), pages=pages_df.toArrow()
    )
    assert_same_rows(records_df.select(*expected.schema.names), expected)
    restored_df = restore_payloads(records_df).select(
        "page_id", "url", F.col("payload").cast("string")
    )
    assert_same_rows(restored_df, [(n, url, html or "") for n, url, html in rows])
    assert len(list(tmp_path.glob("crawl/*.warc.zst"))) > 1


def test_write_prevents_url_header_injection_and_rejects_existing_path(spark, tmp_path):
    pages_df = table(spark, PAGES_SCHEMA, [(1, "a b\r\nPage-ID: 2", "x")])
    folder = str(tmp_path / "crawl")
    write_warc(pages_df, folder)
    with pytest.raises(AnalysisException, match="already exists"):
        write_warc(pages_df, folder)
    assert_same_rows(
        read_warc(spark, folder).select("page_id", "url"),
        [(1, "a%20b%0D%0APage-ID:%202")],
    )


def test_empty_input_writes_no_records(spark, tmp_path):
    write_warc(table(spark, PAGES_SCHEMA, []), str(tmp_path / "crawl"))
    assert read_warc(spark, str(tmp_path / "crawl")).collect() == []


def test_standard_zstd_reader_decompresses_archive_with_embedded_dictionary(archive):
    magic, size = struct.unpack_from("<II", archive)
    dictionary = zstandard.ZstdCompressionDict(
        zstandard.decompress(archive[8 : 8 + size])
    )
    decompressor = zstandard.ZstdDecompressor(dictionary)
    decompressed = decompressor.stream_reader(archive, read_across_frames=True).read()
    assert magic == 0x184D2A5D and decompressed.startswith(
        b"WARC/1.1\r\nWARC-Type: warcinfo\r\n"
    )
    assert decompressed.count(b"WARC-Date: 2024-07-01T00:00:00Z") == 251

    frames = [
        archive[offset : offset + length]
        for offset, length, *_ in iter_archive_records(archive)
    ]
    assert b"".join(map(decompressor.decompress, frames)) == decompressed
    dict_ids = {zstandard.get_frame_parameters(frame).dict_id for frame in frames}
    assert dict_ids == {dictionary.dict_id()}
    size_without_dict = sum(
        len(zstandard.compress(decompressor.decompress(frame))) for frame in frames
    )
    assert sum(map(len, frames)) < 0.8 * size_without_dict


def test_corrupt_archive_raises_error(archive):
    # Deliberately corrupt two copies: truncate one and flip a bit in the other.
    bit_flipped = archive[:-100] + bytes([archive[-100] ^ 1]) + archive[-99:]
    for corrupted in (archive[:-100], bit_flipped):
        with pytest.raises(DamagedArchiveError, match="No whole record at byte"):
            list(iter_archive_records(corrupted))
