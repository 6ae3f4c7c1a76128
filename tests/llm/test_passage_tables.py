from __future__ import annotations

from leadcast import filesystem, session
from leadcast.llm.passages import remove_repeated_passages
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows


def test_only_pair_and_span_tables_remain_on_disk_after_passage_detection(
    spark, monkeypatch
):
    original_scratch_folder = session.scratch_folder
    folders = []

    def record_scratch_folder(*args):
        folders.append(original_scratch_folder(*args))
        return folders[-1]

    monkeypatch.setattr(session, "scratch_folder", record_scratch_folder)
    text = generate_text("twice", 60)
    cleaned_df = remove_repeated_passages(
        documents(spark, [(1, text), (2, f"{text} end")])
    )

    remaining_schemas = [
        spark.read.parquet(path).columns
        for path in folders
        if filesystem.exists(spark, path)
    ]
    pair_columns = ["number", "source", "start", "end"]
    span_columns = ["number", "spans", "doc", "variant"]
    assert remaining_schemas == [pair_columns, pair_columns, pair_columns, span_columns]
    assert_same_rows(cleaned_df.select("doc_id", "text"), [(1, text), (2, "end")])
