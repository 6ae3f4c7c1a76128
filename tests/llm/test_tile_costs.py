from __future__ import annotations

from leadcast.llm import seeding
from leadcast.llm.passages import remove_repeated_passages
from tests.llm.corpus import documents, generate_text
from tests.support import assert_same_rows


def test_shared_footer_does_not_trigger_all_pairs_tiling(spark, monkeypatch):
    # The pages and the edited copy are synthetic. The edits break every seed in the copy's body.
    footer = generate_text("footer", 12)
    pages = [(n, f"{generate_text(n, 200)} {footer}") for n in range(200)]
    pages += [(n, f"{footer} {generate_text(n, 21)} {footer}") for n in range(200, 205)]
    body = [
        "other" if i % 5 == 0 else word
        for i, word in enumerate(generate_text(203, 21).split())
    ]
    docs_df = documents(spark, [*pages, (999, " ".join([footer, *body, footer]))])
    original_in_shares = seeding.in_shares
    replicated_sizes = []

    def in_shares_spy(texts_df, replicated_bytes, key, step):
        replicated_sizes.append(replicated_bytes)
        return original_in_shares(texts_df, replicated_bytes, key, step)

    monkeypatch.setattr(seeding, "in_shares", in_shares_spy)
    monkeypatch.setattr(seeding, "_TEXTS_PER_PART", 20)

    assert_same_rows(
        remove_repeated_passages(docs_df).select("doc_id", "text"), [*pages, (999, "")]
    )
    corpus_bytes = sum(len(text.split()) for _, text in pages) * seeding._SLOT.itemsize
    assert 0 < sum(replicated_sizes) < 2 * corpus_bytes
