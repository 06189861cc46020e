from __future__ import annotations

from starledger.llm import id_filter
from starledger.operators.frames import create_local_table
from tests.support import collect_sorted


def test_bitmap_collisions_do_not_cause_false_matches(spark, monkeypatch):
    monkeypatch.setattr(id_filter, "BITMAP_WORDS", 2)
    ids = [*range(-300, 300), 2**63 - 1]
    selected_ids = [-129, 0, 63, 200]
    documents_df = create_local_table(
        spark, [("extra", doc_id) for doc_id in ids], "word string, doc_id long"
    )
    selected_df = create_local_table(
        spark, [(doc_id,) for doc_id in selected_ids], "doc_id long"
    )
    assert collect_sorted(id_filter.join_by_id(documents_df, selected_df)) == [
        (doc_id, "extra") for doc_id in selected_ids
    ]
    unmatched_rows = [("extra", doc_id) for doc_id in ids if doc_id not in selected_ids]
    assert (
        collect_sorted(id_filter.anti_join_by_id(documents_df, selected_df))
        == unmatched_rows
    )
