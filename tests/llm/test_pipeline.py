"""Pipeline tests on a synthetic corpus where "gronk" is the only toxic term."""

from __future__ import annotations

from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from starledger.llm.piece_encoding import decode_documents, read_model
from starledger.operators.frames import create_local_table
from tests.llm.support import docs_with_edge_case_ids, corpus, prose
from tests.support import collect_sorted

CLEAN_TEXTS = [prose(seed, 30) for seed in range(100)] + [prose(100, 40_000), None]
TOXIC_TEXTS = [f"gronk {prose(seed, 30)} gronk" for seed in range(200, 220)]
DUPLICATE_TEXTS = [
    CLEAN_TEXTS[0],
    CLEAN_TEXTS[1].replace(" ", "\n"),
    CLEAN_TEXTS[2].upper(),
    CLEAN_TEXTS[100] + " more",
    "",
]


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    input_dir = str(tmp_path_factory.mktemp("corpus"))
    texts = CLEAN_TEXTS + TOXIC_TEXTS + DUPLICATE_TEXTS
    labels = [(doc_id, int(text in TOXIC_TEXTS)) for doc_id, text in enumerate(texts)]
    corpus(spark, texts).write.parquet(f"{input_dir}/documents.parquet")
    create_local_table(spark, labels, "doc_id long, toxic int").write.parquet(
        f"{input_dir}/labels.parquet"
    )
    return input_dir


def test_mixes_and_encodes_only_non_toxic_deduplicated_documents(spark, tables):
    rows = collect_sorted(
        decode_documents(run(spark, tables), read_model()), "doc_id", "text"
    )
    assert set(rows) == {
        (doc_id, text or "") for doc_id, text in enumerate(CLEAN_TEXTS)
    }
    assert Counter(Counter(rows).values()) == {1: 51, 2: 51}


@pytest.mark.parametrize(
    "name, ids",
    [
        ("toxicity", {None, 1, 2, 3}),
        ("exact_dedup", {1, 3}),
        ("simhash_near_dedup", {1, 3}),
        ("source_mixing", {1, 2}),
        ("sentencepiece", {None, 1, 2, 3}),
    ],
)
def test_stage_handles_edge_case_rows_and_empty_input(spark, tables, name, ids):
    stage = dict(STAGES)[name]
    documents_df = docs_with_edge_case_ids(spark)
    result_df = stage(spark, documents_df, tables)
    assert set(collect_sorted(result_df, "doc_id", "score")) == {
        (doc_id, "extra") for doc_id in ids
    }
    assert result_df.dtypes == documents_df.dtypes or stage is STAGES[-1][1]
    assert collect_sorted(stage(spark, corpus(spark, []), tables)) == []
