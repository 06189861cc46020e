from __future__ import annotations

import re
from collections import defaultdict

import pytest

from starledger.llm.corpus import get_document_texts
from starledger.llm.exact_dedup import (
    BASE,
    PRIME,
    drop_exact_duplicates,
    find_exact_duplicates,
    compute_fingerprints,
)
from tests.llm.support import docs_with_edge_case_ids, corpus, prose
from tests.support import collect_sorted

LONG_TEXT = prose(1, 60_000)
TEXTS = [
    *[
        "a b",
        "a \t\r\n b",
        " a b",
        "a b ",
        "A b",
        "a b",
        "b a",
        "a b\0",
        "né 日本",
        "né\n日本",
    ],
    *[
        None,
        "",
        " ",
        "\n\n",
        LONG_TEXT,
        LONG_TEXT.replace(" ", "  "),
        LONG_TEXT[:-1] + "!",
    ],
]


def reference_duplicate_groups(texts):
    groups = defaultdict(list)
    for doc_id, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(doc_id)
    return sorted(
        (member_id, ids[0], len(ids), member_id == ids[0])
        for ids in groups.values()
        for member_id in ids
    )


def test_duplicate_groups_match_full_text_comparison(spark):
    assert collect_sorted(
        find_exact_duplicates(corpus(spark, TEXTS))
    ) == reference_duplicate_groups(TEXTS)


@pytest.mark.parametrize("chunk_bytes", [1, 7, 4096])
def test_chunked_fingerprint_matches_full_text_polynomial_hash(spark, chunk_bytes):
    data = f"é {prose(2, 100)}".encode()
    expected_hash = (
        sum(byte * pow(BASE, i, PRIME) for i, byte in enumerate(data)) % PRIME
    )
    fingerprints_df = compute_fingerprints(
        get_document_texts(corpus(spark, [data.decode(), None])), chunk_bytes
    )
    assert collect_sorted(fingerprints_df) == [(0, len(data), expected_hash), (1, 0, 0)]


def test_hash_collisions_are_not_treated_as_duplicates(spark):
    anagrams = ["abcd", "abdc", "dcba", "abdc", "abcd", "dcba", "cabd"]
    groups_df = find_exact_duplicates(corpus(spark, anagrams), chunk_bytes=2, base=1)
    assert collect_sorted(groups_df) == reference_duplicate_groups(anagrams)


def test_skewed_duplicate_group_is_not_split(fine_grained, counts_every_row):
    texts = ["the same text"] * 300 + [prose(seed, 5) for seed in range(60)]
    assert collect_sorted(
        find_exact_duplicates(corpus(fine_grained, texts))
    ) == reference_duplicate_groups(texts)


def test_handles_null_ids_duplicate_ids_and_extra_columns(spark):
    documents_df = docs_with_edge_case_ids(spark)
    deduplicated_df = drop_exact_duplicates(documents_df)
    assert deduplicated_df.columns == documents_df.columns
    assert collect_sorted(deduplicated_df, "doc_id", "text", "kept") == [
        (1, "b c", "extra"),
        (3, None, "extra"),
    ]


def test_empty_input(spark):
    assert collect_sorted(find_exact_duplicates(corpus(spark, []))) == []
