from __future__ import annotations

import random
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from starledger.llm.substring_dedup import remove_repeated_passages
from starledger.llm.suffix_automaton import SuffixAutomaton
from tests.llm.support import docs_with_edge_case_ids, corpus, prose, split_words
from tests.support import collect_sorted


def reference_substring_dedup(texts, window_size):
    documents = [split_words(text) for text in texts]
    windows = [
        [tuple(d[i : i + window_size]) for i in range(len(d) - window_size + 1)]
        for d in documents
    ]
    counts = Counter(window for doc_windows in windows for window in doc_windows)
    rows = []
    for doc_id, (words, doc_windows) in enumerate(zip(documents, windows, strict=True)):
        removed_positions = {
            i + n
            for i, window in enumerate(doc_windows)
            if counts[window] > 1
            for n in range(window_size)
        }
        remaining_words = [
            word for i, word in enumerate(words) if i not in removed_positions
        ]
        rows.append((doc_id, len(words), len(removed_positions), remaining_words))
    return rows


def outcome(df):
    return sorted(
        (r.doc_id, r.n_words, r.n_removed, split_words(r.text)) for r in df.collect()
    )


@given(
    st.lists(st.tuples(st.text("ab", max_size=9), st.integers(1, 2))), st.text("abc")
)
def test_matching_statistics_returns_longest_repeated_suffix_lengths(texts, query):
    def count_occurrences(substring):
        return sum(
            n * text.startswith(substring, i)
            for text, n in texts
            for i in range(len(text))
        )

    expected = [
        max(
            n
            for n in range(end + 1)
            if n == 0 or count_occurrences(query[end - n : end]) > 1
        )
        for end in range(1, len(query) + 1)
    ]
    assert list(SuffixAutomaton.of(texts).matching_statistics(query)) == expected


@pytest.mark.parametrize(
    "shard_words, broadcast_shards",
    [(20_000, 8), (500, 2), (40, 0)],
    ids=["broadcast", "mixed", "single windows"],
)
def test_substring_dedup_matches_brute_force(spark, shard_words, broadcast_shards):
    at_threshold = prose(1, 35)
    too_short = prose(2, 34)
    common = prose(3, 40)
    texts = [
        None,
        "",
        " ",
        "é " * 35,
        "x " * 36,
        "p q r " * 400,
        prose(4, 900),
        prose(4, 900),
    ]
    texts += [
        f"a {at_threshold} b",
        at_threshold.replace(" ", "\n\t"),
        f"a {too_short} b",
        f"c {too_short} d",
    ]
    texts += [
        f"{prose(5, 50)} gap {prose(5, 50)}",
        f"{prose(6, 80_000)} {common}",
        at_threshold.upper(),
    ]
    texts += [
        f"{prose(100 + n, 20)} {common} {prose(300 + n % 70, 20)}" for n in range(80)
    ]
    deduped_df = remove_repeated_passages(
        corpus(spark, texts), 35, shard_words, broadcast_shards
    )
    assert outcome(deduped_df) == reference_substring_dedup(texts, 35)


@pytest.mark.parametrize("min_words", [1, 13])
def test_handles_anchor_collisions_in_two_word_vocabulary(spark, min_words):
    rng = random.Random(9)
    texts = [" ".join(rng.choices("ab", k=rng.randrange(60))) for _ in range(40)] + [
        "c"
    ]
    deduped_df = remove_repeated_passages(corpus(spark, texts), min_words, 60, 3)
    assert outcome(deduped_df) == reference_substring_dedup(texts, min_words)


def test_removes_maximal_spans_and_preserves_other_whitespace(spark):
    texts = ["keep\nthis a b c d\n\nand\tthis", "a b c d", "  left  alone\n"]
    assert collect_sorted(remove_repeated_passages(corpus(spark, texts), 3)) == [
        (0, 8, 4, [[2, 6]], "keep\nthis and\tthis"),
        (1, 4, 4, [[0, 4]], ""),
        (2, 2, 0, [], "  left  alone\n"),
    ]


def test_handles_null_and_duplicate_ids_and_extra_columns(spark):
    deduped_df = remove_repeated_passages(docs_with_edge_case_ids(spark), 2)
    assert outcome(deduped_df) == [(1, 2, 2, []), (2, 2, 2, []), (3, 0, 0, [])]


def test_handles_empty_input(spark):
    assert collect_sorted(remove_repeated_passages(corpus(spark, []))) == []
