from __future__ import annotations

import random
import re

import pytest
from xxhash import xxh64

from starledger.llm.simhash import (
    drop_near_duplicates,
    find_near_duplicates,
    group_fingerprints,
)
from starledger.operators.frames import create_local_table
from tests.llm.support import docs_with_edge_case_ids, corpus, prose, split_words
from tests.support import collect_sorted


def to_signed_int64(bits):
    return bits - (bits >> 63 << 64)


def reference_simhash(text):
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = [words[i : i + 3] for i in range(max(len(words) - 2, bool(words)))]
    hashes = [
        xxh64(" ".join(shingle).encode(), seed=42).intdigest() for shingle in shingles
    ]
    majority_bits = (
        bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )
    return to_signed_int64(sum(1 << bit for bit in majority_bits))


def brute_force_components(fingerprints, max_distance=3):
    labels = list(range(len(fingerprints)))
    for i, left in enumerate(fingerprints):
        for j, right in enumerate(fingerprints[:i]):
            if ((left ^ right) % 2**64).bit_count() <= max_distance:
                low, high = sorted((labels[i], labels[j]))
                labels = [low if label == high else label for label in labels]
    return [(i, fingerprint, labels[i]) for i, fingerprint in enumerate(fingerprints)]


def test_fingerprints_and_components_match_brute_force(spark):
    long_text = prose(1, 70_000)
    texts = [
        None,
        "",
        " \n",
        "One",
        "one",
        "É b",
        "é b",
        "a b c d",
        "a b c a b c a b c",
    ]
    texts += [long_text, long_text + " and more", prose(2, 50), prose(2, 50).upper()]
    expected = brute_force_components([reference_simhash(text) for text in texts])
    assert collect_sorted(find_near_duplicates(corpus(spark, texts))) == expected
    assert [label for *_, label in expected] == [
        0,
        0,
        0,
        3,
        3,
        5,
        6,
        7,
        8,
        9,
        9,
        11,
        11,
    ]


@pytest.mark.parametrize("max_distance, bucket_rows", [(3, 4096), (3, 16), (1, 4)])
def test_skewed_buckets_preserve_connected_components(spark, max_distance, bucket_rows):
    rng = random.Random(3)

    def flip_random_bits(bits, n_bits):
        return bits ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    centre = rng.getrandbits(64)
    fingerprints = [flip_random_bits(centre, rng.randrange(7)) for _ in range(300)] + [
        centre ^ 1 << 63
    ]
    for distance in (1, 3, 4):
        fingerprints.append(rng.getrandbits(64))
        for _ in range(6):
            fingerprints.append(flip_random_bits(fingerprints[-1], distance))
    fingerprints = [to_signed_int64(bits) for bits in fingerprints]
    fingerprints_df = create_local_table(
        spark, enumerate(fingerprints), "doc_id long, fingerprint long"
    )
    result_df = group_fingerprints(fingerprints_df, max_distance, bucket_rows)
    assert collect_sorted(result_df) == brute_force_components(
        fingerprints, max_distance
    )


def test_handles_null_and_duplicate_ids_and_extra_columns(spark):
    documents_df = docs_with_edge_case_ids(spark)
    deduped_df = drop_near_duplicates(documents_df)
    assert deduped_df.columns == documents_df.columns
    assert collect_sorted(deduped_df, "doc_id", "text", "node") == [
        (1, "b c", "extra"),
        (3, None, "extra"),
    ]


def test_handles_empty_input(spark):
    assert collect_sorted(find_near_duplicates(corpus(spark, []))) == []
