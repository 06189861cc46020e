"""Near-duplicate detection using SimHash fingerprints and pigeonhole blocking.

If two fingerprints within Hamming distance ``d`` are split into ``d + 3`` blocks, at least three
blocks match (Manku, Jain and Das Sarma, "Detecting Near-Duplicates for Web Crawling", 2007).
Fingerprints are bucketed by each combination of three blocks and compared only within a bucket.

Identical fingerprints are deduplicated first. Oversized buckets are split the same way on their
remaining bits, and each bucket emits a spanning forest instead of all matching pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, repeat

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from starledger.llm.batches import flat_map
from starledger.llm.corpus import deduplicate_by_id, get_document_texts
from starledger.llm.id_filter import anti_join_by_id
from starledger.operators.components import connected_components
from starledger.operators.frames import create_local_table, union_all
from starledger.operators.skew import salted_join
from starledger.storage.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42
BUCKET_ROWS = 4096
SHINGLE_BATCH_SIZE = 1 << 16

_BUCKET_KEY = ["mask", "blocks"]


def find_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Cluster near-duplicates, returning ``doc_id, fingerprint, component_id`` for every document.

    Documents are linked if their fingerprints differ in at most ``max_distance`` bits. Each
    connected component is labelled with its smallest id. Fingerprints are signed 64-bit longs.

    A text with fewer than ``shingle_words`` words forms one shingle. Null and blank texts have
    fingerprint 0 and are linked like any other. A bit set in exactly half of the shingles is 0.
    Rows with a null ``doc_id`` are dropped, and duplicate ids keep the greatest text. Other
    columns are ignored. Empty input produces an empty result.
    """
    if shingle_words < 1:
        raise ValueError("A shingle needs at least one word.")
    fingerprints = flat_map(
        get_document_texts(documents).select("doc_id", F.col("text").cast("binary")),
        lambda doc_id, text: [(doc_id, simhash(text, shingle_words))],
        "doc_id long, fingerprint long",
    )
    return group_fingerprints(materialize(fingerprints), max_distance)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the lowest-id document per ``find_near_duplicates`` component, with all its columns."""
    clusters = find_near_duplicates(documents, shingle_words, max_distance)
    duplicate_ids = materialize(
        clusters.filter(F.col("doc_id") != F.col("component_id")).select("doc_id")
    )
    return anti_join_by_id(deduplicate_by_id(documents), duplicate_ids)


def simhash(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return the bitwise majority of a text's shingle hashes, after lowercasing ASCII letters."""
    words = text.lower().split()
    shifted = (words[start:] for start in range(min(shingle_words, len(words))))
    shingles = map(b" ".join, zip(*shifted, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SHINGLE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + SHINGLE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.int32)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64).item()


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Add ``component_id`` to materialized ``doc_id, fingerprint`` rows.

    The result does not depend on ``bucket_rows``.
    """
    if not 0 <= max_distance <= 16:
        raise ValueError("max_distance must lie between 0 and 16.")
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("node"))
    )
    components = connected_components(
        _build_similarity_edges(nodes, max_distance, bucket_rows)
    )
    component_ids = nodes.join(components, "node", "left").select(
        "fingerprint", F.coalesce("component", "node").alias("component_id")
    )
    joined = salted_join(fingerprints, component_ids, "fingerprint", "doc_id")
    return joined.select("doc_id", "fingerprint", "component_id")


def _build_similarity_edges(
    nodes: DataFrame, max_distance: int, bucket_rows: int
) -> DataFrame:
    """Build edges with the same connected components as all pairs within ``max_distance``."""
    # A bucket with over 2**max_distance distinct fingerprints has enough free bits to split again.
    bucket_rows = max(bucket_rows, 2**max_distance)
    initial_masks = F.lit(_expand_mask(0, max_distance, agreeing=3)).cast("array<long>")
    members = _assign_buckets(nodes, F.explode(initial_masks))
    buckets = []
    while True:
        sizes = materialize(
            members.groupBy(_BUCKET_KEY).count().filter(F.col("count") > 1)
        )
        candidates, is_oversized = (
            salted_join(members, sizes, _BUCKET_KEY, "node"),
            F.col("count") > bucket_rows,
        )
        sorted_members = F.sort_array(
            F.collect_list(F.struct("node", "fingerprint"))
        ).alias("bucket")
        buckets.append(
            candidates.filter(~is_oversized).groupBy(_BUCKET_KEY).agg(sorted_members)
        )
        masks = [
            mask
            for (mask,) in sizes.filter(is_oversized)
            .select("mask")
            .distinct()
            .collect()
        ]
        if not masks:
            break
        splits = [
            (m, wider)
            for m in masks
            for wider in _expand_mask(m, max_distance, agreeing=1)
        ]
        splits_df = create_local_table(
            nodes.sparkSession, splits, "mask long, wider long"
        )
        rebucketed = _assign_buckets(
            candidates.filter(is_oversized).join(F.broadcast(splits_df), "mask"),
            F.col("wider"),
        )
        members = materialize(rebucketed.distinct())
    return flat_map(
        union_all(buckets).select("bucket.node", "bucket.fingerprint"),
        partial(_spanning_forest, max_distance=max_distance),
        "root long, member long",
    )


def _expand_mask(mask: int, max_distance: int, agreeing: int) -> list[int]:
    """Return ``mask`` extended with each combination of ``agreeing`` blocks of its unset bits."""
    free_bits = [
        bit for bit in (np.int64(1) << np.arange(64)).tolist() if not mask & bit
    ]
    n_blocks = max_distance + agreeing
    blocks = [sum(free_bits[offset::n_blocks]) for offset in range(n_blocks)]
    return [mask + sum(selected) for selected in combinations(blocks, agreeing)]


def _assign_buckets(members: DataFrame, mask: Column) -> DataFrame:
    masked = members.select("node", "fingerprint", mask.alias("mask"))
    return masked.withColumn("blocks", F.col("fingerprint").bitwiseAND(F.col("mask")))


def _spanning_forest(
    nodes: list[int], fingerprints: list[int], max_distance: int
) -> Iterator[tuple[int, int]]:
    """Traverse a bucket's similarity graph and yield ``(root, member)`` edges per component."""
    unvisited = np.array(nodes)
    hashes = np.array(fingerprints, np.int64).view(np.uint64)
    while len(unvisited) > 1:
        root, frontier = int(unvisited[0]), [hashes[0]]
        unvisited, hashes = unvisited[1:], hashes[1:]
        while frontier and len(unvisited):
            is_similar = np.bitwise_count(hashes ^ frontier.pop()) <= max_distance
            if is_similar.any():
                yield from zip(repeat(root), unvisited[is_similar].tolist())
                frontier.extend(hashes[is_similar])
                unvisited = unvisited[~is_similar]
                hashes = hashes[~is_similar]
