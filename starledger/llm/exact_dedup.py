"""Exact deduplication using composable polynomial fingerprints, verified by text comparison.

The fingerprint of the bytes ``s`` is ``sum(s[i] * base ** i)`` modulo a prime. A chunk starting
at byte ``offset`` therefore contributes its own fingerprint times ``base ** offset``, so the chunks
of a large document can be hashed in parallel and summed in any order.

Fingerprints only identify duplicate candidates. Each candidate is then compared chunk by chunk
with its group's canonical document (smallest id), so a hash collision never merges different texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.llm.corpus import (
    deduplicate_by_id,
    normalize_whitespace,
    get_document_texts,
)
from starledger.llm.id_filter import join_by_id, anti_join_by_id
from starledger.operators.frames import union_all
from starledger.operators.skew import salted_join
from starledger.storage.scratch import discard_materialized, materialize

PRIME = 2**61 - 1
BASE = 1_181_783_497_276_652_981
CHUNK_BYTES = 1 << 16
# The dot product of a chunk's bytes with the high or low halves of the powers must fit in 63 bits.
MAX_CHUNK_BYTES = 1 << 24

_FINGERPRINT_KEY = ["n_bytes", "fingerprint"]


def find_exact_duplicates(
    documents: DataFrame, chunk_bytes: int = CHUNK_BYTES, base: int = BASE
) -> DataFrame:
    """Return ``doc_id, keep_id, group_size, kept`` per document, keeping each group's smallest id.

    Texts are compared after collapsing each run of whitespace to a single space. Null and empty
    texts form one group. Rows with a null ``doc_id`` are dropped, and duplicate ids resolve to the
    greatest text. Extra columns are ignored. Empty input produces empty output.
    """
    texts = get_document_texts(documents)
    fingerprints = materialize(compute_fingerprints(texts, chunk_bytes, base))
    unresolved, verified_dfs = fingerprints, []
    while True:
        candidates = materialize(_find_duplicate_candidates(unresolved))
        unresolved = _find_hash_collisions(candidates, texts, chunk_bytes)
        verified_dfs.append(candidates.join(unresolved, "doc_id", "left_anti"))
        if unresolved.isEmpty():
            break

    duplicates = materialize(union_all(verified_dfs).select("doc_id", "keep_id"))
    group_sizes = duplicates.groupBy("keep_id").agg(F.count("*").alias("group_size"))
    keep_id = F.coalesce("keep_id", "doc_id")
    return fingerprints.join(
        salted_join(duplicates, group_sizes, "keep_id", "doc_id"), "doc_id", "left"
    ).select(
        "doc_id",
        keep_id.alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        (keep_id == F.col("doc_id")).alias("kept"),
    )


def drop_exact_duplicates(documents: DataFrame) -> DataFrame:
    """Return the documents kept by ``find_exact_duplicates``, with all columns unchanged."""
    duplicate_ids = materialize(
        find_exact_duplicates(documents).filter(~F.col("kept")).select("doc_id")
    )
    return anti_join_by_id(deduplicate_by_id(documents), duplicate_ids)


def compute_fingerprints(
    texts: DataFrame, chunk_bytes: int = CHUNK_BYTES, base: int = BASE
) -> DataFrame:
    """Return ``doc_id, n_bytes, fingerprint`` for each whitespace-normalized text.

    The result is independent of the chunk size.
    """
    if not 0 < chunk_bytes <= MAX_CHUNK_BYTES:
        raise ValueError(f"chunk_bytes must lie between 1 and {MAX_CHUNK_BYTES}.")
    is_large = F.octet_length("text") > chunk_bytes
    repartitioned_chunks = _split_into_chunks(
        texts.filter(is_large), chunk_bytes
    ).repartition("doc_id", "offset")
    chunks = _split_into_chunks(texts.filter(~is_large), chunk_bytes).unionByName(
        repartitioned_chunks
    )
    chunk_hashes = chunks.select(
        "doc_id",
        F.length("chunk").alias("size"),
        _shifted_hash(chunk_bytes, base).alias("term"),
    )
    combined_hash = F.sum(F.col("term").cast("decimal(20,0)")) % PRIME
    return chunk_hashes.groupBy("doc_id").agg(
        F.sum("size").alias("n_bytes"), combined_hash.cast("long").alias("fingerprint")
    )


def _split_into_chunks(texts: DataFrame, chunk_bytes: int) -> DataFrame:
    """Explode ``text`` into ``offset, chunk`` rows. Empty text produces one empty chunk."""
    last_byte = F.greatest(F.length("text") - 1, F.lit(0))
    return (
        texts.withColumn("text", normalize_whitespace("text").cast("binary"))
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), last_byte, F.lit(chunk_bytes)))
        )
        .withColumn("chunk", F.substring("text", F.col("offset") + 1, chunk_bytes))
        .drop("text")
    )


def _shifted_hash(chunk_bytes: int, base: int) -> Column:
    """Return the contribution of the ``chunk`` at ``offset`` to its document's fingerprint."""

    @F.arrow_udf("long")
    def shifted_hash(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        powers = [1]
        while len(powers) < chunk_bytes:
            powers.append(powers[-1] * base % PRIME)
        power_halves = np.stack(np.divmod(np.array(powers), 1 << 30))

        def hash_chunk(chunk: bytes, offset: int) -> int:
            high, low = (
                power_halves[:, : len(chunk)] @ np.frombuffer(chunk, np.uint8)
            ).tolist()
            return ((high << 30) + low) * pow(base, offset, PRIME) % PRIME

        for chunks, offsets in batches:
            yield pa.array(
                map(hash_chunk, chunks.to_pylist(), offsets.to_pylist()), pa.int64()
            )

    return shifted_hash("chunk", "offset")


def _find_duplicate_candidates(fingerprints: DataFrame) -> DataFrame:
    """Return documents that share a fingerprint, with their group's smallest id as ``keep_id``."""
    groups = fingerprints.groupBy(_FINGERPRINT_KEY).agg(
        F.min("doc_id").alias("keep_id"), F.count("*").alias("n")
    )
    return salted_join(
        fingerprints,
        groups.filter(F.col("n") > 1).drop("n"),
        _FINGERPRINT_KEY,
        "doc_id",
    )


def _find_hash_collisions(
    candidates: DataFrame, texts: DataFrame, chunk_bytes: int
) -> DataFrame:
    """Return fingerprints of candidates that differ from their ``keep_id`` document in any chunk."""
    chunks = materialize(_split_into_chunks(join_by_id(texts, candidates), chunk_bytes))
    canonical_chunks = chunks.filter(F.col("doc_id") == F.col("keep_id"))
    expected_chunks = canonical_chunks.select(
        "keep_id", "offset", F.col("chunk").alias("expected")
    )
    chunk_pairs = salted_join(chunks, expected_chunks, ["keep_id", "offset"], "doc_id")
    mismatches = chunk_pairs.filter(F.col("chunk") != F.col("expected")).select(
        "doc_id", *_FINGERPRINT_KEY
    )
    collisions = materialize(mismatches.distinct())
    discard_materialized(chunks)
    return collisions
