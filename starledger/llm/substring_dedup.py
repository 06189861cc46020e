"""Exact substring deduplication using one suffix automaton per reference shard.

The corpus is matched against itself. Segments that may contain duplicates are partitioned into
shards of bounded size, and each shard is indexed by a suffix automaton. Matching a segment against
its shard's automaton gives the maximal spans that occur more than once.

Hot shards contain boilerplate and heavily duplicated text, so their automata are broadcast to avoid
shuffling their many segments. The shard count grows with the corpus while the broadcast size must
stay bounded, so every other automaton is built and used within its shard's task.
"""

from __future__ import annotations

import math
import pickle
import re
from collections.abc import Iterator
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.llm.batches import flat_map
from starledger.llm.corpus import get_document_texts
from starledger.llm.reference_shards import has_dedicated_route, build_routed_segments
from starledger.llm.suffix_automaton import SuffixAutomaton, merged
from starledger.operators.skew import salted_join
from starledger.storage.scratch import discard_materialized, materialize

MIN_WORDS = 35
SHARD_WORDS = 20_000
BROADCAST_SHARDS = 8
# A route is split once it exceeds this multiple of the average shard size.
ROUTE_SLACK = 10

_SPANS_TYPE = "array<array<int>>"


def remove_repeated_passages(
    documents: DataFrame,
    min_words: int = MIN_WORDS,
    shard_words: int = SHARD_WORDS,
    broadcast_shards: int = BROADCAST_SHARDS,
) -> DataFrame:
    """Remove repeated passages and return ``doc_id, n_words, n_removed, spans, text`` per document.

    A word is removed if it is part of a ``min_words``-word sequence that also starts elsewhere in
    the input, including in the same document. All occurrences are removed, so exact duplicates
    lose all their words. ``spans`` lists the removed ``[start, end)`` word ranges. Remaining words
    keep their trailing whitespace. The result does not depend on ``shard_words`` or
    ``broadcast_shards``, and at most ``2 * shard_words * broadcast_shards`` words are broadcast.

    Null text is treated as empty, and texts shorter than ``min_words`` are unchanged. Rows with a
    null ``doc_id`` are dropped, and duplicate ids keep the greatest text. Other columns are
    ignored. Empty input produces an empty result.
    """
    if min_words < 1 or shard_words < 1:
        raise ValueError("min_words and shard_words must be positive.")
    texts = get_document_texts(documents)
    segments = build_routed_segments(texts, min_words, ROUTE_SLACK * shard_words)
    distinct = segments.groupBy("route", "n_words", "text").agg(
        F.count("*").alias("copies")
    )
    candidates = materialize(
        distinct.filter(~has_dedicated_route() | (F.col("copies") > 1))
    )

    n_shards = math.ceil(
        (candidates.agg(F.sum("n_words")).first()[0] or 1) / shard_words
    )
    shard = F.pmod(F.xxhash64("route"), F.lit(n_shards))
    reference = candidates.withColumn("shard", shard)
    queries = segments.withColumn("shard", shard)
    is_hot = F.col("shard").isin(
        _find_hot_shards(reference, broadcast_shards, 2 * shard_words)
    )
    matches = _match_by_broadcast(
        queries.filter(is_hot), reference.filter(is_hot), min_words
    ).unionByName(
        _match_in_shards(queries.filter(~is_hot), reference.filter(~is_hot), min_words)
    )
    start = F.col("start")
    document_spans = F.transform(
        "spans", lambda span: F.transform(span, lambda pos: start + pos)
    )
    spans = materialize(
        matches.groupBy("doc_id").agg(
            F.flatten(F.collect_list(document_spans)).alias("spans")
        )
    )
    discard_materialized(segments, candidates)
    return flat_map(
        texts.select("doc_id", F.col("text").cast("binary")).join(
            spans, "doc_id", "left"
        ),
        _remove_spans,
        f"doc_id long, n_words long, n_removed long, spans {_SPANS_TYPE}, text string",
    )


def _find_hot_shards(reference: DataFrame, n_shards: int, max_words: int) -> list[int]:
    """Return the shards with the most words to match, of those indexing at most ``max_words``."""
    loads = reference.groupBy("shard").agg(
        F.sum("n_words").alias("held"),
        F.sum(F.col("n_words") * F.col("copies")).alias("streamed"),
    )
    ranked = loads.filter(F.col("held") <= max_words).orderBy(
        F.desc("streamed"), "shard"
    )
    return [row.shard for row in ranked.take(n_shards)]


def _build_shards(reference: DataFrame) -> DataFrame:
    """Aggregate reference segments into one ``shard, texts, copies`` row per shard."""
    grouped = reference.groupBy("shard").agg(
        F.collect_list(
            F.struct(F.col("text").cast("binary").alias("text"), "copies")
        ).alias("all")
    )
    return grouped.select("shard", F.col("all.text").alias("texts"), "all.copies")


def _automaton(texts: list[bytes], copies: list[int]) -> SuffixAutomaton:
    return SuffixAutomaton.of(zip(map(bytes.split, texts), copies, strict=True))


def _match_by_broadcast(
    queries: DataFrame, reference: DataFrame, min_words: int
) -> DataFrame:
    """Return ``doc_id, start, spans`` matches using automata built on executors and broadcast."""
    automata_df = flat_map(
        _build_shards(reference),
        lambda shard, texts, copies: [
            (shard, pickle.dumps(tuple(_automaton(texts, copies))))
        ],
        "shard long, automaton binary",
    )
    automata_broadcast = queries.sparkSession.sparkContext.broadcast(
        dict(automata_df.collect())
    )
    automata_cache: dict[int, SuffixAutomaton] = {}

    def match_segment(
        doc_id: int, start: int, shard: int, text: bytes
    ) -> Iterator[tuple]:
        if shard not in automata_cache:
            automata_cache[shard] = SuffixAutomaton(
                *pickle.loads(automata_broadcast.value[shard])
            )
        if spans := automata_cache[shard].repeated_spans(text.split(), min_words):
            yield doc_id, start, spans

    segments = queries.select("doc_id", "start", "shard", F.col("text").cast("binary"))
    return flat_map(
        segments, match_segment, f"doc_id long, start int, spans {_SPANS_TYPE}"
    )


def _match_in_shards(
    queries: DataFrame, reference: DataFrame, min_words: int
) -> DataFrame:
    """Match each distinct segment once, then join back to return ``doc_id, start, spans``."""

    def match_shard(texts: list[bytes], copies: list[int]) -> Iterator[tuple]:
        automaton = _automaton(texts, copies)
        for text in texts:
            if spans := automaton.repeated_spans(text.split(), min_words):
                yield text, spans

    digest = F.unhex(F.sha2("text", 256)).alias("digest")
    matches = flat_map(
        _build_shards(reference).drop("shard"),
        match_shard,
        f"text binary, spans {_SPANS_TYPE}",
    )
    occurrences = queries.select("doc_id", "start", digest)
    joined = salted_join(
        occurrences, matches.select(digest, "spans"), "digest", ["doc_id", "start"]
    )
    return joined.drop("digest")


def _remove_spans(
    doc_id: int, text: bytes, found: list[list[int]] | None
) -> Iterator[tuple]:
    if not found:
        yield doc_id, len(text.split()), 0, [], text
        return
    words = re.findall(rb"\S+\s*", text)
    spans = merged(sorted(found))
    bounds = [0, *chain.from_iterable(spans), len(words)]
    remaining = [
        word
        for i in range(0, len(bounds), 2)
        for word in words[bounds[i] : bounds[i + 1]]
    ]
    yield doc_id, len(words), len(words) - len(remaining), spans, b"".join(remaining)
