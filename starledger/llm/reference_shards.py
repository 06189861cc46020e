"""Split a corpus into segments so that identical word windows share a route (partition key).

Comparing every document with every shard of a corpus would be quadratic. Instead, each window is
represented by its *anchor*, the word n-gram inside it with the minimum hash (Schleimer, Wilkerson
and Aiken, "Winnowing", 2003). Identical windows have identical anchors, so a window can only repeat
where its anchor does, and text whose anchors are unique does not need to be sharded at all.

Anchors only determine where text is compared. Hash collisions add work but do not affect results.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import repeat

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from starledger.llm.batches import flat_map
from starledger.operators.skew import salted_join
from starledger.storage.scratch import discard_materialized, materialize

BLOCK_WINDOWS = 256
HOT_ANCHOR_THRESHOLD = 64

_POSITION_KEY = ["doc_id", "start"]
_MULTIPLIER = 0x9E3779B97F4A7C15
_POSITION_MASK = np.uint64(0xFFFFFFFF)


def build_routed_segments(
    texts: DataFrame, window: int, max_route_words: int
) -> DataFrame:
    """Split ``doc_id, text`` into materialized ``doc_id, start, route, n_words, text`` segments.

    Each occurrence of a repeated window is in exactly one segment, and all its occurrences share
    a route. The distinct segments of a route contain at most ``max_route_words`` words.
    """
    texts = texts.select("doc_id", F.col("text").cast("binary"))
    runs = materialize(
        flat_map(
            texts,
            partial(_iter_anchored_runs, window=window),
            "doc_id long, start int, end int, anchor long",
        )
    )
    routed_runs = _assign_routes(runs)
    discard_materialized(runs)
    segments = materialize(
        flat_map(
            texts.join(routed_runs, "doc_id"),
            partial(_cut, window=window),
            "doc_id long, start int, route long, n_words int, text string",
        )
    )
    discard_materialized(routed_runs)
    return _split_oversized_routes(segments, window, max_route_words)


def has_dedicated_route() -> Column:
    """Check whether a segment is a single window that shares its route only with exact copies."""
    return F.col("route") == F.xxhash64("text")


def _iter_anchored_runs(doc_id: int, text: bytes, window: int) -> Iterator[tuple]:
    """Yield each ``[start, end)`` run of consecutive windows that share an anchor occurrence."""
    word_hashes = np.fromiter(map(xxh3_64_intdigest, text.split()), np.uint64)
    if len(word_hashes) < window:
        return
    ngram_size = max(1, window // 3)
    powers = np.full(ngram_size, _MULTIPLIER, np.uint64).cumprod()
    ngram_hashes = sliding_window_view(word_hashes, ngram_size) @ powers

    # Store positions in the low bits so the sliding minimum picks the leftmost n-gram on ties.
    minima = ngram_hashes & ~_POSITION_MASK | np.arange(
        len(ngram_hashes), dtype=np.uint64
    )
    covered = 1
    ngrams_per_window = window - ngram_size + 1
    while covered < ngrams_per_window:
        step = min(covered, ngrams_per_window - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    starts = [0, *(np.flatnonzero(minima[1:] != minima[:-1]) + 1).tolist()]
    anchors = ngram_hashes[minima[starts] & _POSITION_MASK].view(np.int64).tolist()
    yield from zip(repeat(doc_id), starts, [*starts[1:], len(minima)], anchors)


def _assign_routes(runs: DataFrame) -> DataFrame:
    """Return each document's ``[start, end, route]`` runs whose anchor occurs more than once.

    An anchor's route is the hash of one text block that contains it. Adjacent anchors then tend to
    share a route, keeping a duplicated passage in a few long segments. Hot anchors use their own
    hash as the route.
    """
    block = F.xxhash64("doc_id", F.floor(F.col("start") / BLOCK_WINDOWS))
    anchors = runs.groupBy("anchor").agg(
        F.count("*").alias("n"), F.min(block).alias("home")
    )
    route = F.when(F.col("n") > HOT_ANCHOR_THRESHOLD, F.col("anchor")).otherwise(
        F.col("home")
    )
    routes = materialize(
        anchors.filter(F.col("n") > 1).select("anchor", route.alias("route"))
    )
    sorted_runs = F.sort_array(F.collect_list(F.array("start", "end", "route"))).alias(
        "runs"
    )
    matched_runs = salted_join(runs, routes, "anchor", _POSITION_KEY)
    routed_runs = materialize(matched_runs.groupBy("doc_id").agg(sorted_runs))
    discard_materialized(routes)
    return routed_runs


def _cut(
    doc_id: int, text: bytes, runs: list[list[int]], window: int
) -> Iterator[tuple]:
    """Merge adjacent runs with the same block and route, then yield a text segment for each."""
    merged_runs = runs[:1]
    for start, end, route in runs[1:]:
        prev_start, prev_end, prev_route = merged_runs[-1]
        if (prev_end, prev_route, prev_start // BLOCK_WINDOWS) == (
            start,
            route,
            start // BLOCK_WINDOWS,
        ):
            merged_runs[-1] = [prev_start, end, route]
        else:
            merged_runs.append([start, end, route])
    words = text.split()
    for start, end, route in merged_runs:
        segment = words[start : end + window - 1]
        yield doc_id, start, route, len(segment), b" ".join(segment)


def _split_oversized_routes(
    segments: DataFrame, window: int, max_words: int
) -> DataFrame:
    """Break up routes that are too large, as that of a common phrase is, into single windows."""
    distinct = segments.select("route", "n_words", F.xxhash64("text")).distinct()
    loads = distinct.groupBy("route").agg(
        (F.sum("n_words") > max_words).alias("overloaded")
    )
    oversized = materialize(loads.filter("overloaded"))
    if oversized.isEmpty():
        return segments
    windows = (
        salted_join(segments, oversized, "route", _POSITION_KEY, "left_semi")
        .withColumn("words", F.split("text", " "))
        .withColumn("shift", F.explode(F.sequence(F.lit(0), F.size("words") - window)))
        .withColumn(
            "text", F.array_join(F.slice("words", F.col("shift") + 1, window), " ")
        )
        .selectExpr("doc_id", "start + shift", "xxhash64(text)", f"{window:d}", "text")
    )
    unsplit = salted_join(
        segments, oversized, "route", _POSITION_KEY, "left_anti"
    ).select(segments.columns)
    result = materialize(unsplit.union(windows))
    discard_materialized(segments)
    return result
