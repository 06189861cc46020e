"""Exact top-k inner-product search by term-at-a-time accumulation.

Candidates are partitioned into shards and queries into blocks, both of bounded size. Each (block,
shard) pair, or tile, runs in one task, which builds an inverted index of the shard. For each query,
it accumulates weighted postings into a dense score array and selects the shard's top k with a
partial sort. Spark then merges the per-shard results. Nothing is broadcast.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.llm.corpus import deduplicate_by_id
from starledger.operators.skew import shuffle_partitions

SHARD_ROWS = 4096
BLOCK_ROWS = 4096

_TILE_KEY = ["shard", "block"]


def quantize_embeddings(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize ``vec_id, embedding`` rows into sparse ``vec_id, terms, weights`` vectors.

    Each term is a component index with weight ``floor(scale * x)``. Zeros are omitted, so shorter
    vectors are effectively zero-padded. Null vectors and those containing null or non-finite
    values are dropped.
    """
    is_finite = F.forall("embedding", lambda x: F.abs(x) < math.inf)
    entries = F.transform(
        "embedding",
        lambda x, i: F.struct(
            i.alias("term"), F.floor(x.cast("double") * scale).alias("weight")
        ),
    )
    nonzero_entries = F.filter(entries, lambda entry: entry["weight"] != 0).alias(
        "entries"
    )
    sparse = embeddings.filter(is_finite).select("vec_id", nonzero_entries)
    return sparse.selectExpr(
        "vec_id", "entries.term AS terms", "entries.weight AS weights"
    )


def top_k_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    shard_rows: int = SHARD_ROWS,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return each query's top ``k`` candidates as ``query_id, rank, vec_id, score``.

    Both inputs contain sparse integer vectors as ``vec_id, terms, weights``. Self-matches are
    excluded. Every candidate is scored, so one that shares no term with the query scores 0 and
    ranks above negative scores. Ties go to the smaller id. Scores are exact within the range of a
    long and wrap around on overflow.

    Rows with a null in any of the three columns, or with mismatched array lengths, are dropped.
    Rows are deduplicated by id, keeping the greatest weights. Other columns are ignored. If there
    are fewer than ``k`` candidates, all are returned; if there are none, the result is empty.
    """
    if k < 1:
        raise ValueError("k must be positive.")
    queries = _prepare_vectors(queries)
    candidates = _prepare_vectors(candidates)
    n_blocks = max(1, math.ceil(queries.count() / block_rows))
    n_shards = max(1, math.ceil(candidates.count() / shard_rows))
    # Tiles are compute-heavy for their size in bytes, so Spark must not coalesce the partitions.
    n_tasks = min(n_blocks * n_shards, 16 * shuffle_partitions(queries.sparkSession))
    query_tiles = queries.withColumns(
        {
            "block": _hash_partition_id(n_blocks),
            "shard": _explode_partition_ids(n_shards),
        }
    )
    candidate_tiles = candidates.withColumns(
        {
            "block": _explode_partition_ids(n_blocks),
            "shard": _hash_partition_id(n_shards),
        }
    )
    left, right = (
        df.repartition(n_tasks, *_TILE_KEY).groupBy(_TILE_KEY)
        for df in (query_tiles, candidate_tiles)
    )
    hits = left.cogroup(right).applyInArrow(
        lambda block, shard: _search_tile(block, shard, k),
        "query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        F.col("vec_id").cast("long"),
        *(F.col(c).cast("array<long>") for c in ("terms", "weights")),
    )
    has_no_nulls = F.forall(F.concat("terms", "weights"), F.isnotnull)
    valid_vectors = vectors.filter(
        has_no_nulls & (F.size("terms") == F.size("weights"))
    )
    return deduplicate_by_id(valid_vectors, "vec_id", "weights")


def _hash_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")


def _explode_partition_ids(n_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(n_partitions - 1)))


def _build_postings(shard: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Build an inverted index mapping each term to its row indices and weights."""
    terms = pc.list_flatten(shard["terms"]).to_numpy()
    order = np.argsort(terms, kind="stable")
    indices = pc.list_parent_indices(shard["terms"]).to_numpy()[order]
    weights = pc.list_flatten(shard["weights"]).to_numpy()[order]
    vocabulary, starts = np.unique(terms[order], return_index=True)
    postings = zip(
        np.split(indices, starts)[1:], np.split(weights, starts)[1:], strict=True
    )
    return dict(zip(vocabulary.tolist(), postings, strict=True))


def _search_tile(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    postings = _build_postings(shard)
    hits = [np.empty((3, 0), np.int64)]
    for query in block.to_pylist() if len(ids) else ():
        scores = np.zeros(len(ids), np.int64)
        for term, weight in zip(query["terms"], query["weights"], strict=True):
            if term in postings:
                indices, weights = postings[term]
                np.add.at(scores, indices, weights * weight)
        top_k = _highest(scores, k + 1)
        top_k = top_k[ids[top_k] != query["vec_id"]][:k]
        hits.append(
            np.stack([np.full(len(top_k), query["vec_id"]), ids[top_k], scores[top_k]])
        )
    return pa.table(list(np.hstack(hits)), names=["query_id", "vec_id", "score"])


def _highest(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` scores, highest first. Ties go to the lower index."""
    kth = max(0, len(scores) - k)
    candidates = np.flatnonzero(scores >= np.partition(scores, kth)[kth])
    return candidates[np.argsort(~scores[candidates], kind="stable")[:k]]
