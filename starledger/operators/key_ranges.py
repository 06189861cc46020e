"""Data skipping for large tables using range predicates on integer keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_RANGES = 64
MAX_BLOCKS = 20_000
# Smaller gaps are not worth skipping because the keys share a Parquet page.
MIN_GAP = 1024


def covering(keys: DataFrame, column: str) -> Column:
    """Build a predicate of a few ranges that covers every value of ``column`` in ``keys``.

    Ranges are computed eagerly because predicate pushdown requires literals. Keys are bucketed
    into progressively wider blocks until at most ``MAX_BLOCKS`` remain, then the widest gaps
    between blocks are excluded.
    """
    for block_bits in range(10, 64, 10):
        blocks = keys.dropna(subset=column).groupBy(F.shiftright(column, block_bits))
        block_bounds = blocks.agg(F.min(column), F.max(column)).take(MAX_BLOCKS + 1)
        if len(block_bounds) <= MAX_BLOCKS:
            break
    if not block_bounds:
        return F.lit(False)
    _, min_keys, max_keys = zip(*sorted(block_bounds), strict=True)
    gaps = sorted(
        ((min_keys[i] - max_keys[i - 1], i) for i in range(1, len(min_keys))),
        reverse=True,
    )
    split_indices = sorted(i for width, i in gaps[: MAX_RANGES - 1] if width > MIN_GAP)
    range_predicate = f"{column} >= {min_keys[0]}L AND {column} <= {max_keys[-1]}L"
    return F.expr(
        _exclude_gaps(
            range_predicate,
            column,
            [(max_keys[i - 1], min_keys[i]) for i in split_indices],
        )
    )


def _exclude_gaps(predicate: str, column: str, gaps: Sequence[tuple[int, int]]) -> str:
    """Exclude sorted ``gaps`` from ``predicate``, using a binary tree to reduce per-row checks."""
    if not gaps:
        return predicate
    middle = len(gaps) // 2
    gap_start, gap_end = gaps[middle]
    lower_predicate = _exclude_gaps(f"{column} <= {gap_start}L", column, gaps[:middle])
    upper_predicate = _exclude_gaps(
        f"{column} >= {gap_end}L", column, gaps[middle + 1 :]
    )
    return f"{predicate} AND ({lower_predicate} OR {upper_predicate})"


def filter_by_key_ranges(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Filter ``rows`` to the ranges of ``column`` that cover ``keys``, keeping all join matches.

    The scan skips most of the table if it is sorted by that column or its ids increase over time.
    """
    return rows.filter(covering(keys, column))
