"""Membership tests of a large table against a large id set, without shuffling the table.

Ids are packed into bitmap pages of 1,024 bits, so a set far too large to broadcast as rows can
often be broadcast as a bitmap. The test is exact. Sets with too many pages use a regular join.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from starledger.operators.distinct import bitmap_bit, bitmap_word_index
from starledger.operators.skew import ManyToOne, is_broadcastable
from starledger.storage.scratch import materialize

# About 90 MB as a broadcast table.
MAX_PAGES = 500_000
_PAGE_SHIFT = 4


class IdSet:
    """A set of integers backed by the single-column DataFrame ``ids``, which is read repeatedly."""

    def __init__(self, ids: DataFrame) -> None:
        self._ids = ids
        (self._key,) = ids.columns

    def join(
        self,
        rows: DataFrame,
        how: str,
        relationship: ManyToOne | None = None,
        mark: str | None = None,
    ) -> DataFrame:
        """Join ``rows`` to the set on the id column, using an inner, left, semi or anti join.

        A left join sets the ``mark`` column to true on matched rows. If no bitmap can be used,
        hot keys are salted using the ``relationship`` that the rows come from, when given.
        """
        flag_columns = {mark: F.lit(True)} if mark else {}
        if is_broadcastable(
            relationship.table if relationship else rows
        ) or not self._serves(how):
            ids = self._ids.withColumns(flag_columns)
            return (
                relationship.join(rows, ids, how)
                if relationship
                else rows.join(ids, self._key, how)
            )
        pages_df = F.broadcast(
            self._pages.select("_page", "_words").withColumns(flag_columns)
        )
        return rows.join(pages_df, _is_bit_set(self._key), how).drop("_page", "_words")

    def sift(self, rows: DataFrame) -> DataFrame:
        """Pre-filter ``rows`` to matching ids before a join, if a bitmap can be used."""
        if is_broadcastable(rows) or not self._serves("left_semi"):
            return rows
        return self.join(rows, "left_semi")

    def _serves(self, how: str) -> bool:
        """Return whether the bitmap is small enough to broadcast and supports this join type.

        Inner and outer joins emit a row for each duplicate id, which a bitmap cannot do.
        """
        is_filtering_join = how in ("left_semi", "left_anti")
        return self._census.pages <= MAX_PAGES and (
            is_filtering_join or not self._census.repeats
        )

    @cached_property
    def _pages(self) -> DataFrame:
        page, slot = _page_and_slot(bitmap_word_index(self._key))
        ids_by_page = self._ids.dropna().groupBy(page.alias("_page"))
        return ids_by_page.agg(
            _build_page_words(slot, bitmap_bit(self._key)), F.count("*").alias("_rows")
        )

    @cached_property
    def _census(self) -> Row:
        has_duplicates = F.bool_or(F.col("_rows") > _page_cardinality())
        return self._pages.agg(
            F.count("*").alias("pages"), has_duplicates.alias("repeats")
        ).first()


def paged_bitmap_join(
    rows: DataFrame,
    key: str,
    members_df: DataFrame,
    fallback_join: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame | None:
    """Join ``rows`` to each set containing their ``key``; return None if the bitmap is too large.

    ``members_df`` holds the keys of several sets, identified by its other columns. The densest
    pages are broadcast. If any pages remain, ``fallback_join`` is called with only the rows that
    match them, and with those pages expanded to ``_word`` and ``_bits`` columns.
    """
    members_df, set_columns = (
        members_df.dropna(subset=key),
        members_df.drop(key).columns,
    )
    page, slot = _page_and_slot(bitmap_word_index(key))
    (n_prefilter_pages,) = members_df.agg(F.approx_count_distinct(page)).first()
    if n_prefilter_pages > MAX_PAGES:
        return None
    pages_df = members_df.groupBy(*set_columns, page.alias("_page")).agg(
        _build_page_words(slot, bitmap_bit(key))
    )
    pages_df = materialize(pages_df.withColumn("_ids", _page_cardinality()))
    min_ids = _min_page_ids_to_broadcast(pages_df, n_prefilter_pages)

    dense_pages_df = F.broadcast(pages_df.filter(F.col("_ids") >= min_ids).drop("_ids"))
    joined_df = rows.join(dense_pages_df, _is_bit_set(key)).drop("_page", "_words")
    if not min_ids:
        return joined_df
    sparse_words_df = _pages_to_words(
        pages_df.filter(F.col("_ids") < min_ids), set_columns
    )
    page, slot = _page_and_slot(F.col("_word"))
    prefilter_df = sparse_words_df.groupBy(page.alias("_page")).agg(
        _build_page_words(slot, F.col("_bits"))
    )
    matched_df = rows.join(F.broadcast(prefilter_df), _is_bit_set(key), "left_semi")
    return joined_df.unionByName(fallback_join(matched_df, sparse_words_df))


def _min_page_ids_to_broadcast(pages_df: DataFrame, n_prefilter_pages: int) -> int:
    """Return the minimum id count for a page to be broadcast, or 0 if all pages fit.

    The threshold reserves capacity for the pre-filter bitmap that covers the remaining pages.
    """
    histogram = sorted(pages_df.groupBy("_ids").count().collect(), reverse=True)
    running_totals = list(accumulate(n_pages for _, n_pages in histogram))
    if not running_totals or running_totals[-1] <= MAX_PAGES:
        return 0
    page_budget = MAX_PAGES - n_prefilter_pages
    return next(
        n_ids + 1
        for (n_ids, _), total in zip(histogram, running_totals, strict=True)
        if total > page_budget
    )


def _pages_to_words(pages_df: DataFrame, set_columns: list[str]) -> DataFrame:
    slots_df = pages_df.select(
        *set_columns, "_page", F.posexplode("_words").alias("_slot", "_bits")
    )
    word_index = F.shiftleft("_page", _PAGE_SHIFT) + F.col("_slot")
    return slots_df.filter(F.col("_bits") != 0).select(
        *set_columns, word_index.alias("_word"), "_bits"
    )


def _page_cardinality() -> Column:
    return F.aggregate("_words", F.lit(0), lambda acc, word: acc + F.bit_count(word))


def _page_and_slot(word_index: Column) -> tuple[Column, Column]:
    return F.shiftright(word_index, _PAGE_SHIFT), word_index.bitwiseAND(
        2**_PAGE_SHIFT - 1
    ).cast("int")


def _build_page_words(slot: Column, bits: Column) -> Column:
    words = (
        F.bit_or(F.when(slot == i, bits).otherwise(0)) for i in range(2**_PAGE_SHIFT)
    )
    return F.array(*words).alias("_words")


def _is_bit_set(key: str) -> Column:
    page, slot = _page_and_slot(bitmap_word_index(key))
    return (page == F.col("_page")) & (
        F.get("_words", slot).bitwiseAND(bitmap_bit(key)) != 0
    )
