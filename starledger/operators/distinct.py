"""Exact bitmap-based distinct counts, computed in the same pass as ordinary sums.

Integer ids are packed into 64-bit words before the shuffle, one bit per id, so nearby ids are
shuffled as a single row. Partitioning by word as well as by group prevents skew from large
groups or frequent ids.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType


def bitmap_word_index(id_column: str) -> Column:
    """Return the index of the 64-bit word that contains an id."""
    return F.shiftright(F.col(id_column).cast("long"), 6)


def bitmap_bit(id_column: str) -> Column:
    """Return the bit mask for an id within its word."""
    return F.expr(f"shiftleft(1L, int(`{id_column}` & 63))")


def bitmap_position(df: DataFrame, column: str) -> tuple[Column, Column]:
    """Return the word key and bit mask for ``column``. Each non-integer value gets its own word."""
    if isinstance(df.schema[column].dataType, IntegralType):
        return bitmap_word_index(column), bitmap_bit(column)
    return F.col(column), F.when(F.col(column).isNotNull(), 1)


def count_distinct(
    df: DataFrame,
    group_columns: Sequence[str],
    distinct_column: str,
    alias: str,
    sums: Mapping[str, Column | str] | None = None,
) -> DataFrame:
    """Count distinct non-null ``distinct_column`` values and compute ``sums`` for each group."""
    sums = sums or {}
    word_index, bit_mask = bitmap_position(df, distinct_column)
    words_df = df.groupBy(*group_columns, word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits"),
        *(F.sum(expr).alias(name) for name, expr in sums.items()),
    )
    return words_df.groupBy(*group_columns).agg(
        F.coalesce(F.sum(F.bit_count("_bits")), F.lit(0)).alias(alias),
        *(F.sum(name).alias(name) for name in sums),
    )


def flag_first_occurrence(distinct_column: str, *group_columns: str) -> Column:
    """Return 1 for one row per distinct value and group, else 0, so the sum is a distinct count.

    Intended for data already partitioned by ``distinct_column``, where it requires no shuffle.
    """
    return (
        F.row_number().over(
            Window.partitionBy(distinct_column, *group_columns).orderBy(distinct_column)
        )
        == 1
    ).cast("int")


def find_bitmap_words_with_duplicates(
    df: DataFrame, group_columns: Sequence[str], id_column: str
) -> DataFrame:
    """Return the group columns and ``word`` index of each bitmap word with a duplicate id."""
    words_df = df.groupBy(
        *group_columns, bitmap_word_index(id_column).alias("word")
    ).agg(
        (F.count(id_column) > F.bit_count(F.bit_or(bitmap_bit(id_column)))).alias(
            "repeats"
        )
    )
    return words_df.filter("repeats").drop("repeats")
