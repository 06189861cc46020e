"""Broadcast joins against a large parent table of integer columns, with no child-side shuffle.

Each broadcast row has about 60 bytes of fixed overhead. To amortize it, parent rows for 64
consecutive ids are packed into one row: a bitmap of the ids and, per column, the minimum value and
an array of offsets from it, in the narrowest type that fits. A key and two lookup keys take about
six bytes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.operators.distinct import bitmap_bit, bitmap_word_index
from starledger.storage.scratch import discard_materialized, materialize

MAX_PACKED_BYTES = 128 * 2**20

_TYPE_WIDTHS = {"tinyint": 1, "smallint": 2, "int": 4}
# Fixed overhead per row and per array in a broadcast table.
_ROW_BYTES = 64
_ARRAY_BYTES = 40


@dataclass(frozen=True, eq=False)
class PackedParent:
    """A parent table compressed by ``pack_parent`` so that it can be broadcast."""

    words: DataFrame
    key: str
    columns: Sequence[str]

    def join(self, rows: DataFrame) -> DataFrame:
        """Inner join ``rows`` with the parent table without shuffling them."""
        bits = F.col("_bits")
        join_condition = (bitmap_word_index(self.key) == F.col("_word")) & (
            bits.bitwiseAND(bitmap_bit(self.key)) != 0
        )
        lower_bits_mask = F.expr(f"~shiftleft(-1L, int(`{self.key}` & 63))")
        array_index = F.bit_count(bits.bitwiseAND(lower_bits_mask))
        values = (
            (F.col(f"_least_{name}") + F.get(f"_above_{name}", array_index)).alias(name)
            for name in self.columns
        )
        return rows.join(F.broadcast(self.words), join_condition).select(
            *rows.columns, *values
        )


def pack_parent(parent: DataFrame, key: str) -> PackedParent | None:
    """Materialize a table of integer columns in packed form.

    Return None if there are duplicate keys, an offset fits no packed type, or the result is too
    large to broadcast. The caller should then fall back to a regular join.
    """
    columns = parent.drop(key).columns
    n_rows = parent.count()
    if (
        _estimate_packed_bytes(n_rows // 64, n_rows, ["tinyint"] * len(columns))
        > MAX_PACKED_BYTES
    ):
        return None

    words = materialize(_words(parent, key, columns))
    duplicate_check = F.bool_or(F.col("_size") > F.bit_count("_bits"))
    max_offset_exprs = (F.max(F.array_max(f"_above_{name}")) for name in columns)
    n_words, has_duplicates, *max_offsets = words.agg(
        F.count("*"), duplicate_check, *max_offset_exprs
    ).first()
    offset_types = [_narrowest_int_type(offset or 0) for offset in max_offsets]
    if (
        has_duplicates
        or None in offset_types
        or _estimate_packed_bytes(n_words, n_rows, offset_types) > MAX_PACKED_BYTES
    ):
        discard_materialized(words)
        return None
    downcast_offsets = {
        f"_above_{name}": F.col(f"_above_{name}").cast(f"array<{dtype}>")
        for name, dtype in zip(columns, offset_types, strict=True)
    }
    return PackedParent(words.withColumns(downcast_offsets).drop("_size"), key, columns)


def _words(parent: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    grouped_by_word = parent.dropna(subset=key).groupBy(
        bitmap_word_index(key).alias("_word")
    )
    words = grouped_by_word.agg(
        F.bit_or(bitmap_bit(key)).alias("_bits"),
        F.count("*").alias("_size"),
        F.sort_array(F.collect_list(F.struct(key, *columns))).alias("_rows"),
        *(F.min(name).alias(f"_least_{name}") for name in columns),
    )
    return words.withColumns(
        {f"_above_{name}": _value_offsets(name) for name in columns}
    ).drop("_rows")


def _value_offsets(name: str) -> Column:
    """Return each value's offset from the minimum.

    An offset that overflows is clamped to the maximum bigint, which fits no packed type.
    """

    def compute_offset(row: Column) -> Column:
        offset = F.try_subtract(row[name], F.col(f"_least_{name}"))
        return F.when(row[name].isNotNull(), F.coalesce(offset, F.lit(2**63 - 1)))

    return F.transform("_rows", compute_offset)


def _narrowest_int_type(max_offset: int) -> str | None:
    return next(
        (
            dtype
            for dtype, width in _TYPE_WIDTHS.items()
            if max_offset < 2 ** (8 * width - 1)
        ),
        None,
    )


def _estimate_packed_bytes(
    n_words: int, n_rows: int, offset_types: Sequence[str]
) -> int:
    value_bytes = n_rows * sum(_TYPE_WIDTHS[dtype] for dtype in offset_types)
    return n_words * (_ROW_BYTES + _ARRAY_BYTES * len(offset_types)) + value_bytes
