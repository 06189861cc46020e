"""Join documents to a small subset of their ids, prefiltering to avoid shuffling unmatched text.

The id table grows with the corpus, so it is never broadcast. Instead, a fixed-size bitmap indexed
by id modulo its length is broadcast, and only documents whose bit is set reach the exact join. Once
the ids outnumber the bits, more false positives pass the prefilter, but the result is unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITMAP_WORDS = 1 << 20


def join_by_id(documents: DataFrame, id_table: DataFrame) -> DataFrame:
    """Inner join documents to a materialized table on ``doc_id``."""
    candidates = documents.join(*_build_bitmap(documents, id_table), "left_semi")
    return candidates.join(id_table.hint("merge"), "doc_id")


def anti_join_by_id(documents: DataFrame, id_table: DataFrame) -> DataFrame:
    """Return documents whose ``doc_id`` is not in a materialized table, with columns unchanged."""
    bitmap = _build_bitmap(documents, id_table)
    candidates = documents.join(*bitmap, "left_semi")
    ids = id_table.select("doc_id").hint("merge")
    false_positives = candidates.join(
        ids, candidates["doc_id"] == ids["doc_id"], "left_anti"
    )
    return documents.join(*bitmap, "left_anti").union(false_positives)


def _build_bitmap(
    documents: DataFrame, id_table: DataFrame
) -> tuple[DataFrame, Column]:
    """Return the bitmap's non-zero words and a join condition that tests a document's bit."""

    def word_index(df: DataFrame) -> Column:
        return F.pmod(F.shiftright(df["doc_id"].cast("long"), 6), F.lit(BITMAP_WORDS))

    bits = F.bit_or(F.expr("shiftleft(1L, int(doc_id & 63))")).alias("bits")
    bitmap = id_table.groupBy(word_index(id_table).alias("word")).agg(bits)
    bit = F.bit_get(bitmap["bits"], documents["doc_id"].bitwiseAND(63).cast("int"))
    return F.broadcast(bitmap), (word_index(documents) == bitmap["word"]) & (bit == 1)
