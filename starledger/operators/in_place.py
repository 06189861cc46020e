"""Joining a large table with several large parents while its own rows move only once.

A chain of joins shuffles the rows once per parent, and they get wider each time. Here they go
straight to the task that will finish them, and each parent row is copied to exactly the tasks that
name it. There are never more copies than rows, and a hot key costs one copy per task.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.operators.distinct import bitmap_bit, bitmap_word_index
from starledger.operators.id_sets import paged_bitmap_join
from starledger.operators.packed import PackedParent
from starledger.operators.skew import is_broadcastable

TASK_COLUMN = "_task"

Parents = Mapping[str, DataFrame | PackedParent]


def colocated_join(
    rows: DataFrame, n_tasks: int, parents: Parents, lazy: bool = False
) -> DataFrame:
    """The inner join of ``rows`` with ``parents``, by integer key, partitioned by their ``TASK``.

    The keys that each task names are stored first and broadcast as bitmaps. Only parents that find
    no room in those take a second shuffle. In a ``lazy`` join all of them do, but it starts no job.
    """
    joined = rows.repartitionById(n_tasks, TASK_COLUMN)
    for key, parent in parents.items():
        if isinstance(parent, PackedParent):
            joined = parent.join(joined)
        elif is_broadcastable(parent):
            joined = joined.join(F.broadcast(parent), key)
        else:
            copies = _replicate_parent(
                rows, n_tasks, parent, key, lazy
            ).repartitionById(n_tasks, TASK_COLUMN)
            joined = joined.join(copies.hint("merge"), [key, TASK_COLUMN])
    return joined


def _replicate_parent(
    rows: DataFrame, n_tasks: int, parent: DataFrame, key: str, lazy: bool
) -> DataFrame:
    shuffled = partial(_replicate_parent_by_shuffle, n_tasks, key)
    copies = (
        None
        if lazy
        else paged_bitmap_join(parent, key, rows.select(TASK_COLUMN, key), shuffled)
    )
    if copies is not None:
        return copies
    words = rows.groupBy(TASK_COLUMN, bitmap_word_index(key).alias("_word"))
    return shuffled(parent, words.agg(F.bit_or(bitmap_bit(key)).alias("_bits")))


def _replicate_parent_by_shuffle(
    n_tasks: int, key: str, parent: DataFrame, named: DataFrame
) -> DataFrame:
    parent = parent.withColumn("_word", bitmap_word_index(key)).repartition(
        n_tasks, "_word"
    )
    named = named.repartition(n_tasks, "_word").hint("merge")
    is_named = F.col("_bits").bitwiseAND(bitmap_bit(key)) != 0
    return parent.join(named, "_word").filter(is_named).drop("_word", "_bits")
