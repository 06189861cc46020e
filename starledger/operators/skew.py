"""Many-to-one joins that use salting to handle skewed join keys.

Adaptive query execution splits partitions by compressed size, so it misses hot keys whose rows
compress well. This module detects hot keys by row count and salts them: their rows are spread
across many partitions, and the matching parent row is replicated to each. Salting only affects
how the work is distributed, never the join result.

A key is hot if it has at least half as many rows as an average partition. That limits hot keys to
about twice the partition count, so they can be collected and broadcast without a cap.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators.frames import all_of, create_local_table

# Minimum row count for a hot key. Fewer rows are negligible, however small the other tasks are.
HOT_ROWS = 200
# Expected number of sampled rows for a key at the hot key threshold.
HOT_KEY_SAMPLE_HITS = 100
SALTS_PER_HOT_SHARE = 4
# Leaves headroom: a task can sort several times this many of the widest rows without spilling.
ROWS_PER_TASK = 500_000
# A scan task holds only one copy of its rows, so it can fit the input of several shuffle tasks.
TASKS_PER_SCAN = 4
MIN_SCAN_PARTITIONS_SETTING = "spark.sql.files.minPartitionNum"

HotKeys = Mapping[int, int]


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def is_broadcastable(rows: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``rows`` is within the auto-broadcast threshold."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold


def tasks_for(spark: SparkSession, n_rows: int) -> int:
    """Return the task count needed to shuffle ``n_rows`` without spilling, or 0 if any count works.

    Spark sizes partitions by compressed bytes and never exceeds the session's partition setting.
    """
    if n_rows <= ROWS_PER_TASK:
        return 0
    return max(math.ceil(n_rows / ROWS_PER_TASK), spark.sparkContext.defaultParallelism)


def tasks_for_tables(*tables: DataFrame) -> int:
    """Return the task count for the table with the most rows, skipping broadcastable tables."""
    n_rows = max(
        (table.count() for table in tables if not is_broadcastable(table)), default=0
    )
    return tasks_for(tables[0].sparkSession, n_rows)


@contextmanager
def scan_partitioning_for(spark: SparkSession, n_tasks: int) -> Iterator[None]:
    """Temporarily size scan partitions to feed a shuffle of ``n_tasks`` tasks without spilling.

    Before a wide shuffle, a task buffers everything it reads, and one split of compressed files can
    hold tens of millions of rows. A minimum partition count already set on the session is kept.
    """
    n_scan_partitions = math.ceil(n_tasks / TASKS_PER_SCAN)
    if n_scan_partitions <= spark.sparkContext.defaultParallelism or spark.conf.get(
        MIN_SCAN_PARTITIONS_SETTING, None
    ):
        yield
        return
    spark.conf.set(MIN_SCAN_PARTITIONS_SETTING, str(n_scan_partitions))
    try:
        yield
    finally:
        spark.conf.unset(MIN_SCAN_PARTITIONS_SETTING)


def find_hot_keys(table: DataFrame, *keys: Sequence[str]) -> list[HotKeys]:
    """For each join key (a sequence of columns), map the hashes of its hot values to salt counts.

    All keys are counted from one sample. A Parquet table's row count comes from its footers.
    """
    rows_per_partition = min(
        table.count() / shuffle_partitions(table.sparkSession), ROWS_PER_TASK
    )
    threshold = max(HOT_ROWS, rows_per_partition / 2)
    fraction = min(1.0, HOT_KEY_SAMPLE_HITS / threshold)
    hashes = (F.when(all_of(map(F.isnotnull, key)), F.xxhash64(*key)) for key in keys)
    sample = (
        table.sample(fraction, seed=0).select(F.posexplode(F.array(*hashes))).dropna()
    )
    hot_key_counts = (
        sample.groupBy(sample.columns)
        .count()
        .filter(F.col("count") >= threshold * fraction)
    )
    salt_counts: list[dict[int, int]] = [{} for _ in keys]
    for key_index, key_hash, n_sampled in hot_key_counts.collect():
        salt_counts[key_index][key_hash] = math.ceil(
            SALTS_PER_HOT_SHARE * n_sampled / (threshold * fraction)
        )
    return salt_counts


class ManyToOne:
    """A many-to-one relationship from ``table`` to its parent, joined on ``key``.

    ``row_id`` uniquely identifies a row of ``table``. Both it and ``key`` may be composite. Hot
    keys are detected lazily, unless the ``recall`` callback supplies them. The ``size`` callback
    returns the join's task count, which is otherwise left to Spark.
    """

    def __init__(
        self,
        table: DataFrame,
        key: str | Sequence[str],
        row_id: str | Sequence[str],
        recall: Callable[[], HotKeys] | None = None,
        size: Callable[[], int] | None = None,
    ) -> None:
        self.table = table
        self.keys = [key] if isinstance(key, str) else list(key)
        self.row_id = [row_id] if isinstance(row_id, str) else list(row_id)
        self._recall = recall
        self._size = size

    @cached_property
    def n_tasks(self) -> int:
        return self._size() if self._size else 0

    @property
    def gathers_keys(self) -> bool:
        """Whether the table is large but not skewed, so each key's rows fit in a single task."""
        return (
            not is_broadcastable(self.table) and self.n_tasks > 0 and not self.hot_keys
        )

    @cached_property
    def hot_keys(self) -> HotKeys:
        if self.keys == self.row_id:
            return {}
        return (
            self._recall() if self._recall else find_hot_keys(self.table, self.keys)[0]
        )

    def join(
        self, rows: DataFrame, parents: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join ``rows`` derived from the table with ``parents``, using an inner or any left join.

        Hot key detection and salting are skipped if either side is small: Spark broadcasts small
        ``parents``, and a small table cannot overload a task.
        """
        if is_broadcastable(self.table) or is_broadcastable(parents):
            return rows.join(parents, self.keys, how)
        if not self.hot_keys:
            return self._shuffled_join(rows, parents, self.keys, how)
        n_salts = F.coalesce("_salts", F.lit(1))
        salted_rows = self._salted(rows, F.pmod(F.hash(*self.row_id), n_salts))
        replicated_parents = self._salted(
            parents, F.explode(F.sequence(F.lit(0), n_salts - 1))
        )
        return self._shuffled_join(
            salted_rows, replicated_parents, [*self.keys, "_salt"], how
        ).drop("_salt")

    def _shuffled_join(
        self, rows: DataFrame, parents: DataFrame, keys: list[str], how: str
    ) -> DataFrame:
        if self.n_tasks:
            rows, parents = (
                side.repartition(self.n_tasks, *keys) for side in (rows, parents)
            )
        return rows.join(parents, keys, how)

    def _salted(self, side: DataFrame, salt: Column) -> DataFrame:
        hot_keys_df = create_local_table(
            side.sparkSession, self.hot_keys.items(), "_hash long, _salts int"
        )
        key_hash = F.xxhash64(
            *(F.col(k).cast(self.table.schema[k].dataType) for k in self.keys)
        )
        with_salt_counts = side.join(
            F.broadcast(hot_keys_df), key_hash == F.col("_hash"), "left"
        )
        return with_salt_counts.withColumn("_salt", salt).drop("_hash", "_salts")


def salted_join(
    rows: DataFrame,
    parents: DataFrame,
    key: str | Sequence[str],
    row_id: str | Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` with ``parents``, salting hot keys.

    The rows are read more than once, so materialize them first.
    """
    return ManyToOne(rows, key, row_id).join(rows, parents, how)
