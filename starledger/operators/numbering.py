"""Gapless row numbering that avoids processing a whole table or large group in a single task.

Both operators split the rows into ordered chunks of bounded size, number each chunk independently
and offset the numbers by the row count of the preceding chunks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.operators.frames import create_local_table
from starledger.operators.in_place import TASK_COLUMN, Parents, colocated_join
from starledger.operators.skew import shuffle_partitions, tasks_for
from starledger.storage.scratch import materialize

BLOCK_BITS = 16
MAX_GROUP_ROWS = 100_000

Ordering = Sequence[Column | str]


class IdNumbering:
    """Assigns row numbers ordered by a unique integer id.

    The constructor eagerly counts the single-column DataFrame ``ids``. Ids that differ only in
    their low ``block_bits`` bits form a block, so a block never exceeds ``2 ** block_bits`` rows,
    regardless of the id distribution. No sampling is used, so numbering is deterministic across
    task retries.
    """

    def __init__(self, ids: DataFrame, block_bits: int = BLOCK_BITS) -> None:
        (self._id,) = ids.columns
        self._block = F.shiftright(self._id, block_bits).alias("_block")
        sizes_df = ids.groupBy(self._block).agg(F.count("*").alias("_size"))
        self._offsets, self.count = _compute_block_offsets(sizes_df, block_bits)
        self._block_rows = 2**block_bits

    def apply(
        self,
        df: DataFrame,
        alias: str,
        after: int = 0,
        parents: Parents | None = None,
    ) -> DataFrame:
        """Prepend row numbers starting at ``after + 1``. ``df`` must have exactly the counted ids.

        If ``parents`` (keyed by join key) is given, the inner join with them is numbered instead
        and must have exactly those ids. The join and the numbering share one shuffle of ``df``.

        Each partition holds a contiguous id range, and thus a time range if ids increase over time.
        """
        spark = df.sparkSession
        n_tasks = min(shuffle_partitions(spark), 2 * self.count // self._block_rows + 1)
        n_tasks = max(n_tasks, tasks_for(spark, self.count))
        partition_id = F.expr(f"int(_before div {self.count // n_tasks + 1})")
        assigned_df = (
            df.select("*", self._block)
            .join(self._offsets, "_block")
            .withColumn(TASK_COLUMN, partition_id)
        )
        block_row_number = F.row_number().over(
            Window.partitionBy("_block", TASK_COLUMN).orderBy(self._id)
        )
        return (
            colocated_join(assigned_df, n_tasks, parents or {})
            .select((F.col("_before") + block_row_number + after).alias(alias), "*")
            .drop("_block", "_before", TASK_COLUMN)
        )


def _compute_block_offsets(
    sizes_df: DataFrame, block_bits: int
) -> tuple[DataFrame, int]:
    """Return each block's starting offset and the total row count.

    If there are too many blocks to broadcast, they are recursively grouped into parent blocks.
    """
    sizes_df = materialize(sizes_df)
    max_blocks = 2**block_bits
    collected_sizes = sorted(sizes_df.take(max_blocks + 1))
    if len(collected_sizes) <= max_blocks:
        *offsets, total = accumulate((size for _, size in collected_sizes), initial=0)
        rows = zip((block for block, _ in collected_sizes), offsets, strict=True)
        offsets_df = create_local_table(
            sizes_df.sparkSession, rows, "_block long, _before long"
        )
        return F.broadcast(offsets_df), total

    blocks_df = sizes_df.withColumn("_parent", F.shiftright("_block", block_bits))
    parent_sizes_df = (
        blocks_df.groupBy("_parent").agg(F.sum("_size")).toDF("_block", "_size")
    )
    parent_offsets_df, total = _compute_block_offsets(parent_sizes_df, block_bits)
    running_total = F.sum("_size").over(Window.partitionBy("_parent").orderBy("_block"))
    offsets_df = (
        blocks_df.withColumn("_in_parent", running_total - F.col("_size"))
        .join(parent_offsets_df.toDF("_parent", "_before_parent"), "_parent")
        .select(
            "_block", (F.col("_before_parent") + F.col("_in_parent")).alias("_before")
        )
    )
    return offsets_df, total


def add_row_numbers(
    df: DataFrame,
    orderings: Mapping[str, Ordering],
    within: str | None = None,
    max_group_rows: int = MAX_GROUP_ROWS,
    stored: bool = False,
) -> DataFrame:
    """Add one row number column per ordering, starting at 1 within each group.

    ``within`` is the non-null grouping column; if omitted, the whole table is one group. Orderings
    must have no ties. Groups of up to ``max_group_rows`` rows use a regular window, and larger
    groups are range-partitioned. The input is read several times, so it is materialized first
    unless ``stored`` indicates that it already comes from stored tables.
    """
    if within is None:
        single_group_df = df.withColumn("_whole", F.lit(True))
        return add_row_numbers(
            single_group_df, orderings, "_whole", max_group_rows, stored
        ).drop("_whole")

    df = df if stored else materialize(df)
    row_number_columns = {
        alias: F.row_number()
        .over(Window.partitionBy(within).orderBy(*ordering))
        .cast("long")
        for alias, ordering in orderings.items()
    }
    large_group_keys_df = (
        df.groupBy(within).count().filter(F.col("count") > max_group_rows)
    )
    if large_group_keys_df.isEmpty():
        return df.withColumns(row_number_columns)

    large_group_keys_df = materialize(large_group_keys_df.select(within))
    large_groups_df = df.join(large_group_keys_df, within, "left_semi")
    for alias, ordering in orderings.items():
        large_groups_df = _number_by_range_partition(
            large_groups_df, within, ordering, alias
        )
    small_groups_df = df.join(large_group_keys_df, within, "left_anti").withColumns(
        row_number_columns
    )
    return small_groups_df.unionByName(large_groups_df).select(*df.columns, *orderings)


def _number_by_range_partition(
    df: DataFrame, within: str, ordering: Ordering, alias: str
) -> DataFrame:
    # Each job resamples the range boundaries, so materialize the result before reading it twice.
    partitioned_df = materialize(
        df.repartitionByRange(within, *ordering).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partition_columns = [within, "_range"]
    running_total = F.sum("count").over(Window.partitionBy(within).orderBy("_range"))
    offsets_df = (
        partitioned_df.groupBy(partition_columns)
        .count()
        .select(*partition_columns, (running_total - F.col("count")).alias("_before"))
    )
    return (
        partitioned_df.withColumn(
            alias,
            F.row_number().over(
                Window.partitionBy(partition_columns).orderBy(*ordering)
            ),
        )
        .join(offsets_df, partition_columns)
        .withColumn(alias, F.col("_before") + F.col(alias))
        .drop("_range", "_before")
    )
