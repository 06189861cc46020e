"""Stored tables with lookups and updates by integer key, at a cost proportional to the change."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.operators.key_ranges import filter_by_key_ranges
from starledger.storage.releases import FILE_COLUMN, Draft


def cluster_by_range(rows: DataFrame, *columns: str, n_tasks: int = 0) -> DataFrame:
    """Range-partition ``rows`` evenly and sort them, so each key is stored in one Parquet page.

    Without ``n_tasks``, Spark chooses the number of partitions.
    """
    repartition_args = (n_tasks, *columns) if n_tasks else columns
    return rows.repartitionByRange(*repartition_args).sortWithinPartitions(*columns)


def replace_rows(
    draft: Draft, name: str, delete_keys: DataFrame, new_rows: DataFrame
) -> None:
    """Delete the rows whose key is in the single-column ``delete_keys`` and insert ``new_rows``.

    Uses copy-on-write: only the files that contain a deleted row are rewritten.
    """
    (key,) = delete_keys.columns
    matched = filter_by_key_ranges(draft.read_with_files(name), delete_keys, key).join(
        delete_keys, key, "left_semi"
    )
    affected_files = matched.agg(F.collect_set(FILE_COLUMN)).first()[0]
    retained = draft.read_files(name, affected_files).join(
        delete_keys, key, "left_anti"
    )
    draft.append(
        name,
        cluster_by_range(retained.unionByName(new_rows), key),
        replacing=affected_files,
    )
