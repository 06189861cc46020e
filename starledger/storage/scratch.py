"""Intermediate tables in the cluster's shared checkpoint folder, safe from executor loss."""

from __future__ import annotations

import re
import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import partial
from typing import TypeVar
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from starledger.session import run_concurrently
from starledger.storage.files import TemporaryFolder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

Key = TypeVar("Key")

_scratch_folders: WeakKeyDictionary[DataFrame, TemporaryFolder] = WeakKeyDictionary()
_scoped_tables: ContextVar[list[DataFrame]] = ContextVar("tables in scope")


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder that all executors can access, kept until the application ends."""
    return TemporaryFolder(
        spark, _get_checkpoint_root(spark), f"starledger-{purpose}"
    ).path


def _get_checkpoint_root(spark: SparkSession) -> str:
    """Return the checkpoint folder. Falls back to the system temp folder in local mode only."""
    sc = spark.sparkContext
    root = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
        )
    return f"file://{tempfile.gettempdir()}"


def materialize(rows: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write ``rows`` to temporary Parquet files and return a DataFrame that reads them back.

    This truncates the lineage like a checkpoint, but downstream steps get column pruning and
    accurate size statistics, which let Spark decide whether to broadcast the table.
    """
    spark = rows.sparkSession
    folder = TemporaryFolder(spark, _get_checkpoint_root(spark), "starledger-stage")
    rows.write.parquet(f"{folder.path}/rows", partitionBy=partition_by)
    materialized = spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
    _scratch_folders[materialized] = folder
    _scoped_tables.get([]).append(materialized)
    return materialized


def discard_materialized(*tables: DataFrame) -> None:
    """Delete tables returned by ``materialize``. Call only when no plan will read them again."""
    for table in tables:
        _scratch_folders.pop(table).remove()


@contextmanager
def scratch_scope() -> Iterator[list[DataFrame]]:
    """Delete the tables materialized inside the ``with`` block when it exits successfully.

    Yields the list of tracked tables. Remove a table from the list to keep it after the block.
    """
    tracked_tables: list[DataFrame] = []
    token = _scoped_tables.set(tracked_tables)
    try:
        yield tracked_tables
    finally:
        _scoped_tables.reset(token)
    discard_materialized(
        *(table for table in tracked_tables if table in _scratch_folders)
    )


def materialize_each(frames: Mapping[Key, DataFrame]) -> dict[Key, DataFrame]:
    """Materialize several DataFrames concurrently."""
    if not frames:
        return {}
    spark = next(iter(frames.values())).sparkSession
    materialized = run_concurrently(
        spark, (partial(materialize, df) for df in frames.values())
    )
    return dict(zip(frames, materialized, strict=True))
