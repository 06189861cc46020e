"""Publish multiple Parquet tables atomically.

Every write goes to a new folder, and a versioned JSON manifest lists the folders that make up each
table. Creating the manifest commits all tables together, so readers never see partial output and
a failed job needs no rollback. Nothing is overwritten or deleted::

    <folder>/_releases/0000000002.json
    <folder>/<table>/write=v<version>_<id>/[<partition column>=<value>/]part-*.parquet

Once some files in a folder have been replaced, the manifest lists its remaining files instead.
Each root folder supports one writer at a time and any number of readers.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Collection, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from pathlib import PurePosixPath
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators.frames import create_local_table, parse_schema
from starledger.storage import files

FILE_COLUMN = "file"
# Filters on a sorted column skip whole Parquet pages, so this is the minimum a lookup reads.
PAGE_ROWS = 4096
# Parquet v2 delta-encodes increasing keys and dictionary-encodes wide decimals. Order ids also
# increase, but repeat just often enough to trigger dictionary encoding, which uses far more space.
_FACT_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.writer.version": "v2",
    "parquet.enable.dictionary#order_id": "false",
    # Spark cannot skip part of a v2 page of wide decimals. As long as strings average under 1.8 kB,
    # only ``PAGE_ROWS`` ends a page, which keeps page boundaries aligned across all columns.
    "parquet.page.size": 8 * 2**20,
}


class ConcurrentPublishError(RuntimeError):
    """Another job published to the same folder while this one was running."""


@dataclass(frozen=True)
class StoredTable:
    schema: str
    partition_column: str | None
    folders: Sequence[str]
    notes: Mapping[str, Any] = field(default_factory=dict)


class Release:
    """A published snapshot of the tables in a folder. Version 0 is the initial empty state."""

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        version: int = 0,
        properties: Mapping[str, Any] | None = None,
        tables: Mapping[str, StoredTable] | None = None,
    ) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.version = version
        self.properties = dict(properties or {})
        self.tables = dict(tables or {})

    @staticmethod
    def open(spark: SparkSession, folder: str, version: int | None = None) -> Release:
        """Open the latest release in ``folder``, or the given ``version``."""
        manifest_dir = f"{folder}/_releases"
        path = files.last_glob_match(
            spark,
            f"{manifest_dir}/{_version_file_name(version) if version else '*.json'}",
        )
        if path is None and version:
            raise LookupError(f"{folder} has no release {version}.")
        return (
            Release(spark, folder, **_read_state(spark, path))
            if path
            else Release(spark, folder)
        )

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def read(self, name: str) -> DataFrame:
        """Read a table from this release. Filters on its partition column prune partitions."""
        if name not in self:
            raise LookupError(f"No table '{name}' has been published in {self.folder}.")
        return self.read_files(name, self.tables[name].folders)

    def read_with_files(self, name: str) -> DataFrame:
        """Read a table with each row's source ``file``, for ``read_files`` and ``append``."""
        path = F.col("_metadata.file_path") if self.tables[name].folders else F.lit("")
        return self.read(name).withColumn(
            FILE_COLUMN, F.regexp_extract(path, ".*/(write=.*)", 1)
        )

    def read_files(self, name: str, paths: Sequence[str]) -> DataFrame:
        """Read the given files or folders of a table."""
        schema = self.tables[name].schema
        base_path = f"{self.folder}/{name}"
        if not paths:
            return create_local_table(self.spark, [], schema)
        reader = self.spark.read.schema(f"{schema}, write string").option(
            "basePath", base_path
        )
        return reader.parquet(*(f"{base_path}/{path}" for path in paths)).drop("write")

    def added(self, name: str) -> DataFrame:
        """Read only the rows of a table that were written in this release."""
        folders = self.tables[name].folders
        return self.read_files(
            name, [f for f in folders if _folder_version(f) == self.version]
        )

    def superseded_folders(self) -> list[str]:
        """List the write folders up to this version that this release does not reference.

        Includes incomplete writes. The folders are safe to delete once no reader is using an
        older release. Deleting them is the caller's responsibility.
        """
        referenced = {
            (name, f.split("/")[0])
            for name, table in self.tables.items()
            for f in table.folders
        }
        return [
            path
            for path in files.matches(self.spark, f"{self.folder}/*/write=v*")
            if PurePosixPath(path).parts[-2:] not in referenced
            and _folder_version(path) <= self.version
        ]

    def draft(self) -> Draft:
        """Start the next release as a copy of this one."""
        return Draft(
            self.spark, self.folder, self.version + 1, self.properties, self.tables
        )


class Draft(Release):
    """An uncommitted release, visible only to its writer until ``publish`` is called.

    Different tables may be written from different threads.
    """

    def declare(
        self, name: str, template_df: DataFrame, partition_by: str | None = None
    ) -> None:
        """Register an empty table with the schema of ``template_df``, without running a job."""
        self.tables[name] = StoredTable(_schema_ddl(template_df), partition_by, [])

    def replace(
        self, name: str, rows: DataFrame, partition_by: str | None = None
    ) -> None:
        """Create or replace a table with ``rows``."""
        self._write(name, rows, partition_by, kept=[])

    def append(
        self, name: str, rows: DataFrame, replacing: Collection[str] = ()
    ) -> None:
        """Append ``rows`` to a table, superseding the files in ``replacing``. Keeps ``notes``."""
        if name not in self:
            self.replace(name, rows)
            return
        table = self.tables[name]
        retained_paths = self._without(name, set(replacing))
        self._write(
            name,
            rows.select(*parse_schema(table.schema).names),
            table.partition_column,
            retained_paths,
        )
        self.note(name, **table.notes)

    def note(self, name: str, **notes: Any) -> None:
        """Store small metadata values that readers would otherwise need a table scan to compute."""
        table = self.tables[name]
        self.tables[name] = replace(table, notes={**table.notes, **notes})

    def compact(self, name: str, newest: int) -> None:
        """Compact the ``newest`` folders of a table into one write to reduce the file count."""
        table = self.tables[name]
        rows = self.read_files(name, table.folders[-newest:])
        self._write(
            name, rows, table.partition_column, kept=list(table.folders[:-newest])
        )

    def keep_only(self, names: Collection[str]) -> None:
        """Drop all tables except ``names`` from the next release."""
        self.tables = {
            name: table for name, table in self.tables.items() if name in names
        }

    def save(self, run_id: str, step: int) -> None:
        """Checkpoint the tables written up to ``step``, so that a restarted run can resume."""
        files.create_text_atomically(
            self.spark, self._journal(run_id), _version_file_name(step), self._to_json()
        )

    def resume(self, run_id: str) -> int:
        """Restore the tables from this run's latest checkpoint and return its step, or 0 if none.

        A checkpoint is valid only if the draft properties match and nothing was published since.
        """
        path = files.last_glob_match(self.spark, f"{self._journal(run_id)}/*.json")
        if path is None:
            return 0
        self.tables = _read_state(self.spark, path)["tables"]
        return int(PurePosixPath(path).stem)

    def publish(self) -> Release:
        """Commit the draft atomically, making all of its tables visible to readers."""
        manifest_dir = f"{self.folder}/_releases"
        try:
            files.create_text_atomically(
                self.spark,
                manifest_dir,
                _version_file_name(self.version),
                self._to_json(),
            )
        except FileExistsError as error:
            message = (
                f"Release {self.version} of {self.folder} was published by another job."
            )
            raise ConcurrentPublishError(message) from error
        return Release(
            self.spark, self.folder, self.version, self.properties, self.tables
        )

    def _without(self, name: str, replaced_files: set[str]) -> list[str]:
        """Return the folders and files that make up a table, excluding ``replaced_files``."""
        affected_folders, paths = {
            file.rpartition("/")[0] for file in replaced_files
        }, []
        for path in self.tables[name].folders:
            if path in affected_folders:
                data_files = files.matches(
                    self.spark, f"{self.folder}/{name}/{path}/*.parquet"
                )
                paths += [f"{path}/{PurePosixPath(file).name}" for file in data_files]
            else:
                paths.append(path)
        return [path for path in paths if path not in replaced_files]

    def _write(
        self, name: str, rows: DataFrame, partition_by: str | None, kept: list[str]
    ) -> None:
        write_folder = f"write=v{self.version}_{uuid4().hex}"
        path = f"{self.folder}/{name}/{write_folder}"
        writer = rows.write.option("parquet.page.row.count.limit", PAGE_ROWS)
        # The partitioned tables are the fact tables, which account for most of the storage.
        parquet_options = _FACT_PARQUET_OPTIONS if partition_by else {}
        writer.options(**parquet_options).parquet(path, partitionBy=partition_by)
        new_paths = [write_folder]
        if partition_by:
            partitions = files.matches(self.spark, f"{path}/{partition_by}=*")
            new_paths = [
                f"{write_folder}/{PurePosixPath(partition).name}"
                for partition in partitions
            ]
        self.tables[name] = StoredTable(
            _schema_ddl(rows), partition_by, kept + new_paths
        )

    def _journal(self, run_id: str) -> str:
        run_key = json.dumps([run_id, self.properties], sort_keys=True).encode()
        return f"{self.folder}/_drafts/{self.version}-{hashlib.sha256(run_key).hexdigest()}"

    def _to_json(self) -> str:
        tables = {name: asdict(table) for name, table in sorted(self.tables.items())}
        state = {
            "version": self.version,
            "properties": self.properties,
            "tables": tables,
        }
        return json.dumps(state, indent=1)


def publish_table(folder: str, name: str, rows: DataFrame) -> DataFrame:
    """Publish ``rows`` as the new contents of one table and read the published table back."""
    draft = Release.open(rows.sparkSession, folder).draft()
    draft.replace(name, rows)
    return draft.publish().read(name)


def _schema_ddl(rows: DataFrame) -> str:
    return ", ".join(f"`{column}` {dtype}" for column, dtype in rows.dtypes)


def _folder_version(path: str) -> int:
    """Parse the version of the draft that created a write folder from its path."""
    return int(path.rpartition("write=v")[2].partition("_")[0])


def _version_file_name(number: int) -> str:
    return f"{number:010d}.json"


def _read_state(spark: SparkSession, path: str) -> dict[str, Any]:
    state = json.loads(files.read_text(spark, path))
    tables = {name: StoredTable(**table) for name, table in state["tables"].items()}
    return {**state, "tables": tables}
