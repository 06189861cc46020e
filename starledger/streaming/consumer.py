"""Exactly-once processing of micro-batches into stored tables.

Rows can arrive weeks late and must still be counted, so a watermark could never evict state.
State is therefore stored in Parquet tables rather than on executors. Each micro-batch commits its
state, results and batch id atomically as one release, so a batch that Spark replays after a
failure was either fully applied, and is skipped, or had no effect.

State is sorted by key, and a micro-batch reads only the key ranges it references. Its cost
therefore scales with the batch size rather than the size of the history.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starledger.operators.frames import prepend_literal_columns
from starledger.operators.id_sets import IdSet
from starledger.operators.key_ranges import filter_by_key_ranges
from starledger.operators.skew import ManyToOne, tasks_for_tables
from starledger.session import run_concurrently
from starledger.sources.feeds import Feed
from starledger.sources.merge import quarantine
from starledger.storage import files
from starledger.storage.keyed_tables import cluster_by_range
from starledger.storage.releases import Draft, Release

# Tiered compaction: this many appends are merged into one folder, and this many of those are
# merged again. Each row is rewritten only a few times, and a table has at most a few dozen folders.
COMPACT_EVERY = 16


class CheckpointMismatchError(RuntimeError):
    """Raised when the stored tables were written under a different checkpoint."""


class Consumer(ABC):
    """Base class for writing a stream to tables in ``folder``, which must be on shared storage."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder

    def reference_tables(self) -> dict[str, DataFrame]:
        """Return static tables by name. Each is written once, sorted by its first column."""
        return {}

    def reference_tasks(self) -> int:
        """Return the number of tasks used to sort each reference table, or 0 to let Spark decide."""
        return 0

    @abstractmethod
    def seed(self, draft: Draft) -> None:
        """Initialize the non-reference tables before the first micro-batch."""

    @abstractmethod
    def apply(self, draft: Draft, batch_df: DataFrame) -> None:
        """Update the tables with one micro-batch."""

    def start(
        self, stream_df: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Start consuming ``stream_df``, resuming from the checkpoint if one exists."""
        self._query_id(self._seeded())
        writer = stream_df.writeStream.foreachBatch(self.process)
        writer = writer.trigger(
            **(
                {"processingTime": trigger_interval}
                if trigger_interval
                else {"availableNow": True}
            )
        )
        return writer.start(checkpointLocation=f"{self.folder}/_checkpoint")

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch, skipping it if it has already been committed."""
        draft = self._seeded().draft()
        query_id = self._query_id(draft)
        if batch_id <= draft.properties.get("batch_id", -1):
            return
        self.apply(draft, batch_df)
        _compact(draft, batches=batch_id + 1)
        draft.properties.update(batch_id=batch_id, query_id=query_id)
        draft.publish()

    def published(self) -> Release:
        return Release.open(self.spark, self.folder)

    def looked_up(
        self, draft: Draft, rows: DataFrame, row_id: str, *names: str
    ) -> DataFrame:
        """Inner join ``rows`` with the named reference tables, salting hot keys."""
        reference_dfs = [draft.read(name) for name in names]
        joined_df = rows
        prune_tasks = (
            partial(filter_by_key_ranges, df, rows, df.columns[0])
            for df in reference_dfs
        )
        for lookup_df in run_concurrently(self.spark, prune_tasks):
            estimate_tasks = partial(tasks_for_tables, rows, lookup_df)
            joined_df = ManyToOne(
                rows, lookup_df.columns[0], row_id, size=estimate_tasks
            ).join(joined_df, lookup_df)
        return joined_df

    def _seeded(self) -> Release:
        release = self.published()
        if release.version > 0:
            return release
        draft = release.draft()
        tables = self.reference_tables().items()
        cluster = partial(cluster_by_range, n_tasks=self.reference_tasks())
        run_concurrently(
            self.spark,
            (
                partial(draft.replace, name, cluster(df, df.columns[0]))
                for name, df in tables
            ),
        )
        self.seed(draft)
        return draft.publish()

    def _query_id(self, release: Release) -> str | None:
        """Return the checkpoint's query id after validating it against the release.

        Batch ids would restart under a different checkpoint.
        """
        metadata_path = files.last_glob_match(
            self.spark, f"{self.folder}/_checkpoint/metadata"
        )
        query_id = (
            metadata_path
            and json.loads(files.read_text(self.spark, metadata_path))["id"]
        )
        if release.properties.get("query_id", query_id) != query_id:
            raise CheckpointMismatchError(
                f"{self.folder} was written under another checkpoint. Restore its _checkpoint"
                " folder, or replay the whole input into a new folder."
            )
        return query_id


def _compact(draft: Draft, batches: int) -> None:
    while batches % COMPACT_EVERY == 0:
        batches //= COMPACT_EVERY
        for name, table in list(draft.tables.items()):
            if table.partition_column is None and len(table.folders) >= COMPACT_EVERY:
                draft.compact(name, newest=COMPACT_EVERY)


class FeedConsumer(Consumer):
    """Applies a change feed on top of the initial snapshot ``snapshot_df``.

    Each micro-batch is converted to signed changes: +1 for the new current version and -1 for
    the version it supersedes. These are appended to a changelog, so only changed rows are written.
    """

    def __init__(self, feed: Feed, snapshot_df: DataFrame, folder: str) -> None:
        super().__init__(snapshot_df.sparkSession, folder)
        self.feed = feed
        self.initial = prepend_literal_columns(feed.as_versions(snapshot_df), sign=1)

    @abstractmethod
    def update(self, draft: Draft, changes_df: DataFrame) -> None:
        """Apply signed changes to the result. The first call loads the initial snapshot."""

    def reference_tables(self) -> dict[str, DataFrame]:
        key = self.feed.target.key
        return {
            "initial": self.initial.select(
                key, *(c for c in self.initial.columns if c != key)
            )
        }

    def reference_tasks(self) -> int:
        return tasks_for_tables(self.initial)

    def seed(self, draft: Draft) -> None:
        self.update(draft, draft.read("initial"))

    def apply(self, draft: Draft, batch_df: DataFrame) -> None:
        run_concurrently(
            self.spark,
            [
                lambda: quarantine(draft, self.feed, batch_df),
                lambda: self.update(
                    draft, self._log_changes(draft, self.feed.accepted(batch_df))
                ),
            ],
        )

    def _log_changes(self, draft: Draft, incoming_df: DataFrame) -> DataFrame:
        log_table = self.feed.versions_table
        key = self.feed.target.key
        stored_df = draft.read("initial")
        if log_table in draft:
            stored_df = stored_df.unionByName(
                draft.read(log_table).filter(F.col("sign") == 1)
            )
        matched_df = IdSet(incoming_df.select(key).distinct()).join(
            filter_by_key_ranges(stored_df, incoming_df, key), "left_semi"
        )
        version_by_sign = F.create_map(F.lit(-1), "before", F.lit(1), "after")
        changes_df = (
            self.feed.replacements(matched_df, incoming_df)
            .select(F.explode(version_by_sign).alias("sign", "version"))
            .filter(F.col("version").isNotNull())
        )
        draft.append(
            log_table, changes_df.select("sign", "version.*").sortWithinPartitions(key)
        )
        return draft.added(log_table)
