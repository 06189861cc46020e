"""Idempotent merges of change feed batches into stored tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.operators.frames import first_matching_condition
from starledger.operators.key_ranges import filter_by_key_ranges
from starledger.session import run_concurrently
from starledger.sources.feeds import Feed
from starledger.sources.schemas import TableSchema
from starledger.storage.keyed_tables import cluster_by_range, replace_rows
from starledger.storage.releases import Draft, Release
from starledger.storage.scratch import materialize


def record_delivery(draft: Draft, feed: Feed, delivery: DataFrame) -> DataFrame | None:
    """Quarantine a batch's incomplete rows and update the feed's table of latest versions.

    Returns the upserted versions, or ``None`` if there are none. An existing table is left
    unchanged if the batch adds nothing to it.
    """
    _, upserts = run_concurrently(
        draft.spark,
        [
            lambda: quarantine(draft, feed, delivery),
            lambda: _upsert_latest_versions(draft, feed, delivery),
        ],
    )
    return upserts


def quarantine(draft: Draft, feed: Feed, delivery: DataFrame) -> None:
    """Append a batch's incomplete rows to the quarantine table, deduplicating redelivered rows."""
    rejected = feed.rejected(delivery)
    if feed.quarantine_table in draft:
        quarantined = filter_by_key_ranges(
            draft.read(feed.quarantine_table), rejected, "change_id"
        )
        rejected = rejected.join(quarantined, "change_id", "left_anti")
        if rejected.isEmpty():
            return
    draft.append(feed.quarantine_table, rejected.distinct())


def _upsert_latest_versions(
    draft: Draft, feed: Feed, delivery: DataFrame
) -> DataFrame | None:
    key = feed.target.key
    incoming = feed.accepted(delivery)
    if feed.versions_table not in draft:
        draft.replace(feed.versions_table, cluster_by_range(feed.latest(incoming), key))
        upserts = draft.read(feed.versions_table)
        return None if upserts.isEmpty() else upserts

    existing = filter_by_key_ranges(draft.read(feed.versions_table), incoming, key)
    matched = existing.join(incoming.select(key).distinct(), key, "left_semi")
    upserts = materialize(feed.replacements(matched, incoming).select("after.*"))
    if upserts.isEmpty():
        return None
    replace_rows(draft, feed.versions_table, upserts.select(key), upserts)
    return upserts


def merge_into_table(
    feed: Feed, current: DataFrame, delivery: DataFrame, folder: str
) -> Release:
    """Apply all batches received so far to an operational table and publish it under its name."""
    release = Release.open(current.sparkSession, folder)
    draft = release.draft()
    upserts = record_delivery(draft, feed, delivery)
    if upserts is not None or feed.target.name not in draft:
        draft.replace(
            feed.target.name, feed.overlay(current, draft.read(feed.versions_table))
        )
    return release if draft.tables == release.tables else draft.publish()


def classify_merge_actions(
    table: TableSchema, original: DataFrame, merged: DataFrame
) -> DataFrame:
    """Label each merged row with its ``action``: ``inserted``, ``updated`` or ``unchanged``."""
    row = F.struct(*table.columns)
    joined = merged.join(
        original.select(table.key, row.alias("original")), table.key, "left"
    )
    action = first_matching_condition(
        {"inserted": F.isnull("original"), "updated": row != F.col("original")}
    )
    return joined.select(*table.columns, action.otherwise("unchanged").alias("action"))
