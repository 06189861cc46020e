"""Source corrections, stored in the warehouse because updates never write to the sources."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame

from starledger.operators.frames import prepend_literal_columns, union_all
from starledger.operators.id_sets import IdSet
from starledger.operators.key_ranges import filter_by_key_ranges
from starledger.session import run_concurrently
from starledger.sources.exports import QUARANTINE, split_exports_by_table
from starledger.sources.feeds import FEEDS
from starledger.sources.schemas import EXPORT_LINES, OPERATIONAL_TABLES, TableSchema
from starledger.sources.tables import Sources
from starledger.storage.releases import Draft, Release
from starledger.storage.scratch import materialize

DELIVERED_TABLES = {table: f"{table.name}_delivered" for table in OPERATIONAL_TABLES}
EXPORT_QUARANTINE = "export_quarantine"

CORRECTION_TABLES = (
    *DELIVERED_TABLES.values(),
    EXPORT_QUARANTINE,
    *(feed.versions_table for feed in FEEDS),
    *(feed.quarantine_table for feed in FEEDS),
)


def apply_corrections(sources: Sources, release: Release) -> Sources:
    """Add exported rows missing from the sources, then overlay the merged feed versions."""
    backfilled_tables = {
        table: sources[table].unionByName(
            _anti_join_large_table(
                sources[table], release.read(name).select(*table.columns), table.key
            )
        )
        for table, name in DELIVERED_TABLES.items()
        if name in release
    }
    sources = sources.replace(backfilled_tables) if backfilled_tables else sources
    merged_tables = {
        feed.target: feed.overlay(
            sources[feed.target], release.read(feed.versions_table)
        )
        for feed in FEEDS
        if feed.versions_table in release
    }
    return sources.replace(merged_tables) if merged_tables else sources


def _anti_join_large_table(large_df: DataFrame, df: DataFrame, key: str) -> DataFrame:
    """Anti join ``df`` against the much larger ``large_df`` without shuffling its unmatched keys."""
    matched_keys_df = IdSet(df.select(key)).join(large_df.select(key), "left_semi")
    return df.join(matched_keys_df, key, "left_anti")


def record_exports(
    draft: Draft, sources: Sources, lines_df: DataFrame
) -> dict[TableSchema, DataFrame]:
    """Store exported rows with new ids and return those ids by table, omitting tables with none.

    Every other line is quarantined once with a ``reason``, which is ``known_key`` if the line is
    valid but its id already exists in the table.
    """
    exports = split_exports_by_table(lines_df)
    corrected_sources = apply_corrections(sources, draft)

    def append_new_rows(table: TableSchema) -> DataFrame | None:
        existing_df = filter_by_key_ranges(
            corrected_sources[table], exports[table.name], table.key
        )
        new_df = materialize(
            _anti_join_large_table(existing_df, exports[table.name], table.key)
        )
        if new_df.isEmpty():
            return None
        draft.append(DELIVERED_TABLES[table], new_df)
        return new_df.select(table.key)

    def get_skipped_line_ids(table: TableSchema) -> DataFrame:
        df = exports[table.name]
        if DELIVERED_TABLES[table] in draft:
            df = df.subtract(draft.read(DELIVERED_TABLES[table]))
        return df.select("line_id")

    inserted_ids = run_concurrently(
        draft.spark, (partial(append_new_rows, t) for t in OPERATIONAL_TABLES)
    )
    skipped_df = lines_df.join(
        union_all(map(get_skipped_line_ids, OPERATIONAL_TABLES)), "line_id", "left_semi"
    )
    malformed_df = exports[QUARANTINE].withColumnRenamed("verdict", "reason")
    rejected_parts = (
        malformed_df,
        prepend_literal_columns(skipped_df, reason="known_key"),
    )
    rejected_df = union_all(
        df.select(*EXPORT_LINES.columns, "reason") for df in rejected_parts
    )
    if EXPORT_QUARANTINE not in draft:
        draft.replace(EXPORT_QUARANTINE, rejected_df)
    elif not (
        newly_rejected_df := rejected_df.subtract(draft.read(EXPORT_QUARANTINE))
    ).isEmpty():
        draft.append(EXPORT_QUARANTINE, newly_rejected_df)
    return {
        t: ids_df
        for t, ids_df in zip(OPERATIONAL_TABLES, inserted_ids, strict=True)
        if ids_df is not None
    }
