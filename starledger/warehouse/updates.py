"""Incremental updates: calendar extensions, change feeds, text exports and new lookup members.

An update identifies the affected source rows, applies the load rule to those rows only, rewrites
only the files that contained them and recomputes KPIs only for the affected dates. The result has
the same rows and KPI values as a full reload, and existing surrogate keys are preserved.
Each table's row-level changes are published alongside it as ``<table>_changes``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.dates import is_in_keys, date_key
from starledger.functions.money import coalesce_zero
from starledger.operators.frames import explode_dimensions, union_all
from starledger.operators.id_sets import IdSet
from starledger.operators.in_place import TASK_COLUMN, colocated_join
from starledger.operators.key_ranges import filter_by_key_ranges
from starledger.operators.numbering import IdNumbering
from starledger.operators.skew import is_broadcastable, tasks_for, tasks_for_tables
from starledger.periods import DateRange
from starledger.plans import keyed
from starledger.plans.kpis import Kpi, group_terms_by_table
from starledger.plans.layout import (
    ENTITY_DIMENSIONS,
    KPI_TABLES,
    ROW_TABLES,
    TRANSACTION_FACTS,
    RowTable,
)
from starledger.plans.load_rule import loaded_rows, prepare_join_inputs
from starledger.quality.constraints import validate_sources
from starledger.session import run_concurrently
from starledger.sources.feeds import Feed
from starledger.sources.merge import record_delivery
from starledger.sources.schemas import TableSchema
from starledger.sources.tables import Sources
from starledger.storage.keyed_tables import cluster_by_range
from starledger.storage.releases import FILE_COLUMN
from starledger.storage.scratch import materialize, materialize_each, scratch_scope
from starledger.warehouse.corrections import record_exports, apply_corrections
from starledger.warehouse.impact import affected_rows
from starledger.warehouse.reader import NotLoadedError, Warehouse
from starledger.warehouse.writer import WarehouseWriter

# IDs that differ only in this many low-order bits are compared in the same partition.
_RUN_BITS = 12


@scratch_scope()
def extend_calendar(warehouse: Warehouse, sources: Sources, through: date) -> Warehouse:
    """Extend the calendar to ``through``. This is a no-op if it already covers that date.

    Loads the rows for the new dates, plus earlier rows that reference a late-arriving customer or
    product from those dates. Other historical changes require ``merge_feeds`` or a full load.
    """
    if through <= warehouse.calendar.end:
        return warehouse
    writer = _begin_update(warehouse)
    sources = apply_corrections(sources, writer.release)
    _reload_changed(
        writer, sources, materialize_each(_extend_calendar(writer, sources, through))
    )
    return writer.publish()


@scratch_scope()
def load_exports(
    warehouse: Warehouse, sources: Sources, lines: DataFrame, through: date
) -> Warehouse:
    """Load new and late-arriving rows from export ``lines``; extend the calendar to ``through``.

    Source rows whose missing customer, product or order is in the delivery are loaded too. Lines
    that add no row are quarantined. No release is published if the delivery has nothing new.
    """
    writer = _begin_update(warehouse)
    added_ids = record_exports(writer.release, sources, lines)
    sources = apply_corrections(sources, writer.release)
    changed_ids = {
        table: ids
        for table, ids in added_ids.items()
        if table in _input_schemas(warehouse)
    }
    if through > warehouse.calendar.end:
        for table, ids in _extend_calendar(writer, sources, through).items():
            changed_ids[table] = (
                ids.union(changed_ids[table]).distinct()
                if table in changed_ids
                else ids
            )
    if writer.release.tables == warehouse.release.tables:
        return warehouse
    if changed_ids:
        _reload_changed(writer, sources, materialize_each(changed_ids))
    return writer.publish()


@scratch_scope()
def merge_feeds(
    warehouse: Warehouse, sources: Sources, deliveries: Mapping[Feed, DataFrame]
) -> Warehouse:
    """Merge change feeds into the warehouse loaded from ``sources`` and recompute its KPIs.

    Incomplete rows go to each feed's quarantine table. The latest record versions are stored with
    the warehouse, so feeds can be merged in any order. No release is published if the deliveries
    have nothing new.
    """
    writer = _begin_update(warehouse)
    draft = writer.release
    input_schemas = _input_schemas(warehouse)
    actions = (
        partial(record_delivery, draft, *delivery) for delivery in deliveries.items()
    )
    latest_dfs = run_concurrently(writer.spark, actions)
    if draft.tables == warehouse.release.tables:
        return warehouse
    changed_ids = {
        feed.target: latest_df.select(feed.target.key)
        for feed, latest_df in zip(deliveries, latest_dfs, strict=True)
        if latest_df is not None and feed.target in input_schemas
    }
    if changed_ids:
        _reload_changed(writer, apply_corrections(sources, draft), changed_ids)
    return writer.publish()


def add_feed_labels(
    warehouse: Warehouse, deliveries: Mapping[Feed, DataFrame]
) -> Warehouse:
    """Add the labels of all feed rows to the lookups, including superseded and incomplete rows."""
    writer = WarehouseWriter(warehouse.release.draft())
    label_dfs = []
    for feed, feed_df in deliveries.items():
        names = [
            lookup.name
            for lookup in warehouse.held_lookups
            if lookup.source is feed.target
        ]
        if names:
            label_dfs.append(
                feed_df.select(explode_dimensions({name: name for name in names}))
            )
    if label_dfs and writer.add_members(warehouse.held_lookups, union_all(label_dfs)):
        return writer.publish()
    return warehouse


def _begin_update(warehouse: Warehouse) -> WarehouseWriter:
    required_tables = [
        table.name for table in group_terms_by_table(warehouse.held_kpis)
    ]
    if required_tables:
        required_tables.append(KPI_TABLES["day"].name)
    if not warehouse.held_row_tables or not all(
        name in warehouse.release for name in required_tables
    ):
        raise NotLoadedError(
            f"{warehouse.folder} can only be reloaded: an update needs stored rows and, for"
            " stored KPIs, their facts and the daily KPI fact."
        )
    return WarehouseWriter(warehouse.release.draft())


def _input_schemas(warehouse: Warehouse) -> list[TableSchema]:
    tables = warehouse.held_row_tables
    return list(dict.fromkeys(source for table in tables for source in table.inputs))


def _extend_calendar(
    writer: WarehouseWriter, sources: Sources, through: date
) -> dict[TableSchema, DataFrame]:
    """Extend the draft's calendar and return the IDs of source rows in the added date range."""
    new_days = DateRange(writer.calendar.end + timedelta(days=1), through)
    writer.set_calendar(writer.calendar.through(through))
    writer.write_dates()
    return {
        source: sources[source]
        .filter(new_days.holds(source.date_column))
        .select(source.key)
        for source in _input_schemas(writer)
        if source.date_column
    }


def _reload_changed(
    writer: WarehouseWriter,
    sources: Sources,
    changed_ids: Mapping[TableSchema, DataFrame],
) -> None:
    """Incrementally refresh the draft from ``sources``, given the IDs of the changed rows."""
    stale_change_tables = {table.changes_table for table in ROW_TABLES.values()}
    writer.release.keep_only(writer.release.tables.keys() - stale_change_tables)
    affected = affected_rows(sources, changed_ids, _input_schemas(writer))
    scope = sources.replace(affected)
    actions = [partial(validate_sources, scope, list(affected))]
    if lookups := [
        lookup for lookup in writer.held_lookups if lookup.source in affected
    ]:
        actions.append(
            partial(
                writer.add_members, lookups, keyed.extract_source_labels(scope, lookups)
            )
        )
    run_concurrently(writer.spark, actions)

    affected_date_keys: dict[RowTable, set[int]] = {}
    for stage in (ENTITY_DIMENSIONS, TRANSACTION_FACTS):
        tables = [
            t for t in stage if t in writer.held_row_tables and t.source in affected
        ]
        date_keys = run_concurrently(
            writer.spark, (partial(_reload_rows, writer, t, scope) for t in tables)
        )
        affected_date_keys.update(zip(tables, date_keys, strict=True))
    if writer.held_kpis:
        _restate_kpis(writer, affected_date_keys)


def _reload_rows(writer: WarehouseWriter, table: RowTable, scope: Sources) -> set[int]:
    """Reload the IDs in ``scope`` and return the old and new date keys of the changed rows."""
    changes_df = _record_changes(writer, table, scope)
    upserts_df = changes_df.filter(F.col("new").isNotNull()).select(table.key, "new.*")
    inserts_df = upserts_df.filter(F.isnull(table.key)).drop(table.key)
    date_key_aggs = (
        F.collect_set(f"{side}.{table.date_key}") for side in ("old", "new")
    )
    summary_df = changes_df.agg(
        *date_key_aggs, F.collect_set(FILE_COLUMN), F.count("*")
    )
    (old_date_keys, new_date_keys, files, n_changes), numbering = run_concurrently(
        writer.spark,
        [summary_df.first, partial(IdNumbering, inserts_df.select(table.id))],
    )
    if old_date_keys or new_date_keys:
        last_key = _max_surrogate_key(writer, table)
        keyed_inserts_df = numbering.apply(inserts_df, table.key, after=last_key)
        output_df = upserts_df.dropna(subset=table.key).unionByName(keyed_inserts_df)
        existing_df = writer.release.read_files(table.name, files).select(
            *table.columns
        )
        unchanged_df = IdSet(changes_df.select(table.id)).join(existing_df, "left_anti")
        cluster = partial(cluster_by_range, n_tasks=tasks_for(writer.spark, n_changes))
        if is_broadcastable(existing_df):
            output_df = cluster(output_df.unionByName(unchanged_df), table.id)
        else:
            # The unchanged rows are already clustered, so rewrite them without a shuffle.
            output_df = cluster(output_df, table.id).unionByName(unchanged_df)
        writer.append_rows(table, output_df, replacing=files)
        writer.release.note(table.name, last_key=last_key + numbering.count)
    return {*old_date_keys, *new_date_keys}


def _max_surrogate_key(writer: WarehouseWriter, table: RowTable) -> int:
    """Return the highest surrogate key assigned, scanning only if it is not in the metadata."""
    metadata = writer.release.tables[table.name].notes
    if "last_key" in metadata:
        return metadata["last_key"]
    return writer.table(table.name).agg(coalesce_zero(F.max(table.key))).first()[0]


def _record_changes(
    writer: WarehouseWriter, table: RowTable, scope: Sources
) -> DataFrame:
    """Write and return the ID, key, file and ``old`` and ``new`` values of every changed row.

    Most affected rows are unchanged, such as the payments of an order where only the status
    changed, and so do not trigger a rewrite.
    """

    def read_referenced_parents(parent: RowTable) -> DataFrame:
        referencing_source = next(
            source for source in table.inputs if parent.id in source.columns
        )
        return filter_by_key_ranges(
            writer.table(parent.name), scope[referencing_source], parent.id
        )

    payload = F.struct(*table.columns[1:])
    old_df = writer.rows_with_ids(table, scope[table.source].select(table.id))
    if n_tasks := tasks_for_tables(scope[table.source]):
        # Co-partition large inputs for the join and the comparison, so each side is shuffled once.
        partition_id = F.pmod(F.hash(F.shiftright(table.id, _RUN_BITS)), F.lit(n_tasks))
        partition_cols = [TASK_COLUMN]
        source_df, parents = prepare_join_inputs(
            table, scope, writer.calendar.span, read_referenced_parents
        )
        loaded_df = colocated_join(
            source_df.withColumn(TASK_COLUMN, partition_id), n_tasks, parents
        )
        old_df = old_df.withColumn(TASK_COLUMN, partition_id).repartitionById(
            n_tasks, TASK_COLUMN
        )
    else:
        loaded_df = loaded_rows(
            table, scope, writer.calendar.span, read_referenced_parents
        )
        partition_cols = []
    new_df = keyed.to_stored_rows(table, loaded_df, writer.table, *partition_cols)
    join_keys = [table.id, *partition_cols]
    joined_df = old_df.select(
        *join_keys, table.key, FILE_COLUMN, payload.alias("old")
    ).join(new_df.select(*join_keys, payload.alias("new")), join_keys, "full")
    changes_df = joined_df.filter(~F.col("old").eqNullSafe(F.col("new")))
    writer.release.replace(table.changes_table, changes_df.drop(TASK_COLUMN))
    return writer.release.read(table.changes_table)


def _restate_kpis(
    writer: WarehouseWriter, affected_date_keys: Mapping[RowTable, set[int]]
) -> None:
    """Recompute daily KPIs from the facts for the affected dates only, then rebuild the rollups."""

    def refresh_daily_values(table: RowTable, terms: Sequence[Kpi]) -> DataFrame:
        stored_df = writer.kpis("day", terms).withColumnRenamed(
            "period_start", "full_date"
        )
        daily_df = stored_df.drop("period_end")
        if date_keys := affected_date_keys.get(table):
            keyed_df = daily_df.withColumn("date_key", date_key("full_date"))
            unchanged_df = keyed_df.filter(~is_in_keys("date_key", date_keys)).drop(
                "date_key"
            )
            daily_df = materialize(
                unchanged_df.unionByName(writer.daily_values(terms, date_keys))
            )
        return daily_df

    actions = (
        partial(refresh_daily_values, *entry)
        for entry in group_terms_by_table(writer.held_kpis).items()
    )
    writer.write_kpis(
        writer.held_kpi_tables, union_all(run_concurrently(writer.spark, actions))
    )
