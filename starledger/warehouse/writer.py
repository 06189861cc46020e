"""Write warehouse tables to a draft release. Shared by full loads and incremental updates."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.dates import month_key
from starledger.operators.in_place import Parents
from starledger.operators.packed import PackedParent, pack_parent
from starledger.operators.skew import find_hot_keys, is_broadcastable
from starledger.periods import Calendar
from starledger.plans import keyed
from starledger.plans.kpis import Kpi, roll_up
from starledger.plans.layout import (
    DIM_DATE,
    DIM_KPI,
    MONTH_PARTITION,
    KpiTable,
    Lookup,
    RowTable,
)
from starledger.plans.load_rule import prepare_join_inputs
from starledger.session import run_concurrently
from starledger.sources.schemas import ORDERS
from starledger.sources.tables import Sources
from starledger.storage.releases import Draft
from starledger.warehouse.reader import Warehouse


class WarehouseWriter(Warehouse):
    """A writable warehouse backed by a draft release. Reads include its unpublished writes."""

    release: Draft

    def set_calendar(self, calendar: Calendar) -> None:
        self.release.properties.update(
            start=calendar.start.isoformat(), days=calendar.days
        )

    def set_kpis(self, kpis: Collection[Kpi]) -> None:
        self.release.properties["kpis"] = sorted(kpi.name for kpi in kpis)

    def write_dates(self) -> None:
        self.release.replace(DIM_DATE, keyed.build_dim_date(self.spark, self.calendar))

    def write_catalogue(self) -> None:
        self.release.replace(DIM_KPI, keyed.build_dim_kpi(self.spark))

    def add_members(
        self, lookups: Sequence[Lookup], labels_df: DataFrame
    ) -> list[Lookup]:
        """Assign the next keys to new ``dimension, label`` pairs and return the lookups written."""
        members_df = keyed.extend_lookup_members(
            lookups, self.members(lookups), labels_df
        )
        unchanged = {lookup.name for lookup in lookups if lookup.table in self.release}
        if unchanged:
            changed_dimensions = (
                members_df.filter("is_new").select("dimension").distinct().collect()
            )
            unchanged -= {row.dimension for row in changed_dimensions}

        def write_lookup(lookup: Lookup) -> None:
            lookup_df = members_df.filter(F.col("dimension") == lookup.name).select(
                "member_key", "label"
            )
            self.release.replace(lookup.table, lookup_df.toDF(lookup.key, lookup.label))

        changed_lookups = [lookup for lookup in lookups if lookup.name not in unchanged]
        run_concurrently(
            self.spark, (partial(write_lookup, lookup) for lookup in changed_lookups)
        )
        return changed_lookups

    def packed_keys(self, dimension: RowTable) -> PackedParent | None:
        """Pack the dimension keys used by facts, if they can only be broadcast in packed form."""
        dimension_df = self.table(dimension.name)
        keys_df = dimension_df.select(
            dimension.id, dimension.key, *(lookup.key for lookup in dimension.lookups)
        )
        return (
            None
            if is_broadcastable(dimension_df)
            else pack_parent(keys_df, dimension.id)
        )

    def loadable(
        self,
        table: RowTable,
        sources: Sources,
        prefilter: bool = False,
        packed_parents: Collection[PackedParent] = (),
    ) -> tuple[DataFrame, Parents]:
        """Return source rows and the parents to join, using the draft's calendar and dimensions."""
        source_df, parents = prepare_join_inputs(
            table,
            sources,
            self.calendar.span,
            lambda parent: self.table(parent.name),
            prefilter,
            packed_parents,
        )
        encode_labels = partial(keyed.replace_labels_with_keys, table, read=self.table)
        if table.through_order:
            parents = {**parents, ORDERS.key: encode_labels(parents[ORDERS.key])}
        return encode_labels(source_df), parents

    def replace_rows(self, table: RowTable, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which must already have the stored schema."""
        self.release.replace(
            table.name,
            _apply_storage_layout(table, df),
            MONTH_PARTITION if table.is_fact else None,
        )

    def append_rows(
        self, table: RowTable, df: DataFrame, replacing: Collection[str]
    ) -> None:
        """Append ``df`` to the table and remove the files in ``replacing`` from it."""
        self.release.append(table.name, _apply_storage_layout(table, df), replacing)

    def note_hot_keys(self, fact: RowTable) -> None:
        """Store a fact's hot customer and product keys as metadata, saving readers the count."""
        fact_df = self.table(fact.name)
        if not is_broadcastable(fact_df):
            hot_keys_per_parent = find_hot_keys(
                fact_df, *([parent.key] for parent in fact.parents)
            )
            for parent, hot_keys in zip(fact.parents, hot_keys_per_parent, strict=True):
                self.release.note(
                    fact.name, **{f"hot_{parent.key}s": [*map(list, hot_keys.items())]}
                )

    def write_kpis(self, tables: Sequence[KpiTable], daily_df: DataFrame) -> None:
        """Overwrite the KPI fact tables with rollups of ``daily_df``."""
        members_df = self.members(kpi.lookup for kpi in self.held_kpis if kpi.lookup)

        def write_kpi_table(table: KpiTable) -> None:
            rollup_df = roll_up(daily_df, self.calendar, table.grain, self.held_kpis)
            fact_df = keyed.to_kpi_fact_rows(
                table, rollup_df, members_df, self.calendar
            )
            self.release.replace(
                table.name, fact_df.sortWithinPartitions("kpi_key", table.start_key)
            )

        run_concurrently(
            self.spark, (partial(write_kpi_table, table) for table in tables)
        )

    def publish(self) -> Warehouse:
        return Warehouse(self.release.publish())


def _apply_storage_layout(table: RowTable, df: DataFrame) -> DataFrame:
    """Partition facts by month and sort by date, for partition pruning and row group skipping."""
    if not table.is_fact:
        return df
    with_month_df = df.withColumn(MONTH_PARTITION, month_key(F.col(table.date_key)))
    return with_month_df.sortWithinPartitions(MONTH_PARTITION, table.date_key, table.id)
