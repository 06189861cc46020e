"""Dependency resolution for the tables and KPIs requested in a load."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from starledger.plans.kpis import KPIS, Kpi, additive_terms, group_terms_by_table
from starledger.plans.layout import (
    KPI_TABLES,
    LOOKUPS,
    ROW_TABLES,
    KpiTable,
    Lookup,
    RowTable,
)
from starledger.sources.schemas import OPERATIONAL_TABLES, TableSchema


@dataclass(frozen=True)
class LoadScope:
    """A subset of the warehouse that includes every dimension its foreign keys reference."""

    lookups: list[Lookup]
    row_tables: list[RowTable]
    kpi_tables: list[KpiTable]
    kpis: list[Kpi]

    @classmethod
    def covering(cls, names: Collection[str], kpis: Collection[Kpi]) -> LoadScope:
        """Build a scope of the named tables and ``kpis``, plus their dimensions and terms."""
        kpi_tables = [table for table in KPI_TABLES.values() if table.name in names]
        needed = {*kpis, *additive_terms(kpis)} if kpi_tables else set()
        if kpi_tables and not needed:
            raise ValueError("A KPI fact needs at least one KPI.")
        row_tables = _with_parents(
            [table for table in ROW_TABLES.values() if table.name in names]
        )
        deps = {lookup for table in row_tables for lookup in table.lookups}
        deps |= {kpi.lookup for kpi in needed}
        lookups = [
            lookup
            for lookup in LOOKUPS.values()
            if lookup in deps or lookup.table in names
        ]
        return cls(
            lookups,
            row_tables,
            kpi_tables,
            [kpi for kpi in KPIS.values() if kpi in needed],
        )

    @property
    def table_names(self) -> list[str]:
        names = [lookup.table for lookup in self.lookups]
        return names + [table.name for table in (*self.row_tables, *self.kpi_tables)]

    @property
    def terms(self) -> dict[RowTable, list[Kpi]]:
        """The additive KPIs, grouped by the table they are computed from."""
        return group_terms_by_table(self.kpis)

    @property
    def inputs(self) -> list[TableSchema]:
        """The operational source tables this scope depends on."""
        tables = _with_parents([*self.row_tables, *self.terms])
        required_sources = {source for table in tables for source in table.inputs}
        required_sources |= {lookup.source for lookup in self.lookups}
        return [source for source in OPERATIONAL_TABLES if source in required_sources]


def _with_parents(tables: Collection[RowTable]) -> list[RowTable]:
    required_tables = {
        *tables,
        *(parent for table in tables for parent in table.parents),
    }
    return [table for table in ROW_TABLES.values() if table in required_tables]
