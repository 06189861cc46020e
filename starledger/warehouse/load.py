"""Full load: build and publish the star schema from the operational tables."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterator
from functools import cache, partial

from pyspark.sql import DataFrame

from starledger.operators.frames import union_all
from starledger.operators.numbering import IdNumbering
from starledger.operators.packed import PackedParent
from starledger.operators.skew import scan_partitioning_for
from starledger.periods import Calendar
from starledger.plans import keyed
from starledger.plans.kpis import KPIS, Kpi
from starledger.plans.layout import (
    ENTITY_DIMENSIONS,
    TABLE_NAMES,
    TRANSACTION_FACTS,
    RowTable,
)
from starledger.plans.load_rule import loaded_ids
from starledger.plans.source_star import SourceStar
from starledger.quality.constraints import validate_sources
from starledger.session import run_concurrently
from starledger.sources.tables import Sources
from starledger.storage.scratch import materialize, scratch_scope
from starledger.warehouse.corrections import CORRECTION_TABLES, apply_corrections
from starledger.warehouse.reader import Warehouse
from starledger.warehouse.scope import LoadScope
from starledger.warehouse.writer import WarehouseWriter

STAGES = ("lookups", "entities", "facts", "kpis")
_ROW_STAGES = {"entities": ENTITY_DIMENSIONS, "facts": TRANSACTION_FACTS}

Action = Callable[[], object]


def load_warehouse(
    sources: Sources, calendar: Calendar, folder: str, **options
) -> Warehouse:
    """Run a full load and return the published warehouse. See ``WarehouseLoad`` for options."""
    return WarehouseLoad(sources, calendar, folder, **options).publish()


class WarehouseLoad:
    """Rebuilds the warehouse in ``folder``. Readers see the previous release until it publishes.

    The calendar, entities, facts and KPI facts are overwritten. Lookups are append-only, so their
    keys are stable. The sources must not change during the load. Feed versions and exports
    ingested by earlier updates still apply, and their quarantined records are preserved.

    Args:
        tables: Load only these tables, their dependencies and tables already in the warehouse.
            KPIs whose fact table is not among them are computed directly from the sources.
        kpis: Store only these KPIs, their additive terms and KPIs already in the warehouse.
        reset: Rebuild from the sources alone, discarding all earlier updates and lookup keys.
        validate: Reject sources with a missing required value or a duplicate primary key.
        run_id: Identifies this run. An interrupted load restarted with the same id skips its
            completed stages, so reuse an id only while the sources are unchanged.
    """

    def __init__(
        self,
        sources: Sources,
        calendar: Calendar,
        folder: str,
        *,
        tables: Collection[str] = TABLE_NAMES,
        kpis: Collection[Kpi] = tuple(KPIS.values()),
        reset: bool = False,
        validate: bool = True,
        run_id: str | None = None,
    ) -> None:
        if unknown_tables := set(tables) - set(TABLE_NAMES):
            raise ValueError(
                f"Not warehouse tables: {', '.join(sorted(unknown_tables))}."
            )
        self.validate = validate
        self.run_id = run_id

        current = Warehouse.open(sources.spark, folder)
        if not reset:
            tables = {*tables, *current.release.tables}
            kpis = {*kpis, *current.held_kpis}
        self.scope = LoadScope.covering(tables, kpis)

        self.draft = current.release.draft()
        retained_tables = [
            *(lookup.table for lookup in self.scope.lookups),
            *CORRECTION_TABLES,
        ]
        self.draft.keep_only([] if reset else retained_tables)
        self.sources = apply_corrections(sources, self.draft)
        self.unstored = SourceStar(self.sources, calendar)
        self.draft.properties = {"reset": reset, "scope": self.scope.table_names}
        self.writer = WarehouseWriter(self.draft)
        self.writer.set_calendar(calendar)
        self.writer.set_kpis(self.scope.kpis)
        self.stages_done = 0 if run_id is None else self.draft.resume(run_id)

        self._numbering = cache(self._count_ids)
        self._daily_values = cache(self._aggregate_days)

    def run_through(self, last_stage: str) -> None:
        """Run the pending stages up to and including ``last_stage``, without publishing."""
        action_builders = {
            "lookups": self._lookup_actions,
            "entities": partial(self._row_actions, "entities"),
            "facts": partial(self._row_actions, "facts"),
            "kpis": self._kpi_actions,
        }
        for stage in STAGES[self.stages_done : STAGES.index(last_stage) + 1]:
            actions = action_builders[stage]()
            with scan_partitioning_for(self.draft.spark, self._widest_shuffle(stage)):
                run_concurrently(self.draft.spark, actions)
            self.stages_done += 1
            if self.run_id is not None:
                self.draft.save(self.run_id, self.stages_done)

    @scratch_scope()
    def publish(self) -> Warehouse:
        """Run the remaining stages and publish all tables atomically."""
        self.run_through(STAGES[-1])
        return self.writer.publish()

    def _lookup_actions(self) -> Iterator[Action]:
        scope = self.scope
        if self.validate:
            yield partial(validate_sources, self.sources, scope.inputs)
        if scope.lookups:
            labels = keyed.extract_source_labels(self.sources, scope.lookups)
            yield partial(self.writer.add_members, scope.lookups, labels)
        yield self.writer.write_dates
        yield self.writer.write_catalogue

        # Precompute these results for later stages, since they depend only on the sources.
        for table in scope.row_tables:
            yield partial(self._numbering, table)
        for table in scope.terms.keys() - scope.row_tables:
            yield partial(self._daily_values, table)

    def _row_tables(self, stage: str) -> list[RowTable]:
        return [
            table
            for table in self.scope.row_tables
            if table in _ROW_STAGES.get(stage, ())
        ]

    def _widest_shuffle(self, stage: str) -> int:
        inputs = (
            source for table in self._row_tables(stage) for source in table.inputs
        )
        return self.sources.tasks_for(*inputs)

    def _row_actions(self, stage: str) -> list[Action]:
        tables = self._row_tables(stage)
        parents = dict.fromkeys(parent for table in tables for parent in table.parents)
        pack_actions = (partial(self.writer.packed_keys, parent) for parent in parents)
        packed_keys = [
            keys for keys in run_concurrently(self.draft.spark, pack_actions) if keys
        ]
        return [partial(self._load_rows, table, packed_keys) for table in tables]

    def _kpi_actions(self) -> Iterator[Action]:
        yield self._load_kpis

        # Only downstream readers need the hot keys, so record them concurrently with the KPI load.
        for table in self.scope.row_tables:
            if table.is_fact:
                yield partial(self.writer.note_hot_keys, table)

    def _load_kpis(self) -> None:
        actions = (partial(self._daily_values, table) for table in self.scope.terms)
        if daily_dfs := run_concurrently(self.draft.spark, actions):
            self.writer.write_kpis(self.scope.kpi_tables, union_all(daily_dfs))

    def _load_rows(
        self, table: RowTable, packed_keys: Collection[PackedParent]
    ) -> None:
        numbering = self._numbering(table)
        selective = (
            table.through_order
            and 2 * numbering.count < self.sources[table.source].count()
        )
        candidates, parents = self.writer.loadable(
            table, self.sources, selective, packed_keys
        )
        df = numbering.apply(candidates, table.key, parents=parents)
        self.writer.replace_rows(
            table, keyed.to_stored_rows(table, df, self.writer.table)
        )
        self.draft.note(table.name, last_key=numbering.count)

    def _count_ids(self, table: RowTable) -> IdNumbering:
        return IdNumbering(loaded_ids(table, self.sources, self.writer.calendar.span))

    def _aggregate_days(self, table: RowTable) -> DataFrame:
        star = self.writer if table in self.scope.row_tables else self.unstored
        return materialize(star.daily_values(self.scope.terms[table]))
