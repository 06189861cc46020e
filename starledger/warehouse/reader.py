"""Read access to a published warehouse."""

from __future__ import annotations

from collections.abc import Collection, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.dates import is_in_keys, date_from_key, to_date_key
from starledger.operators.frames import (
    count_rows,
    create_local_table,
    prepend_literal_columns,
    union_all,
)
from starledger.operators.id_sets import IdSet
from starledger.operators.in_place import TASK_COLUMN, colocated_join
from starledger.operators.key_ranges import filter_by_key_ranges
from starledger.operators.skew import ManyToOne, is_broadcastable, tasks_for
from starledger.periods import Calendar, DateRange
from starledger.plans.keyed import LOOKUP_MEMBER_SCHEMA
from starledger.plans.kpis import KPIS, Kpi, daily_totals
from starledger.plans.layout import (
    DIM_DATE,
    KPI_TABLES,
    LOOKUPS,
    MONTH_PARTITION,
    ROW_TABLES,
    SLICE_LOOKUPS,
    TABLE_NAMES,
    TOTAL_LABEL,
    KpiTable,
    Lookup,
    RowTable,
)
from starledger.plans.star import Star
from starledger.storage.releases import Release


class NotLoadedError(LookupError):
    """Raised when the requested data has not been loaded into the warehouse."""


class Warehouse(Star):
    """A snapshot of one warehouse release, unaffected by later loads."""

    def __init__(self, release: Release) -> None:
        self.release = release
        self.spark = release.spark

    @staticmethod
    def open(spark: SparkSession, folder: str, version: int | None = None) -> Warehouse:
        """Open the latest published release in ``folder``, or the given ``version``."""
        return Warehouse(Release.open(spark, folder, version))

    @property
    def folder(self) -> str:
        return self.release.folder

    @property
    def calendar(self) -> Calendar:
        properties = self.release.properties
        if "start" not in properties:
            raise NotLoadedError(f"No warehouse has been loaded into {self.folder}.")
        return Calendar(date.fromisoformat(properties["start"]), properties["days"])

    @property
    def held_kpis(self) -> list[Kpi]:
        return [KPIS[name] for name in self.release.properties.get("kpis", [])]

    @property
    def held_lookups(self) -> list[Lookup]:
        return [lookup for lookup in LOOKUPS.values() if lookup.table in self.release]

    @property
    def held_row_tables(self) -> list[RowTable]:
        return [table for table in ROW_TABLES.values() if table.name in self.release]

    @property
    def held_kpi_tables(self) -> list[KpiTable]:
        return [table for table in KPI_TABLES.values() if table.name in self.release]

    def table(self, name: str) -> DataFrame:
        """Read a stored table, including its key columns."""
        return self._read(name).drop(MONTH_PARTITION)

    def members(self, lookups: Iterable[Lookup] = LOOKUPS.values()) -> DataFrame:
        """Return ``dimension, member_key, label`` for ``lookups``, skipping any not loaded."""
        empty_df = create_local_table(self.spark, [], LOOKUP_MEMBER_SCHEMA)
        lookup_dfs = (
            prepend_literal_columns(
                self.table(lookup.table), dimension=lookup.name
            ).toDF(*empty_df.columns)
            for lookup in lookups
            if lookup.table in self.release
        )
        return union_all([empty_df, *lookup_dfs])

    def row_counts(self, names: Sequence[str] = TABLE_NAMES) -> DataFrame:
        """Return ``table_name, row_count``, with 0 for tables that have not been loaded."""
        empty_df = self.spark.range(0)
        return count_rows(
            {
                name: self.table(name) if name in self.release else empty_df
                for name in names
            }
        )

    def select(
        self, table: RowTable, *columns: str, days: DateRange | None = None
    ) -> DataFrame:
        df = self._read(table.name)
        if days is not None:
            start_key = to_date_key(days.first)
            end_key = to_date_key(days.last)
            df = df.filter(F.col(table.date_key).between(start_key, end_key))
            if table.is_fact:
                df = df.filter(
                    F.col(MONTH_PARTITION).between(start_key // 100, end_key // 100)
                )
        elif len(table.parents) > 1:
            df = self._with_large_parents(table, df, columns)
        return self.label(table, df, columns)

    def rows_in_months(self, table: RowTable, months: Collection[int]) -> DataFrame:
        """Read the given ``yyyymm`` partitions of a fact table."""
        df = self._read(table.name).filter(F.col(MONTH_PARTITION).isin(list(months)))
        return df.drop(MONTH_PARTITION)

    def rows_with_ids(self, table: RowTable, ids: DataFrame) -> DataFrame:
        """Return the stored rows whose source id is in ``ids``, each with its data ``file``."""
        df = filter_by_key_ranges(
            self.release.read_with_files(table.name), ids, table.id
        )
        return IdSet(ids.select(table.id)).join(df, "left_semi")

    def stand_in(self, table: RowTable, column: str) -> str:
        if column in table.columns or column == "full_date":
            return column
        foreign_keys = [
            lookup.key for lookup in table.lookups if lookup.label == column
        ]
        foreign_keys += [
            parent.key for parent in table.parents if column in parent.selectable
        ]
        return foreign_keys[0] if foreign_keys else column

    def label(
        self, table: RowTable, df: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Select ``columns``, joining only the dimensions that supply those missing from ``df``."""
        missing_columns = set(columns) - set(df.columns)
        for lookup in table.lookups:
            if lookup.label in missing_columns:
                df = df.join(self.table(lookup.table), lookup.key, "left")
        if missing_columns & {"year", "month", "day"}:
            dates = self.table(DIM_DATE).withColumnRenamed("date_key", table.date_key)
            df = df.join(dates, table.date_key)
        for name in {"full_date", table.source.date_column} & missing_columns:
            df = df.withColumn(name, date_from_key(table.date_key))
        for parent in table.parents:
            if dim_cols := sorted(
                (missing_columns - set(df.columns)) & parent.selectable
            ):
                df = self._join_parent(table, df, parent, dim_cols)
        return df.select(*dict.fromkeys(columns))

    def daily_values(
        self, terms: Sequence[Kpi], date_keys: Collection[int] | None = None
    ) -> DataFrame:
        """Compute ``full_date, kpi_name, label, value`` for additive KPIs that share a table.

        Rows are aggregated by key first, so labels are joined only to the totals.
        """
        table = terms[0].measure.table
        df = self.table(table.name)
        if date_keys is not None:
            if table.is_fact:
                df = self.rows_in_months(table, {key // 100 for key in date_keys})
            df = df.filter(is_in_keys(table.date_key, date_keys))
        totals = daily_totals(df, terms, table.date_key, lambda lookup: lookup.key)
        return self._with_member_labels(totals, terms).select(
            date_from_key(table.date_key).alias("full_date"),
            "kpi_name",
            "label",
            "value",
        )

    def kpis(
        self, grain: str, kpis: Sequence[Kpi], days: DateRange | None = None
    ) -> DataFrame:
        table = KPI_TABLES[grain]
        df = self.table(table.name).filter(
            F.col("kpi_key").isin([kpi.key for kpi in kpis])
        )
        if missing := [kpi.name for kpi in kpis if kpi not in self.held_kpis]:
            raise NotLoadedError(
                f"{self.folder} does not store the KPIs {', '.join(missing)}."
            )
        if days is not None:
            df = df.filter(
                F.col(table.start_key).between(
                    to_date_key(days.first), to_date_key(days.last)
                )
            )

        # At most one slice key per row is greater than the total member's key.
        member_key = F.greatest(*(lookup.key for lookup in SLICE_LOOKUPS))
        kpi_name = F.element_at(F.lit(list(KPIS)), F.col("kpi_key").cast("int"))
        df = df.withColumns({"kpi_name": kpi_name, "member": member_key})
        return self._with_member_labels(df, kpis).select(
            date_from_key(table.start_key).alias("period_start"),
            date_from_key(table.end_key).alias("period_end"),
            "kpi_name",
            "label",
            F.col("kpi_value").alias("value"),
        )

    def _with_large_parents(
        self, table: RowTable, df: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Join all parent dimensions in one shuffle if each would otherwise shuffle the fact."""
        last_key = self.release.tables[table.name].notes.get("last_key", 0)
        if not (n_tasks := tasks_for(self.spark, last_key)):
            return df
        parent_dfs = {}
        for parent in table.parents:
            dim_cols = [
                col for col in columns if col != parent.key == self.stand_in(table, col)
            ]
            parent_dfs[parent.key] = self.select(parent, parent.key, *dim_cols)
            if not dim_cols or is_broadcastable(parent_dfs[parent.key]):
                return df
        task_id = F.expr(f"int({table.key} div {last_key // n_tasks + 1})")
        return colocated_join(
            df.withColumn(TASK_COLUMN, task_id), n_tasks, parent_dfs, lazy=True
        )

    def _join_parent(
        self, table: RowTable, df: DataFrame, parent: RowTable, columns: Sequence[str]
    ) -> DataFrame:
        """Join a parent dimension, handling skew with the hot keys recorded at load time.

        Only row-level and order-level data can be skewed, so aggregates use a plain join.
        """
        parent_df = self.select(parent, parent.key, *columns)
        hot_keys = dict(
            self.release.tables[table.name].notes.get(f"hot_{parent.key}s", ())
        )
        for row_id in (table.id, "order_id"):
            if row_id in df.columns:
                joiner = ManyToOne(
                    self.table(table.name), parent.key, row_id, recall=hot_keys.copy
                )
                return joiner.join(df, parent_df)
        return df.join(parent_df, parent.key)

    def _with_member_labels(self, df: DataFrame, kpis: Sequence[Kpi]) -> DataFrame:
        """Add ``label`` by joining the ``member`` key to the lookup dimension of each row's KPI."""
        label_dfs = [
            prepend_literal_columns(
                self.table(kpi.lookup.table).toDF("member", "label"), kpi_name=kpi.name
            )
            for kpi in kpis
            if kpi.lookup
        ]
        if not label_dfs:
            return prepend_literal_columns(df, label=TOTAL_LABEL)
        labelled_df = df.join(union_all(label_dfs), ["kpi_name", "member"], "left")
        return labelled_df.fillna({"label": TOTAL_LABEL})

    def _read(self, name: str) -> DataFrame:
        if name not in self.release:
            raise NotLoadedError(f"{name} has not been loaded into {self.folder}.")
        return self.release.read(name)
