"""Inspect warehouse contents and compare releases."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.money import coalesce_zero
from starledger.operators.frames import (
    explode_dimensions,
    first_matching_condition,
    sum_by,
    prepend_literal_columns,
    union_all,
)
from starledger.plans.kpis import KPIS, Kpi
from starledger.plans.layout import FACT_SALES, KPI_TABLES, LABEL_COLUMNS, RowTable
from starledger.plans.measures import MEASURES
from starledger.plans.star import union_all_grains
from starledger.sources.feeds import Feed
from starledger.sources.schemas import ORDERS, TableSchema
from starledger.warehouse.reader import Warehouse


def control_totals(warehouse: Warehouse) -> DataFrame:
    """Return ``table_name, row_count``, plus ``net_revenue`` for the four tables that must reconcile."""
    revenue_by_table = {FACT_SALES.name: warehouse.sold_lines("net_revenue")}
    for grain, table in KPI_TABLES.items():
        revenue_by_table[table.name] = warehouse.kpis(
            grain, [KPIS["net_revenue"]]
        ).select("value")
    totals_df = (
        union_all(
            prepend_literal_columns(df.toDF("amount"), table_name=name)
            for name, df in revenue_by_table.items()
        )
        .groupBy("table_name")
        .agg(F.sum("amount").alias("net_revenue"))
    )
    net_revenue = F.when(
        F.col("table_name").isin(list(revenue_by_table)), coalesce_zero("net_revenue")
    )
    return (
        warehouse.row_counts()
        .join(totals_df, "table_name", "left")
        .withColumn("net_revenue", net_revenue)
    )


def member_usage(warehouse: Warehouse) -> DataFrame:
    """Return ``dimension, member_key, row_count``, counting rows with each label as a direct attribute."""
    members_df = union_all(
        warehouse.table(table.name).select(
            explode_dimensions(
                {
                    lookup.name: lookup.key
                    for lookup in table.lookups
                    if lookup.source in table.inputs
                }
            )
        )
        for table in warehouse.held_row_tables
    )
    return (
        members_df.groupBy("dimension", "label")
        .count()
        .toDF("dimension", "member_key", "row_count")
    )


def member_changes(before: Warehouse, after: Warehouse) -> DataFrame:
    """Return ``dimension, label, key_before, key_after`` for each lookup member in ``after``."""
    old_df = before.members().withColumnRenamed("member_key", "key_before")
    new_df = after.members().withColumnRenamed("member_key", "key_after")
    return old_df.join(new_df, ["dimension", "label"], "right")


def compare_release_kpis(
    before: Warehouse, after: Warehouse, kpis: Sequence[Kpi], as_reported: bool = False
) -> DataFrame:
    """Return KPI rows from either release with ``old_value`` and ``new_value``, null if missing."""

    def read_kpi_values(warehouse: Warehouse, value_column: str) -> DataFrame:
        read_kpis = warehouse.reported_kpis if as_reported else warehouse.kpis
        return union_all_grains(read_kpis, kpis).withColumnRenamed(
            "value", value_column
        )

    old_df = read_kpi_values(before, "old_value").drop("period_end")
    new_df = read_kpi_values(after, "new_value")
    return old_df.join(new_df, ["grain", "period_start", "kpi_name", "label"], "full")


def daily_growth(before: Warehouse, after: Warehouse) -> DataFrame:
    """Return both releases' row counts and the revenue in ``after`` by ``table_name`` and ``full_date``."""
    measure = MEASURES["net_revenue"]

    def build_row_metrics(
        warehouse: Warehouse, table: RowTable, is_after: bool
    ) -> DataFrame:
        include_revenue = is_after and table is FACT_SALES
        revenue = (
            F.when(measure.qualifies, measure.amount)
            if include_revenue
            else F.lit(None)
        )
        dated_df = warehouse.select(
            table, "full_date", *(measure.columns if include_revenue else ())
        )
        counts = {"rows_before": int(not is_after), "rows_after": int(is_after)}
        revenue_df = dated_df.select("full_date", revenue.alias("revenue"))
        return prepend_literal_columns(revenue_df, table_name=table.name, **counts)

    sides = ((before, False), (after, True))
    metrics_df = union_all(
        build_row_metrics(side, t, is_after)
        for t in after.held_row_tables
        for side, is_after in sides
    )
    sums = {n: n for n in ("rows_before", "rows_after")} | {
        "net_revenue": coalesce_zero("revenue")
    }
    return sum_by(metrics_df, ["table_name", "full_date"], sums)


def line_changes(before: Warehouse, after: Warehouse) -> DataFrame:
    """Return the order lines ``inserted``, ``updated`` or ``deleted`` by one update.

    Each line includes its current order attributes, or the previous ones if it was deleted.
    """

    def add_order_attributes(warehouse: Warehouse, lines_df: DataFrame) -> DataFrame:
        columns = ["order_item_id", "action", *ORDERS.columns, "net_revenue"]
        return _to_source_columns(
            warehouse, FACT_SALES, lines_df, ORDERS, columns
        ).select(columns)

    has_new_release = after.release.version > before.release.version
    if not has_new_release or FACT_SALES.changes_table not in after.release:
        return add_order_attributes(
            after,
            prepend_literal_columns(after.table(FACT_SALES.name), action="").filter(
                F.lit(False)
            ),
        )

    changes_df = after.release.added(FACT_SALES.changes_table)
    is_deleted = F.isnull("new")
    action = first_matching_condition(
        {"inserted": F.isnull("old"), "deleted": is_deleted}
    ).otherwise("updated")
    deleted_df = add_order_attributes(
        before, changes_df.filter(is_deleted).select(action.alias("action"), "old.*")
    )
    upserted_df = add_order_attributes(
        after, changes_df.filter(~is_deleted).select(action.alias("action"), "new.*")
    )
    return upserted_df.unionByName(deleted_df)


def rows_with_origin(
    warehouse: Warehouse, fact_table: RowTable, feed: Feed
) -> DataFrame:
    """Return fact rows in the source schema, with ``customer_id`` and a ``from_feed`` flag."""
    df = _to_source_columns(
        warehouse,
        fact_table,
        warehouse.table(fact_table.name),
        feed.target,
        ["customer_id"],
    )
    versions_df = warehouse.release.read(feed.versions_table).select(
        fact_table.id, F.lit(True).alias("from_feed")
    )
    return df.join(versions_df, fact_table.id, "left").fillna({"from_feed": False})


def _to_source_columns(
    warehouse: Warehouse,
    fact_table: RowTable,
    df: DataFrame,
    source_schema: TableSchema,
    extra_columns: Sequence[str],
) -> DataFrame:
    """Map stored fact rows to the columns of ``source_schema``, followed by ``extra_columns``."""
    columns = list(dict.fromkeys([*source_schema.columns, *extra_columns]))
    column_mapping = {source_schema.date_column: "full_date", **LABEL_COLUMNS}
    return warehouse.label(
        fact_table, df, [column_mapping.get(name, name) for name in columns]
    ).toDF(*columns)
