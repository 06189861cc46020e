"""Named views of the warehouse for drill-down and ad-hoc SQL."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starledger.operators.frames import prepend_literal_columns, union_all
from starledger.plans.layout import (
    DIM_DATE,
    DIM_KPI,
    FACT_PAYMENTS,
    FACT_SALES,
    FACT_TICKETS,
    SLICE_LOOKUPS,
    TOTAL_LABEL,
)
from starledger.warehouse.reader import Warehouse

FACT_VIEWS = {
    "star_sales": FACT_SALES,
    "star_payments": FACT_PAYMENTS,
    "star_support": FACT_TICKETS,
}
KPI_VIEW = "star_kpis"


def create_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Register a temp view for each stored table and a labelled ``star_*`` view for each fact."""
    views = build_views(warehouse)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return views


def build_views(warehouse: Warehouse) -> dict[str, DataFrame]:
    views = {name: warehouse.table(name) for name in warehouse.release.tables}
    for name, fact in FACT_VIEWS.items():
        if fact.name in warehouse.release:
            views[name] = warehouse.select(fact, *fact.view_columns)
    if warehouse.held_kpi_tables:
        views[KPI_VIEW] = labelled_kpis(warehouse)
    return views


def labelled_kpis(warehouse: Warehouse) -> DataFrame:
    """Return KPI rows for all stored grains with period bounds, KPI name and six slice labels."""
    slice_keys = [lookup.key for lookup in SLICE_LOOKUPS]
    kpis_df = union_all(
        prepend_literal_columns(
            warehouse.table(table.name), grain=table.grain
        ).selectExpr(
            "grain",
            f"{table.start_key} AS period_start_key",
            f"{table.end_key} AS period_end_key",
            "kpi_key",
            *slice_keys,
            "kpi_value",
        )
        for table in warehouse.held_kpi_tables
    )
    dates_df = warehouse.table(DIM_DATE).select("date_key", "full_date")
    for bound in ("period_start", "period_end"):
        kpis_df = kpis_df.join(dates_df.toDF(f"{bound}_key", bound), f"{bound}_key")
    kpis_df = kpis_df.join(warehouse.table(DIM_KPI), "kpi_key")
    for lookup in SLICE_LOOKUPS:
        if lookup in warehouse.held_lookups:
            kpis_df = kpis_df.join(warehouse.table(lookup.table), lookup.key, "left")
        else:
            kpis_df = prepend_literal_columns(kpis_df, **{lookup.label: TOTAL_LABEL})
    label_cols = [lookup.label for lookup in SLICE_LOOKUPS]
    return kpis_df.select(
        "grain", "period_start", "period_end", "kpi_name", *label_cols, "kpi_value"
    )
