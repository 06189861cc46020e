"""Built-in data quality jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starledger.inputs import Inputs, get_calendar, load_sources
from starledger.quality import constraints, integrity, reconciliation
from starledger.sources.feeds import FEEDS
from starledger.sources.schemas import OPERATIONAL_TABLES
from starledger.warehouse.transient import (
    get_or_load_kpi_warehouse,
    get_or_load_warehouse,
)

_TABLES_AND_FEEDS = (*OPERATIONAL_TABLES, *FEEDS)


def check_not_null(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count the nulls in every required column of the sources and their feeds."""
    return constraints.null_counts(load_sources(spark, inputs), _TABLES_AND_FEEDS)


def check_unique_keys(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find duplicate keys, distinguishing redeliveries from different versions."""
    return constraints.find_duplicate_keys(
        load_sources(spark, inputs), _TABLES_AND_FEEDS
    )


def check_foreign_keys(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List every source row whose customer, order or product does not exist."""
    return constraints.find_source_orphans(load_sources(spark, inputs))


def check_labels(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find labels that collide with the total member or would split one member into several."""
    return constraints.find_invalid_labels(load_sources(spark, inputs))


def audit_dropped_rows(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """List the source rows that the load drops, with the reason for each."""
    return constraints.find_dropped_rows(
        load_sources(spark, inputs), get_calendar(inputs)
    )


def check_warehouse_keys(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Check a warehouse's keys for uniqueness and referential integrity."""
    return integrity.key_violations(get_or_load_warehouse(spark, inputs))


def reconcile_grains(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare each additive KPI's total across the stored daily, weekly and monthly facts."""
    warehouse = get_or_load_kpi_warehouse(spark, inputs, reconciliation.ADDITIVE_TOTALS)
    return reconciliation.compare_grain_totals(warehouse)


def reconcile_slices(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare the stored slices of each KPI with its stored total, in every period."""
    warehouse = get_or_load_kpi_warehouse(
        spark, inputs, reconciliation.SLICED_KPIS_WITH_TOTALS
    )
    return reconciliation.compare_slices_to_totals(warehouse)


def reconcile_order_payments(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find completed orders that were underpaid or overpaid."""
    return reconciliation.find_unbalanced_orders(load_sources(spark, inputs))
