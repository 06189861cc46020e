"""Short-lived warehouses in scratch space, for jobs that start from a folder of source tables.

In production the warehouse is loaded once and opened by every reader. A ready-made job that is
given no warehouse to open loads just the tables and KPIs that it is about to read.
"""

from __future__ import annotations

from collections.abc import Collection, Iterable

from pyspark.sql import SparkSession

from starledger.inputs import (
    Inputs,
    get_calendar,
    load_published_warehouse,
    load_sources,
    load_star,
)
from starledger.metrics.query import MetricQuery
from starledger.periods import GRAINS
from starledger.plans.kpis import Kpi
from starledger.plans.layout import KPI_TABLES
from starledger.plans.source_star import SourceStar
from starledger.plans.star import Star
from starledger.storage.scratch import create_scratch_folder
from starledger.warehouse.load import load_warehouse
from starledger.warehouse.reader import Warehouse


def load_temporary_warehouse(
    spark: SparkSession, inputs: Inputs, **options
) -> Warehouse:
    """Load the sources into a temporary warehouse. See ``WarehouseLoad`` for options."""
    sources = load_sources(spark, inputs)
    folder = create_scratch_folder(spark, "warehouse")
    return load_warehouse(sources, get_calendar(inputs), folder, **options)


def get_or_load_warehouse(spark: SparkSession, inputs: Inputs, **options) -> Warehouse:
    """Return the job's published warehouse, or load a temporary one if there is none."""
    return load_published_warehouse(spark, inputs) or load_temporary_warehouse(
        spark, inputs, **options
    )


def get_or_load_kpi_warehouse(
    spark: SparkSession,
    inputs: Inputs,
    kpis: Collection[Kpi],
    grains: Iterable[str] = GRAINS,
) -> Warehouse:
    """Return a warehouse for reporting ``kpis``. Skips source validation, as read-only jobs do."""
    tables = [KPI_TABLES[grain].name for grain in grains]
    return get_or_load_warehouse(
        spark, inputs, tables=tables, kpis=kpis, validate=False
    )


def star_with_kpis(
    spark: SparkSession,
    inputs: Inputs,
    kpis: Collection[Kpi],
    grains: Iterable[str] = GRAINS,
) -> Star:
    """Return a star schema with all row-level data and the given KPIs materialized."""
    star = load_star(spark, inputs)
    if kpis and isinstance(star, SourceStar):
        return star.with_kpis_from(
            get_or_load_kpi_warehouse(spark, inputs, kpis, grains)
        )
    return star


def star_for_queries(
    spark: SparkSession, inputs: Inputs, queries: Iterable[MetricQuery]
) -> Star:
    """Return a star schema that serves ``queries``, using stored KPI facts where possible."""
    covered = [query for query in queries if query.stored_kpi()]
    kpis = {query.stored_kpi() for query in covered}
    grains = {query.grain for query in covered}
    return star_with_kpis(spark, inputs, kpis, grains)
