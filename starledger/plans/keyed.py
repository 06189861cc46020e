"""The warehouse tables in their stored form, with keys in place of dates and labels.

Lookups are joined without a broadcast hint. They are read from files, so Spark knows their size
and broadcasts them only when they are small enough.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.dates import date_key, date_literal, date_parts
from starledger.functions.money import line_revenue
from starledger.operators.frames import (
    explode_dimensions,
    create_local_table,
    map_values,
    union_all,
)
from starledger.operators.numbering import add_row_numbers
from starledger.operators.skew import is_broadcastable
from starledger.periods import Calendar
from starledger.plans.kpis import KPIS, SLICED_KPIS
from starledger.plans.layout import (
    FACT_SALES,
    SLICE_LOOKUPS,
    TOTAL_KEY,
    TOTAL_LABEL,
    KpiTable,
    Lookup,
    RowTable,
)
from starledger.sources.tables import Sources

LOOKUP_MEMBER_SCHEMA = "dimension string, member_key bigint, label string"

# kpi_fact_key packs the period start, the KPI key and the member key into separate bit fields. It
# is unique without a sort and stays stable when a period is restated.
_PERIOD_SHIFT = 40
_KPI_SHIFT = 35


def build_dim_date(spark: SparkSession, calendar: Calendar) -> DataFrame:
    """Build ``dim_date`` with one row per calendar day."""
    dates = calendar.dates(spark).select(
        date_key("full_date").alias("date_key"), "full_date"
    )
    return dates.withColumns(date_parts("full_date"))


def build_dim_kpi(spark: SparkSession) -> DataFrame:
    """Build ``dim_kpi`` with one row per KPI."""
    rows = [(kpi.key, kpi.name, kpi.description) for kpi in KPIS.values()]
    schema = "kpi_key bigint, kpi_name string, description string"
    return create_local_table(spark, rows, schema).coalesce(1)


def extract_source_labels(sources: Sources, lookups: Sequence[Lookup]) -> DataFrame:
    """Return ``dimension, label`` for every source row, loaded or not, scanning each table once."""
    return union_all(
        sources[source].select(
            explode_dimensions(
                {
                    lookup.name: lookup.name
                    for lookup in lookups
                    if lookup.source is source
                }
            )
        )
        for source in dict.fromkeys(lookup.source for lookup in lookups)
    )


def extend_lookup_members(
    lookups: Sequence[Lookup], stored_members: DataFrame, labels: DataFrame
) -> DataFrame:
    """Merge ``labels`` into the stored members and return ``dimension, member_key, label, is_new``.

    Members are never deleted, so stored keys are contiguous from 1. Numbering the stored members
    first therefore preserves their keys, and new labels follow in code-point order.
    """
    total_members = [
        (lookup.name, TOTAL_KEY, TOTAL_LABEL) for lookup in lookups if lookup.has_total
    ]
    known_members = stored_members.unionByName(
        create_local_table(
            stored_members.sparkSession, total_members, LOOKUP_MEMBER_SCHEMA
        )
    )
    members = (
        known_members.unionByName(
            labels.dropna(subset="label"), allowMissingColumns=True
        )
        .groupBy("dimension", "label")
        .agg(F.min("member_key").alias("known_key"))
    )
    ordering = [F.asc_nulls_last("known_key"), "label"]
    return add_row_numbers(
        members, {"member_key": ordering}, within="dimension"
    ).select("dimension", "member_key", "label", F.isnull("known_key").alias("is_new"))


def replace_labels_with_keys(
    table: RowTable, rows: DataFrame, read: Callable[[str], DataFrame]
) -> DataFrame:
    """Replace labels with keys from broadcastable lookups to reduce shuffle size.

    No rows are dropped here. A null label gets a null key, which ``to_stored_rows`` filters out.
    """
    for lookup in table.lookups:
        if lookup.label in rows.columns and is_broadcastable(
            members := read(lookup.table)
        ):
            rows = rows.join(members, lookup.label, "left").drop(lookup.label)
    return rows


def to_stored_rows(
    table: RowTable,
    rows: DataFrame,
    read: Callable[[str], DataFrame],
    *extra_columns: str,
) -> DataFrame:
    """Convert loaded ``rows`` to the stored schema of ``table``, plus ``extra_columns``.

    The surrogate key is included only if ``rows`` already has it.
    """
    for lookup in table.lookups:
        if lookup.key in rows.columns:
            rows = rows.dropna(subset=lookup.key)
        else:
            rows = rows.join(read(lookup.table), lookup.label)
    derived_columns = line_revenue() if table is FACT_SALES else {}
    rows = rows.withColumns({table.date_key: date_key("full_date"), **derived_columns})
    return rows.select(
        *(table.columns if table.key in rows.columns else table.columns[1:]),
        *extra_columns,
    )


def to_kpi_fact_rows(
    table: KpiTable, kpi_values: DataFrame, members: DataFrame, calendar: Calendar
) -> DataFrame:
    """Convert labelled KPI values to the schema of a KPI fact table."""
    dimension_by_kpi = {kpi.name: kpi.lookup.name for kpi in SLICED_KPIS}
    with_member_keys = kpi_values.withColumn(
        "dimension", map_values("kpi_name", dimension_by_kpi)
    ).join(members, ["dimension", "label"], "left")
    total_key = F.lit(TOTAL_KEY)
    kpi_key = map_values("kpi_name", {kpi.name: kpi.key for kpi in KPIS.values()}).cast(
        "long"
    )
    day_offset = F.datediff("period_start", date_literal(calendar.start)).cast("long")
    fact_key = (
        F.shiftleft(day_offset, _PERIOD_SHIFT)
        + F.shiftleft(kpi_key, _KPI_SHIFT)
        + F.coalesce("member_key", total_key)
    )
    period_bounds = {table.start_key: "period_start", table.end_key: "period_end"}
    slice_keys = (
        F.when(F.col("dimension") == lookup.name, F.col("member_key"))
        .otherwise(total_key)
        .alias(lookup.key)
        for lookup in SLICE_LOOKUPS
    )
    return with_member_keys.select(
        fact_key.alias("kpi_fact_key"),
        *(
            date_key(date_column).alias(key)
            for key, date_column in period_bounds.items()
        ),
        kpi_key.alias("kpi_key"),
        *slice_keys,
        F.col("value").alias("kpi_value"),
    )
