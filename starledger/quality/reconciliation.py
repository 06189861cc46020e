"""Reconciliation checks for KPI totals and order payments."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.money import (
    CENTS_DECIMAL,
    EXACT_DECIMAL,
    line_revenue,
    coalesce_zero,
    to_report_amount,
)
from starledger.operators.frames import map_values
from starledger.plans.kpis import RATIOS, SLICED_KPIS, TOTAL_KPIS, find_kpi
from starledger.plans.layout import TOTAL_LABEL
from starledger.plans.measures import COMPLETED, PAID
from starledger.plans.star import Star, union_all_grains
from starledger.sources.schemas import ORDER_ITEMS, ORDERS, PAYMENTS
from starledger.sources.tables import Sources

ADDITIVE_TOTALS = tuple(kpi for kpi in TOTAL_KPIS if kpi.name not in RATIOS)
SLICED_KPIS_WITH_TOTALS = (
    *SLICED_KPIS,
    *dict.fromkeys(find_kpi(k.measure) for k in SLICED_KPIS),
)


def compare_grain_totals(star: Star) -> DataFrame:
    """Sum each additive KPI at daily, weekly and monthly grain and flag whether the sums match."""
    column_by_grain = {
        "day": "daily_total",
        "week": "weekly_total",
        "month": "monthly_total",
    }
    totals = {
        name: F.sum(F.when(F.col("grain") == grain, F.col("value")))
        for grain, name in column_by_grain.items()
    }
    daily, weekly, monthly = totals.values()
    return (
        union_all_grains(star.kpis, ADDITIVE_TOTALS)
        .groupBy("kpi_name")
        .agg(
            *(to_report_amount(total).alias(name) for name, total in totals.items()),
            (daily.eqNullSafe(weekly) & weekly.eqNullSafe(monthly)).alias("agrees"),
        )
    )


def compare_slices_to_totals(star: Star) -> DataFrame:
    """Compare each sliced KPI's total with the sum of the slices shown in breakdowns, per period.

    Any difference is the amount for a source label that collides with the total member's label.
    """
    sliced_names_by_kpi = {
        kpi.name: F.lit(
            [s.name for s in SLICED_KPIS if kpi in (s, find_kpi(s.measure))]
        )
        for kpi in SLICED_KPIS_WITH_TOTALS
    }
    is_total = F.col("kpi_name") != F.col("sliced")
    is_visible_slice = F.col("label") != TOTAL_LABEL
    return (
        union_all_grains(star.kpis, SLICED_KPIS_WITH_TOTALS)
        .withColumn("sliced", F.explode(map_values("kpi_name", sliced_names_by_kpi)))
        .groupBy("grain", "period_start", "sliced")
        .agg(
            coalesce_zero(F.sum(F.when(is_total, F.col("value")))).alias("total_value"),
            coalesce_zero(F.sum(F.when(is_visible_slice, F.col("value")))).alias(
                "slice_sum"
            ),
            F.count_if(is_visible_slice).alias("slice_count"),
        )
        .withColumnRenamed("sliced", "kpi_name")
        .withColumn(
            "difference",
            (F.col("total_value") - F.col("slice_sum")).cast(EXACT_DECIMAL),
        )
    )


def find_unbalanced_orders(sources: Sources) -> DataFrame:
    """Find completed orders whose paid amount differs from the net total of their lines.

    The total is rounded once, after summing. Lines and payments are pre-aggregated per order
    before the shuffle, and the joins reuse that partitioning.
    """
    due_df = (
        sources[ORDER_ITEMS]
        .groupBy("order_id")
        .agg(F.sum(line_revenue()["net_revenue"]).alias("due"))
    )
    paid_df = (
        sources[PAYMENTS]
        .filter(F.col("payment_status") == PAID)
        .groupBy("order_id")
        .agg(F.sum("payment_amount").alias("paid"), F.count("*").alias("payments"))
    )
    return (
        sources[ORDERS]
        .filter(F.col("order_status") == COMPLETED)
        .join(due_df, "order_id", "left")
        .join(paid_df, "order_id", "left")
        .select(
            "order_id",
            coalesce_zero(F.round("due", 2)).cast(CENTS_DECIMAL).alias("due_amount"),
            coalesce_zero("paid").cast(CENTS_DECIMAL).alias("paid_amount"),
            coalesce_zero("payments").alias("paid_count"),
        )
        .withColumn(
            "difference",
            (F.col("paid_amount") - F.col("due_amount")).cast(CENTS_DECIMAL),
        )
        .filter(F.col("difference") != 0)
    )
