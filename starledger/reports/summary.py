"""Business summary report and KPI trends with their period bounds."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.operators.frames import (
    count_rows,
    create_local_table,
    prepend_literal_columns,
    union_all,
)
from starledger.plans.kpis import (
    KPIS,
    TOTAL_KPIS,
    Kpi,
    additive_terms,
    fraction_value,
    period_fractions,
)
from starledger.plans.star import Star
from starledger.sources.schemas import OPERATIONAL_TABLES
from starledger.sources.tables import Sources

HEADLINE_KPIS = tuple(
    KPIS[name] for name in ("net_revenue", "payments_collected", "ticket_count")
)
SNAPSHOT_KPIS = {"day": TOTAL_KPIS, "week": HEADLINE_KPIS, "month": HEADLINE_KPIS}


def source_row_counts(sources: Sources) -> DataFrame:
    """Return ``table_name, row_count`` for the six operational tables."""
    return count_rows({table.name: sources[table] for table in OPERATIONAL_TABLES})


def latest_kpi_snapshot(star: Star, grain: str) -> DataFrame:
    """Return the KPI values for the latest day, week or month.

    Columns: ``period_start, period_end, kpi_name, kpi_value``.
    """
    latest = star.reported_kpis(
        grain, SNAPSHOT_KPIS[grain], star.calendar.latest(grain)
    )
    return latest.drop("label").withColumnRenamed("value", "kpi_value")


def summary(star: Star, sources: Sources) -> DataFrame:
    """Return the source row counts followed by the latest KPI snapshots.

    Columns: ``section, name, period_start, period_end, value``.
    """
    null_date = F.lit(None).cast("date")
    sections = {
        "source": source_row_counts(sources).select(
            "table_name", null_date, null_date, "row_count"
        ),
        **{
            grain: latest_kpi_snapshot(star, grain).select(
                "kpi_name", "period_start", "period_end", "kpi_value"
            )
            for grain in SNAPSHOT_KPIS
        },
    }
    summary_df = union_all(
        prepend_literal_columns(
            section.toDF("name", "period_start", "period_end", "value"), section=name
        )
        for name, section in sections.items()
    )
    return summary_df.orderBy(
        F.array_position(F.lit(list(sections)), F.col("section")), "name"
    )


def kpi_series(
    star: Star, grain: str, kpis: Sequence[Kpi], last: int | None = None
) -> DataFrame:
    """Return a time series of KPI values at the given grain.

    Columns: ``kpi_name, label, period_start, period_end, periods_ago, value``.

    ``periods_ago`` is 0 for the current period and 1 for the previous one. If ``last`` is set,
    only that many of the most recent periods are read.
    """
    period_starts_desc = reversed(star.calendar.period_starts(grain))
    period_offsets = create_local_table(
        star.spark, enumerate(period_starts_desc), "periods_ago int, period_start date"
    )
    days = None if last is None else star.calendar.latest(grain, last)
    return (
        star.reported_kpis(grain, kpis, days)
        .join(period_offsets, "period_start")
        .select(
            "kpi_name", "label", "period_start", "period_end", "periods_ago", "value"
        )
    )


def trailing_trends(star: Star, lengths: Sequence[int] = (7, 30)) -> DataFrame:
    """Return KPI values over trailing ``n``-day windows that end on each date.

    Columns: ``metric, kpi_date`` and one ``value_<n>d`` per window length.

    Business-wide KPIs have exactly one row per day, so the calendar length bounds the size of
    each window partition.
    """
    daily = period_fractions(star.kpis("day", additive_terms(TOTAL_KPIS)), TOTAL_KPIS)
    daily = daily.withColumnsRenamed({"kpi_name": "metric", "period_start": "kpi_date"})
    value_columns = []
    for days in lengths:
        window = (
            Window.partitionBy("metric").orderBy("kpi_date").rowsBetween(1 - days, 0)
        )
        value = fraction_value(
            F.sum("dividend").over(window), F.sum("divisor").over(window), 2
        )
        value_columns.append(value.cast("double").alias(f"value_{days}d"))
    return daily.select("metric", "kpi_date", *value_columns)
