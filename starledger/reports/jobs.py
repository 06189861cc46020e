"""Ready-made reports, from a published warehouse or from the source tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.inputs import Inputs, load_sources, load_star
from starledger.metrics.model import DEFAULT_MODEL
from starledger.metrics.query import MetricQuery
from starledger.operators.frames import prepend_literal_columns, union_all
from starledger.plans.kpis import TOTAL_KPIS
from starledger.reports import standard, summary
from starledger.reports.questions import (
    EXAMPLE_QUESTIONS,
    build_answer_table,
    match_question,
)
from starledger.warehouse.transient import star_for_queries, get_or_load_kpi_warehouse


def report_week_over_week(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare the latest week's net revenue with the previous week's."""
    return _run_report(spark, inputs, standard.week_over_week())


def report_best_sellers(
    spark: SparkSession, inputs: Inputs, count: int = 10, days: int = 30
) -> DataFrame:
    """Return the top ``count`` product names by units sold in the last ``days`` days."""
    return _run_report(spark, inputs, standard.best_sellers(count, days))


def report_revenue_7d(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return net revenue for the last seven days."""
    return _run_report(spark, inputs, standard.recent_revenue())


def report_payments_yesterday(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the amount collected yesterday, by payment method."""
    return _run_report(spark, inputs, standard.payments_yesterday())


def report_tickets_yesterday(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count tickets raised yesterday, by type."""
    return _run_report(spark, inputs, standard.tickets_yesterday())


def report_daily_trend(
    spark: SparkSession,
    inputs: Inputs,
    metrics: Sequence[str] = tuple(DEFAULT_MODEL.metrics),
    days: int = 14,
) -> DataFrame:
    """Return the daily values of ``metrics`` for the last ``days`` days."""
    kpis = [standard.daily_trend(metric, days).stored_kpi() for metric in metrics]
    warehouse = get_or_load_kpi_warehouse(spark, inputs, kpis, ["day"])
    trends = warehouse.reported_kpis("day", kpis, warehouse.calendar.trailing(days))
    return trends.select("kpi_name", "period_start", "value").toDF(
        "metric", "kpi_date", "value"
    )


def ask_question(
    spark: SparkSession,
    inputs: Inputs,
    questions: Sequence[str] = (*EXAMPLE_QUESTIONS, "help"),
) -> DataFrame:
    """Answer natural-language questions. Defaults to one per report, plus a help request."""
    reports = filter(None, map(match_question, questions))
    return build_answer_table(star_for_queries(spark, inputs, reports), questions)


def summary_report(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return source row counts and the stored KPIs for the latest day, week and month."""
    warehouse = get_or_load_kpi_warehouse(spark, inputs, TOTAL_KPIS)
    return summary.summary(warehouse, load_sources(spark, inputs))


def period_series(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each metric's weekly and monthly series, with period bounds and ``periods_ago``."""
    grains = ("week", "month")
    warehouse = get_or_load_kpi_warehouse(spark, inputs, TOTAL_KPIS, grains)
    series = union_all(
        prepend_literal_columns(
            summary.kpi_series(warehouse, grain, TOTAL_KPIS), grain=grain
        )
        for grain in grains
    )
    metric = F.col("kpi_name").alias("metric")
    return series.select(
        metric, "grain", "period_start", "period_end", "periods_ago", "value"
    )


def trailing_window_trends(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each metric's trailing 7-day and 30-day values as of each calendar day."""
    return summary.trailing_trends(load_star(spark, inputs))


def _run_report(spark: SparkSession, inputs: Inputs, report: MetricQuery) -> DataFrame:
    return standard.run_report(star_for_queries(spark, inputs, [report]), report)
