"""The six standard reports. Each is a metric query, so it runs on any ``Star``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starledger.metrics.model import DEFAULT_MODEL, SemanticModel
from starledger.metrics.query import PREVIOUS_PERIOD, MetricQuery, run_metric_query
from starledger.plans.star import Star


def week_over_week() -> MetricQuery:
    """Build a query comparing the latest week's net revenue with the previous week's."""
    return MetricQuery("net_revenue", "week", compare_to=PREVIOUS_PERIOD)


def best_sellers(count: int = 10, days: int = 30) -> MetricQuery:
    """Build a query for the top ``count`` product names by units sold in the last ``days`` days."""
    return _total_query("items_sold", "product", trailing_days=days, limit=count)


def recent_revenue(days: int = 7) -> MetricQuery:
    """Build a query for net revenue over the last ``days`` days."""
    return _total_query("net_revenue", trailing_days=days)


def payments_yesterday() -> MetricQuery:
    """Build a query for the amount collected yesterday, by payment method."""
    return _total_query("payments_collected", "payment_method", day_offset=1)


def tickets_yesterday() -> MetricQuery:
    """Build a query counting tickets raised yesterday, by type."""
    return _total_query("ticket_count", "ticket_type", day_offset=1)


def daily_trend(metric: str, days: int = 14) -> MetricQuery:
    """Build a query for a metric's daily values over the last ``days`` days."""
    return MetricQuery(metric, trailing_days=days)


def _total_query(metric: str, *dimensions: str, **options: int) -> MetricQuery:
    return MetricQuery(
        metric, dimensions=dimensions, aggregate_over_time=True, **options
    )


def run_report(
    star: Star, report: MetricQuery, model: SemanticModel = DEFAULT_MODEL
) -> DataFrame:
    """Run a report, renaming ``value`` to the metric name if it aggregates over time."""
    df = run_metric_query(star, report, model)
    return (
        df.withColumnRenamed("value", report.metric)
        if report.aggregate_over_time
        else df
    )
