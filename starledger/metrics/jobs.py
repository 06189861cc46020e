"""Ready-made metric queries, from a published warehouse or from the source tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import replace
from functools import partial
from importlib import resources
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.inputs import Inputs, load_sources, load_star
from starledger.metrics.batch import answer_requests, run_metric_queries
from starledger.metrics.model import DEFAULT_MODEL, SemanticModel
from starledger.metrics.query import PREVIOUS_PERIOD, MetricQuery, run_metric_query
from starledger.metrics.requests import validate_requests
from starledger.operators.frames import (
    create_local_table,
    prepend_literal_columns,
    union_all,
)
from starledger.periods import GRAINS
from starledger.plans.kpis import KPIS
from starledger.session import run_concurrently
from starledger.sources.schemas import METRIC_REQUESTS
from starledger.warehouse.transient import star_for_queries, star_with_kpis

EXAMPLE_MODEL = resources.files(__package__) / "custom_metrics.toml"
FACTS_ONLY = replace(DEFAULT_MODEL, prefer_rollups=False)


def describe_metrics(
    spark: SparkSession, inputs: Inputs, model: SemanticModel = DEFAULT_MODEL
) -> DataFrame:
    """List each metric's description, source table, dimensions, grains and request count."""
    rows = [
        (
            name,
            m.description,
            m.measure.table.name,
            sorted(m.dimensions),
            sorted(m.grains),
        )
        for name, m in model.metrics.items()
    ]
    string_columns = ("metric", "description", "source_table")
    array_columns = ("dimensions", "grains")
    ddl = ", ".join(
        [
            *(f"{c} string" for c in string_columns),
            *(f"{c} array<string>" for c in array_columns),
        ]
    )
    requests = load_sources(spark, inputs)[METRIC_REQUESTS]
    counts_df = requests.groupBy("metric").agg(F.count("*").alias("request_count"))
    metrics_df = create_local_table(spark, rows, ddl).join(counts_df, "metric", "left")
    return metrics_df.fillna({"request_count": 0})


def validate_metric_requests(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return each saved request's first validation ``error``, or the ``source`` it is routed to."""
    requests = load_sources(spark, inputs)[METRIC_REQUESTS]
    return validate_requests(requests).select("request_id", "error", "source")


def answer_metric_requests(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Evaluate each saved request against the KPI or transaction facts, or report its error."""
    requests = load_sources(spark, inputs)[METRIC_REQUESTS]
    return answer_requests(star_with_kpis(spark, inputs, KPIS.values()), requests)


def answer_revenue_requests(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Evaluate the valid saved requests for net revenue breakdowns at day grain."""
    star = load_star(spark, inputs)
    requests = load_sources(spark, inputs)[METRIC_REQUESTS].filter(
        (F.col("metric") == "net_revenue")
        & (F.coalesce("grain", F.lit("day")) == "day")
        & (F.array_size("dimensions") > 0)
    )
    results_df = answer_requests(star, requests).filter(F.isnull("error"))
    return results_df.select("request_id", "position", "kpi_date", "labels", "value")


def metric_window_totals(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute every metric for today, yesterday and trailing windows from the daily KPI facts."""
    windows = {
        "today": {"day_offset": 0},
        "yesterday": {"day_offset": 1},
        "last_7": {"trailing_days": 7},
        "last_30": {"trailing_days": 30},
        "both": {"trailing_days": 14, "day_offset": 1},
    }
    queries = _build_total_queries(DEFAULT_MODEL.metrics, ["day"], windows)
    star = star_for_queries(spark, inputs, (query for _, query in queries))
    return run_metric_queries(star, queries).select("metric", "time_window", "value")


def metric_totals_from_facts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute every metric for the full calendar and for one past day, bypassing the KPI facts."""
    windows = {"calendar": {}, "offset_175": {"day_offset": 175}}
    queries = _build_total_queries(DEFAULT_MODEL.metrics, ["day"], windows)
    star = load_star(spark, inputs)
    return run_metric_queries(star, queries, FACTS_ONLY).select(
        "metric", "time_window", "value"
    )


def metric_grain_windows(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare rollup and fact results for weekly and monthly requests with a day-based window.

    The two sources apply different rules to these windows.
    """
    windows = {
        "last_21": {"trailing_days": 21},
        "last_30": {"trailing_days": 30},
        "offset_3": {"day_offset": 3},
    }
    queries = _build_total_queries(
        ["net_revenue", "new_customers"], ["week", "month"], windows
    )
    star = star_for_queries(spark, inputs, (query for _, query in queries))
    join_keys = ["metric", "grain", "time_window"]
    models = (DEFAULT_MODEL, FACTS_ONLY)
    tasks = (partial(run_metric_queries, star, queries, model) for model in models)
    rollups_df, facts_df = run_concurrently(spark, tasks)
    return rollups_df.select(*join_keys, F.col("value").alias("rollup_value")).join(
        facts_df.select(*join_keys, F.col("value").alias("facts_value")), join_keys
    )


def period_comparisons(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compare the latest day, week and month with the previous period for every metric."""
    queries = [
        ({"grain": grain}, MetricQuery(metric, grain, compare_to=PREVIOUS_PERIOD))
        for metric in DEFAULT_MODEL.metrics
        for grain in GRAINS
    ]
    star = star_for_queries(spark, inputs, (query for _, query in queries))
    return run_metric_queries(star, queries).select(
        "metric",
        "grain",
        F.col("kpi_date").alias("current_period_start"),
        "previous_period_start",
        F.col("value").alias("current_value"),
        "previous_value",
        "delta_value",
        "delta_pct",
    )


def rollup_breakdowns(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Aggregate the last 30 days by label for each metric and dimension pair in the KPI facts."""
    queries = [
        MetricQuery(
            name, dimensions=(dimension,), trailing_days=30, aggregate_over_time=True
        )
        for name, metric in DEFAULT_MODEL.metrics.items()
        for dimension in metric.dimensions
        if DEFAULT_MODEL.stored_kpi(name, [dimension])
    ]
    star = star_for_queries(spark, inputs, queries)
    return union_all(
        prepend_literal_columns(
            run_metric_query(star, query).toDF("label", "value"),
            metric=query.metric,
            dimension=query.dimensions[0],
        )
        for query in queries
    )


def custom_metrics(
    spark: SparkSession, inputs: Inputs, model_file: str | Path = EXAMPLE_MODEL
) -> DataFrame:
    """Compute every metric in ``model_file``, grouped by all of its supported dimensions.

    Labels of multiple dimensions are concatenated with `` / `` in declaration order.
    """
    model = SemanticModel.load(model_file)
    star = load_star(spark, inputs)

    def evaluate_metric(name: str) -> DataFrame:
        dimensions = model.metrics[name].dimensions
        query = MetricQuery(name, dimensions=dimensions, aggregate_over_time=True)
        label = (
            F.concat_ws(" / ", *model.labels(dimensions)) if dimensions else F.lit(None)
        )
        values_df = run_metric_query(star, query, model)
        return values_df.select(
            F.lit(name).alias("metric"), label.cast("string").alias("label"), "value"
        )

    return union_all(map(evaluate_metric, model.metrics))


def rollup_daily_breakdown(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return daily net revenue by category over the full calendar, from the daily KPI facts."""
    return _run_query(
        spark, inputs, MetricQuery("net_revenue", dimensions=("category",))
    )


def revenue_by_category_30d(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return net revenue by category for the last 30 days from the sales fact, highest first."""
    query = MetricQuery(
        "net_revenue",
        dimensions=("category",),
        trailing_days=30,
        aggregate_over_time=True,
        order_by_metric="net_revenue",
    )
    return run_metric_query(load_star(spark, inputs), query, FACTS_ONLY)


def daily_revenue_by_brand_channel(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return daily net revenue by brand and channel."""
    return _run_query(
        spark, inputs, MetricQuery("net_revenue", dimensions=("brand", "channel"))
    )


def refunds_by_method_daily(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return daily refund amounts by payment method."""
    return _run_query(
        spark, inputs, MetricQuery("refund_amount", dimensions=("payment_method",))
    )


def new_products_by_category_brand(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count product launches by category and brand."""
    query = MetricQuery(
        "new_products", dimensions=("category", "brand"), aggregate_over_time=True
    )
    return _run_query(spark, inputs, query)


def orders_by_country_category_brand(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count distinct completed orders by country, category and brand."""
    dimensions = ("country", "category", "brand")
    query = MetricQuery(
        "completed_orders", dimensions=dimensions, aggregate_over_time=True
    )
    return _run_query(spark, inputs, query)


def lowest_selling_products(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the 25 product names with the fewest units sold in the last 90 days."""
    query = MetricQuery(
        "items_sold",
        dimensions=("product",),
        trailing_days=90,
        aggregate_over_time=True,
        order_direction="asc",
        limit=25,
    )
    return _run_query(spark, inputs, query)


def top_product_days(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the top 100 (product name, day) pairs by gross revenue."""
    query = MetricQuery("gross_revenue", dimensions=("product",), limit=100)
    return _run_query(spark, inputs, query)


def _run_query(spark: SparkSession, inputs: Inputs, query: MetricQuery) -> DataFrame:
    return run_metric_query(star_for_queries(spark, inputs, [query]), query)


def _build_total_queries(
    metrics: Iterable[str], grains: list[str], windows: Mapping[str, Mapping[str, int]]
) -> list[tuple[dict[str, str], MetricQuery]]:
    return [
        (
            {"grain": grain, "time_window": name},
            MetricQuery(metric, grain, aggregate_over_time=True, **window),
        )
        for metric in metrics
        for grain in grains
        for name, window in windows.items()
    ]
