"""Ready-made analyses, from a published warehouse or straight from the source tables."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from starledger.analytics import customers, history, sales, sketches, support
from starledger.analytics.forecast import forecast_kpis
from starledger.analytics.returns import predict_return_scores
from starledger.analytics.segmentation import cluster_customers_by_rfm
from starledger.inputs import (
    Inputs,
    get_calendar,
    build_source_star,
    load_sources,
    load_star,
)
from starledger.periods import DateRange
from starledger.plans.kpis import KPIS
from starledger.sources.feeds import CUSTOMER_FEED
from starledger.sources.schemas import CUSTOMERS
from starledger.storage.releases import publish_table
from starledger.storage.scratch import create_scratch_folder


def revenue_by_shipment_mode(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute net revenue by shipment mode."""
    return sales.shipment_mode_revenue(load_star(spark, inputs))


def avg_discount_by_category(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the mean discount rate for each product category."""
    return sales.category_discounts(load_star(spark, inputs))


def top_brand_this_month(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the brand with the highest net revenue in the latest month."""
    return sales.get_top_brands(load_star(spark, inputs))


def rank_products_by_revenue(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rank all products by net revenue."""
    return sales.rank_products(load_star(spark, inputs))


def top_products_per_category_month(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the top five product names by units sold for each category and month."""
    return sales.get_monthly_top_products_by_category(load_star(spark, inputs))


def sales_breakdowns(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Break down the four sales metrics by each of their six dimensions."""
    return sales.compute_breakdowns(load_star(spark, inputs))


def monthly_slice_growth(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute monthly net revenue growth by country, segment, category, brand and channel."""
    return sales.compute_monthly_growth(load_star(spark, inputs))


def sales_cube(
    spark: SparkSession, inputs: Inputs, folder: str | None = None
) -> DataFrame:
    """Publish a monthly sales cube over country, segment, category and channel."""
    cube = sales.build_monthly_cube(load_star(spark, inputs))
    return publish_table(
        folder or create_scratch_folder(spark, "cube"), "sales_cube", cube
    )


def return_rate_by_brand(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute the monthly return rate and returned revenue for each brand."""
    return sales.brand_returns(load_star(spark, inputs))


def top_customers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the top ten customers by net revenue."""
    return customers.get_top_customers(load_star(spark, inputs))


def customer_order_ranking(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Rank each customer's completed orders by value and number them chronologically."""
    return customers.rank_customer_orders(load_star(spark, inputs))


def customer_overview(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarize sales, payments and support tickets for each customer."""
    return customers.build_customer_overview(load_star(spark, inputs))


def signup_cohorts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Compute monthly buyers, net revenue and retention for each signup cohort."""
    return customers.compute_cohort_metrics(load_star(spark, inputs))


def build_customer_history(
    spark: SparkSession, inputs: Inputs, folder: str | None = None
) -> DataFrame:
    """Publish the SCD Type 2 customer history and return it with sales totals per version."""
    star = build_source_star(spark, inputs)
    versions = history.build_customer_versions(
        star.sources[CUSTOMERS], star.sources[CUSTOMER_FEED]
    )
    published = publish_table(
        folder or create_scratch_folder(spark, "history"), "customer_history", versions
    )
    return history.add_sales_per_version(published, star)


def linked_customer_groups(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Infer households and companies from accounts that open tickets about each other's orders."""
    return customers.find_linked_accounts(load_sources(spark, inputs))


def support_breakdowns(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Count total and open tickets by country, segment, type and priority."""
    return support.breakdowns(load_star(spark, inputs))


def support_load_by_shipment_mode(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Summarize orders with tickets and mean days to a ticket by shipment mode and channel."""
    return support.summarize_tickets_by_shipment_mode(build_source_star(spark, inputs))


def approx_completed_orders(
    spark: SparkSession, inputs: Inputs, folder: str | None = None
) -> DataFrame:
    """Publish order sketches and use them to estimate monthly orders by brand and category."""
    order_sketches = sketches.order_sketches(load_star(spark, inputs))
    published = publish_table(
        folder or create_scratch_folder(spark, "sketches"),
        "order_sketches",
        order_sketches,
    )
    return sketches.estimate_orders_from_sketches(published)


def approx_trailing_buyers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate distinct buyers over the trailing 30 days for each day and channel."""
    return sketches.estimate_trailing_buyers(load_star(spark, inputs))


def approx_order_value_quantiles(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Estimate the median and upper quantiles of order value by month and segment."""
    return sketches.estimate_order_value_quantiles(load_star(spark, inputs))


def approx_best_sellers(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Find products on at least 1 in 10,000 completed order lines, with estimated counts."""
    return sketches.find_frequent_products(load_star(spark, inputs))


def customer_value_clusters(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Cluster buyers into five segments by recency, frequency and monetary value (RFM)."""
    return cluster_customers_by_rfm(load_star(spark, inputs))


def forecast_daily_kpis(
    spark: SparkSession, inputs: Inputs, horizon: int = 28
) -> DataFrame:
    """Backtest daily revenue and order forecasts on a holdout of the last ``horizon`` days."""
    star = load_star(spark, inputs)
    kpis = [KPIS["net_revenue"], KPIS["completed_orders"]]
    return forecast_kpis(
        star, kpis, star.calendar.end - timedelta(days=horizon), horizon
    )


def predict_order_returns(
    spark: SparkSession, inputs: Inputs, first_scored_day: date | None = None
) -> DataFrame:
    """Train a return model on earlier orders and score the rest (default: the last four months)."""
    calendar = get_calendar(inputs)
    first_scored_day = first_scored_day or calendar.latest("month", 4).first
    train_range = DateRange(calendar.start, first_scored_day - timedelta(days=1))
    score_range = DateRange(first_scored_day, calendar.end)
    return predict_return_scores(load_sources(spark, inputs), train_range, score_range)
