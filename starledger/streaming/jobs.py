"""Predefined streaming jobs. Each replays archived input in batches and writes to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starledger.inputs import Inputs, get_calendar, build_source_star, load_sources
from starledger.sources.feeds import (
    CUSTOMER_FEED,
    ORDER_FEED,
    PAYMENT_FEED,
    TICKET_FEED,
)
from starledger.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS
from starledger.storage.scratch import create_scratch_folder
from starledger.streaming.customers import CustomerDimension
from starledger.streaming.deliveries import replay
from starledger.streaming.lines import SalesLines
from starledger.streaming.matching import PaymentMatcher, union_orders_and_payments
from starledger.streaming.totals import DailySales, PaymentsByMethod, WeeklyTickets


def stream_fact_order_items(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Append incoming order lines to the sales fact exactly once, with labels and revenue."""
    star = build_source_star(spark, inputs)
    job = SalesLines(star, create_scratch_folder(spark, "sales-lines"))
    replay(star.sources, [ORDER_ITEMS], job.start)
    return job.result()


def stream_daily_sales_kpis(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Maintain daily sales KPIs, handling late-arriving orders and status or date changes."""
    star = build_source_star(spark, inputs)
    job = DailySales(star, create_scratch_folder(spark, "daily-sales"))
    replay(star.sources, [ORDER_FEED], job.start)
    return job.result()


def stream_payments_by_method(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Maintain daily collections and refunds by payment method from the payment feed."""
    job = PaymentsByMethod(spark, create_scratch_folder(spark, "payments-by-method"))
    replay(load_sources(spark, inputs), [PAYMENT_FEED], job.start)
    return job.result()


def stream_ticket_kpis(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Maintain weekly ticket counts as tickets are opened, escalated and resolved."""
    star = build_source_star(spark, inputs)
    job = WeeklyTickets(star, create_scratch_folder(spark, "weekly-tickets"))
    replay(star.sources, [TICKET_FEED], job.start)
    return job.result()


def stream_customer_dimension(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Maintain the current state of the customer dimension from the customer feed."""
    sources = load_sources(spark, inputs)
    job = CustomerDimension(
        sources[CUSTOMERS],
        get_calendar(inputs),
        create_scratch_folder(spark, "customers"),
    )
    replay(sources, [CUSTOMER_FEED], job.start)
    return job.result()


def stream_order_payment_match(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Match the payment and order streams to track how quickly revenue is collected."""
    job = PaymentMatcher(spark, create_scratch_folder(spark, "payment-matches"))
    sources = load_sources(spark, inputs)
    replay(
        sources,
        [ORDERS, PAYMENTS],
        lambda *streams: job.start(union_orders_and_payments(*streams)),
    )
    return job.result()
