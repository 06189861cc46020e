"""Customer-level analyses. All tolerate data skew from a guest account placing most orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.analytics.sales import revenue_by
from starledger.functions.dates import calendar_months_between
from starledger.functions.money import CENTS_DECIMAL, coalesce_zero, to_report_amount
from starledger.operators.components import connected_components
from starledger.operators.distinct import count_distinct
from starledger.operators.frames import union_all
from starledger.operators.numbering import add_row_numbers
from starledger.operators.skew import ManyToOne
from starledger.plans.layout import DIM_CUSTOMER, FACT_PAYMENTS, FACT_TICKETS
from starledger.plans.measures import MEASURES
from starledger.plans.star import Star
from starledger.sources.schemas import CUSTOMERS, ORDERS, TICKETS
from starledger.sources.tables import Sources
from starledger.storage.scratch import materialize


def get_top_customers(star: Star, count: int = 10) -> DataFrame:
    """Return ``position, customer_id, net_revenue`` for the top ``count`` customers by revenue."""
    ordering = [F.desc("net_revenue"), "customer_id"]
    top_customers = revenue_by(star, "customer_id").orderBy(*ordering).limit(count)
    return (
        add_row_numbers(top_customers, {"position": ordering})
        .withColumn("net_revenue", to_report_amount("net_revenue"))
        .select(F.col("position").cast("int"), "customer_id", "net_revenue")
        .orderBy("position")
    )


def rank_customer_orders(star: Star) -> DataFrame:
    """Return completed orders with a per-customer ``value_rank`` and ``order_number``."""
    orders = star.sold_orders("customer_id", "full_date").withColumnRenamed(
        "full_date", "order_date"
    )
    orderings = {
        "value_rank": [F.desc("net_revenue"), "order_id"],
        "order_number": ["order_date", "order_id"],
    }
    return add_row_numbers(orders, orderings, within="customer_id")


def summarize_purchase_history(star: Star) -> DataFrame:
    """Return ``customer_id, completed_orders, net_revenue, last_order_date`` for each buyer."""
    return (
        star.sold_orders("customer_id", "full_date")
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("completed_orders"),
            F.sum("net_revenue").alias("net_revenue"),
            F.max("full_date").alias("last_order_date"),
        )
    )


def build_customer_overview(star: Star) -> DataFrame:
    """Summarize sales, payments and tickets for every loaded customer, defaulting totals to 0.

    The facts are unioned and aggregated once rather than joined. This avoids join fan-out and
    lets hot customer keys be partially aggregated before the shuffle.
    """
    activity_dfs = [
        star.select(DIM_CUSTOMER, "customer_id"),
        star.sold_orders("customer_id", "full_date"),
        star.select(FACT_PAYMENTS, "customer_id", "payment_status", "payment_amount"),
        star.select(FACT_TICKETS, "customer_id", "ticket_status"),
    ]
    payment_aggs = {
        name: F.sum(F.when(MEASURES[name].qualifies, F.col("payment_amount")))
        for name in ("payments_collected", "refund_amount")
    }
    return (
        union_all(activity_dfs, fill_missing=True)
        .groupBy("customer_id")
        .agg(
            F.count("order_id").alias("completed_orders"),
            coalesce_zero(F.sum("net_revenue")).alias("net_revenue"),
            F.max("full_date").alias("last_order_date"),
            *(
                coalesce_zero(amount).cast(CENTS_DECIMAL).alias(name)
                for name, amount in payment_aggs.items()
            ),
            F.count("ticket_status").alias("ticket_count"),
            F.count_if(MEASURES["open_ticket_count"].qualifies).alias(
                "open_ticket_count"
            ),
        )
    )


def compute_cohort_metrics(star: Star) -> DataFrame:
    """Compute buyers, net revenue and retention by signup month and months since signup."""
    cohort_month = F.trunc("signup_date", "month").alias("cohort_month")
    customers = star.select(DIM_CUSTOMER, "signup_date")
    cohort_sizes = customers.groupBy(cohort_month).agg(
        F.count("*").alias("cohort_size")
    )
    lines = star.sold_lines("signup_date", "full_date", "customer_id", "net_revenue")
    lines = lines.select(
        "*",
        cohort_month,
        calendar_months_between("full_date", "signup_date").alias("months_since"),
    )
    group_cols = ["cohort_month", "months_since"]
    activity = count_distinct(
        lines, group_cols, "customer_id", "buyers", {"net_revenue": "net_revenue"}
    )
    retention = F.col("buyers") / F.col("cohort_size")
    return activity.join(cohort_sizes, "cohort_month").select(
        *group_cols,
        "cohort_size",
        "buyers",
        "net_revenue",
        retention.alias("retention"),
    )


def find_linked_accounts(sources: Sources) -> DataFrame:
    """Return ``customer_id, group_id, group_size`` for accounts linked by support tickets.

    Two accounts are linked when one opens a ticket about the other's order. Each group is a
    connected component, identified by its smallest customer id.
    """
    tickets = sources[TICKETS].withColumnRenamed("customer_id", "asker")
    order_owners = sources[ORDERS].select(
        "order_id", F.col("customer_id").alias("owner")
    )
    edges = sources.link(TICKETS, ORDERS).join(tickets, order_owners)
    edges = (
        edges.filter(F.col("asker") != F.col("owner"))
        .select("asker", "owner")
        .distinct()
    )
    edges = materialized_edges = materialize(edges)
    for join_key, other_key in (("asker", "owner"), ("owner", "asker")):
        accounts = sources[CUSTOMERS].select(F.col("customer_id").alias(join_key))
        edges = ManyToOne(materialized_edges, join_key, row_id=other_key).join(
            edges, accounts
        )
    return connected_components(edges).toDF("customer_id", "group_id", "group_size")
