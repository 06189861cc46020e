"""Incremental aggregates over a change feed that add new versions and retract old ones."""

from __future__ import annotations

from abc import abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.money import (
    CENTS_DECIMAL,
    line_revenue,
    coalesce_zero,
    to_report_amount,
    rounded_ratio,
)
from starledger.operators.frames import create_local_table
from starledger.plans.layout import DIM_CUSTOMER
from starledger.plans.measures import COMPLETED, OPEN, PAID, REFUNDED
from starledger.plans.source_star import SourceStar
from starledger.sources.feeds import ORDER_FEED, PAYMENT_FEED, TICKET_FEED
from starledger.sources.schemas import ORDER_ITEMS, ORDERS, PAYMENTS, TICKETS
from starledger.storage.releases import Draft
from starledger.streaming.consumer import FeedConsumer


class RunningTotals(FeedConsumer):
    """Maintains sums grouped by ``keys`` in ``table``, with row counts in ``count_column``.

    Sums are exact, so retracting a version leaves no rounding error. A group is dropped when
    its last row is retracted.
    """

    table: str
    keys: tuple[str, ...]
    count_column: str

    @abstractmethod
    def contributions(self, draft: Draft, changes_df: DataFrame) -> DataFrame:
        """Return ``sign``, the grouping ``keys`` and the amounts to sum for qualifying changes."""

    def update(self, draft: Draft, changes_df: DataFrame) -> None:
        df = self.contributions(draft, changes_df)
        amount_columns = [
            name for name in df.columns if name not in (*self.keys, "sign")
        ]
        is_addition = F.col("sign") > 0
        df = df.withColumns(
            {
                name: F.when(is_addition, F.col(name)).otherwise(-F.col(name))
                for name in amount_columns
            }
        ).withColumnRenamed("sign", self.count_column)
        if self.table in draft:
            df = df.unionByName(draft.read(self.table))
        sum_exprs = (
            F.sum(name).alias(name) for name in (*amount_columns, self.count_column)
        )
        totals_df = df.groupBy(*self.keys).agg(*sum_exprs)
        draft.replace(self.table, totals_df.filter(F.col(self.count_column) != 0))

    def result(self) -> DataFrame:
        return self.published().read(self.table)


class DailySales(RunningTotals):
    """Maintains sales KPIs for every calendar day from the order feed."""

    table = "daily_sales"
    keys = ("kpi_date",)
    count_column = "completed_orders"

    def __init__(self, star: SourceStar, folder: str) -> None:
        super().__init__(ORDER_FEED, star.sources[ORDERS], folder)
        self.star = star

    def reference_tables(self) -> dict[str, DataFrame]:
        lines_df = self.star.product_lines()
        relationship = self.star.sources.link(ORDER_ITEMS, ORDERS)
        if relationship.gathers_keys:
            # Orders have few lines, so map-side aggregation would fill memory for little benefit.
            lines_df = lines_df.repartition(
                relationship.n_tasks, "order_id"
            ).withColumns(line_revenue())
        # Pre-aggregate order lines once so that micro-batches never have to read them.
        totals_df = lines_df.groupBy("order_id").agg(
            F.sum("gross_revenue").alias("gross_revenue"),
            F.sum("net_revenue").alias("net_revenue"),
            F.sum("quantity").alias("items_sold"),
        )
        customers_df = self.star.select(DIM_CUSTOMER, "customer_id")
        return super().reference_tables() | {
            "order_totals": totals_df,
            "customers": customers_df,
        }

    def contributions(self, draft: Draft, changes_df: DataFrame) -> DataFrame:
        is_eligible = (
            F.col("order_status") == COMPLETED
        ) & self.star.calendar.span.holds("order_date")
        return (
            self.looked_up(
                draft,
                changes_df.filter(is_eligible),
                "order_id",
                "order_totals",
                "customers",
            )
            .withColumnRenamed("order_date", "kpi_date")
            .select("sign", "kpi_date", "gross_revenue", "net_revenue", "items_sold")
        )

    def result(self) -> DataFrame:
        dates_df = self.star.calendar.dates(self.spark).toDF("kpi_date")
        avg_order_value = rounded_ratio(
            F.col("net_revenue"), F.col("completed_orders"), 2
        )
        return dates_df.join(super().result(), "kpi_date", "left").select(
            "kpi_date",
            *(
                to_report_amount(coalesce_zero(name)).alias(name)
                for name in ("gross_revenue", "net_revenue")
            ),
            *(
                coalesce_zero(name).alias(name)
                for name in ("items_sold", "completed_orders")
            ),
            to_report_amount(coalesce_zero(avg_order_value)).alias("avg_order_value"),
        )


class PaymentsByMethod(RunningTotals):
    """Maintains collections and refunds per day and payment method from the payment feed.

    If no initial ``snapshot_df`` is given, only payments from the feed are counted.
    """

    table = "payments_by_method"
    keys = ("payment_date", "payment_method")
    count_column = "payment_count"

    def __init__(
        self, spark: SparkSession, folder: str, snapshot_df: DataFrame | None = None
    ) -> None:
        snapshot_df = (
            create_local_table(spark, [], PAYMENTS.ddl)
            if snapshot_df is None
            else snapshot_df
        )
        super().__init__(PAYMENT_FEED, snapshot_df, folder)

    def contributions(self, draft: Draft, changes_df: DataFrame) -> DataFrame:
        status = F.col("payment_status")
        amount_exprs = (
            F.when(status == target_status, F.col("payment_amount"))
            .otherwise(0)
            .cast(CENTS_DECIMAL)
            .alias(name)
            for name, target_status in (
                ("payments_collected", PAID),
                ("refund_amount", REFUNDED),
            )
        )
        return changes_df.filter(status.isin(PAID, REFUNDED)).select(
            "sign", *self.keys, *amount_exprs
        )


class WeeklyTickets(RunningTotals):
    """Maintains total and open ticket counts per week, segment and priority from the ticket feed."""

    table = "weekly_tickets"
    keys = ("week_start", "segment_name", "priority_name")
    count_column = "ticket_count"

    def __init__(self, star: SourceStar, folder: str) -> None:
        super().__init__(TICKET_FEED, star.sources[TICKETS], folder)
        self.star = star

    def reference_tables(self) -> dict[str, DataFrame]:
        customers_df = self.star.select(DIM_CUSTOMER, "customer_id", "segment_name")
        return super().reference_tables() | {"customers": customers_df}

    def contributions(self, draft: Draft, changes_df: DataFrame) -> DataFrame:
        calendar = self.star.calendar
        tickets_df = changes_df.filter(calendar.span.holds("created_date"))
        return self.looked_up(draft, tickets_df, "ticket_id", "customers").select(
            "sign",
            calendar.period_start("week", "created_date").alias("week_start"),
            "segment_name",
            F.col("priority").alias("priority_name"),
            (F.col("ticket_status") == OPEN).cast("int").alias("open_ticket_count"),
        )

    def result(self) -> DataFrame:
        return super().result().select(*self.keys, "ticket_count", "open_ticket_count")
