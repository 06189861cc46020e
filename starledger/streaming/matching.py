"""Match a stream of payments with a stream of orders."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators.frames import create_local_table
from starledger.operators.key_ranges import filter_by_key_ranges
from starledger.operators.skew import salted_join
from starledger.plans.measures import COMPLETED, PAID
from starledger.session import run_concurrently
from starledger.sources.schemas import ORDERS, PAYMENTS
from starledger.storage.keyed_tables import replace_rows
from starledger.storage.releases import Draft
from starledger.streaming.consumer import Consumer

_ORDER_COLUMNS = ("order_id", "customer_id", "order_date", "completed")
_PAYMENT_COLUMNS = ("order_id", "payment_id", "payment_date", "payment_amount")
_MATCH_COLUMNS = (
    "payment_id",
    "order_id",
    "customer_id",
    "order_date",
    "payment_date",
    "payment_amount",
)


def union_orders_and_payments(
    orders_df: DataFrame, payments_df: DataFrame
) -> DataFrame:
    """Union orders and paid payments into the single stream that ``PaymentMatcher`` consumes."""
    orders_df = orders_df.withColumn("completed", F.col("order_status") == COMPLETED)
    paid_df = payments_df.filter(F.col("payment_status") == PAID)
    return orders_df.select(*_ORDER_COLUMNS).unionByName(
        paid_df.select(*_PAYMENT_COLUMNS), allowMissingColumns=True
    )


class PaymentMatcher(Consumer):
    """Matches each paid payment to its completed order if paid within ``max_days`` of the order.

    Either side may arrive first, with unbounded delay. A payment is buffered only until its order
    arrives, regardless of order status, so it is resolved once and never matched twice. Using a
    batch join allows salting of skewed orders with many payments, which the state store of a
    stream-stream join could not spread across tasks.
    """

    def __init__(self, spark: SparkSession, folder: str, max_days: int = 30) -> None:
        super().__init__(spark, folder)
        self.max_days = max_days

    def seed(self, draft: Draft) -> None:
        empty_inputs = (
            create_local_table(self.spark, [], table.ddl)
            for table in (ORDERS, PAYMENTS)
        )
        empty_df = union_orders_and_payments(*empty_inputs)
        draft.declare("waiting", empty_df.select(*_PAYMENT_COLUMNS))
        draft.declare("matches", self._matches(empty_df))

    def apply(self, draft: Draft, batch_df: DataFrame) -> None:
        orders_df = batch_df.filter(F.isnull("payment_id")).select(*_ORDER_COLUMNS)
        draft.append("orders_seen", orders_df.sortWithinPartitions("order_id"))
        new_order_ids_df = draft.added("orders_seen").select("order_id")
        new_payments_df = batch_df.filter(F.col("payment_id").isNotNull()).select(
            *_PAYMENT_COLUMNS
        )
        payments_df = filter_by_key_ranges(
            draft.read("waiting"), new_order_ids_df, "order_id"
        ).unionByName(new_payments_df)
        candidate_orders_df = filter_by_key_ranges(
            draft.read("orders_seen"), payments_df, "order_id"
        )
        draft.replace(
            "decided",
            salted_join(payments_df, candidate_orders_df, "order_id", "payment_id"),
        )
        resolved_df = draft.read("decided")
        pending_df = new_payments_df.join(resolved_df, "payment_id", "left_anti")
        run_concurrently(
            self.spark,
            [
                lambda: draft.append("matches", self._matches(resolved_df)),
                lambda: replace_rows(draft, "waiting", new_order_ids_df, pending_df),
            ],
        )

    def result(self) -> DataFrame:
        return self.published().read("matches")

    def _matches(self, joined_df: DataFrame) -> DataFrame:
        days_to_pay = F.datediff("payment_date", "order_date")
        matched_df = joined_df.filter(
            F.col("completed") & days_to_pay.between(0, self.max_days)
        )
        return matched_df.select(*_MATCH_COLUMNS, days_to_pay.alias("days_to_pay"))
