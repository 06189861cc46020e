"""Enrich incoming order lines with labels and append them to the sales fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame

from starledger.functions.dates import date_key, month_key
from starledger.functions.money import line_revenue
from starledger.operators.frames import create_local_table
from starledger.plans.layout import (
    DIM_PRODUCT,
    FACT_SALES,
    LABEL_COLUMNS,
    MONTH_PARTITION,
)
from starledger.plans.source_star import SourceStar
from starledger.sources.schemas import ORDER_ITEMS
from starledger.storage.keyed_tables import cluster_by_range
from starledger.storage.releases import Draft
from starledger.streaming.consumer import Consumer

SALES_LINE_COLUMNS = (
    *("order_item_id", "order_id", "order_date", "customer_id", "product_id"),
    *("country", "segment", "category", "brand", "channel"),
    *("quantity", "gross_revenue", "net_revenue", "order_status"),
)
_ORDER_ATTRIBUTES = (
    "order_date",
    "customer_id",
    "country_code",
    "segment_name",
    "channel_name",
)


class SalesLines(Consumer):
    """Loads a stream of order lines, joined with the static orders and products of ``star``."""

    def __init__(self, star: SourceStar, folder: str) -> None:
        super().__init__(star.spark, folder)
        self.star = star

    def reference_tables(self) -> dict[str, DataFrame]:
        return {
            "orders": self.star.orders().select(
                "order_id", *_ORDER_ATTRIBUTES, "order_status"
            ),
            "products": self.star.select(
                DIM_PRODUCT, "product_id", "category_name", "brand_name"
            ),
        }

    def seed(self, draft: Draft) -> None:
        lines_df = create_local_table(self.spark, [], ORDER_ITEMS.ddl)
        orders_df = draft.read("orders")
        products_df = draft.read("products")
        empty_df = lines_df.join(orders_df, "order_id").join(products_df, "product_id")
        draft.declare(
            FACT_SALES.name, _fact_rows(empty_df), partition_by=MONTH_PARTITION
        )

    def apply(self, draft: Draft, batch_df: DataFrame) -> None:
        fact_df = _fact_rows(
            self.looked_up(draft, batch_df, ORDER_ITEMS.key, "orders", "products")
        )
        draft.append(
            FACT_SALES.name, cluster_by_range(fact_df, MONTH_PARTITION, ORDER_ITEMS.key)
        )

    def result(self) -> DataFrame:
        return self.published().read(FACT_SALES.name).select(*SALES_LINE_COLUMNS)


def _fact_rows(lines_df: DataFrame) -> DataFrame:
    fact_df = lines_df.withColumns(line_revenue()).select(
        [LABEL_COLUMNS.get(c, c) for c in SALES_LINE_COLUMNS]
    )
    return fact_df.toDF(*SALES_LINE_COLUMNS).withColumn(
        MONTH_PARTITION, month_key(date_key("order_date"))
    )
