"""Schema definitions for all input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

PRICE = "decimal(12,2)"
RATE = "decimal(5,4)"


@dataclass(frozen=True, eq=False)
class TableSchema:
    """A table's name and the Spark SQL type of each column, in order."""

    name: str
    columns: Mapping[str, str]
    optional: tuple[str, ...] = ()

    @property
    def key(self) -> str:
        """The primary key, which is always the first column."""
        return next(iter(self.columns))

    @property
    def required(self) -> list[str]:
        return [column for column in self.columns if column not in self.optional]

    @property
    def date_column(self) -> str | None:
        """The first date column, used as the row's business date, or ``None`` if there is none."""
        return next(
            (column for column, dtype in self.columns.items() if dtype == "date"), None
        )

    @property
    def ddl(self) -> str:
        return ", ".join(f"{column} {dtype}" for column, dtype in self.columns.items())


CUSTOMERS = TableSchema(
    "customers",
    {
        "customer_id": "bigint",
        "signup_date": "date",
        "country": "string",
        "segment": "string",
        "status": "string",
    },
)
PRODUCTS = TableSchema(
    "products",
    {
        "product_id": "bigint",
        "created_date": "date",
        "product_name": "string",
        "category": "string",
        "brand": "string",
        "base_price": PRICE,
        "product_status": "string",
    },
)
ORDERS = TableSchema(
    "shop_orders",
    {
        "order_id": "bigint",
        "customer_id": "bigint",
        "order_date": "date",
        "channel": "string",
        "shipment_mode": "string",
        "order_status": "string",
    },
)
ORDER_ITEMS = TableSchema(
    "order_items",
    {
        "order_item_id": "bigint",
        "order_id": "bigint",
        "product_id": "bigint",
        "quantity": "bigint",
        "unit_price": PRICE,
        "discount_rate": RATE,
    },
)
PAYMENTS = TableSchema(
    "payments",
    {
        "payment_id": "bigint",
        "order_id": "bigint",
        "payment_date": "date",
        "payment_method": "string",
        "payment_amount": PRICE,
        "payment_status": "string",
    },
)
TICKETS = TableSchema(
    "support_tickets",
    {
        "ticket_id": "bigint",
        "customer_id": "bigint",
        "order_id": "bigint",
        "created_date": "date",
        "ticket_type": "string",
        "priority": "string",
        "ticket_status": "string",
    },
    optional=("order_id",),
)
OPERATIONAL_TABLES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS, PAYMENTS, TICKETS)

# (child, parent) pairs. The child's foreign key has the same name as the parent's primary key.
FOREIGN_KEYS = (
    (ORDERS, CUSTOMERS),
    (ORDER_ITEMS, ORDERS),
    (ORDER_ITEMS, PRODUCTS),
    (PAYMENTS, ORDERS),
    (TICKETS, CUSTOMERS),
    (TICKETS, ORDERS),
)

EXPORT_LINES = TableSchema(
    "export_lines",
    {"line_id": "bigint", "table_name": "string", "line_text": "string"},
    optional=("table_name", "line_text"),
)

_REQUEST_FIELDS = {
    "metric": "string",
    "grain": "string",
    "dimensions": "array<string>",
    "trailing_days": "int",
    "day_offset": "int",
    "aggregate_over_time": "boolean",
    "compare_to": "string",
    "order_by_metric": "string",
    "order_direction": "string",
    "row_limit": "int",
}
METRIC_REQUESTS = TableSchema(
    "metric_requests",
    {"request_id": "bigint", **_REQUEST_FIELDS},
    optional=tuple(_REQUEST_FIELDS),
)
