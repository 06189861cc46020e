"""One week of synthetic shop data, small enough to verify by hand.

The calendar runs from Wednesday 2025-01-29 to Tuesday 2025-02-04, so it spans two partial weeks and
two partial months. Customer 3 signed up before it starts, and products 2 and 3 share a name.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import UTC, date, datetime, timedelta
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from starledger import Calendar, Sources
from starledger.operators.frames import create_local_table
from starledger.sources.feeds import Feed
from starledger.sources.schemas import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    TICKETS,
    TableSchema,
)

WEEK = Calendar(date(2025, 1, 29), 7)

ROWS = {
    CUSTOMERS: """
        1,2025-01-29,US,consumer,active
        2,2025-02-01,DE,enterprise,inactive
        3,2024-12-31,US,consumer,active""",
    PRODUCTS: """
        1,2025-01-29,kettle,kitchen,acme,10.00,active
        2,2025-01-29,lamp,lighting,acme,20.00,active
        3,2025-02-03,lamp,lighting,zenith,40.00,active""",
    ORDERS: """
        1,1,2025-01-29,web,standard,completed
        2,1,2025-01-31,web,express,cancelled
        3,2,2025-02-01,partner,standard,completed
        4,2,2025-02-03,web,pickup,completed
        5,1,2025-02-03,web,standard,completed
        6,1,2025-02-03,sales,standard,returned
        7,3,2025-02-03,web,standard,completed""",
    ORDER_ITEMS: """
        1,1,1,2,10.00,0.00
        2,1,2,1,20.00,0.10
        3,2,1,1,10.00,0.00
        4,3,2,3,20.00,0.05
        5,4,3,1,40.00,0.00
        6,5,1,3,10.00,0.00
        7,6,2,1,20.00,0.00
        8,7,1,5,10.00,0.00""",
    PAYMENTS: """
        1,1,2025-01-29,card,38.00,paid
        2,2,2025-01-31,card,0.00,failed
        3,3,2025-02-01,wallet,57.00,paid
        4,4,2025-02-03,wallet,40.00,paid
        5,5,2025-02-03,card,30.00,paid
        6,6,2025-02-04,card,20.00,refunded
        7,7,2025-02-03,card,50.00,paid""",
    TICKETS: """
        1,1,1,2025-01-30,delivery,high,solved
        2,2,,2025-02-03,billing,low,open
        3,1,6,2025-02-03,return,medium,open""",
}

_FIELD_PARSERS = {
    "bigint": int,
    "string": str,
    "date": date.fromisoformat,
    "timestamp": lambda hour: datetime(2025, 2, 5, tzinfo=UTC)
    + timedelta(hours=int(hour)),
}


def day(month_and_day: str) -> date:
    return date.fromisoformat(f"2025-{month_and_day}")


def parse_dataframe(spark: SparkSession, table: TableSchema, text: str) -> DataFrame:
    """Parse whitespace-separated rows of comma-separated fields. Empty fields become null."""
    parsers = [_FIELD_PARSERS.get(dtype, Decimal) for dtype in table.columns.values()]
    rows = [
        [
            parse(field) if field else None
            for parse, field in zip(parsers, row.split(","), strict=True)
        ]
        for row in text.split()
    ]
    return create_local_table(spark, rows, table.ddl)


def delivery(spark: SparkSession, feed: Feed, text: str) -> DataFrame:
    """Build a feed batch from ``change_id@hour:fields`` rows, where ``hour`` is the change time."""
    rows = []
    for row in text.split():
        envelope, fields = row.split(":")
        change_id, hour = envelope.split("@")
        rows.append(f"{change_id},{hour},{hour},{fields}")
    return parse_dataframe(spark, feed, " ".join(rows))


def shop(
    spark: SparkSession, extra_rows: Mapping[TableSchema, str] | None = None
) -> Sources:
    """Return the sample shop's source tables, with any ``extra_rows`` appended."""
    extra_rows = extra_rows or {}
    return Sources(
        spark,
        lambda table: parse_dataframe(
            spark, table, f"{ROWS.get(table, '')} {extra_rows.get(table, '')}"
        ),
    )
