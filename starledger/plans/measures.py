"""Measure definitions: each aggregates one table's column under equality filters.

Every business metric is defined once in this module. KPI facts, single-metric queries and batch
requests all derive their expressions from these definitions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from starledger.functions.money import CENTS_DECIMAL, coalesce_zero, rounded_ratio
from starledger.operators.frames import all_of
from starledger.plans.layout import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_PAYMENTS,
    FACT_SALES,
    FACT_TICKETS,
    RowTable,
)

AGGREGATES = ("count", "count_distinct", "sum", "mean")

# Status values that business metrics depend on. They are matched exactly.
COMPLETED = "completed"
RETURNED = "returned"
PAID = "paid"
REFUNDED = "refunded"
OPEN = "open"


@dataclass(frozen=True)
class Measure:
    """An ``aggregate`` of ``column`` over the rows of ``table`` that match every filter.

    A mean with ``per`` divides by the distinct count of that column instead of the row count, and
    is 0 when no rows match.
    """

    table: RowTable
    aggregate: str
    column: str | None = None
    filters: tuple[tuple[str, object], ...] = ()
    per: str | None = None

    @property
    def columns(self) -> list[str]:
        """Every column that the measure reads."""
        names = [self.column, self.per, *(column for column, _ in self.filters)]
        return [name for name in names if name]

    @property
    def summed_column(self) -> str | None:
        return self.column if self.aggregate in ("sum", "mean") else None

    @property
    def distinct_column(self) -> str | None:
        return self.column if self.aggregate == "count_distinct" else self.per

    @property
    def qualifies(self) -> Column:
        return all_of(F.col(column) == value for column, value in self.filters)

    @property
    def amount(self) -> Column:
        """A matching row's contribution to the sum."""
        return (
            F.col(self.summed_column)
            if self.summed_column
            else F.lit(None).cast("long")
        )

    @property
    def weight(self) -> Column:
        """A matching row's contribution to the count, or 0 for sums and distinct counts."""
        if self.distinct_column or self.aggregate == "sum":
            return F.lit(0)
        return F.col(self.column).isNotNull().cast("int") if self.column else F.lit(1)

    def value(self, amount: Column, count: Column) -> Column:
        """Compute the measure to two decimals from a group's summed ``amount`` and ``count``."""
        if self.aggregate == "mean":
            mean = rounded_ratio(amount, count, 2)
            return (coalesce_zero(mean) if self.per else mean).cast(CENTS_DECIMAL)
        return (
            F.round(amount, 2) if self.aggregate == "sum" else coalesce_zero(count)
        ).cast(CENTS_DECIMAL)


_COMPLETED_FILTER = (("order_status", COMPLETED),)
_PAID_FILTER = (("payment_status", PAID),)
_REFUNDED_FILTER = (("payment_status", REFUNDED),)
_OPEN_FILTER = (("ticket_status", OPEN),)

MEASURES = {
    "new_customers": Measure(DIM_CUSTOMER, "count"),
    "new_products": Measure(DIM_PRODUCT, "count"),
    "gross_revenue": Measure(FACT_SALES, "sum", "gross_revenue", _COMPLETED_FILTER),
    "net_revenue": Measure(FACT_SALES, "sum", "net_revenue", _COMPLETED_FILTER),
    "items_sold": Measure(FACT_SALES, "sum", "quantity", _COMPLETED_FILTER),
    "completed_orders": Measure(
        FACT_SALES, "count_distinct", "order_id", _COMPLETED_FILTER
    ),
    "avg_order_value": Measure(
        FACT_SALES, "mean", "net_revenue", _COMPLETED_FILTER, per="order_id"
    ),
    "payments_collected": Measure(FACT_PAYMENTS, "sum", "payment_amount", _PAID_FILTER),
    "refund_amount": Measure(FACT_PAYMENTS, "sum", "payment_amount", _REFUNDED_FILTER),
    "ticket_count": Measure(FACT_TICKETS, "count"),
    "open_ticket_count": Measure(FACT_TICKETS, "count", filters=_OPEN_FILTER),
}
