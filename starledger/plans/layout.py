"""The 19 tables of the warehouse and how they relate to each other and to the sources."""

from __future__ import annotations

from dataclasses import dataclass

from starledger.sources.schemas import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    TICKETS,
    TableSchema,
)

# Sentinel lookup member meaning "not sliced by this dimension" in the KPI fact tables.
TOTAL_LABEL = "all"
TOTAL_KEY = 1

DIM_DATE = "dim_date"
DIM_KPI = "dim_kpi"
MONTH_PARTITION = "month_key"


@dataclass(frozen=True)
class Lookup:
    """A lookup dimension of keys and labels, populated from the source column ``name``."""

    name: str
    source: TableSchema
    label: str
    has_total: bool

    @property
    def key(self) -> str:
        return f"{self.name}_key"

    @property
    def table(self) -> str:
        return f"dim_{self.name}"


LOOKUPS = {
    lookup.name: lookup
    for lookup in (
        Lookup("country", CUSTOMERS, "country_code", has_total=True),
        Lookup("segment", CUSTOMERS, "segment_name", has_total=True),
        Lookup("category", PRODUCTS, "category_name", has_total=True),
        Lookup("channel", ORDERS, "channel_name", has_total=True),
        Lookup("payment_method", PAYMENTS, "payment_method_name", has_total=True),
        Lookup("ticket_type", TICKETS, "ticket_type_name", has_total=True),
        Lookup("brand", PRODUCTS, "brand_name", has_total=False),
        Lookup("shipment_mode", ORDERS, "shipment_mode_name", has_total=False),
        Lookup("priority", TICKETS, "priority_name", has_total=False),
    )
}
SLICE_LOOKUPS = tuple(lookup for lookup in LOOKUPS.values() if lookup.has_total)

# Label column for each dimension. Products with the same name are grouped together in reports.
LABEL_COLUMNS = {name: lookup.label for name, lookup in LOOKUPS.items()} | {
    "product": "product_name"
}


@dataclass(frozen=True, eq=False)
class RowTable:
    """An entity dimension or transaction fact table, with one row per loaded row of ``source``.

    ``columns`` lists the stored columns, surrogate key first. ``view_columns`` lists the columns of
    the labelled view, which replaces surrogate keys with ids, dates and labels.
    """

    name: str
    source: TableSchema
    date_key: str
    columns: tuple[str, ...]
    view_columns: tuple[str, ...]
    parents: tuple[RowTable, ...] = ()
    through_order: bool = False

    @property
    def key(self) -> str:
        return self.columns[0]

    @property
    def id(self) -> str:
        return self.source.key

    @property
    def changes_table(self) -> str:
        return f"{self.name}_changes"

    @property
    def inputs(self) -> tuple[TableSchema, ...]:
        return (self.source, ORDERS) if self.through_order else (self.source,)

    @property
    def lookups(self) -> list[Lookup]:
        return [lookup for lookup in LOOKUPS.values() if lookup.key in self.columns]

    @property
    def selectable(self) -> set[str]:
        """The view columns, the source date column and each parent's selectable columns."""
        own_columns = {*self.view_columns, self.source.date_column} - {None}
        return own_columns.union(*(parent.selectable for parent in self.parents))

    @property
    def is_fact(self) -> bool:
        return bool(self.parents)


def _split_names(text: str) -> tuple[str, ...]:
    return tuple(text.split())


DIM_CUSTOMER = RowTable(
    name="dim_customer",
    source=CUSTOMERS,
    date_key="signup_date_key",
    columns=_split_names(
        "customer_key customer_id signup_date_key country_key segment_key customer_status"
    ),
    view_columns=_split_names(
        "customer_id full_date country_code segment_name customer_status"
    ),
)
DIM_PRODUCT = RowTable(
    name="dim_product",
    source=PRODUCTS,
    date_key="created_date_key",
    columns=_split_names(
        """product_key product_id created_date_key category_key brand_key product_name base_price
        product_status"""
    ),
    view_columns=_split_names(
        "product_id full_date category_name brand_name product_name base_price product_status"
    ),
)
FACT_SALES = RowTable(
    name="fact_order_items",
    source=ORDER_ITEMS,
    date_key="order_date_key",
    columns=_split_names(
        """order_item_fact_key order_item_id order_id order_date_key customer_key product_key
        country_key segment_key category_key brand_key channel_key shipment_mode_key quantity
        unit_price discount_rate gross_revenue net_revenue order_status"""
    ),
    view_columns=_split_names(
        """order_item_id order_id full_date year month day customer_id customer_status
        country_code segment_name product_id product_name category_name brand_name channel_name
        shipment_mode_name quantity unit_price discount_rate gross_revenue net_revenue
        order_status"""
    ),
    parents=(DIM_CUSTOMER, DIM_PRODUCT),
    through_order=True,
)
FACT_PAYMENTS = RowTable(
    name="fact_payments",
    source=PAYMENTS,
    date_key="payment_date_key",
    columns=_split_names(
        """payment_fact_key payment_id order_id payment_date_key customer_key payment_method_key
        payment_amount payment_status"""
    ),
    view_columns=_split_names(
        """payment_id order_id full_date customer_id customer_status payment_method_name
        payment_amount payment_status"""
    ),
    parents=(DIM_CUSTOMER,),
    through_order=True,
)
FACT_TICKETS = RowTable(
    name="fact_support_tickets",
    source=TICKETS,
    date_key="created_date_key",
    columns=_split_names(
        """ticket_fact_key ticket_id created_date_key customer_key order_id country_key
        segment_key ticket_type_key priority_key ticket_status"""
    ),
    view_columns=_split_names(
        """ticket_id full_date customer_id customer_status order_id country_code segment_name
        ticket_type_name priority_name ticket_status"""
    ),
    parents=(DIM_CUSTOMER,),
)
# Order-level columns, which have the same value on every line of an order.
ORDER_COLUMNS = DIM_CUSTOMER.selectable.union(
    _split_names("order_id year month day channel_name shipment_mode_name order_status")
)
ENTITY_DIMENSIONS = (DIM_CUSTOMER, DIM_PRODUCT)
TRANSACTION_FACTS = (FACT_SALES, FACT_PAYMENTS, FACT_TICKETS)
ROW_TABLES = {table.name: table for table in ENTITY_DIMENSIONS + TRANSACTION_FACTS}


@dataclass(frozen=True)
class KpiTable:
    """The KPI fact table for one grain, with its period start and end date keys."""

    name: str
    grain: str
    start_key: str
    end_key: str


KPI_TABLES = {
    table.grain: table
    for table in (
        KpiTable("fact_daily_kpis", "day", "date_key", "date_key"),
        KpiTable(
            "fact_weekly_kpis", "week", "week_start_date_key", "week_end_date_key"
        ),
        KpiTable(
            "fact_monthly_kpis", "month", "month_start_date_key", "month_end_date_key"
        ),
    )
}

TABLE_NAMES = (
    DIM_DATE,
    DIM_KPI,
    *(lookup.table for lookup in LOOKUPS.values()),
    *ROW_TABLES,
    *(table.name for table in KPI_TABLES.values()),
)
