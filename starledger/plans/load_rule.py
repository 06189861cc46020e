"""The load rule, which determines the source rows to load into the warehouse.

A row is loaded if its date is within the calendar and its customer and product are loaded. Order
lines and payments are joined to their customer through their order. An order line inherits the
order date, while a payment uses its own date regardless of the order date.
"""

from __future__ import annotations

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.operators.id_sets import IdSet
from starledger.operators.in_place import Parents
from starledger.operators.packed import PackedParent
from starledger.operators.skew import ManyToOne
from starledger.periods import DateRange
from starledger.plans.layout import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_PAYMENTS,
    FACT_SALES,
    FACT_TICKETS,
    LOOKUPS,
    RowTable,
)
from starledger.sources.schemas import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    TableSchema,
)
from starledger.sources.tables import Sources

_VIEW_COLUMN_NAMES = {
    "status": "customer_status",
    **{name: lookup.label for name, lookup in LOOKUPS.items()},
}

ParentReader = Callable[[RowTable], DataFrame]
JoinFunction = Callable[[ManyToOne, DataFrame, DataFrame], DataFrame]


def source_rows_in_date_range(
    sources: Sources, source: TableSchema, date_range: DateRange
) -> DataFrame:
    """Filter ``source`` to ``date_range``, add ``full_date`` and apply star schema column names."""
    rows = sources[source].filter(date_range.holds(source.date_column))
    return rows.withColumn("full_date", F.col(source.date_column)).withColumnsRenamed(
        _VIEW_COLUMN_NAMES
    )


def loaded_rows(
    table: RowTable,
    sources: Sources,
    date_range: DateRange,
    read_parent: ParentReader,
    join: JoinFunction = ManyToOne.join,
    orders_last: bool = False,
) -> DataFrame:
    """Return the rows to load into ``table``, using customers and products from ``read_parent``.

    Orders are joined to customers before order lines, so the largest table is shuffled at most
    twice. Every join salts its hot keys, such as a guest account, a best seller or a very large
    order. Order lines are joined to products last, unless ``orders_last`` is set.
    """
    rows = _candidate_rows(table, sources, date_range)
    parents = _required_parents(table, sources, date_range, read_parent, join)
    for source in reversed(parents) if orders_last else parents:
        rows = _disable_broadcast(rows) if source is ORDERS else rows
        rows = join(sources.link(table.source, source), rows, parents[source])
    return rows


def loaded_ids(table: RowTable, sources: Sources, date_range: DateRange) -> DataFrame:
    """Return the ids of the rows to load. The joins only need to check that parent keys exist."""

    def semi_join(link: ManyToOne, rows: DataFrame, parents: DataFrame) -> DataFrame:
        return IdSet(parents.select(*link.keys)).join(rows, "inner", link)

    def read_parent(dimension: RowTable) -> DataFrame:
        return source_rows_in_date_range(sources, dimension.source, date_range)

    return loaded_rows(table, sources, date_range, read_parent, semi_join).select(
        table.id
    )


def prepare_join_inputs(
    table: RowTable,
    sources: Sources,
    date_range: DateRange,
    read_parent: ParentReader,
    prefilter: bool = False,
    packed_parents: Collection[PackedParent] = (),
) -> tuple[DataFrame, Parents]:
    """Return the source rows and the parent tables, by join key, that make up ``loaded_rows``.

    The caller performs the inner joins. Order lines and the orders referenced by payments have no
    date filter of their own. With ``prefilter``, those not needed for ``date_range`` are dropped at
    read time, at the cost of a few extra scans. Customers and products in ``packed_parents``
    replace those from ``read_parent``.
    """
    packed_by_key = {parent.key: parent for parent in packed_parents}
    rows = _candidate_rows(table, sources, date_range)
    if prefilter and table is FACT_SALES:
        rows = IdSet(
            source_rows_in_date_range(sources, ORDERS, date_range).select(ORDERS.key)
        ).sift(rows)

    def join_customers(
        link: ManyToOne, orders: DataFrame, customers: DataFrame
    ) -> DataFrame:
        if prefilter and table is FACT_PAYMENTS:
            orders = IdSet(rows.select(ORDERS.key)).sift(orders)
        if CUSTOMERS.key in packed_by_key:
            return packed_by_key[CUSTOMERS.key].join(orders)
        return link.join(orders, customers)

    parents = _required_parents(table, sources, date_range, read_parent, join_customers)
    return rows, {
        source.key: packed_by_key.get(source.key, parent)
        for source, parent in parents.items()
    }


def lines_with_orders(
    sources: Sources, date_range: DateRange, customers: DataFrame
) -> DataFrame:
    """Join order lines to their order and customer, without checking that the product is loaded."""
    orders = sources.link(ORDERS, CUSTOMERS).join(
        source_rows_in_date_range(sources, ORDERS, date_range), customers
    )
    return sources.link(ORDER_ITEMS, ORDERS).join(
        _disable_broadcast(sources[ORDER_ITEMS]), orders
    )


def _candidate_rows(
    table: RowTable, sources: Sources, date_range: DateRange
) -> DataFrame:
    source = table.source
    return (
        source_rows_in_date_range(sources, source, date_range)
        if source.date_column
        else sources[source]
    )


def _required_parents(
    table: RowTable,
    sources: Sources,
    date_range: DateRange,
    read_parent: ParentReader,
    join: JoinFunction,
) -> dict[TableSchema, DataFrame]:
    """Return the parent tables that a row must match in order to be loaded."""
    if not table.is_fact:
        return {}

    customers = read_parent(DIM_CUSTOMER).drop("full_date")
    orders_to_customers = (ORDERS, CUSTOMERS)
    if table is FACT_TICKETS:
        return {CUSTOMERS: customers}
    if table is FACT_PAYMENTS:
        orders = sources[ORDERS].select("order_id", "customer_id")
        return {ORDERS: join(sources.link(*orders_to_customers), orders, customers)}

    orders = join(
        sources.link(*orders_to_customers),
        source_rows_in_date_range(sources, ORDERS, date_range),
        customers,
    )
    return {ORDERS: orders, PRODUCTS: read_parent(DIM_PRODUCT).drop("full_date")}


def _disable_broadcast(rows: DataFrame) -> DataFrame:
    """Add a sort-merge join hint to prevent a broadcast.

    Both sides of a join with orders grow with business volume, however small their files are.
    """
    return rows.hint("merge")
