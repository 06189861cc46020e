"""Impact analysis: find the source rows that must be reloaded after a change.

Each intermediate result is materialized before use, so that Spark knows its size and can
broadcast it when small. Scans of large tables are pruned to the key ranges of the changed ids.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.operators.frames import any_of, union_all
from starledger.operators.id_sets import IdSet
from starledger.operators.key_ranges import covering, filter_by_key_ranges
from starledger.operators.skew import ManyToOne, tasks_for_tables
from starledger.session import run_concurrently
from starledger.sources.schemas import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    TICKETS,
    TableSchema,
)
from starledger.sources.tables import Sources
from starledger.storage.scratch import materialize, materialize_each

FramesByTable = Mapping[TableSchema, DataFrame]

# The tables whose changes propagate to each source. Tickets do not depend on the orders they reference.
UPSTREAM_TABLES = {
    CUSTOMERS: (CUSTOMERS,),
    PRODUCTS: (PRODUCTS,),
    ORDERS: (ORDERS, CUSTOMERS),
    ORDER_ITEMS: (ORDER_ITEMS, ORDERS, PRODUCTS),
    PAYMENTS: (PAYMENTS, ORDERS),
    TICKETS: (TICKETS, CUSTOMERS),
}


def affected_rows(
    sources: Sources, changed_ids: FramesByTable, tables: Sequence[TableSchema]
) -> FramesByTable:
    """Return rows of ``tables`` that changed or depend on a changed row, plus their parent orders.

    Tables that none of the changes can affect are omitted.
    """
    affected = _rows_referencing_changes(
        sources, changed_ids, [table for table in tables if table is ORDERS]
    )
    if ORDERS in affected:
        changed_ids = {**changed_ids, ORDERS: affected[ORDERS].select(ORDERS.key)}
    affected |= _rows_referencing_changes(
        sources, changed_ids, [table for table in tables if table is not ORDERS]
    )

    # A changed product, order line or payment can require parent orders that did not change.
    order_dependent_dfs = [
        affected[table] for table in affected if ORDERS in UPSTREAM_TABLES[table]
    ]
    if order_dependent_dfs and changed_ids.keys() & {PRODUCTS, ORDER_ITEMS, PAYMENTS}:
        order_ids_df = union_all(df.select(ORDERS.key) for df in order_dependent_dfs)
        orders_df = filter_by_key_ranges(sources[ORDERS], order_ids_df, ORDERS.key)
        affected[ORDERS] = materialize(
            IdSet(order_ids_df.distinct()).join(orders_df, "left_semi")
        )
    return affected


def _rows_referencing_changes(
    sources: Sources, changed_ids: FramesByTable, tables: Sequence[TableSchema]
) -> dict[TableSchema, DataFrame]:
    """Return rows whose primary or foreign key matches a changed id, scanning each table once."""
    upstreams_by_table = {
        table: [t for t in UPSTREAM_TABLES[table] if t in changed_ids]
        for table in tables
    }
    changed_tables = list(
        {
            upstream
            for upstreams in upstreams_by_table.values()
            for upstream in upstreams
        }
    )
    range_filters = run_concurrently(
        sources.spark,
        (partial(covering, changed_ids[t], t.key) for t in changed_tables),
    )
    id_sets = {upstream: IdSet(changed_ids[upstream]) for upstream in changed_tables}
    affected = {}
    for table, upstreams in upstreams_by_table.items():
        if not upstreams:
            continue
        df = candidates_df = sources[table].filter(
            any_of(range_filters[changed_tables.index(t)] for t in upstreams)
        )
        estimate_tasks = partial(tasks_for_tables, candidates_df)
        for upstream in upstreams:
            relationship = ManyToOne(
                candidates_df, upstream.key, table.key, size=estimate_tasks
            )
            df = id_sets[upstream].join(
                df, "left", relationship, mark=f"_{upstream.name}"
            )
        is_affected = any_of(F.col(f"_{upstream.name}") for upstream in upstreams)
        affected[table] = df.filter(is_affected).select(*table.columns)
    return materialize_each(affected)
