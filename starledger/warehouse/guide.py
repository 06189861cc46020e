"""Generate an ad-hoc SQL guide from the tables of a published warehouse."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.operators.frames import (
    create_local_table,
    prepend_literal_columns,
    union_all,
)
from starledger.plans.layout import (
    DIM_DATE,
    DIM_KPI,
    ENTITY_DIMENSIONS,
    KPI_TABLES,
    LOOKUPS,
)
from starledger.warehouse.reader import Warehouse
from starledger.warehouse.views import build_views

# The grain of each table and view, i.e. what one row represents.
TABLE_GRAINS = {
    DIM_DATE: "calendar day",
    DIM_KPI: "KPI",
    **{lookup.table: lookup.name.replace("_", " ") for lookup in LOOKUPS.values()},
    "dim_customer": "customer, in their current state",
    "dim_product": "product, in its current state",
    "fact_order_items": "order line of any status",
    "fact_payments": "payment, attempt or refund",
    "fact_support_tickets": "ticket",
    **{table.name: f"{grain}, KPI and slice" for grain, table in KPI_TABLES.items()},
    "star_sales": "order line of any status, with labels",
    "star_payments": "payment, attempt or refund, with labels",
    "star_support": "ticket, with labels",
    "star_kpis": "grain, period, KPI and slice, with labels",
}

SQL_PITFALLS = (
    "Revenue needs `order_status = 'completed'`. The sales fact and `star_sales` also hold"
    " cancelled, returned and pending orders.",
    "A KPI query needs one grain. `star_kpis` holds every figure by day, by week and by month.",
    "A KPI query needs one `kpi_name`, and `'all'` in every slice that it does not group by.",
    "Never sum `avg_order_value`. Divide the sum of `net_revenue` by that of `completed_orders`.",
    "Distinct orders add up over days, but not over products, brands or categories.",
)

EXAMPLE_QUERIES = {
    "Net revenue by brand over the last 30 days": """\
SELECT brand_name, sum(net_revenue) AS net_revenue
FROM star_sales
WHERE order_status = 'completed' AND full_date > (SELECT max(full_date) - 30 FROM dim_date)
GROUP BY brand_name ORDER BY net_revenue DESC""",
    "Weekly net revenue by country": """\
SELECT period_start, country_code, kpi_value
FROM star_kpis
WHERE grain = 'week' AND kpi_name = 'revenue_by_country' AND segment_name = 'all'
    AND category_name = 'all' AND channel_name = 'all'
    AND payment_method_name = 'all' AND ticket_type_name = 'all'
ORDER BY period_start, country_code""",
    "Money collected by method, straight from the fact": """\
SELECT payment_method_name, sum(payment_amount) AS collected
FROM fact_payments JOIN dim_payment_method USING (payment_method_key)
WHERE payment_status = 'paid'
GROUP BY payment_method_name ORDER BY collected DESC""",
}

_DIMENSION_BY_KEY = {
    "kpi_key": DIM_KPI,
    **{table.key: table.name for table in ENTITY_DIMENSIONS},
    **{lookup.key: lookup.table for lookup in LOOKUPS.values()},
}


class JoinPath(NamedTuple):
    fact_table: str
    dimension_table: str
    key_column: str
    dimension_key: str


def join_paths(warehouse: Warehouse, fact_tables: Iterable[str]) -> Iterator[JoinPath]:
    for fact_table in fact_tables:
        for column in warehouse.table(fact_table).columns:
            if column.endswith("date_key"):
                yield JoinPath(fact_table, DIM_DATE, column, "date_key")
            elif column in _DIMENSION_BY_KEY:
                yield JoinPath(fact_table, _DIMENSION_BY_KEY[column], column, column)


def render_sql_guide(warehouse: Warehouse) -> str:
    """Render a Markdown guide with pitfalls, table and view schemas, join paths and examples."""
    calendar = warehouse.calendar
    views = build_views(warehouse)
    parts = [
        f"# SQL on the warehouse of {calendar.start} to {calendar.end}",
        "## Traps",
    ]
    parts += [
        "\n".join(f"- {pitfall}" for pitfall in SQL_PITFALLS),
        "## Tables and views",
    ]
    for name in filter(views.__contains__, TABLE_GRAINS):
        columns = ", ".join(
            f"`{column}` {dtype}" for column, dtype in views[name].dtypes
        )
        parts.append(f"### {name}\n\nOne row per {TABLE_GRAINS[name]}: {columns}.")
    paths = join_paths(
        warehouse, (n for n in TABLE_GRAINS if n in views and n.startswith("fact_"))
    )
    parts += [
        "## Join paths",
        "\n".join("- `{0}.{2} = {1}.{3}`".format(*path) for path in paths),
    ]
    parts.append("## Worked queries")
    parts += [
        f"### {title}\n\n```sql\n{sql}\n```" for title, sql in EXAMPLE_QUERIES.items()
    ]
    return "\n\n".join(parts) + "\n"


def join_key_distribution(
    warehouse: Warehouse, fact_tables: Iterable[str]
) -> DataFrame:
    """Compute ``joined_rows``, ``members_used`` and ``busiest_rows`` for each join path.

    Each fact table is scanned once, and its keys are counted before the dimension join. A task
    may count millions of keys, so paths and dimensions are encoded as integers until aggregated.
    """
    paths = list(join_paths(warehouse, fact_tables))
    dimensions = sorted({(path.dimension_table, path.dimension_key) for path in paths})
    dimension_indices = [
        dimensions.index((path.dimension_table, path.dimension_key)) for path in paths
    ]

    def unpivot_join_keys(fact_table: str) -> DataFrame:
        key_structs = (
            F.struct(
                F.lit(index).alias("path"),
                F.col(path.key_column).cast("long").alias("key"),
            )
            for index, path in enumerate(paths)
            if path.fact_table == fact_table
        )
        return warehouse.table(fact_table).select(F.inline(F.array(*key_structs)))

    keys_df = union_all(
        map(unpivot_join_keys, sorted({path.fact_table for path in paths}))
    )
    members_df = union_all(
        prepend_literal_columns(
            warehouse.table(name).select(F.col(key).alias("key")), dimension=index
        )
        for index, (name, key) in enumerate(dimensions)
    )
    key_counts_df = keys_df.groupBy("path", "key").count()
    key_usage_df = key_counts_df.withColumn(
        "dimension", F.get(F.lit(dimension_indices), "path")
    )
    stats_df = (
        key_usage_df.join(members_df, ["dimension", "key"])
        .groupBy("path")
        .agg(
            F.sum("count").alias("joined_rows"),
            F.count("*").alias("members_used"),
            F.max("count").alias("busiest_rows"),
        )
    )
    paths_df = create_local_table(
        warehouse.spark,
        [(index, *path[:3]) for index, path in enumerate(paths)],
        "path int, fact_table string, dimension_table string, key_column string",
    )
    return paths_df.join(stats_df, "path", "left").drop("path").fillna(0)
