"""Fixtures that force large-scale query plans on a modestly sized retail dataset."""

from __future__ import annotations

import pytest

from starledger import Sources, load_warehouse
from starledger.operators import skew
from starledger.plans.layout import FACT_SALES
from starledger.sources.schemas import (
    CUSTOMERS,
    OPERATIONAL_TABLES,
    ORDER_ITEMS,
    ORDERS,
)
from tests.scale.support import N_LINES, ROWS_PER_TEST_TASK
from tests.small_shop import WEEK


@pytest.fixture(scope="package")
def shop_dir(spark, tmp_path_factory):
    """Write synthetic tables with a few orphaned customer, order and product references."""
    source_dir = str(tmp_path_factory.mktemp("large_shop"))
    default_exprs = {
        "date": "date_add(DATE '2025-02-01', int(id % 2))",
        "string": "'label ' || id % 3",
    }
    column_exprs = {
        "customer_id": "pmod(hash(id), 205)",
        "order_id": "pmod(hash(id, 1), 1010)",
        "product_id": "pmod(hash(id, 2), 103)",
        "order_status": "if(id % 9 = 0, 'returned', 'completed')",
        "discount_rate": "id % 4 / 8",
    }
    for table in OPERATIONAL_TABLES:
        table_exprs = column_exprs | {
            table.key: "id * 30 - 999" if table is ORDER_ITEMS else "id"
        }
        columns = (
            f"CAST({table_exprs.get(name, default_exprs.get(dtype, 'id % 7'))} AS {dtype}) AS {name}"
            for name, dtype in table.columns.items()
        )
        n_rows = {ORDER_ITEMS: N_LINES, ORDERS: 1000, CUSTOMERS: 200}.get(table, 100)
        df = spark.range(0, n_rows, numPartitions=2).selectExpr(*columns)
        df.write.parquet(f"{source_dir}/{table.name}.parquet")
    return source_dir


@pytest.fixture(scope="package")
def plain(spark, shop_dir):
    """Return the sources in the default test session, where they are planned as small tables."""
    return Sources.from_folder(spark, shop_dir)


@pytest.fixture
def large(spark, shop_dir, monkeypatch):
    """Return the sources in a session with auto-broadcast disabled and few rows per task."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", ROWS_PER_TEST_TASK, raising=False)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return Sources.from_folder(session, shop_dir)


@pytest.fixture
def small_lookups(large):
    """Allow Spark to broadcast the lookup tables, which are each under 1 KB."""
    large.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "1000")


@pytest.fixture
def loaded(plain, folder):
    return load_warehouse(plain, WEEK, folder, tables=[FACT_SALES.name])
