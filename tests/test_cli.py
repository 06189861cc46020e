"""End-to-end tests of the warehouse lifecycle through the CLI."""

import pytest

from starledger.cli import main
from starledger.sources.feeds import PAYMENT_FEED
from starledger.sources.schemas import OPERATIONAL_TABLES, ORDER_ITEMS, ORDERS
from tests.small_shop import delivery, shop


@pytest.fixture
def run(spark, capsys):
    def run_cli(*args, status=0):
        assert main(args) == status
        captured = capsys.readouterr()
        return (captured.err if status else captured.out).splitlines()

    return run_cli


def test_load_append_merge_and_read(spark, sources, tmp_path, folder, run):
    tables = {table.name: sources[table] for table in OPERATIONAL_TABLES}
    tables[PAYMENT_FEED.name] = delivery(
        spark, PAYMENT_FEED, "1@1:5,5,2025-02-03,card,31.00,paid"
    )
    for name, df in tables.items():
        df.write.csv(str(tmp_path / f"{name}.csv"), header=True)
    warehouse_args = ("--warehouse", folder)
    load_args = (*warehouse_args, "--sources", str(tmp_path), "--format", "csv")

    assert run("star", *warehouse_args)[0] == "table_name=dim_brand, row_count=0"
    assert run("load", *load_args, "--start", "2025-01-29", "--days", "6") == [
        "Release 1 covers 2025-01-29 to 2025-02-03."
    ]
    assert run("append", *load_args) == ["Release 2 covers 2025-01-29 to 2025-02-04."]
    assert run("merge", "payment_feed", *load_args) == [
        "Release 3 covers 2025-01-29 to 2025-02-04."
    ]

    assert len(run("summary", *load_args)) == 23
    assert run("ask", "Payments by method yesterday", *warehouse_args)[0].endswith(
        "card, payments_collected=31.00"
    )
    assert run(
        "query", "net_revenue", "--by", "brand", "--limit", "1", *warehouse_args
    ) == ["kpi_date=2025-02-01, brand_name=acme, value=57.00"]
    assert run(
        "sql", "SELECT count(*) / 8 AS `a.b` FROM star_support", *warehouse_args
    ) == ["a.b=0.375"]


def test_user_errors_are_reported_without_traceback(warehouse, folder, run):
    assert (
        "Unknown metric"
        in run("query", "margin", "--warehouse", warehouse.folder, status=1)[0]
    )
    assert (
        "No warehouse"
        in run("ask", "week vs week revenue", "--warehouse", folder, status=1)[0]
    )


def test_builtin_job_writes_output(spark, odd_dir, folder, run):
    run("job", "top_customers", "--sources", odd_dir, "--output", folder)
    assert spark.read.parquet(folder).count() == 10


def test_job_uses_calendar_of_published_warehouse(warehouse, folder, run):
    warehouse_args = ("--warehouse", warehouse.folder)
    assert run("job", "top_brand_this_month", *warehouse_args) == [
        "brand_name=acme, net_revenue=87.0"
    ]
    assert run("job", "report_revenue_7d", *warehouse_args) == ["net_revenue=165.0"]
    assert "source tables" in run("job", "check_labels", *warehouse_args, status=1)[0]
    assert (
        "No warehouse"
        in run("job", "top_customers", "--warehouse", folder, status=1)[0]
    )


def test_job_accepts_calendar_beyond_default_range(spark, tmp_path, run):
    extra_rows = {
        ORDERS: "8,3,2027-03-01,web,drone,completed",
        ORDER_ITEMS: "9,8,1,1,7.00,0",
    }
    sources = shop(spark, extra_rows)
    for table in OPERATIONAL_TABLES:
        sources[table].write.parquet(str(tmp_path / f"{table.name}.parquet"))
    job_args = ("job", "report_revenue_7d", "--sources", str(tmp_path))
    assert run(*job_args, "--start", "2024-12-31", "--days", "792") == [
        "net_revenue=7.0"
    ]


def test_limit_above_int32_max_returns_all_rows(warehouse, run):
    def get_best_sellers(limit):
        return run(
            "ask", f"best selling products top {limit}", "--warehouse", warehouse.folder
        )

    assert (
        get_best_sellers(3_000_000_000)
        == get_best_sellers(10**30)
        == get_best_sellers(2)
    )
