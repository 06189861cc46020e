"""Tests for the full load: output tables, source validation, reload, reset and resume."""

import pytest

from starledger import (
    Calendar,
    InvalidSourceError,
    NotLoadedError,
    Sources,
    Warehouse,
    WarehouseLoad,
    create_views,
    load_warehouse,
)
from starledger.plans.kpis import KPIS
from starledger.plans.layout import TABLE_NAMES
from starledger.quality.integrity import key_violations
from starledger.sources.schemas import CUSTOMERS, ORDER_ITEMS, PAYMENTS
from starledger.warehouse.writer import WarehouseWriter
from tests.small_shop import WEEK, day, shop
from tests.support import (
    assert_matches_sql,
    collect_rows,
    collect_sorted,
    collect_warehouse_tables,
)

NEW_COUNTRY = {CUSTOMERS: "0,2025-02-02,CH,consumer,active"}


def test_load_excludes_rows_outside_calendar_and_their_facts(warehouse):
    counts = dict(collect_rows(warehouse.row_counts()))
    assert set(counts) == set(TABLE_NAMES) and len(counts) == 19
    assert [counts[name] for name in ("dim_date", "dim_kpi", "dim_customer")] == [
        7,
        17,
        2,
    ]
    assert [counts[name] for name in TABLE_NAMES if name.startswith("fact")] == [
        7,
        6,
        3,
        100,
        44,
        41,
    ]


def test_lookup_keys_are_assigned_in_label_order_after_total_member(warehouse):
    assert collect_sorted(warehouse.table("dim_country")) == [
        (1, "all"),
        (2, "DE"),
        (3, "US"),
    ]
    assert collect_sorted(warehouse.table("dim_brand")) == [(1, "acme"), (2, "zenith")]
    assert warehouse.table("dim_country").columns == ["country_key", "country_code"]


def test_date_and_kpi_dimensions_are_stored(warehouse):
    assert collect_sorted(warehouse.table("dim_date"))[3] == (
        20250201,
        day("02-01"),
        2025,
        2,
        1,
    )
    kpi_names = dict(collect_sorted(warehouse.table("dim_kpi"), "kpi_key", "kpi_name"))
    assert [kpi_names[key] for key in (1, 7, 17)] == [
        "new_customers",
        "avg_order_value",
        "tickets_by_type",
    ]


def test_tables_and_denormalized_views_are_queryable_with_sql(spark, warehouse):
    create_views(warehouse)
    revenue_sql = (
        "SELECT brand_name, sum(net_revenue) FROM {} WHERE order_status = 'completed'"
    )
    for from_clause in (
        "star_sales",
        "fact_order_items JOIN dim_brand USING (brand_key)",
    ):
        brand_revenue_df = spark.sql(
            revenue_sql.format(from_clause) + " GROUP BY brand_name"
        )
        assert collect_sorted(brand_revenue_df) == [("acme", 125), ("zenith", 40)]


def test_full_load_of_edge_case_data_matches_reference_sql(odd_warehouse, odd_dir):
    for table in odd_warehouse.held_row_tables:
        assert_matches_sql(
            odd_warehouse.table(table.name), f"load_{table.name}", odd_dir
        )
    for table in odd_warehouse.held_kpi_tables:
        kpi_df = odd_warehouse.table(table.name).drop("kpi_fact_key")
        assert_matches_sql(kpi_df, table.name.replace("fact", "load"), odd_dir)
    assert key_violations(odd_warehouse).filter("violations > 0").isEmpty()


@pytest.mark.parametrize(
    ("more", "complaint"),
    [
        ({ORDER_ITEMS: "8,1,1,1,1.00,0"}, "order_items: 1 rows repeat a primary key"),
        (
            {PAYMENTS: "8,1,2025-01-29,,1.00,paid"},
            "payments: 1 rows lack a required value",
        ),
        (
            {CUSTOMERS: ",2025-01-29,US,consumer,active"},
            "customers: 1 rows lack a required value",
        ),
    ],
)
def test_invalid_sources_are_rejected_without_publishing(
    spark, folder, more, complaint
):
    with pytest.raises(InvalidSourceError, match=complaint):
        load_warehouse(shop(spark, more), WEEK, folder)
    assert Warehouse.open(spark, folder).release.version == 0


def test_row_counts_are_zero_before_first_load(spark, folder):
    empty_warehouse = Warehouse.open(spark, folder)
    assert dict(collect_rows(empty_warehouse.row_counts())) == dict.fromkeys(
        TABLE_NAMES, 0
    )
    with pytest.raises(NotLoadedError):
        empty_warehouse.table("dim_date")


def test_reload_is_idempotent_regardless_of_partitioning(fine_grained, own_warehouse):
    reloaded = load_warehouse(shop(fine_grained), WEEK, own_warehouse.folder)
    assert reloaded.release.version == 2
    assert collect_warehouse_tables(reloaded) == collect_warehouse_tables(own_warehouse)


def test_reload_preserves_lookup_keys_and_rebuilds_existing_tables(
    spark, own_warehouse
):
    reloaded = load_warehouse(
        shop(spark, NEW_COUNTRY), WEEK, own_warehouse.folder, tables=["dim_customer"]
    )
    assert collect_sorted(reloaded.table("dim_country")) == [
        (1, "all"),
        (2, "DE"),
        (3, "US"),
        (4, "CH"),
    ]
    assert collect_sorted(
        reloaded.table("dim_customer"), "customer_key", "customer_id"
    ) == [
        (1, 0),
        (2, 1),
        (3, 2),
    ]
    assert collect_sorted(reloaded.table("fact_support_tickets"), "customer_key") == [
        (2,),
        (2,),
        (3,),
    ]


def test_reset_reassigns_lookup_keys_and_allows_shorter_calendar(spark, own_warehouse):
    rebuilt = load_warehouse(
        shop(spark, NEW_COUNTRY),
        Calendar(WEEK.start, 2),
        own_warehouse.folder,
        reset=True,
    )
    assert collect_sorted(rebuilt.table("dim_country")) == [
        (1, "all"),
        (2, "CH"),
        (3, "DE"),
        (4, "US"),
    ]
    assert rebuilt.table("dim_date").count() == 2
    assert set(rebuilt.release.tables) == set(TABLE_NAMES)


def test_failed_load_resumes_from_completed_stages(
    spark, sources, warehouse, folder, monkeypatch
):
    def simulate_failure(*_):
        raise OSError("lost the cluster")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(WarehouseWriter, "write_kpis", simulate_failure)
        load_warehouse(sources, WEEK, folder, run_id="night/1")
    assert Warehouse.open(spark, folder).release.version == 0

    monkeypatch.setattr(WarehouseWriter, "replace_rows", simulate_failure)
    resumed = load_warehouse(sources, WEEK, folder, run_id="night/1")
    assert collect_warehouse_tables(resumed) == collect_warehouse_tables(warehouse)


def test_checkpoints_from_different_calendar_are_not_reused(sources, folder):
    options = {"tables": ["dim_customer"], "run_id": "night"}
    WarehouseLoad(sources, Calendar(WEEK.start, 1), folder, **options).run_through(
        "entities"
    )
    assert (
        load_warehouse(sources, WEEK, folder, **options).table("dim_customer").count()
        == 2
    )


def test_partial_load_reads_only_required_sources_and_reports_missing_data(
    spark, sources, folder
):
    tables_read = set()
    tracked_sources = Sources(
        spark, lambda table: tables_read.add(table.name) or sources[table]
    )
    partial_warehouse = load_warehouse(
        tracked_sources,
        WEEK,
        folder,
        tables=["fact_daily_kpis"],
        kpis=[KPIS["tickets_by_type"]],
    )
    assert tables_read == {"support_tickets", "customers"}
    with pytest.raises(NotLoadedError, match="net_revenue"):
        partial_warehouse.kpis("day", [KPIS["net_revenue"]])
    with pytest.raises(ValueError, match="fact_returns"):
        load_warehouse(sources, WEEK, folder, tables=["fact_returns"])
