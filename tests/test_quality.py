"""Test that the data quality checks detect deliberately injected errors."""

from pyspark.sql import functions as F

from starledger import Warehouse
from starledger.quality import constraints, reconciliation
from starledger.quality.integrity import key_violations
from starledger.sources.schemas import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    TICKETS,
)
from tests.small_shop import WEEK, shop
from tests.support import collect_rows, collect_sorted


def publish_modified_table(warehouse, table_name, transform):
    draft = warehouse.release.draft()
    draft.replace(table_name, transform(warehouse.table(table_name)))
    return Warehouse(draft.publish())


def test_counts_nulls_in_required_columns(spark):
    sources = shop(spark, {TICKETS: "4,,,2025-02-03,billing,,open"})
    counts_df = constraints.null_counts(sources, [TICKETS])
    assert "order_id" not in {row.column_name for row in counts_df.collect()}
    failures = collect_sorted(
        counts_df.filter("NOT passed"), "column_name", "row_count", "null_count"
    )
    assert failures == [("customer_id", 4, 1), ("priority", 4, 1)]


def test_distinguishes_exact_duplicates_from_conflicts_and_ignores_null_keys(spark):
    extra_rows = """1,2025-01-29,US,consumer,active  2,2025-02-01,de,enterprise,inactive
        2,,,,  2,,,,  ,,,,  ,,,,"""
    duplicates_df = constraints.find_duplicate_keys(
        shop(spark, {CUSTOMERS: extra_rows}), [CUSTOMERS, PRODUCTS]
    )
    assert collect_sorted(duplicates_df) == [
        ("customers", 1, 2, 1),
        ("customers", 2, 4, 3),
    ]


def test_orphan_row_is_reported_once_per_foreign_key_violation(spark):
    orphans_df = constraints.find_source_orphans(
        shop(spark, {ORDER_ITEMS: "9,70,80,1,1.00,0"})
    )
    assert collect_sorted(orphans_df) == [
        ("order_items", 9, "order_id", 70),
        ("order_items", 9, "product_id", 80),
    ]


def test_total_label_is_reserved_only_in_dimensions_with_total_member(spark):
    extra_rows = {
        PRODUCTS: "4,2025-01-29,box,all,all,1.00,active 5,1970-01-01,box,all,ACME,1.00,active"
    }
    assert collect_sorted(constraints.find_invalid_labels(shop(spark, extra_rows))) == [
        ("brand", "ACME", "variant", 1),
        ("brand", "acme", "variant", 2),
        ("category", "all", "reserved", 2),
    ]


def test_dropped_and_loaded_rows_sum_to_source_row_count(sources, warehouse):
    dropped_rows = collect_sorted(constraints.find_dropped_rows(sources, WEEK))
    assert dropped_rows == [
        ("customers", 3, "date"),
        ("order_items", 8, "customer"),
        ("payments", 7, "customer"),
    ]
    loaded_counts = dict(collect_rows(warehouse.row_counts()))
    for table in warehouse.held_row_tables:
        dropped_count = sum(row[0] == table.source.name for row in dropped_rows)
        assert (
            loaded_counts[table.name] + dropped_count == sources[table.source].count()
        )


def test_order_total_is_rounded_once_before_payment_reconciliation(spark):
    extra_rows = {
        ORDERS: "8,1,1970-01-01,web,standard,completed 9,1,2025-02-03,web,standard,completed",
        ORDER_ITEMS: "9,8,1,1,0.01,0.5 10,8,1,1,0.01,0.5",
        PAYMENTS: "8,8,2025-02-03,card,0.01,paid 9,9,2025-02-03,card,2.00,paid",
    }
    assert collect_sorted(
        reconciliation.find_unbalanced_orders(shop(spark, extra_rows))
    ) == [(9, 0, 2, 1, 2)]


def test_corrupted_kpi_fact_fails_reconciliation(own_warehouse):
    inflated_value = F.when(F.col("kpi_key") == 4, F.col("kpi_value") + 1).otherwise(
        F.col("kpi_value")
    )
    corrupted_warehouse = publish_modified_table(
        own_warehouse,
        "fact_weekly_kpis",
        lambda df: df.withColumn("kpi_value", inflated_value),
    )
    assert collect_sorted(
        reconciliation.compare_grain_totals(corrupted_warehouse).filter("NOT agrees")
    ) == [("net_revenue", 165, 167, 165, False)]
    mismatches_df = reconciliation.compare_slices_to_totals(corrupted_warehouse).filter(
        "difference != 0"
    )
    assert collect_sorted(mismatches_df, "grain", "difference") == [("week", 1)] * 8


def test_counts_unique_and_foreign_key_violations(own_warehouse):
    corrupted_warehouse = publish_modified_table(
        own_warehouse, "dim_brand", lambda df: df.withColumn("brand_key", F.lit(1))
    )
    assert collect_sorted(
        key_violations(corrupted_warehouse).filter("violations > 0")
    ) == [
        ("dim_brand", "brand_key", "unique", 2, 1),
        ("dim_product", "brand_key", "resolves", 3, 1),
        ("fact_order_items", "brand_key", "resolves", 7, 1),
    ]
