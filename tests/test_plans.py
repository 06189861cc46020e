"""Check the physical plan properties that the jobs need to scale to very large tables."""

import re

import pytest
from pyspark.sql import functions as F

from starledger import MetricQuery, Sources, SourceStar, run_metric_query
from starledger.analytics import customers, sales, sketches
from starledger.operators import skew
from starledger.operators.numbering import add_row_numbers
from starledger.plans.layout import TRANSACTION_FACTS
from starledger.sources.feeds import ORDER_FEED
from tests.small_shop import WEEK
from tests.support import get_final_plan

DEFAULT_LITERALS = {"date": "DATE '2025-02-01'", "string": "'completed'"}


@pytest.fixture
def hot_star(fine_grained):
    """Skewed synthetic dataset where customer, product and order 0 each have a third of all rows."""

    def generate_table(table):
        def column_expr(column, dtype):
            if column != table.key and column.endswith("_id"):
                return f"greatest(0, pmod(hash('{column}', id), 45000) - 15000)"
            return DEFAULT_LITERALS.get(dtype, "id" if dtype == "bigint" else "0")

        exprs = (
            f"{column_expr(column, dtype)} AS {column}"
            for column, dtype in table.columns.items()
        )
        return fine_grained.range(0, 30_000, numPartitions=6).selectExpr(*exprs)

    return SourceStar(Sources(fine_grained, generate_table), WEEK)


def get_file_scans(plan):
    return [line for line in plan.splitlines() if "FileScan" in line]


def largest_partition_fraction(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("table", TRANSACTION_FACTS, ids=lambda table: table.name)
def test_all_fact_load_joins_salt_hot_keys(hot_star, counts_every_row, table):
    hot_star.spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    df = hot_star.select(table, "full_date")
    joins = re.findall(r"SortMergeJoin .*", get_final_plan(df))
    assert len(joins) == len(table.parents) + table.through_order
    assert all("_salt" in join for join in joins)
    assert df.count() == 30_000 and largest_partition_fraction(df) < 0.1


@pytest.mark.parametrize("table", TRANSACTION_FACTS, ids=lambda table: table.name)
def test_aqe_skew_join_applies_to_unsalted_keys(hot_star, table, monkeypatch):
    monkeypatch.setattr(skew, "HOT_ROWS", 100_000)
    joins = re.findall(
        r"SortMergeJoin\S*", get_final_plan(hot_star.select(table, *table.view_columns))
    )
    assert joins == ["SortMergeJoin(skew=true)"] * (
        len(table.parents) + table.through_order
    )


def test_customer_overview_salts_joins_on_hot_customer(hot_star, counts_every_row):
    plan = get_final_plan(customers.build_customer_overview(hot_star))
    joins = re.findall(r"SortMergeJoin\S* \[customer_id.*", plan)
    assert len(joins) >= 2 and all("_salt" in join for join in joins)


def test_skewed_group_with_ties_is_ranked_across_partitions(fine_grained):
    df = fine_grained.range(30_000).selectExpr(
        "id", "if(id < 10000, 0, id) AS owner", "1 AS score"
    )
    ranked_df = add_row_numbers(
        df, {"place": ["score", "id"]}, "owner", max_group_rows=1_000
    )
    assert largest_partition_fraction(ranked_df.filter("place > 0")) < 0.1


def test_feed_deduplication_uses_partial_aggregation(spark, odd_dir):
    plan = get_final_plan(
        ORDER_FEED.latest(Sources.from_folder(spark, odd_dir)[ORDER_FEED])
    )
    assert "partial_max" in plan and "Window" not in plan


def test_time_window_prunes_partitions_and_pushes_down_filters(warehouse):
    query = MetricQuery(
        "gross_revenue",
        dimensions=("brand",),
        trailing_days=2,
        aggregate_over_time=True,
    )
    fact_scan, dim_scan = get_file_scans(
        get_final_plan(run_metric_query(warehouse, query))
    )
    assert re.search(r"PartitionFilters: \[[^]]*month_key#\d+ >= 202502", fact_scan)
    assert "GreaterThanOrEqual(order_date_key,20250203)" in fact_scan
    assert "EqualTo(order_status,completed)" in fact_scan
    assert "net_revenue" not in fact_scan and "brand_name" in dim_scan


def test_time_window_on_sources_pushes_key_range_to_order_items_scan(
    fine_grained, odd_dir
):
    plan = get_final_plan(
        sales.get_top_brands(SourceStar.from_folder(fine_grained, odd_dir))
    )
    (order_items_scan,) = (
        scan for scan in get_file_scans(plan) if "order_items" in scan
    )
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(order_id,-?\d+\)", order_items_scan
    )


def test_order_items_are_aggregated_before_product_join(fine_grained, odd_dir):
    query = MetricQuery("items_sold", dimensions=("product",), aggregate_over_time=True)
    plan = get_final_plan(
        run_metric_query(SourceStar.from_folder(fine_grained, odd_dir), query)
    )
    assert re.search(
        r"(?s)Join \[named_product_id.*HashAggregate\(keys=\[named_product_id", plan
    )
    assert sum("products.parquet" in scan for scan in get_file_scans(plan)) == 1


def test_query_reads_kpi_fact_only_when_covered_by_rollup(warehouse):
    def get_input_tables(query):
        files = run_metric_query(warehouse, query).inputFiles()
        return {re.search(r"/(\w+)/write=", file).group(1) for file in files}

    assert get_input_tables(MetricQuery("avg_order_value", "week")) == {
        "fact_weekly_kpis"
    }
    assert get_input_tables(MetricQuery("net_revenue", dimensions=("country",))) == {
        "fact_daily_kpis",
        "dim_country",
    }
    assert get_input_tables(MetricQuery("items_sold", dimensions=("country",))) == {
        "fact_order_items",
        "dim_country",
    }


def test_limits_are_applied_before_shuffle(star):
    top_n_query = MetricQuery("items_sold", dimensions=("product",), limit=3)
    assert "TakeOrderedAndProject" in get_final_plan(
        run_metric_query(star, top_n_query)
    )
    assert re.search(
        r"WindowGroupLimit .*Partial",
        get_final_plan(sales.get_monthly_top_products_by_category(star)),
    )


@pytest.mark.parametrize(
    "analysis",
    [sales.compute_breakdowns, sales.build_monthly_cube, sales.compute_monthly_growth],
)
def test_breakdowns_share_scans_and_avoid_python_udfs_and_cross_joins(
    spark, odd_dir, analysis
):
    plan = get_final_plan(analysis(SourceStar.from_folder(spark, odd_dir)))
    assert len(get_file_scans(plan)) == 4
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


def test_warehouse_buyer_sketches_do_not_scan_customer_dimension(warehouse):
    assert not any(
        "dim_customer" in file
        for file in sketches.estimate_trailing_buyers(warehouse).inputFiles()
    )
