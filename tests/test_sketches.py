"""Compare sketch estimates with exact results from DuckDB."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from starledger import SourceStar
from starledger.analytics import jobs, sketches
from starledger.sources.schemas import ORDER_ITEMS, PRODUCTS
from tests.small_shop import WEEK
from tests.support import query_duckdb, collect_rows, collect_sorted


@pytest.fixture(params=["sample", "odd"])
def tables(request, data_dir, odd_dir):
    return odd_dir if request.param == "odd" else str(data_dir / "sf0.1")


def assert_counts_are_close(approx_rows, exact_rows):
    approx_counts, exact_counts = (
        {row[:-1]: row[-1] for row in rows} for rows in (approx_rows, exact_rows)
    )
    assert (
        len(approx_rows) == len(exact_rows)
        and approx_counts.keys() == exact_counts.keys()
    )
    errors = [
        (abs(approx_counts[key] - count), count) for key, count in exact_counts.items()
    ]
    assert all(error <= max(0.15 * count, 3) for error, count in errors)
    assert sum(error <= max(0.05 * count, 2) for error, count in errors) >= 0.95 * len(
        errors
    )


def test_distinct_orders_from_stored_sketches(spark, tables):
    exact_rows = query_duckdb(
        tables,
        """SELECT month_start, dimension, label, count(DISTINCT order_id)
        FROM (
            UNPIVOT (SELECT *, 'all' AS total FROM sold_lines) ON brand, category, total
            INTO NAME dimension VALUE label
        )
        GROUP BY ALL""",
    )
    assert_counts_are_close(
        collect_rows(jobs.approx_completed_orders(spark, tables)), exact_rows
    )


def test_trailing_buyers(spark, tables):
    exact_rows = query_duckdb(
        tables,
        """SELECT today.dated, channel, count(DISTINCT customer_id)
        FROM calendar_days today
        JOIN (SELECT DISTINCT dated, channel, customer_id FROM sold_lines) past
            ON past.dated BETWEEN today.dated - 29 AND today.dated
        GROUP BY ALL""",
    )
    assert_counts_are_close(
        collect_rows(jobs.approx_trailing_buyers(spark, tables)), exact_rows
    )


def test_order_value_quantiles(spark, tables):
    sql = """SELECT month_start, segment, list(net::DOUBLE ORDER BY net)
        FROM sold_orders GROUP BY ALL"""
    exact_values = {
        (month, segment): values for month, segment, values in query_duckdb(tables, sql)
    }
    for month, segment, count, *estimates in collect_rows(
        jobs.approx_order_value_quantiles(spark, tables)
    ):
        values = exact_values.pop((month, segment))
        assert count == len(values) and estimates == sorted(estimates)
        for quantile, estimate in zip(
            sketches.QUANTILES.values(), estimates, strict=True
        ):
            min_rank = bisect_left(values, estimate - 0.01) + 1
            max_rank = bisect_right(values, estimate + 0.01)
            tolerance = 0.005 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )
    assert not exact_values


def assert_finds_heavy_hitters(heavy_hitters, exact_counts, one_in):
    total = sum(exact_counts.values())
    expected = {
        product for product, count in exact_counts.items() if count * one_in >= total
    }
    assert expected and expected <= {product for product, _, _ in heavy_hitters}
    for product, estimate, total_lines in heavy_hitters:
        assert total_lines == total
        assert (
            0
            <= estimate - exact_counts[product]
            <= total / (2 * one_in)
            <= exact_counts[product]
        )


def test_frequent_products(spark, tables):
    exact_counts = dict(
        query_duckdb(tables, "SELECT product_id, count(*) FROM sold_lines GROUP BY ALL")
    )
    assert_finds_heavy_hitters(
        collect_rows(jobs.approx_best_sellers(spark, tables)), exact_counts, 10_000
    )


def test_frequent_products_when_cardinality_exceeds_sketch_capacity(
    fine_grained, sources, monkeypatch
):
    monkeypatch.setattr(sketches, "MERGE_FAN_IN", 4)
    normalized_id = F.col("id") / 60_000
    order_items_df = (
        fine_grained.range(60_000)
        .select(
            "id", F.lit(1), F.floor(normalized_id**4 * 30_000), *map(F.lit, (1, 1, 0))
        )
        .toDF(*ORDER_ITEMS.columns)
    )
    attributes = map(F.lit, ("2025-01-29", "name", "category", "brand", 1, "active"))
    products_df = (
        fine_grained.range(30_000).select("id", *attributes).toDF(*PRODUCTS.columns)
    )
    star = SourceStar(
        sources.replace({ORDER_ITEMS: order_items_df, PRODUCTS: products_df}), WEEK
    )
    heavy_hitters = collect_rows(sketches.find_frequent_products(star, one_in=100))
    assert_finds_heavy_hitters(
        heavy_hitters,
        dict(collect_rows(order_items_df.groupBy("product_id").count())),
        100,
    )


@pytest.mark.parametrize(
    "estimate", [sketches.find_frequent_products, sketches.estimate_trailing_buyers]
)
def test_estimates_match_for_surrogate_keys_and_source_ids(
    spark, odd_dir, odd_warehouse, estimate
):
    assert collect_sorted(estimate(odd_warehouse)) == collect_sorted(
        estimate(SourceStar.from_folder(spark, odd_dir))
    )
