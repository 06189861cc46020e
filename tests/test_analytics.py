"""Tests that analyses of a published warehouse match their jobs' results on the source tables."""

import pytest

from starledger.analytics import customers, sales, support
from starledger.reports.summary import trailing_trends
from tests.support import assert_matches_sql, collect_sorted

ANALYSES = {
    "avg_discount_by_category": sales.category_discounts,
    "customer_order_ranking": customers.rank_customer_orders,
    "customer_overview": customers.build_customer_overview,
    "monthly_slice_growth": sales.compute_monthly_growth,
    "rank_products_by_revenue": sales.rank_products,
    "return_rate_by_brand": sales.brand_returns,
    "revenue_by_shipment_mode": sales.shipment_mode_revenue,
    "sales_breakdowns": sales.compute_breakdowns,
    "sales_cube": sales.build_monthly_cube,
    "signup_cohorts": customers.compute_cohort_metrics,
    "support_breakdowns": support.breakdowns,
    "top_brand_this_month": sales.get_top_brands,
    "top_customers": customers.get_top_customers,
    "top_products_per_category_month": sales.get_monthly_top_products_by_category,
    "trailing_window_trends": trailing_trends,
}


@pytest.mark.parametrize("job", ANALYSES)
def test_warehouse_analysis_matches_reference_sql(odd_warehouse, odd_dir, job):
    assert_matches_sql(ANALYSES[job](odd_warehouse), job, odd_dir)


def test_cube_counts_distinct_orders_across_categories(star):
    january_df = sales.build_monthly_cube(star).filter(
        "month_start = '2025-01-01' AND coalesce(country_code, segment_name, channel_name) IS NULL"
    )
    assert collect_sorted(january_df, "category_name", "completed_orders") == [
        (None, 1),
        ("kitchen", 1),
        ("lighting", 1),
    ]


def test_top_n_and_trailing_window_are_configurable(star):
    assert collect_sorted(sales.shipment_mode_revenue(star, trailing_days=2)) == [
        ("pickup", 40),
        ("standard", 30),
    ]
    assert collect_sorted(sales.get_top_brands(star, count=2)) == [
        ("acme", 87),
        ("zenith", 40),
    ]
    assert collect_sorted(customers.get_top_customers(star, count=1)) == [(1, 2, 97)]
