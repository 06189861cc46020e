"""Single metric queries on the small shop dataset, against the warehouse and the source tables."""

from dataclasses import replace
from functools import partial

import pytest

from starledger import (
    DEFAULT_MODEL,
    Calendar,
    MetricQuery,
    MetricQueryError,
    SourceStar,
    run_metric_query,
)
from starledger.session import run_concurrently
from starledger.sources.schemas import ORDER_ITEMS, PRODUCTS
from tests.small_shop import WEEK, day, shop
from tests.support import collect_rows

FACTS_ONLY = replace(DEFAULT_MODEL, prefer_rollups=False)


def total(metric, *dimensions, **options):
    return MetricQuery(
        metric, dimensions=dimensions, aggregate_over_time=True, **options
    )


def answer(star, query, model=DEFAULT_MODEL):
    return collect_rows(run_metric_query(star, query, model))


TOTALS = {
    "new_customers": 2,
    "new_products": 3,
    "gross_revenue": 170,
    "net_revenue": 165,
    "items_sold": 10,
    "completed_orders": 4,
    "avg_order_value": 41.25,
    "payments_collected": 165,
    "refund_amount": 20,
    "ticket_count": 3,
    "open_ticket_count": 2,
}


@pytest.mark.parametrize("metric", TOTALS)
def test_rollup_and_fact_totals_match(star, metric):
    assert (
        answer(star, total(metric))
        == answer(star, total(metric), FACTS_ONLY)
        == [(TOTALS[metric],)]
    )


def test_breakdowns_sum_to_total_except_orders_by_category_or_product(warehouse):
    pairs = [
        (name, dim)
        for name, metric in DEFAULT_MODEL.metrics.items()
        for dim in metric.dimensions
    ]
    results = run_concurrently(
        warehouse.spark, (partial(answer, warehouse, total(*pair)) for pair in pairs)
    )
    assert len(pairs) == 36
    for (metric, dim), rows in zip(pairs, results, strict=True):
        double_counted = metric == "completed_orders" and dim in ("category", "product")
        assert sum(value for _, value in rows) == TOTALS[metric] + double_counted


def test_kpi_facts_include_empty_days_and_transaction_facts_omit_them(star):
    daily_query = MetricQuery("net_revenue")
    assert [value for _, value in answer(star, daily_query)] == [38, 0, 0, 57, 0, 70, 0]
    assert answer(star, daily_query, FACTS_ONLY) == [
        (day("01-29"), 38),
        (day("02-01"), 57),
        (day("02-03"), 70),
    ]


def test_time_window_filters_rollups_by_week_and_facts_by_day(star):
    assert answer(star, MetricQuery("net_revenue", "week")) == [(165,)]
    query = MetricQuery("net_revenue", "week", trailing_days=4)
    assert (answer(star, query), answer(star, query, FACTS_ONLY)) == ([(70,)], [(127,)])


def test_time_window_without_period_start_returns_null(star):
    for metric in ("net_revenue", "avg_order_value"):
        assert answer(star, MetricQuery(metric, "week", day_offset=0)) == [(None,)]


def test_empty_input_returns_null_for_sums_and_zero_for_counts_and_avg_order_value(
    star,
):
    metrics = ("net_revenue", "ticket_count", "completed_orders", "avg_order_value")
    values = [
        answer(star, total(metric, day_offset=2), FACTS_ONLY) for metric in metrics
    ]
    assert values == [[(None,)], [(0,)], [(0,)], [(0,)]]


def test_trailing_days_takes_precedence_over_day_offset(star):
    assert answer(star, total("net_revenue", trailing_days=4, day_offset=1)) == [(127,)]


def test_column_and_sort_order_follow_requested_dimensions(star):
    result_df = run_metric_query(
        star, MetricQuery("items_sold", dimensions=("channel", "brand"), day_offset=1)
    )
    assert result_df.columns == ["kpi_date", "channel_name", "brand_name", "value"]
    assert collect_rows(result_df) == [
        (day("02-03"), "web", "acme", 3),
        (day("02-03"), "web", "zenith", 1),
    ]


def test_groups_products_by_name_and_breaks_ties_by_label(star):
    assert answer(star, total("items_sold", "product")) == [("kettle", 5), ("lamp", 5)]
    assert answer(star, total("items_sold", "product", limit=1)) == [("kettle", 5)]


def test_sorts_by_metric_only_when_limit_is_set(star):
    by_category = partial(total, "net_revenue", "category")
    assert answer(star, by_category(order_direction="desc")) == [
        ("kitchen", 50),
        ("lighting", 115),
    ]
    assert answer(star, by_category(limit=9)) == [("lighting", 115), ("kitchen", 50)]
    assert answer(star, by_category(limit=1, order_direction="asc")) == [
        ("kitchen", 50)
    ]


def test_only_kpi_facts_hide_reserved_all_label_and_zero_slices_are_retained(spark):
    extra_rows = {
        PRODUCTS: "4,2025-01-29,box,all,acme,1.00,active 5,2025-01-29,pin,gifts,acme,1.00,active",
        ORDER_ITEMS: "9,1,4,1,1.00,0 10,1,5,1,1.00,1",
    }
    star = SourceStar(shop(spark, extra_rows), WEEK)
    query = total("net_revenue", "category")
    expected = [("gifts", 0), ("kitchen", 50), ("lighting", 115)]
    assert (answer(star, query), answer(star, query, FACTS_ONLY)) == (
        expected,
        [("all", 1), *expected],
    )
    assert answer(star, total("net_revenue")) == [(166,)]


@pytest.mark.parametrize(
    ("metric", "grain", "expected"),
    [
        ("net_revenue", "week", (day("02-03"), day("01-29"), 70, 95, -25, -26.32)),
        ("net_revenue", "month", (day("02-01"), day("01-29"), 127, 38, 89, 234.21)),
        (
            "avg_order_value",
            "month",
            (day("02-01"), day("01-29"), 42.33, 38, 4.33, 11.39),
        ),
        ("refund_amount", "day", (day("02-04"), day("02-03"), 20, 0, 20, None)),
    ],
)
def test_comparison_uses_latest_period_even_if_partial(star, metric, grain, expected):
    assert answer(star, MetricQuery(metric, grain, compare_to="previous_period")) == [
        expected
    ]


def test_comparison_requires_two_periods(sources):
    three_day_star = SourceStar(sources, Calendar(WEEK.start, 3))
    with pytest.raises(MetricQueryError, match="no earlier week"):
        run_metric_query(
            three_day_star,
            MetricQuery("net_revenue", "week", compare_to="previous_period"),
        )


@pytest.mark.parametrize(
    ("kind", "changes"),
    [
        ("metric", {"metric": "Net_Revenue"}),
        ("grain", {"grain": "year", "trailing_days": 0}),
        ("dimensions", {"dimensions": ("shipment_mode",)}),
        ("window", {"trailing_days": 0}),
        ("window", {"day_offset": -1}),
        ("comparison", {"compare_to": "last_year"}),
        ("comparison", {"compare_to": "previous_period", "dimensions": ("brand",)}),
        ("comparison", {"compare_to": "previous_period", "day_offset": 0}),
        ("ranking", {"order_direction": "DESC"}),
        ("ranking", {"limit": 0}),
        ("ranking", {"order_by_metric": "items_sold"}),
        ("ranking", {"compare_to": "previous_period", "limit": 1}),
    ],
)
def test_invalid_query_raises_first_validation_error(warehouse, kind, changes):
    with pytest.raises(MetricQueryError) as exc_info:
        run_metric_query(warehouse, replace(MetricQuery("net_revenue"), **changes))
    assert exc_info.value.kind == kind
