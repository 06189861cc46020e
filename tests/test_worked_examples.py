"""Tests against hand-calculated results for the small shop dataset.

The sales lines are: on 29 January, 2 kettles for 20 and a lamp for 18 to customer 1; on 1 February,
3 lamps for 57 to customer 2; on 3 February, a zenith lamp for 40 to customer 2, and 3 kettles for
30 to customer 1. Customer 1 also returned a lamp for 20 that day.
"""

import json

from starledger import JobInputs, SemanticModel, SourceStar, create_views, merge_feeds
from starledger.analytics import customers, history, sales, support
from starledger.metrics.jobs import EXAMPLE_MODEL, custom_metrics, describe_metrics
from starledger.plans.layout import FACT_TICKETS, TABLE_NAMES
from starledger.sources.feeds import CUSTOMER_FEED, TICKET_FEED
from starledger.sources.schemas import CUSTOMERS, METRIC_REQUESTS
from starledger.warehouse.guide import EXAMPLE_QUERIES, render_sql_guide
from starledger.warehouse.inspection import rows_with_origin
from tests.small_shop import WEEK, day, delivery
from tests.support import collect_sorted, write_tables

JANUARY, FEBRUARY = day("01-01"), day("02-01")


def test_signup_cohorts(star):
    assert collect_sorted(customers.compute_cohort_metrics(star)) == [
        (JANUARY, 0, 1, 1, 38, 1.0),
        (JANUARY, 1, 1, 1, 30, 1.0),
        (FEBRUARY, 0, 1, 1, 97, 1.0),
    ]


def test_monthly_growth(star):
    assert collect_sorted(
        sales.compute_monthly_growth(star)
        .filter("dimension = 'brand'")
        .drop("dimension")
    ) == [
        ("acme", JANUARY, 38.0, None, None, None),
        ("acme", FEBRUARY, 87.0, 38.0, 49.0, 128.95),
        ("zenith", JANUARY, 0.0, None, None, None),
        ("zenith", FEBRUARY, 40.0, 0.0, 40.0, None),
    ]


def test_return_rates(star):
    assert collect_sorted(sales.brand_returns(star)) == [
        (JANUARY, "acme", 1, 0, 0, 0.0),
        (FEBRUARY, "acme", 2, 1, 20, 1 / 3),
        (FEBRUARY, "zenith", 1, 0, 0, 0.0),
    ]


def test_customer_overview(star):
    assert collect_sorted(customers.build_customer_overview(star)) == [
        (1, 2, 68, day("02-03"), 68, 20, 2, 1),
        (2, 2, 97, day("02-03"), 97, 0, 1, 1),
    ]


def test_ticket_summary_by_shipment_mode(sources):
    assert collect_sorted(
        support.summarize_tickets_by_shipment_mode(SourceStar(sources, WEEK))
    ) == [
        ("express", "web", 1, 0, 0, None),
        ("pickup", "web", 1, 0, 0, None),
        ("standard", "partner", 1, 0, 0, None),
        ("standard", "sales", 1, 1, 1, 0.0),
        ("standard", "web", 2, 1, 1, 1.0),
    ]


def test_support_breakdowns(star):
    assert collect_sorted(
        support.breakdowns(star).filter("dimension IN ('country', 'priority')")
    ) == [
        ("open_ticket_count", "country", "DE", 1),
        ("open_ticket_count", "country", "US", 1),
        ("open_ticket_count", "priority", "low", 1),
        ("open_ticket_count", "priority", "medium", 1),
        ("ticket_count", "country", "DE", 1),
        ("ticket_count", "country", "US", 2),
        ("ticket_count", "priority", "high", 1),
        ("ticket_count", "priority", "low", 1),
        ("ticket_count", "priority", "medium", 1),
    ]


def test_sales_breakdowns(star):
    assert collect_sorted(
        sales.compute_breakdowns(star).filter("dimension IN ('channel', 'product')")
    ) == [
        ("channel", "partner", 60, 57, 3, 1),
        ("channel", "web", 110, 108, 7, 3),
        ("product", "kettle", 50, 50, 5, 2),
        ("product", "lamp", 120, 115, 5, 3),
    ]


def test_category_discounts(star):
    rows = collect_sorted(sales.category_discounts(star))
    discounts = [
        (category, round(avg_discount, 9), n_lines)
        for category, avg_discount, n_lines in rows
    ]
    assert discounts == [("kitchen", 0, 2), ("lighting", 0.05, 3)]


def test_monthly_top_products_by_category(star):
    assert collect_sorted(sales.get_monthly_top_products_by_category(star)) == [
        (JANUARY, "kitchen", 1, "kettle", 2),
        (JANUARY, "lighting", 1, "lamp", 1),
        (FEBRUARY, "kitchen", 1, "kettle", 3),
        (FEBRUARY, "lighting", 1, "lamp", 4),
    ]


def test_merged_tickets(spark, sources, own_warehouse):
    feed_text = """1@2:2,2,,2025-02-03,billing,urgent,solved 2@1:2,2,,2025-02-03,billing,low,waiting
        3@1:3,1,6,2099-12-31,return,medium,open 4@1:4,1,,2025-02-04,other,low,open
        5@1:5,3,,2025-02-04,other,low,open 6@1:1,1,1,2025-01-30,delivery,,open"""
    merged = merge_feeds(
        own_warehouse, sources, {TICKET_FEED: delivery(spark, TICKET_FEED, feed_text)}
    )
    assert collect_sorted(rows_with_origin(merged, FACT_TICKETS, TICKET_FEED)) == [
        (1, 1, 1, day("01-30"), "delivery", "high", "solved", False),
        (2, 2, None, day("02-03"), "billing", "urgent", "solved", True),
        (4, 1, None, day("02-04"), "other", "low", "open", True),
    ]


def test_customer_history_attributes_sales_to_version_effective_on_order_date(
    spark, sources
):
    # Hours are offsets from 5 February: -200 is before all orders, and -25 is late on 3 February.
    feed_text = """1@-200:1,2025-01-29,US,consumer,active 2@-25:1,2025-01-29,FR,consumer,active
        3@-25:1,2025-01-29,CH,consumer,active 4@1:1,2025-01-29,US,consumer,active
        5@1:9,2025-02-05,AT,consumer,active 6@2:2,2025-02-01,,enterprise,active"""
    versions_df = history.build_customer_versions(
        sources[CUSTOMERS], delivery(spark, CUSTOMER_FEED, feed_text)
    )
    version_sales_df = history.add_sales_per_version(
        versions_df, SourceStar(sources, WEEK)
    )
    assert collect_sorted(
        version_sales_df, "customer_id", "version", "country", "net_revenue"
    ) == [
        (1, 1, "US", 38),
        (1, 2, "CH", 30),
        (1, 3, "US", 0),
        (2, 1, "DE", 97),
        (3, 1, "US", 50),
        (9, 1, "AT", 0),
    ]


def test_describe_metrics_returns_descriptions_and_request_counts(spark, tmp_path):
    requested_metrics = ["new_products", "new_products", "buyers", "New_Products", None]
    requests = [
        (request_id, metric, *[None] * 9)
        for request_id, metric in enumerate(requested_metrics)
    ]
    folder = write_tables(tmp_path, {METRIC_REQUESTS: requests})
    builtin_metrics = {
        metric: details
        for metric, *details in collect_sorted(describe_metrics(spark, folder))
    }
    assert len({description for description, *_ in builtin_metrics.values()}) == 11
    grains = ["day", "month", "week"]
    assert builtin_metrics["new_products"][1:] == [
        "dim_product",
        ["brand", "category"],
        grains,
        2,
    ]
    custom_metrics_df = describe_metrics(
        spark, folder, SemanticModel.load(EXAMPLE_MODEL)
    )
    assert collect_sorted(custom_metrics_df, "metric", "description", "request_count")[
        :2
    ] == [
        ("avg_paid", "Mean size of a successful payment.", 0),
        ("buyers", "Customers with a completed order.", 1),
    ]


def test_custom_metric_is_grouped_by_all_its_dimensions(spark, warehouse, tmp_path):
    metric = {
        "table": "dim_product",
        "aggregate": "count",
        "dimensions": ["brand", "category"],
    }
    (tmp_path / "model.json").write_text(json.dumps({"metrics": {"range": metric}}))
    inputs = JobInputs(warehouse_dir=warehouse.folder)
    assert collect_sorted(custom_metrics(spark, inputs, tmp_path / "model.json")) == [
        ("range", "acme / kitchen", 1),
        ("range", "acme / lighting", 1),
        ("range", "zenith / lighting", 1),
    ]


def test_sql_guide_covers_every_table_and_example_queries_run(spark, warehouse):
    guide = render_sql_guide(warehouse)
    assert all(
        f"### {name}\n" in guide for name in (*TABLE_NAMES, "star_sales", "star_kpis")
    )
    assert "fact_weekly_kpis.week_end_date_key = dim_date.date_key" in guide
    create_views(warehouse)
    by_brand, by_week, by_method = (
        collect_sorted(spark.sql(sql)) for sql in EXAMPLE_QUERIES.values()
    )
    assert by_brand == [("acme", 125), ("zenith", 40)]
    assert [value for *_, value in by_week] == [57, 38, 40, 30]
    assert by_method == [("card", 68), ("wallet", 97)]
