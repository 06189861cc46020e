"""Tests that compare built-in jobs with their reference SQL on sample and edge-case data."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from starledger.expected import jobs_with_sql, with_shared_definitions
from starledger.ready_made import get_builtin_jobs
from tests.support import (
    assert_matches_sql,
    connect_duckdb,
    query_duckdb,
    sort_rows,
    collect_sorted,
)

# Checked against exact figures, brute force or held-out data in other test modules.
JOBS_WITHOUT_SQL = {
    "answer_metric_requests",
    "approx_best_sellers",
    "approx_completed_orders",
    "approx_order_value_quantiles",
    "approx_trailing_buyers",
    "ask_question",
    "customer_value_clusters",
    "describe_metrics",
    "forecast_daily_kpis",
    "merge_all_feeds",
    "predict_order_returns",
}


@pytest.fixture(scope="module")
def comparisons(request, spark, data_dir, odd_dir):
    """Run all selected cases concurrently, since Spark overhead dominates on tables this small."""
    folders = {"sample": str(data_dir / "sf0.001"), "odd": odd_dir}

    def compare_with_sql(job: str, dataset: str) -> None:
        result_df = get_builtin_jobs()[job](spark.newSession(), folders[dataset])
        assert_matches_sql(result_df, job, folders[dataset])

    cases = [
        (item.callspec.params["job"], item.callspec.params["tables"])
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    yield {case: pool.submit(compare_with_sql, *case) for case in cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "odd"])
@pytest.mark.parametrize("job", jobs_with_sql())
def test_job_matches_reference_sql(comparisons, job, tables):
    comparisons[job, tables].result()


def test_every_job_is_tested_and_documented():
    jobs = get_builtin_jobs()
    assert set(jobs) == set(jobs_with_sql()) | JOBS_WITHOUT_SQL
    assert all(job.__doc__ for job in jobs.values())


@pytest.mark.parametrize(
    "job",
    [
        "audit_dropped_rows",
        "check_foreign_keys",
        "customer_overview",
        "linked_customer_groups",
        "merge_order_changes",
        "report_best_sellers",
        "star_sales",
        "stream_daily_sales_kpis",
        "stream_fact_order_items",
        "stream_order_payment_match",
        "top_products_per_category_month",
    ],
)
def test_salting_preserves_results(fine_grained, counts_every_row, odd_dir, job):
    fine_grained.conf.set("spark.sql.shuffle.partitions", "4")
    assert_matches_sql(get_builtin_jobs()[job](fine_grained, odd_dir), job, odd_dir)


def test_merge_all_feeds_matches_metrics_of_merged_tables(spark, odd_dir, tmp_path):
    merged_relations = {
        "customers": "merged_customers",
        "products": "products",
        "shop_orders": "merged_orders",
        "order_items": "order_items",
        "payments": "merged_payments",
        "support_tickets": "merged_tickets",
    }
    with connect_duckdb(odd_dir) as connection:
        for table_name, relation_name in merged_relations.items():
            relation = connection.sql(with_shared_definitions(f"FROM {relation_name}"))
            relation.write_parquet(str(tmp_path / f"{table_name}.parquet"))
    result_df = get_builtin_jobs()["merge_all_feeds"](spark, odd_dir)
    metrics_sql = "SELECT grain, period_start, metric, cents / 100 FROM metric_periods"
    for stage, source_dir in {
        "old": odd_dir,
        "merged": tmp_path,
        "reloaded": tmp_path,
    }.items():
        actual = collect_sorted(
            result_df, "grain", "period_start", "metric", f"{stage}_value"
        )
        assert actual == sort_rows(query_duckdb(source_dir, metrics_sql))
