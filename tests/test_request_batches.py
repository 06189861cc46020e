"""Test that batched metric requests return the same results as running each individually."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest

from starledger import (
    DEFAULT_MODEL,
    Calendar,
    MetricQuery,
    MetricQueryError,
    SemanticModel,
    Sources,
    SourceStar,
    answer_requests,
    run_metric_queries,
    run_metric_query,
)
from starledger.metrics import batch, batch_values
from starledger.metrics.cuts import GroupingSet, GroupingSetTotals
from starledger.metrics.jobs import answer_metric_requests
from starledger.operators.frames import create_local_table
from starledger.plans.layout import FACT_SALES
from starledger.sources.schemas import METRIC_REQUESTS
from tests.small_shop import WEEK
from tests.support import collect_rows, collect_sorted


def answer_single_request(star, request):
    """Return a saved request's error kind or its ``(date, labels, value, *comparison)`` rows."""
    params = {
        name: value for name, value in request.asDict().items() if value is not None
    }
    del params["request_id"]
    query = MetricQuery(
        params.pop("metric", None), limit=params.pop("row_limit", None), **params
    )
    try:
        rows = collect_rows(run_metric_query(star, query))
    except MetricQueryError as error:
        return error.kind
    if query.compare_to:
        return [
            (start, [], value, prev_start, *rest)
            for start, prev_start, value, *rest in rows
        ]
    column_index = {
        name: query.is_daily + n
        for n, name in enumerate(dict.fromkeys(query.dimensions))
    }
    return [
        (
            row[0] if query.is_daily else None,
            [row[column_index[name]] for name in query.dimensions],
            row[-1],
        )
        + (None,) * 4
        for row in rows
    ]


def group_by_request(results_df):
    grouped = defaultdict(list)
    for row in results_df.orderBy("position").collect():
        if row.error:
            grouped[row.request_id] = row.error
        else:
            grouped[row.request_id].append(tuple(row[5:]))
            assert row.position == len(grouped[row.request_id])
    return dict(grouped)


@pytest.fixture(scope="module")
def requests(spark, odd_dir):
    return Sources.from_folder(spark, odd_dir)[METRIC_REQUESTS]


@pytest.fixture(scope="module")
def expected(odd_warehouse, requests):
    rows = requests.collect()
    with ThreadPoolExecutor(6) as pool:
        results = pool.map(
            lambda request: answer_single_request(odd_warehouse, request), rows
        )
    return {
        row.request_id: result
        for row, result in zip(rows, results, strict=True)
        if result
    }


def test_batch_job_matches_single_queries_on_edge_case_requests(
    spark, odd_dir, expected
):
    assert group_by_request(answer_metric_requests(spark, odd_dir)) == expected


def test_results_are_independent_of_broadcast_and_top_n_thresholds(
    odd_warehouse, requests, expected, monkeypatch
):
    monkeypatch.setattr(batch_values, "MAX_BROADCAST_DAYS", 0)
    monkeypatch.setattr(batch, "SHORTLIST", 2)
    assert group_by_request(answer_requests(odd_warehouse, requests)) == expected


def test_overlapping_windows_in_grouping_set_do_not_double_count(star):
    grouping_set = GroupingSet(("brand",))
    for days in range(1, 8):
        grouping_set.require(
            "items_sold", WEEK.trailing(days).first, WEEK.end, dated=days % 2 == 0
        )
    totals_df = GroupingSetTotals(
        FACT_SALES, [grouping_set], DEFAULT_MODEL
    ).per_stretch(star)
    assert sum(row.amount_0 for row in totals_df.collect()) == 10


def test_distinct_counts_are_not_summed_across_days(star, monkeypatch):
    monkeypatch.setattr(batch_values, "CUTS_PER_SCAN", 2)
    buyers_metric = {
        "table": FACT_SALES.name,
        "aggregate": "count_distinct",
        "column": "customer_id",
    }
    brands_metric = buyers_metric | {"column": "brand_name"}
    metrics = {
        "buyers": buyers_metric | {"dimensions": ["brand"]},
        "brands": brands_metric,
    }
    model = SemanticModel.from_dict({"metrics": metrics, "extends_default": True})
    total_query = partial(MetricQuery, aggregate_over_time=True)
    queries = [
        total_query("buyers"),
        total_query("buyers", trailing_days=3),
        total_query("buyers", dimensions=("brand",)),
        total_query("brands"),
        total_query("completed_orders", dimensions=("brand",)),
    ]
    results_df = run_metric_queries(star, [({}, query) for query in queries], model)
    values = [
        value
        for *_, value in collect_sorted(results_df, "request_id", "position", "value")
    ]
    assert values == [2, 2, 2, 1, 2, 3, 1]


def test_comparison_without_previous_period_reports_or_raises_error(spark, sources):
    three_day_star = SourceStar(sources, Calendar(WEEK.start, 3))
    request = (
        1,
        "net_revenue",
        "week",
        None,
        None,
        None,
        None,
        "previous_period",
        None,
        None,
        None,
    )
    results_df = answer_requests(
        three_day_star, create_local_table(spark, [request], METRIC_REQUESTS.ddl)
    )
    assert collect_sorted(results_df, "error", "source") == [("periods", None)]
    with pytest.raises(MetricQueryError):
        run_metric_queries(
            three_day_star,
            [({}, MetricQuery("net_revenue", "week", compare_to="previous_period"))],
        )
