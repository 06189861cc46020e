from starledger import MetricQuery, SourceStar
from starledger.metrics.batch import run_metric_queries
from starledger.metrics.cuts import GroupingSet, GroupingSetTotals
from starledger.metrics.model import DEFAULT_MODEL
from starledger.plans.layout import FACT_SALES
from tests.scale.support import assert_same_rows
from tests.small_shop import WEEK
from tests.support import get_final_plan


def test_metric_queries_return_same_results_on_large_sources(large, plain):
    queries = [
        ({}, MetricQuery("completed_orders", dimensions=("brand", "country"))),
        (
            {},
            MetricQuery(
                "completed_orders", dimensions=("channel",), aggregate_over_time=True
            ),
        ),
        ({}, MetricQuery("items_sold", dimensions=("product",), trailing_days=3)),
    ]
    results = (
        run_metric_queries(SourceStar(sources, WEEK), queries)
        for sources in (large, plain)
    )
    assert_same_rows(
        *(df.withColumn("labels", df.labels.cast("string")) for df in results)
    )


def test_order_count_reuses_join_partitioning(large):
    grouping_set = GroupingSet(("brand",))
    grouping_set.require("completed_orders", WEEK.start, WEEK.end, dated=False)
    totals_df = GroupingSetTotals(
        FACT_SALES, [grouping_set], DEFAULT_MODEL
    ).per_stretch(SourceStar(large, WEEK))
    plan_above_join = get_final_plan(totals_df).partition("SortMergeJoin [order_id")[0]
    assert plan_above_join.count("Exchange hashpartitioning") == 1
