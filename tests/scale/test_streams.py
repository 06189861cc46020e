from starledger import SourceStar
from starledger.sources.feeds import ORDER_FEED
from starledger.streaming.totals import DailySales
from tests.scale.support import N_LINES, ROWS_PER_TEST_TASK, assert_same_rows
from tests.small_shop import WEEK, delivery


def test_daily_sales_aggregates_history_in_bounded_partitions(large, plain, tmp_path):
    results = []
    for name, sources in {"plain": plain, "large": large}.items():
        job = DailySales(SourceStar(sources, WEEK), str(tmp_path / name))
        job.process(
            delivery(job.spark, ORDER_FEED, "1@1:1,7,2025-02-03,web,parcel,completed"),
            0,
        )
        results.append(job.result())
    assert_same_rows(*results)
    assert (
        job.reference_tables()["order_totals"].rdd.getNumPartitions()
        >= N_LINES / ROWS_PER_TEST_TASK
    )
