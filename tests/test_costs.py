"""Tests that incremental updates stay cheap as history grows and planning runs no Spark jobs."""

from __future__ import annotations

from contextlib import contextmanager
from statistics import median
from types import SimpleNamespace

import pytest

from starledger import (
    MetricQuery,
    Sources,
    SourceStar,
    Warehouse,
    create_views,
    load_warehouse,
    merge_feeds,
    run_metric_query,
)
from starledger.analytics.customers import find_linked_accounts
from starledger.plans.layout import FACT_SALES
from starledger.sources.feeds import ORDER_FEED
from starledger.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, TICKETS
from starledger.streaming.lines import SalesLines
from starledger.streaming.totals import DailySales
from tests.small_shop import WEEK, delivery

ONE_ORDER = "1@1:77,77,2025-02-02,completed,completed,completed"


@contextmanager
def measure_stages(spark):
    """Yield Spark stage metrics that are populated when the block exits.

    ``stages`` is the stage count, and ``read``, ``wrote`` and ``shuffled`` are row counts.
    ``shuffles`` lists each stage's shuffle write row count and task count.
    """
    spark_context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm

    def iter_stages_newest_first():
        spark_context.listenerBus().waitUntilEmpty()
        no_quantiles = spark.sparkContext._gateway.new_array(jvm.double, 0)
        stages = (
            spark_context.statusStore()
            .stageList(None, False, False, no_quantiles, None)
            .iterator()
        )
        while stages.hasNext():
            yield stages.next()

    metrics = SimpleNamespace(stages=0, read=0, wrote=0, shuffled=0, shuffles=[])
    last_stage_id = next(iter_stages_newest_first()).stageId()
    yield metrics
    for stage in iter_stages_newest_first():
        if stage.stageId() <= last_stage_id:
            break
        metrics.stages += 1
        metrics.read += stage.inputRecords()
        metrics.wrote += stage.outputRecords()
        metrics.shuffled += stage.shuffleWriteRecords()
        metrics.shuffles.append((stage.shuffleWriteRecords(), stage.numTasks()))


@pytest.fixture(scope="module")
def shops(spark, tmp_path_factory):
    """Write synthetic datasets at 1x and 10x scale, with product 0 on a third of order lines."""
    defaults_by_type = {
        "date": "DATE '2025-02-01'",
        "string": "'completed'",
        "bigint": "id",
    }

    def write_dataset(n_rows):
        folder = str(tmp_path_factory.mktemp("shop"))
        for table in (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS):
            exprs = {
                column: defaults_by_type.get(dtype, "0")
                for column, dtype in table.columns.items()
            }
            if table is ORDER_ITEMS:
                exprs["product_id"] = "if(id % 3 = 0, 0, id)"
            columns = (
                f"CAST({exprs[c]} AS {dtype}) AS {c}"
                for c, dtype in table.columns.items()
            )
            df = spark.range(0, n_rows, numPartitions=n_rows // 20_000).selectExpr(
                *columns
            )
            df.write.parquet(f"{folder}/{table.name}.parquet")
        return folder

    return [write_dataset(40_000), write_dataset(400_000)]


def test_single_row_micro_batch_reads_do_not_scale_with_history(spark, shops, tmp_path):
    rows_read = []
    for i, source_dir in enumerate(shops):
        job = DailySales(
            SourceStar.from_folder(spark, source_dir, WEEK), str(tmp_path / str(i))
        )
        job.process(delivery(spark, ORDER_FEED, ""), 0)
        with measure_stages(spark) as metrics:
            job.process(delivery(spark, ORDER_FEED, ONE_ORDER), 1)
        rows_read.append(metrics.read)
    assert 0 < rows_read[1] < 1.5 * rows_read[0]


def test_single_order_merge_reads_and_rewrites_fraction_of_month(spark, shops, folder):
    sources = Sources.from_folder(spark, shops[1])
    before = load_warehouse(sources, WEEK, folder, tables=[FACT_SALES.name])
    with measure_stages(spark) as metrics:
        after = merge_feeds(
            before, sources, {ORDER_FEED: delivery(spark, ORDER_FEED, ONE_ORDER)}
        )
    old_files, new_files = (
        set(warehouse.table(FACT_SALES.name).inputFiles())
        for warehouse in (before, after)
    )
    assert len(old_files - new_files) == 1 and len(old_files) > 4
    assert metrics.wrote < 70_000 and metrics.read < 250_000


def test_streaming_join_avoids_skew_on_hot_product(fine_grained, shops, folder):
    fine_grained.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    star = SourceStar.from_folder(fine_grained, shops[0], WEEK)
    job = SalesLines(star, folder)
    lines_df = star.sources[ORDER_ITEMS]
    job.process(lines_df, 0)
    joined_df = job.looked_up(
        job.published().draft(), lines_df, ORDER_ITEMS.key, "orders", "products"
    )
    counts_df = (
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    partition_sizes = [size for _, size in counts_df.collect()]
    assert sum(partition_sizes) == 40_000 and max(partition_sizes) < 3 * median(
        partition_sizes
    )
    assert len(job.result().inputFiles()) <= 40


def test_account_linking_avoids_skew_on_hot_account(fine_grained, shops):
    fine_grained.conf.set("spark.sql.adaptive.skewJoin.enabled", "false")
    # A third of the accounts have a ticket for account 0's order; the rest are linked in pairs.
    exprs = {"ticket_id": "id", "customer_id": "id"}
    exprs["order_id"] = "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id + 1 END"
    tickets_df = fine_grained.range(39_999).selectExpr(
        *(
            f"CAST({exprs.get(c, 'NULL')} AS {dtype}) AS {c}"
            for c, dtype in TICKETS.columns.items()
        )
    )
    groups_df = find_linked_accounts(
        Sources.from_folder(fine_grained, shops[0]).replace({TICKETS: tickets_df})
    )
    counts_df = (
        groups_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    partition_sizes = [size for _, size in counts_df.collect()]
    assert sum(partition_sizes) == 39_999 and max(partition_sizes) < 3 * median(
        partition_sizes
    )


def test_building_warehouse_views_and_queries_triggers_no_spark_jobs(
    fine_grained, warehouse
):
    with measure_stages(fine_grained) as metrics:
        reopened = Warehouse.open(fine_grained, warehouse.folder)
        create_views(reopened)
        query = MetricQuery("completed_orders", dimensions=("product",), day_offset=1)
        run_metric_query(reopened, query)
    assert metrics.stages == 0
