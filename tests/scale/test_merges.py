from starledger import SourceStar, Warehouse, merge_feeds
from starledger.plans.layout import FACT_SALES
from starledger.sources.feeds import ORDER_FEED
from starledger.warehouse.corrections import apply_corrections
from tests.scale.support import N_LINES, assert_same_rows
from tests.small_shop import WEEK, delivery
from tests.test_costs import measure_stages


def test_merge_does_not_shuffle_unchanged_fact_rows(
    loaded, large, small_lookups, plain
):
    template_df = delivery(
        large.spark, ORDER_FEED, "1@1:1,7,2025-02-02,web,parcel,cancelled"
    )
    orders_df = large.spark.range(0, 1010, 7).selectExpr(
        "id AS order_id", "id % 203 AS customer_id"
    )
    changes_df = template_df.drop(*orders_df.columns).crossJoin(orders_df)
    with measure_stages(large.spark) as metrics:
        merge_feeds(
            Warehouse.open(large.spark, loaded.folder), large, {ORDER_FEED: changes_df}
        )
    assert metrics.shuffled < N_LINES

    merged = Warehouse.open(plain.spark, loaded.folder)
    star_schemas = merged, SourceStar(apply_corrections(plain, merged.release), WEEK)
    assert_same_rows(
        *(star.select(FACT_SALES, *FACT_SALES.view_columns) for star in star_schemas)
    )
