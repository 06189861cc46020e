from starledger.sources.schemas import ORDER_ITEMS, ORDERS
from starledger.warehouse.impact import affected_rows
from tests.scale.support import N_LINES, assert_same_rows
from tests.test_costs import measure_stages


def test_finds_items_of_changed_orders_without_shuffling_them(large, plain):
    changed_keys = {ORDERS: large.spark.range(0, 1000, 5).toDF("order_id")}
    with measure_stages(large.spark) as metrics:
        items_df = affected_rows(large, changed_keys, [ORDERS, ORDER_ITEMS])[
            ORDER_ITEMS
        ]
    assert metrics.shuffled < N_LINES / 10
    assert_same_rows(
        items_df, plain[ORDER_ITEMS].filter("order_id % 5 = 0 AND order_id < 1000")
    )
