from starledger import Warehouse
from starledger.plans.layout import FACT_SALES
from tests.scale.support import N_LINES, assert_same_rows
from tests.test_costs import measure_stages


def test_sales_view_joins_large_dimensions_in_one_shuffle(loaded, large):
    columns = [
        "order_item_id",
        "customer_id",
        "customer_status",
        "product_name",
        "net_revenue",
    ]
    with measure_stages(large.spark) as planning_metrics:
        view_df = Warehouse.open(large.spark, loaded.folder).select(
            FACT_SALES, *columns
        )
    with measure_stages(large.spark) as execution_metrics:
        assert_same_rows(view_df, loaded.select(FACT_SALES, *columns))
    assert planning_metrics.stages == 0 and execution_metrics.shuffled < 1.5 * N_LINES
