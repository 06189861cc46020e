from pyspark.sql import functions as F

from starledger import load_warehouse
from starledger.plans.layout import FACT_SALES
from starledger.sources.schemas import ORDERS
from starledger.warehouse.writer import WarehouseWriter
from tests.scale.support import assert_same_rows
from tests.small_shop import WEEK


def test_replaces_order_labels_with_surrogate_keys_before_join(plain, loaded):
    _, join_inputs = WarehouseWriter(loaded.release.draft()).loadable(FACT_SALES, plain)
    string_columns = [
        name for name, dtype in join_inputs[ORDERS.key].dtypes if dtype == "string"
    ]
    assert (
        "channel_name" not in string_columns
        and "shipment_mode_name" not in string_columns
    )
    assert {"channel_key", "shipment_mode_key"} <= set(join_inputs[ORDERS.key].columns)


def test_drops_rows_with_null_labels_without_changing_other_keys(
    plain, loaded, tmp_path
):
    has_label = F.col("order_id") % 5 != 0
    orders_df = plain[ORDERS].withColumn("channel", F.when(has_label, F.col("channel")))
    sources = plain.replace({ORDERS: orders_df})
    name = FACT_SALES.name
    unvalidated = load_warehouse(
        sources, WEEK, f"{tmp_path}/other", tables=[name], validate=False
    )
    assert_same_rows(unvalidated.table(name), loaded.table(name).filter(has_label))
