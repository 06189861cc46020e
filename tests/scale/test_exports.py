from starledger.sources.schemas import ORDER_ITEMS
from starledger.storage.releases import Release
from starledger.warehouse.corrections import DELIVERED_TABLES, apply_corrections
from tests.scale.support import N_LINES
from tests.test_costs import measure_stages


def test_deduplicates_delivered_rows_without_shuffling_source_table(large, folder):
    existing_df = large[ORDER_ITEMS].filter("order_item_id < 0")
    new_df = existing_df.withColumn("order_item_id", existing_df.order_item_id + 1)
    draft = Release.open(large.spark, folder).draft()
    draft.replace(DELIVERED_TABLES[ORDER_ITEMS], existing_df.union(new_df))
    with measure_stages(large.spark) as metrics:
        assert (
            apply_corrections(large, draft)[ORDER_ITEMS].count()
            == N_LINES + new_df.count()
        )
    assert metrics.shuffled < N_LINES / 10
