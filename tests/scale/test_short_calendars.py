import pytest
from pyspark.sql import functions as F

from starledger import SourceStar, Warehouse, load_warehouse
from starledger.operators import id_sets
from starledger.plans.layout import FACT_PAYMENTS, FACT_SALES
from starledger.sources.schemas import ORDERS, PAYMENTS
from tests.scale.support import N_LINES, assert_same_rows
from tests.small_shop import WEEK
from tests.test_costs import measure_stages

ORDER_COPIES = 24


def with_long_history(sources):
    """Replicate orders to match the line count and date 90% of orders and payments a year later.

    The shifted rows are spread across the whole ID range.
    """

    def shift_dates(df, table):
        offset_days = F.when(F.col(table.key) % 10 == 0, 0).otherwise(365)
        return df.withColumn(
            table.date_column, F.date_add(table.date_column, offset_days)
        )

    ids = F.array(*(F.col("order_id") + 1000 * i for i in range(ORDER_COPIES)))
    orders_df = sources[ORDERS].withColumn("order_id", F.explode(ids))
    return sources.replace(
        {
            ORDERS: shift_dates(orders_df, ORDERS),
            PAYMENTS: shift_dates(sources[PAYMENTS], PAYMENTS),
        }
    )


@pytest.mark.parametrize(
    "fact", [FACT_SALES, FACT_PAYMENTS], ids=lambda fact: fact.name
)
def test_short_calendar_does_not_shuffle_full_history(
    large, small_lookups, plain, folder, fact
):
    with measure_stages(large.spark) as metrics:
        load_warehouse(
            with_long_history(large), WEEK, folder, tables=[fact.name], validate=False
        )
    assert metrics.shuffled < N_LINES / 2

    stars = Warehouse.open(plain.spark, folder), SourceStar(
        with_long_history(plain), WEEK
    )
    assert_same_rows(*(star.select(fact, *fact.view_columns) for star in stars))
    keys = stars[0].table(fact.name).orderBy(fact.id).select(fact.key).collect()
    assert [key for (key,) in keys] == list(range(1, len(keys) + 1))


def test_prefilter_is_skipped_when_ids_exceed_bitmap_limit(large, monkeypatch):
    monkeypatch.setattr(id_sets, "MAX_PAGES", 2)
    df = large.spark.range(5000)
    assert id_sets.IdSet(large.spark.range(0, 5000, 1024)).sift(df) is df
