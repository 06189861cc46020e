import pytest
from pyspark.sql import functions as F

from starledger import SourceStar, Warehouse, load_warehouse
from starledger.operators import packed
from starledger.operators.frames import create_local_table
from starledger.plans.layout import FACT_PAYMENTS, FACT_SALES, FACT_TICKETS
from starledger.sources.schemas import ORDERS
from tests.scale.support import N_LINES, assert_same_rows
from tests.small_shop import WEEK
from tests.test_costs import measure_stages

IDS = [-(2**63), -65, -64, -1, 0, 1, 62, 63, 64, 2**63 - 2, 2**63 - 1, None]


def with_one_order_per_line(sources):
    """Replicate orders until their row count matches the number of order lines."""
    ids = F.array(*(F.col("order_id") + offset for offset in range(0, N_LINES, 1000)))
    return sources.replace(
        {ORDERS: sources[ORDERS].withColumn("order_id", F.explode(ids))}
    )


def test_customer_join_does_not_shuffle_orders(large, small_lookups, plain, folder):
    sources = with_one_order_per_line(large)
    with measure_stages(large.spark) as metrics:
        load_warehouse(sources, WEEK, folder, tables=[FACT_SALES.name], validate=False)
    assert metrics.shuffled < 1.7 * N_LINES

    stars = Warehouse.open(plain.spark, folder), SourceStar(
        with_one_order_per_line(plain), WEEK
    )
    assert_same_rows(
        *(star.select(FACT_SALES, *FACT_SALES.view_columns) for star in stars)
    )


@pytest.mark.parametrize("max_bytes", [10**6, 0], ids=["packed", "too large"])
def test_facts_match_with_and_without_packed_dimensions(
    large, small_lookups, plain, tmp_path, monkeypatch, max_bytes
):
    monkeypatch.setattr(packed, "MAX_PACKED_BYTES", max_bytes)
    fact_names = [FACT_SALES.name, FACT_PAYMENTS.name, FACT_TICKETS.name]
    actual = load_warehouse(large, WEEK, f"{tmp_path}/large", tables=fact_names)
    expected = load_warehouse(plain, WEEK, f"{tmp_path}/plain", tables=fact_names)
    for name in fact_names:
        assert_same_rows(actual.table(name), expected.table(name))


@pytest.mark.parametrize("distance", [127, 128, 2**15, 2**31 - 1])
def test_packed_join_matches_regular_join(spark, distance):
    values = [
        (key, i % 2 * distance - 5, None if i % 3 else -i) for i, key in enumerate(IDS)
    ]
    parent_df = create_local_table(
        spark, values[::-1], "key long, wide long, sparse int"
    )
    child_df = create_local_table(
        spark, zip([*IDS, 2, -2, 128] * 2, range(99)), "key long, id long"
    )
    assert_same_rows(
        packed.pack_parent(parent_df, "key").join(child_df),
        child_df.join(parent_df, "key"),
    )


def test_packed_join_with_empty_parent_returns_no_rows(spark):
    packed_parent = packed.pack_parent(
        create_local_table(spark, [], "id long, value long"), "id"
    )
    assert packed_parent.join(spark.range(3)).isEmpty()


@pytest.mark.parametrize(
    "values",
    [
        [(1, 1), (1, 1)],
        [(1, 0), (2, 2**31)],
        [(1, -(2**63)), (2, 2**63 - 1)],
        [(64 * i, i) for i in range(20)],
    ],
    ids=["repeated key", "distant values", "overflow", "scattered keys"],
)
def test_pack_parent_returns_none_when_parent_cannot_be_packed(
    spark, monkeypatch, values
):
    monkeypatch.setattr(packed, "MAX_PACKED_BYTES", 1000)
    assert (
        packed.pack_parent(
            create_local_table(spark, values, "key long, value long"), "key"
        )
        is None
    )
