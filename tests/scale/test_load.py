import pytest

from starledger import SourceStar, Warehouse, load_warehouse
from starledger.operators import id_sets
from starledger.operators.frames import create_local_table
from starledger.operators.in_place import TASK_COLUMN, colocated_join
from starledger.plans.layout import FACT_SALES
from tests.scale.support import N_LINES, assert_same_rows
from tests.small_shop import WEEK
from tests.test_costs import measure_stages

BOUNDARY_KEYS = [-(2**63), -1025, -1024, -1, 0, 63, 64, 1023, 1024, 2**63 - 1, None]


def test_load_shuffles_each_order_item_once(large, small_lookups, plain, folder):
    with measure_stages(large.spark) as metrics:
        load_warehouse(large, WEEK, folder, tables=[FACT_SALES.name], validate=False)
    assert metrics.shuffled < 1.7 * N_LINES

    star_schemas = Warehouse.open(plain.spark, folder), SourceStar(plain, WEEK)
    assert_same_rows(
        *(star.select(FACT_SALES, *FACT_SALES.view_columns) for star in star_schemas)
    )
    keys = (
        star_schemas[0]
        .table(FACT_SALES.name)
        .orderBy(FACT_SALES.id)
        .select(FACT_SALES.key)
        .collect()
    )
    assert [key for (key,) in keys] == list(range(1, len(keys) + 1))


@pytest.mark.parametrize(
    ("members", "max_pages"),
    [(BOUNDARY_KEYS[::2], 10), (BOUNDARY_KEYS[1::2] * 2, 10), (BOUNDARY_KEYS[1::2], 2)],
    ids=["unique", "repeated", "too many pages"],
)
def test_id_set_join_matches_standard_join(large, monkeypatch, members, max_pages):
    monkeypatch.setattr(id_sets, "MAX_PAGES", max_pages)
    left_df = create_local_table(
        large.spark, zip(BOUNDARY_KEYS * 2, range(99)), "key long, id long"
    )
    ids_df = create_local_table(large.spark, zip(members), "key long")
    id_set = id_sets.IdSet(ids_df)
    for how in ("inner", "left", "left_semi", "left_anti"):
        assert_same_rows(id_set.join(left_df, how), left_df.join(ids_df, "key", how))


def test_colocated_join_matches_standard_join(large):
    child_rows = [(key, i % 3) for i, key in enumerate(BOUNDARY_KEYS * 2)]
    child_df = create_local_table(
        large.spark, child_rows, f"key long, {TASK_COLUMN} int"
    )
    parent_df = create_local_table(
        large.spark, zip([*BOUNDARY_KEYS[::2], 0, 7], range(99)), "key long, value long"
    )
    assert_same_rows(
        colocated_join(child_df, 3, {"key": parent_df}), child_df.join(parent_df, "key")
    )
