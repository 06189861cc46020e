import pytest

from starledger.operators import id_sets
from starledger.operators.frames import create_local_table
from starledger.operators.in_place import TASK_COLUMN, colocated_join
from tests.scale.support import assert_same_rows
from tests.test_costs import measure_stages

N_ROWS = 10_000


@pytest.mark.parametrize(
    ("max_pages", "shuffles"),
    [(100, 2), (12, 3), (1, 3)],
    ids=["fits", "pages", "words"],
)
def test_shuffles_parents_once_when_keys_fit_in_bitmaps(
    large, monkeypatch, max_pages, shuffles
):
    monkeypatch.setattr(id_sets, "MAX_PAGES", max_pages)
    ids_df = large.spark.range(0, N_ROWS, numPartitions=2)
    child_df = ids_df.selectExpr(
        "nullif(id - 5000 + id % 7, 9) AS key", f"int(id div 2500) AS {TASK_COLUMN}"
    )
    parent_df = ids_df.selectExpr("id - 5000 AS key", "id AS value")
    with measure_stages(large.spark) as metrics:
        joined_df = colocated_join(child_df, 4, {"key": parent_df})
        joined_df.collect()
    assert round(metrics.shuffled / N_ROWS) == shuffles
    assert_same_rows(joined_df, child_df.join(parent_df, "key"))


def test_few_late_arriving_rows_do_not_shuffle_all_parents_twice(large, monkeypatch):
    """One row in 50 references an arbitrary parent, so every task has a key in every bitmap page."""
    monkeypatch.setattr(id_sets, "MAX_PAGES", 30)
    ids_df = large.spark.range(0, N_ROWS, numPartitions=2)
    key_expr = f"if(id % 50 = 0, pmod(hash(id), {N_ROWS}), id) - 5000 AS key"
    child_df = ids_df.selectExpr(key_expr, f"int(id div 2500) AS {TASK_COLUMN}")
    parent_df = ids_df.selectExpr("id - 5000 AS key", "id AS value")
    with measure_stages(large.spark) as metrics:
        joined_df = colocated_join(child_df, 4, {"key": parent_df})
        joined_df.collect()
    assert metrics.shuffled < 2.1 * N_ROWS
    assert_same_rows(joined_df, child_df.join(parent_df, "key"))


@pytest.mark.parametrize(
    "max_pages", [1, 6, 9, 18], ids=["none", "sieve", "some", "all"]
)
def test_join_result_is_independent_of_broadcast_page_limit(
    large, monkeypatch, max_pages
):
    monkeypatch.setattr(id_sets, "MAX_PAGES", max_pages)
    keys = [-(2**63), -1025, -1024, -1, 0, 63, 64, 1023, 1024, 2**63 - 1, None]
    child_rows = [(key, task) for task in range(3) for key in keys[task:] * 2]
    child_df = create_local_table(
        large.spark, child_rows, f"key long, {TASK_COLUMN} int"
    )
    parent_df = create_local_table(
        large.spark, enumerate([*keys, *keys[::2], 7]), "value long, key long"
    )
    parent_df = parent_df.filter("value != 5")
    assert_same_rows(
        colocated_join(child_df, 3, {"key": parent_df}), child_df.join(parent_df, "key")
    )


def test_null_join_keys_do_not_match(large):
    child_df = create_local_table(
        large.spark, [(None, 0)], f"id long, {TASK_COLUMN} int"
    )
    assert colocated_join(child_df, 2, {"id": large.spark.range(9)}).isEmpty()
