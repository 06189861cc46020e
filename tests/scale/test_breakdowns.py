from starledger import SourceStar
from starledger.analytics import sales
from tests.scale.support import assert_same_rows
from tests.small_shop import WEEK
from tests.support import get_final_plan


def test_breakdowns_shuffle_only_aggregates_after_joins(large, plain):
    totals_df = sales.compute_breakdowns(SourceStar(large, WEEK))
    assert_same_rows(totals_df, sales.compute_breakdowns(SourceStar(plain, WEEK)))
    assert (
        get_final_plan(totals_df)
        .partition("SortMergeJoin [order_id")[0]
        .count("Exchange")
        == 1
    )
