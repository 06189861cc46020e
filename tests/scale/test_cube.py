import re

from starledger import SourceStar
from starledger.analytics import sales
from tests.scale.support import N_LINES, ROWS_PER_TEST_TASK, assert_same_rows
from tests.small_shop import WEEK
from tests.support import get_final_plan


def test_cube_partition_count_scales_with_row_count(large, plain):
    cube_df = sales.build_monthly_cube(SourceStar(large, WEEK))
    assert_same_rows(cube_df, sales.build_monthly_cube(SourceStar(plain, WEEK)))
    partition_counts = re.findall(
        r"hashpartitioning\((?:order|product)_id#\w+, (\d+)\)", get_final_plan(cube_df)
    )
    assert (
        partition_counts
        and min(map(int, partition_counts)) >= N_LINES / ROWS_PER_TEST_TASK
    )
