from starledger.quality.constraints import find_source_orphans
from tests.scale.support import N_LINES, assert_same_rows
from tests.test_costs import measure_stages


def test_finds_orphans_without_shuffling_rows(large, plain):
    with measure_stages(large.spark) as metrics:
        assert_same_rows(find_source_orphans(large), find_source_orphans(plain))
    assert metrics.shuffled < N_LINES / 100
