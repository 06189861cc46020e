import pytest

from starledger import load_warehouse
from starledger.operators import skew
from starledger.plans.layout import FACT_SALES
from starledger.sources.schemas import ORDER_ITEMS
from tests.scale.support import N_LINES, assert_same_rows
from tests.small_shop import WEEK
from tests.test_costs import measure_stages

MIN_PARTITION_NUM_KEY = "spark.sql.files.minPartitionNum"


def test_load_scans_order_lines_in_bounded_partitions(
    large, small_lookups, loaded, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 200)
    path, name = f"{tmp_path}/lines", FACT_SALES.name
    large[ORDER_ITEMS].write.option("maxRecordsPerFile", 200).parquet(path)
    sources = large.replace({ORDER_ITEMS: large.spark.read.parquet(path)})
    with measure_stages(large.spark) as metrics:
        actual = load_warehouse(
            sources, WEEK, f"{tmp_path}/split", tables=[name], validate=False
        )
    n_lines, n_scan_tasks = max(metrics.shuffles)
    assert n_lines == N_LINES and n_lines / n_scan_tasks <= 1000
    assert_same_rows(actual.table(name), loaded.table(name))
    assert large.spark.conf.get(MIN_PARTITION_NUM_KEY, None) is None


@pytest.mark.parametrize("own", [None, "3"], ids=["unset", "set"])
def test_scan_partition_config_is_restored_after_failure(large, own):
    if own:
        large.spark.conf.set(MIN_PARTITION_NUM_KEY, own)
    with pytest.raises(InterruptedError), skew.scan_partitioning_for(
        large.spark, 40_000
    ):
        assert large.spark.conf.get(MIN_PARTITION_NUM_KEY) == (own or "10000")
        raise InterruptedError
    assert large.spark.conf.get(MIN_PARTITION_NUM_KEY, None) == own
