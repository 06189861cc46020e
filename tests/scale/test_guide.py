import re
from collections import Counter

from starledger import Warehouse
from starledger.plans.layout import FACT_SALES
from starledger.warehouse.guide import join_key_distribution


def test_counts_join_keys_without_shuffling_by_table_or_column_name(
    large, loaded, capsys
):
    distribution_df = join_key_distribution(
        Warehouse.open(large.spark, loaded.folder), [FACT_SALES.name]
    )
    distribution_df.explain()
    shuffle_keys = re.findall(
        r"Exchange hashpartitioning\((.*\bkey#.*)\)", capsys.readouterr().out
    )
    assert shuffle_keys and not any(
        re.search("_table#|_column#", keys) for keys in shuffle_keys
    )

    fact_rows = loaded.table(FACT_SALES.name).collect()
    key_stats = distribution_df.collect()
    assert len(key_stats) == 9
    for row in key_stats:
        key_counts = Counter(fact_row[row.key_column] for fact_row in fact_rows)
        assert row[3:] == (len(fact_rows), len(key_counts), max(key_counts.values()))
