import re
from itertools import accumulate

from starledger.operators.key_ranges import MAX_RANGES, filter_by_key_ranges


def test_filter_uses_binary_search_over_many_ranges(spark):
    keys_df = spark.range(0, MAX_RANGES * 5000, 5000)
    filtered_df = filter_by_key_ranges(
        spark.range(-9, MAX_RANGES * 5000), keys_df, "id"
    )
    assert sorted(filtered_df.collect()) == keys_df.collect()
    (condition,) = re.findall(
        "Filter .*", filtered_df._jdf.queryExecution().analyzed().toString()
    )
    midpoint_offset = condition.index(f"<= {(MAX_RANGES // 2 - 1) * 5000})")
    depths = list(accumulate({"(": 1, ")": -1}.get(char, 0) for char in condition))
    assert depths[midpoint_offset] <= 4 and max(depths) <= 2 * MAX_RANGES.bit_length()
