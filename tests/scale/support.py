from __future__ import annotations

from collections import Counter

N_LINES = 24_000
ROWS_PER_TEST_TASK = 3_000


def assert_same_rows(actual_df, expected_df):
    assert actual_df.dtypes == expected_df.dtypes
    row_counts = Counter(actual_df.collect())
    assert row_counts and row_counts == Counter(expected_df.collect())
