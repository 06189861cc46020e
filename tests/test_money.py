from decimal import Decimal
from fractions import Fraction

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from starledger.functions.money import delta_columns, line_revenue, rounded_ratio
from starledger.operators.frames import create_local_table
from tests.support import collect_rows

DECIMAL_PAIR_SCHEMA = "a decimal(38,6), b decimal(38,6)"
amounts = st.decimals(-(10**18), 10**18, places=6)


def exact_ratio(dividend: Decimal, divisor: Decimal, places: int) -> Fraction | None:
    if divisor == 0:
        return None
    ratio = Fraction(dividend) / Fraction(divisor)
    magnitude = Fraction(int(abs(ratio) * 10**places + Fraction(1, 2)), 10**places)
    return magnitude if ratio >= 0 else -magnitude


@pytest.mark.parametrize("places", [2, 6])
@settings(max_examples=15, deadline=None, database=None, derandomize=True)
@given(pairs=st.lists(st.tuples(amounts, amounts), min_size=20, max_size=40))
@example(
    pairs=[
        (Decimal("49.996"), 10_000),
        (1, 200),
        (-1, 200),
        (1, -200),
        (1, 2_000_000),
        (5, 0),
    ]
)
def test_ratio_rounds_half_away_from_zero_without_double_rounding(spark, places, pairs):
    ratios_df = create_local_table(spark, pairs, DECIMAL_PAIR_SCHEMA).select(
        rounded_ratio(F.col("a"), F.col("b"), places)
    )
    assert collect_rows(ratios_df) == [(exact_ratio(a, b, places),) for a, b in pairs]


def test_line_revenue_preserves_precision_for_extreme_prices_and_rates(spark):
    order_items_df = create_local_table(
        spark,
        [
            (10**15, Decimal("9999999999.99"), Decimal("0.0001")),
            (-3, Decimal("0.01"), Decimal("1.2501")),
        ],
        "quantity bigint, unit_price decimal(12,2), discount_rate decimal(5,4)",
    )
    assert collect_rows(order_items_df.select(*line_revenue().values())) == [
        (999999999999 * 10**13, 999999999999 * 9999 * 10**9),
        (Decimal("-0.03"), Decimal("0.007503")),
    ]


def test_deltas_are_computed_from_rounded_values(spark):
    pairs_df = create_local_table(
        spark,
        [(Decimal("2.005"), Decimal("1.004")), (3, Decimal("0.004"))],
        DECIMAL_PAIR_SCHEMA,
    )
    assert collect_rows(pairs_df.select(*delta_columns(F.col("a"), F.col("b")))) == [
        (2.01, 1.0, 1.01, 101.0),
        (3.0, 0.0, 3.0, None),
    ]
