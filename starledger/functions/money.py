"""Exact money arithmetic.

Amounts stay decimal until the last step, so results do not depend on the order in which
partitions are aggregated. Rounding is half-up (ties round away from zero).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_DECIMAL = "decimal(38,6)"
CENTS_DECIMAL = "decimal(38,2)"


def line_revenue() -> dict[str, Column]:
    """Return unrounded ``gross_revenue`` and ``net_revenue`` expressions for an order line."""
    gross = F.col("quantity") * F.col("unit_price")
    net = gross * (1 - F.col("discount_rate"))
    return {
        "gross_revenue": gross.cast(EXACT_DECIMAL),
        "net_revenue": net.cast(EXACT_DECIMAL),
    }


def to_report_amount(amount: Column | str) -> Column:
    """Round an exact amount to two decimal places and cast it to double for reporting."""
    return F.round(amount, 2).cast("double")


def coalesce_zero(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0))


def rounded_ratio(dividend: Column, divisor: Column, scale: int) -> Column:
    """Divide and round once to ``scale`` decimal places (at most six); null for a zero divisor.

    Spark's decimal division already rounds to six places. Double rounding would turn 0.0049996
    into 0.01, so the quotient is computed using an exact remainder instead.
    """
    dividend = dividend.cast(EXACT_DECIMAL)
    divisor = divisor.cast(EXACT_DECIMAL)
    scale_factor = 10**scale
    denominator = F.abs(divisor) * 2
    numerator = F.abs(dividend) * (2 * scale_factor) + F.abs(divisor)
    magnitude = (
        F.try_divide(numerator - F.try_mod(numerator, denominator), denominator)
        / scale_factor
    )
    return magnitude * F.when((dividend < 0) == (divisor < 0), 1).otherwise(-1)


def delta_columns(current: Column, previous: Column) -> list[Column]:
    """Build the ``current_value``, ``previous_value``, ``delta_value`` and ``delta_pct`` columns.

    Both amounts are rounded to cents first, so the reported values reconcile. The percentage is
    null when the previous value is 0.
    """
    current = F.round(current, 2)
    previous = F.round(previous, 2)
    delta = current - previous
    columns = {
        "current_value": current,
        "previous_value": previous,
        "delta_value": delta,
        "delta_pct": rounded_ratio(delta * 100, previous, 2),
    }
    return [column.cast("double").alias(name) for name, column in columns.items()]
