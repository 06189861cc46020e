"""Helpers for dates and ``yyyymmdd`` integer date keys."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_literal(day: date) -> Column:
    """Return a date literal that is independent of time zone settings."""
    return F.expr(f"DATE '{day.isoformat()}'")


def to_date_key(day: date) -> int:
    """Convert a Python date to a ``yyyymmdd`` key."""
    return day.year * 10_000 + day.month * 100 + day.day


def date_key(day: str) -> Column:
    """Convert the date column ``day`` to a ``yyyymmdd`` key."""
    return F.year(day) * 10_000 + F.month(day) * 100 + F.dayofmonth(day)


def date_from_key(key_col: str) -> Column:
    """Convert the ``yyyymmdd`` key in ``key_col`` to a date."""
    return F.expr(
        f"make_date({key_col} div 10000, {key_col} div 100 % 100, {key_col} % 100)"
    )


def is_in_keys(key_col: str, keys: Collection[int]) -> Column:
    """Check whether ``key_col`` is in ``keys``. Much faster to build than ``isin``."""
    return (
        F.expr(f"{key_col} IN ({', '.join(map(str, sorted(keys)))})")
        if keys
        else F.lit(False)
    )


def date_parts(day: str) -> dict[str, Column]:
    """Extract ``year``, ``month`` and ``day`` from the date column ``day``."""
    return {"year": F.year(day), "month": F.month(day), "day": F.dayofmonth(day)}


def month_key(key_col: Column) -> Column:
    """Truncate a ``yyyymmdd`` key to ``yyyymm``."""
    return (key_col / 100).cast("int")


def calendar_months_between(end_col: str, start_col: str) -> Column:
    """Count calendar months from ``start_col`` to ``end_col``, ignoring the day of the month."""
    return (
        (F.year(end_col) - F.year(start_col)) * 12
        + F.month(end_col)
        - F.month(start_col)
    )
