from datetime import date

import pytest

from starledger import Calendar, DateRange
from starledger.functions.dates import date_from_key, date_key, to_date_key
from starledger.periods import GRAINS
from tests.small_shop import WEEK, day
from tests.support import collect_rows, collect_sorted


def periods(spark, calendar, grain):
    bounds = calendar.period_start(grain, "full_date"), calendar.period_end(
        grain, "full_date"
    )
    return collect_sorted(
        calendar.dates(spark).select(*bounds).toDF("first", "last").distinct()
    )


def test_periods_are_clamped_to_calendar_bounds(spark):
    assert periods(spark, WEEK, "week") == [
        (day("01-29"), day("02-02")),
        (day("02-03"), day("02-04")),
    ]
    assert periods(spark, WEEK, "month") == [
        (day("01-29"), day("01-31")),
        (day("02-01"), day("02-04")),
    ]


@pytest.mark.parametrize("grain", GRAINS)
def test_python_and_spark_period_starts_match_across_leap_year(spark, grain):
    calendar = Calendar(date(2023, 12, 31), 400)
    assert [
        start for start, _ in periods(spark, calendar, grain)
    ] == calendar.period_starts(grain)


def test_time_windows_are_relative_to_calendar_end():
    assert WEEK.trailing(3) == DateRange(day("02-02"), day("02-04"))
    assert WEEK.days_ago(1) == DateRange(day("02-03"), day("02-03"))
    assert WEEK.latest("month") == DateRange(day("02-01"), day("02-04"))


def test_large_time_windows_do_not_overflow():
    assert WEEK.trailing(2**31) == WEEK.span
    assert WEEK.days_ago(2**31).last < WEEK.start


def test_rejects_empty_calendar():
    with pytest.raises(ValueError, match="at least one day"):
        Calendar(day("01-01"), 0)


def test_date_keys_round_trip(spark):
    dates_df = (
        Calendar(date(2024, 2, 27), 320)
        .dates(spark)
        .withColumn("key", date_key("full_date"))
    )
    for full_date, key, parsed_date in collect_rows(
        dates_df.select("*", date_from_key("key"))
    ):
        assert (key, parsed_date) == (to_date_key(full_date), full_date)
