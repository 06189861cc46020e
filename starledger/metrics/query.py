"""Metric queries: a total, trend, breakdown, ranking or period comparison of one metric."""

from __future__ import annotations

import sys
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions.dates import date_literal
from starledger.functions.money import delta_columns, coalesce_zero
from starledger.metrics.model import DEFAULT_MODEL, SemanticModel
from starledger.operators.distinct import count_distinct
from starledger.operators.numbering import MAX_GROUP_ROWS, add_row_numbers
from starledger.periods import Calendar, DateRange
from starledger.plans.kpis import Kpi, terms_to_fractions, fraction_value
from starledger.plans.layout import TOTAL_LABEL
from starledger.plans.measures import Measure
from starledger.plans.star import Star

PREVIOUS_PERIOD = "previous_period"
SORT_DIRECTIONS = ("asc", "desc")


class MetricQueryError(ValueError):
    """Raised when a query fails validation. ``kind`` is the category of the failed rule."""

    def __init__(self, kind: str, message: str) -> None:
        super().__init__(message)
        self.kind = kind


@dataclass(frozen=True)
class MetricQuery:
    """A query for one metric, expressed in business terms.

    Attributes:
        metric: Name of a metric in the model.
        grain: ``day``, ``week`` or ``month``. Only day grain returns a date column; other grains
            aggregate the selected periods into one value (see ``period_series`` for trends).
        dimensions: Dimensions to group by.
        trailing_days: Filter to this many days, ending on the calendar's last day.
        day_offset: Filter to one day: 0 is the calendar's last day, 1 the day before. Ignored
            when ``trailing_days`` is set.
        aggregate_over_time: Aggregate across dates at day grain too, omitting the date column.
        compare_to: ``previous_period`` compares the latest period, even if incomplete, with the
            preceding one. Cannot be combined with dimensions, date windows or ranking.
        order_by_metric: Set to the queried metric's name to sort by value.
        order_direction: ``asc`` or ``desc``, used when sorting by value.
        limit: Maximum number of rows in the overall result. Implies sorting by value.
    """

    metric: str
    grain: str = "day"
    dimensions: tuple[str, ...] = ()
    trailing_days: int | None = None
    day_offset: int | None = None
    aggregate_over_time: bool = False
    compare_to: str | None = None
    order_by_metric: str | None = None
    order_direction: str = "desc"
    limit: int | None = None

    @property
    def is_daily(self) -> bool:
        return self.grain == "day" and not self.aggregate_over_time

    @property
    def is_ranked(self) -> bool:
        return self.order_by_metric is not None or self.limit is not None

    def window(self, calendar: Calendar) -> DateRange | None:
        if self.trailing_days is not None:
            return calendar.trailing(self.trailing_days)
        return None if self.day_offset is None else calendar.days_ago(self.day_offset)

    def stored_kpi(self, model: SemanticModel = DEFAULT_MODEL) -> Kpi | None:
        """Return the KPI that serves this query, or ``None`` if it uses the transaction facts."""
        if model.prefer_rollups or self.compare_to is not None:
            return model.stored_kpi(self.metric, self.dimensions)
        return None

    def check(
        self, model: SemanticModel = DEFAULT_MODEL, calendar: Calendar | None = None
    ) -> None:
        """Validate the query, raising ``MetricQueryError`` for the first rule it violates."""
        if self.metric not in model.metrics:
            known_metrics = ", ".join(model.metrics)
            raise MetricQueryError(
                "metric",
                f"Unknown metric {self.metric!r}; choose from {known_metrics}.",
            )
        metric = model.metrics[self.metric]
        is_comparison = self.compare_to is not None
        has_window = self.trailing_days is not None or self.day_offset is not None
        rules = (
            (
                "grain",
                self.grain not in metric.grains,
                f"grain must be among {metric.grains}",
            ),
            (
                "dimensions",
                not set(self.dimensions) <= set(metric.dimensions),
                f"dimensions must be among {metric.dimensions}",
            ),
            (
                "window",
                _is_below(self.trailing_days, 1),
                "trailing_days must be at least 1",
            ),
            (
                "window",
                _is_below(self.day_offset, 0),
                "day_offset must not be negative",
            ),
            (
                "comparison",
                is_comparison
                and (
                    self.compare_to != PREVIOUS_PERIOD or self.dimensions or has_window
                ),
                f"compare_to must be {PREVIOUS_PERIOD!r}, without dimensions or a window",
            ),
            (
                "ranking",
                self.order_direction not in SORT_DIRECTIONS,
                "order_direction is asc or desc",
            ),
            ("ranking", _is_below(self.limit, 1), "limit must be at least 1"),
            (
                "ranking",
                self.order_by_metric not in (None, self.metric),
                "order_by_metric can only name the queried metric",
            ),
            (
                "ranking",
                is_comparison and self.is_ranked,
                "a comparison cannot be ranked or limited",
            ),
            (
                "periods",
                is_comparison and calendar and not calendar.has_previous(self.grain),
                f"the calendar has no earlier {self.grain} to compare with",
            ),
        )
        for kind, is_violated, message in rules:
            if is_violated:
                raise MetricQueryError(kind, f"Query for {self.metric}: {message}.")


def _is_below(value: int | None, minimum: int) -> bool:
    return value is not None and value < minimum


def run_metric_query(
    star: Star, query: MetricQuery, model: SemanticModel = DEFAULT_MODEL
) -> DataFrame:
    """Return the result of ``query`` as a lazy DataFrame.

    The output has ``kpi_date`` for daily queries, one label column per dimension, and ``value``
    rounded to two decimal places. Rows are sorted by date and labels; ranked queries sort by value
    first. A comparison instead returns one row with both period starts, both values and the delta.

    Results depend on the source in three ways. KPI facts have a row for every period, so empty
    days appear as 0; they filter on the period start date, including or excluding whole periods;
    and they omit any label equal to ``TOTAL_LABEL``. Transaction facts have no rows for empty
    days, filter on each row's own date, and return every label.
    """
    query.check(model, star.calendar)
    if query.compare_to is not None:
        return _compare_periods(star, query, model)

    group_columns = ["kpi_date"] * query.is_daily + list(
        dict.fromkeys(model.labels(query.dimensions))
    )
    values_df = _compute_values(
        star, query, model, query.window(star.calendar), group_columns
    )
    if group_columns:
        value_order = (
            F.asc("value") if query.order_direction == "asc" else F.desc("value")
        )
        values_df = _apply_limit(
            values_df,
            [value_order, *group_columns] if query.is_ranked else group_columns,
            query.limit,
        )
    return values_df.withColumn("value", F.col("value").cast("double"))


def _apply_limit(
    df: DataFrame, ordering: Sequence[Column | str], limit: int | None
) -> DataFrame:
    """Sort and limit ``df``. Large limits use row numbers, as Spark runs a limit in one task."""
    if limit is None:
        return df.orderBy(*ordering)
    if limit <= MAX_GROUP_ROWS:
        return df.orderBy(*ordering).limit(limit)
    numbered_df = add_row_numbers(df, {"_place": ordering})
    within_limit = F.col("_place") <= min(limit, sys.maxsize)
    return numbered_df.filter(within_limit).orderBy("_place").drop("_place")


def _compute_values(
    star: Star,
    query: MetricQuery,
    model: SemanticModel,
    date_range: DateRange | None,
    group_columns: Sequence[str],
) -> DataFrame:
    """Return the exact two-decimal ``value`` per group. ``kpi_date`` is the period start date."""
    kpi = query.stored_kpi(model)
    if kpi is None:
        return _aggregate_from_facts(
            star,
            model.metrics[query.metric].measure,
            query.grain,
            date_range,
            group_columns,
        )

    kpi_df = star.kpis(query.grain, kpi.terms, date_range).withColumnRenamed(
        "period_start", "kpi_date"
    )
    if kpi.lookup:
        kpi_df = kpi_df.filter(F.col("label") != TOTAL_LABEL)
        kpi_df = kpi_df.withColumnRenamed("label", kpi.lookup.label)
    value = fraction_value(F.sum("dividend"), F.sum("divisor"), 2)
    return (
        terms_to_fractions(kpi_df, [kpi])
        .groupBy(*group_columns)
        .agg(value.alias("value"))
    )


def _aggregate_from_facts(
    star: Star,
    measure: Measure,
    grain: str,
    date_range: DateRange | None,
    group_columns: Sequence[str],
) -> DataFrame:
    table = measure.table
    distinct_column = measure.distinct_column
    labels = [column for column in group_columns if column != "kpi_date"]
    if distinct_column is None:
        # Skipped for distinct counts, which are not additive across products with the same name.
        labels = [star.stand_in(table, label) for label in labels]
    facts_df = star.select(
        table, "full_date", *labels, *measure.columns, days=date_range
    ).filter(measure.qualifies)
    facts_df = facts_df.withColumn(
        "kpi_date", star.calendar.period_start(grain, "full_date")
    )
    if distinct_column is None:
        totals_df = star.sums(
            table,
            facts_df,
            group_columns,
            {"_amount": measure.amount, "_count": measure.weight},
        )
    else:
        totals_df = count_distinct(
            facts_df,
            group_columns,
            distinct_column,
            "_count",
            {"_amount": measure.amount},
        )
    return totals_df.select(
        *group_columns, measure.value(F.col("_amount"), F.col("_count")).alias("value")
    )


def _compare_periods(star: Star, query: MetricQuery, model: SemanticModel) -> DataFrame:
    periods_df = _compute_values(
        star, query, model, star.calendar.latest(query.grain, 2), ["kpi_date"]
    )
    previous_start, current_start = map(
        date_literal, star.calendar.period_starts(query.grain)[-2:]
    )
    current_value, previous_value = (
        coalesce_zero(F.max(F.when(F.col("kpi_date") == start, F.col("value"))))
        for start in (current_start, previous_start)
    )
    return periods_df.agg(
        current_start.alias("current_period_start"),
        previous_start.alias("previous_period_start"),
        *delta_columns(current_value, previous_value),
    )
