"""The KPI catalogue and the aggregation of loaded rows into daily, weekly and monthly KPI values.

Each table is scanned once to compute daily values. Every KPI except average order value is
additive across days (an order has a single date), so longer periods roll up without a rescan, and
the number of Spark jobs does not depend on the length of the calendar.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions.money import EXACT_DECIMAL, coalesce_zero, rounded_ratio
from starledger.operators.distinct import count_distinct
from starledger.operators.frames import any_of, sum_by
from starledger.periods import Calendar
from starledger.plans.layout import LOOKUPS, TOTAL_LABEL, Lookup, RowTable
from starledger.plans.measures import MEASURES, Measure

STORED_PLACES = 6


@dataclass(frozen=True)
class Kpi:
    """A measure stored per period, either as a grand total or sliced by one lookup."""

    key: int
    name: str
    measure: Measure
    lookup: Lookup | None
    description: str

    @property
    def terms(self) -> list[Kpi]:
        """The additive terms of this KPI: the KPI itself, or a ratio's dividend and divisor."""
        return [KPIS[name] for name in RATIOS.get(self.name, [self.name])]


# Name, measure, slicing dimension and description of every KPI. Keys are assigned by position.
_CATALOGUE = (
    ("new_customers", "new_customers", None, "Accounts that signed up."),
    ("new_products", "new_products", None, "Products that were launched."),
    (
        "gross_revenue",
        "gross_revenue",
        None,
        "Value of completed orders before discounts.",
    ),
    ("net_revenue", "net_revenue", None, "Value of completed orders after discounts."),
    ("items_sold", "items_sold", None, "Units on completed orders."),
    (
        "completed_orders",
        "completed_orders",
        None,
        "Completed orders that have a line.",
    ),
    ("avg_order_value", "avg_order_value", None, "Net revenue per completed order."),
    ("payments_collected", "payments_collected", None, "Money received."),
    ("refund_amount", "refund_amount", None, "Money paid back."),
    ("ticket_count", "ticket_count", None, "Tickets that were raised."),
    (
        "open_ticket_count",
        "open_ticket_count",
        None,
        "Raised tickets that are still open.",
    ),
    (
        "revenue_by_segment",
        "net_revenue",
        "segment",
        "Net revenue per customer segment.",
    ),
    (
        "revenue_by_country",
        "net_revenue",
        "country",
        "Net revenue per customer country.",
    ),
    (
        "revenue_by_category",
        "net_revenue",
        "category",
        "Net revenue per product category.",
    ),
    ("revenue_by_channel", "net_revenue", "channel", "Net revenue per sales channel."),
    (
        "payments_by_method",
        "payments_collected",
        "payment_method",
        "Money received per method.",
    ),
    ("tickets_by_type", "ticket_count", "ticket_type", "Raised tickets per type."),
)
KPIS = {
    name: Kpi(key, name, MEASURES[measure], LOOKUPS.get(dimension), description)
    for key, (name, measure, dimension, description) in enumerate(_CATALOGUE, start=1)
}
TOTAL_KPIS = tuple(kpi for kpi in KPIS.values() if not kpi.lookup)
SLICED_KPIS = tuple(kpi for kpi in KPIS.values() if kpi.lookup)

# Non-additive KPIs, as (dividend, divisor).
RATIOS = {"avg_order_value": ("net_revenue", "completed_orders")}


def find_kpi(measure: Measure, label_columns: Sequence[str] = ()) -> Kpi | None:
    """Return the KPI that stores ``measure`` grouped by ``label_columns``, or None."""
    for kpi in KPIS.values():
        if kpi.measure == measure and list(label_columns) == (
            [kpi.lookup.label] if kpi.lookup else []
        ):
            return kpi
    return None


def additive_terms(kpis: Iterable[Kpi]) -> list[Kpi]:
    """Return the distinct additive KPIs needed to compute ``kpis``."""
    return list(dict.fromkeys(term for kpi in kpis for term in kpi.terms))


def group_terms_by_table(kpis: Iterable[Kpi]) -> dict[RowTable, list[Kpi]]:
    terms_by_table: dict[RowTable, list[Kpi]] = {}
    for term in additive_terms(kpis):
        terms_by_table.setdefault(term.measure.table, []).append(term)
    return terms_by_table


def daily_totals(
    rows: DataFrame,
    terms: Sequence[Kpi],
    date_column: str,
    get_member_column: Callable[[Lookup], str],
) -> DataFrame:
    """Aggregate additive KPIs by day in a single pass over their table's ``rows``.

    The result has ``date_column`` plus ``member, kpi_name, value``. Each row contributes once to
    the grand total, with a null member, and once per slicing lookup, whose key or label is in the
    column ``get_member_column(lookup)``. Slices with no matching rows are omitted, but slices that
    sum to 0 are kept.
    """
    lookups = list(dict.fromkeys(term.lookup for term in terms))
    column_by_measure = {term.measure: f"_{term.name}" for term in terms}
    members = F.array(
        *(get_member_column(lookup) if lookup else F.lit(None) for lookup in lookups)
    )
    filtered_rows = rows.filter(
        any_of(measure.qualifies for measure in column_by_measure)
    )
    exploded_rows = filtered_rows.select(
        "*", F.posexplode(members).alias("_cut", "member")
    )

    def in_grouping_sets(kpis: Iterable[Kpi]) -> Column:
        return F.col("_cut").isin([lookups.index(kpi.lookup) for kpi in kpis])

    sums, distinct_column = {}, None
    for measure, name in column_by_measure.items():
        condition = measure.qualifies & in_grouping_sets(
            term for term in terms if term.measure == measure
        )
        if measure.distinct_column:
            exploded_rows = exploded_rows.withColumn(
                name, F.when(condition, F.col(measure.distinct_column))
            )
            distinct_column = name
        else:
            sums[name] = F.when(
                condition, measure.amount if measure.summed_column else 1
            )
    group_keys = [date_column, "_cut", "member"]
    totals = (
        count_distinct(
            exploded_rows, group_keys, distinct_column, distinct_column, sums
        )
        if distinct_column
        else sum_by(exploded_rows, group_keys, sums)
    )

    kpi_structs = (
        F.struct(
            F.lit(term.name).alias("kpi_name"),
            F.when(in_grouping_sets([term]), F.col(column_by_measure[term.measure]))
            .cast(EXACT_DECIMAL)
            .alias("value"),
        )
        for term in terms
    )
    return totals.select(date_column, "member", F.inline(F.array(*kpi_structs))).dropna(
        subset="value"
    )


def terms_to_fractions(term_values: DataFrame, kpis: Sequence[Kpi]) -> DataFrame:
    """Map each term's ``value`` to the ``dividend`` or ``divisor`` of every KPI that uses it.

    Both columns can be summed over any set of days and then passed to ``fraction_value``.
    """
    term = F.col("_term")
    kpi_name = F.col("kpi_name")
    value = F.col("value")
    ratios = {kpi.name: RATIOS[kpi.name] for kpi in kpis if kpi.name in RATIOS}
    target_kpis = F.array(
        term, *(F.when(term.isin(*operands), name) for name, operands in ratios.items())
    )
    is_divisor = any_of(
        (kpi_name == name) & (term == operands[1]) for name, operands in ratios.items()
    )
    return (
        term_values.withColumnRenamed("kpi_name", "_term")
        .withColumn("kpi_name", F.explode(target_kpis))
        .filter(kpi_name.isin([kpi.name for kpi in kpis]))
        .withColumns(
            {
                "dividend": F.when(~is_divisor, value),
                "divisor": F.when(is_divisor, value),
            }
        )
        .drop("_term", "value")
    )


def period_fractions(term_values: DataFrame, kpis: Sequence[Kpi]) -> DataFrame:
    """Sum each KPI's ``dividend`` and ``divisor``, grouped by every column except ``value``."""
    group_keys = [column for column in term_values.columns if column != "value"]
    sums = (F.sum(operand).alias(operand) for operand in ("dividend", "divisor"))
    return terms_to_fractions(term_values, kpis).groupBy(group_keys).agg(*sums)


def period_values(term_values: DataFrame, kpis: Sequence[Kpi], scale: int) -> DataFrame:
    """Compute each KPI's ``value`` per period, rounding once to ``scale`` decimal places."""
    value = fraction_value(F.col("dividend"), F.col("divisor"), scale)
    return (
        period_fractions(term_values, kpis)
        .withColumn("value", value)
        .drop("dividend", "divisor")
    )


def fraction_value(dividend: Column, divisor: Column, scale: int) -> Column:
    """Compute a KPI from its summed ``dividend`` and ``divisor``.

    Additive KPIs have a null divisor and return the rounded dividend. Division by zero returns 0.
    """
    ratio = coalesce_zero(rounded_ratio(dividend, divisor, scale)).cast(EXACT_DECIMAL)
    return F.when(
        divisor.isNull(), F.round(dividend, scale).cast(EXACT_DECIMAL)
    ).otherwise(ratio)


def roll_up(
    daily_values: DataFrame, calendar: Calendar, grain: str, kpis: Sequence[Kpi]
) -> DataFrame:
    """Roll up daily term values to ``period_start, period_end, kpi_name, label, value``.

    Grand total KPIs have a row for every period, zero-filled where there was no activity.
    """
    total_names = [term.name for term in additive_terms(kpis) if not term.lookup]
    zero_rows = calendar.dates(daily_values.sparkSession).select(
        "full_date",
        F.explode(F.lit(total_names).cast("array<string>")).alias("kpi_name"),
        F.lit(TOTAL_LABEL).alias("label"),
        F.lit(0).cast(EXACT_DECIMAL).alias("value"),
    )
    term_values = daily_values.unionByName(zero_rows).select(
        calendar.period_start(grain, "full_date").alias("period_start"),
        calendar.period_end(grain, "full_date").alias("period_end"),
        "kpi_name",
        "label",
        "value",
    )
    return period_values(term_values, kpis, STORED_PLACES)
