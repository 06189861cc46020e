"""The denormalized view of the star schema that all queries are written against.

A query selects the columns it needs and gets a lazy DataFrame. The same query runs on a published
``Warehouse`` or, through ``SourceStar``, directly on the operational tables.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.operators.frames import sum_by, prepend_literal_columns, union_all
from starledger.periods import GRAINS, Calendar, DateRange
from starledger.plans.kpis import Kpi, additive_terms, period_values
from starledger.plans.layout import FACT_SALES, RowTable
from starledger.plans.measures import COMPLETED


class Star(ABC):
    """Read interface for loaded rows and KPI values, with keys resolved to labels."""

    spark: SparkSession
    calendar: Calendar
    stores_kpis: bool = True

    @abstractmethod
    def select(
        self, table: RowTable, *columns: str, days: DateRange | None = None
    ) -> DataFrame:
        """Select from the ``view_columns`` of a table's loaded rows, optionally within ``days``.

        Fact tables also expose their customer and product attributes, such as ``signup_date``.
        """

    @abstractmethod
    def kpis(
        self, grain: str, kpis: Sequence[Kpi], days: DateRange | None = None
    ) -> DataFrame:
        """Return KPI values for periods starting in ``days``.

        Output columns: ``period_start, period_end, kpi_name, label, value``.
        """

    def stand_in(self, table: RowTable, column: str) -> str:
        """Return a proxy: the cheapest column to read from ``table`` that determines ``column``.

        Aggregating by proxy columns and calling ``label`` on the result defers the dimension join
        until after aggregation.
        """
        return column

    def label(
        self, table: RowTable, df: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        """Select ``columns`` from ``df``, resolving them from their proxy columns where needed."""
        return df.select(*dict.fromkeys(columns))

    def sums(
        self,
        table: RowTable,
        df: DataFrame,
        by: Sequence[str],
        terms: Mapping[str, Column | str],
    ) -> DataFrame:
        """Sum ``terms`` grouped by ``by``. ``df`` must have those columns or their proxies."""
        group_keys = [
            name if name in df.columns else self.stand_in(table, name) for name in by
        ]
        totals = sum_by(df, dict.fromkeys(group_keys), terms)
        if group_keys == list(by):
            return totals
        return sum_by(
            self.label(table, totals, [*by, *terms]), by, {name: name for name in terms}
        )

    def reported_kpis(
        self, grain: str, kpis: Sequence[Kpi], days: DateRange | None = None
    ) -> DataFrame:
        """Like ``kpis``, but return values as doubles rounded to two decimal places.

        Ratios are recomputed from their terms because the stored values are already rounded.
        """
        periods = period_values(self.kpis(grain, additive_terms(kpis), days), kpis, 2)
        return periods.withColumn("value", F.col("value").cast("double"))

    def sold_lines(self, *columns: str, days: DateRange | None = None) -> DataFrame:
        """Return the loaded lines of completed orders."""
        lines = self.select(FACT_SALES, *columns, "order_status", days=days)
        return lines.filter(F.col("order_status") == COMPLETED).select(*columns)

    def gathers_orders(self) -> bool:
        """Return whether lines read with ``order_id`` and no date filter are partitioned by it."""
        return False

    def sold_orders(self, *columns: str) -> DataFrame:
        """Return one row per completed order that has a loaded line.

        Output columns: ``order_id``, the requested order or customer ``columns``, ``line_count``
        and ``net_revenue``.
        """
        group_keys = list(
            dict.fromkeys(self.stand_in(FACT_SALES, column) for column in columns)
        )
        totals = order_totals(
            self.sold_lines("order_id", *group_keys, "net_revenue"), group_keys
        )
        return self.label(
            FACT_SALES, totals, ["order_id", *columns, "line_count", "net_revenue"]
        )


def union_all_grains(
    read: Callable[[str, Sequence[Kpi]], DataFrame], kpis: Sequence[Kpi]
) -> DataFrame:
    """Union a star's ``kpis`` or ``reported_kpis`` across all grains, adding a ``grain`` column."""
    return union_all(
        prepend_literal_columns(read(grain, kpis), grain=grain) for grain in GRAINS
    )


def order_totals(lines: DataFrame, columns: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``line_count`` and ``net_revenue`` per order, keeping order-level ``columns``."""
    return lines.groupBy("order_id", *columns).agg(
        F.count("*").alias("line_count"), F.sum("net_revenue").alias("net_revenue")
    )
