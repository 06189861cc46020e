"""A virtual star schema, computed on demand from the operational tables."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.dates import date_parts
from starledger.functions.money import line_revenue
from starledger.operators.frames import union_all, filter_to_range
from starledger.operators.id_sets import IdSet
from starledger.operators.skew import is_broadcastable
from starledger.periods import DEFAULT_CALENDAR, Calendar, DateRange
from starledger.plans.kpis import Kpi, daily_totals, roll_up, group_terms_by_table
from starledger.plans.layout import (
    DIM_CUSTOMER,
    DIM_PRODUCT,
    FACT_SALES,
    TOTAL_LABEL,
    RowTable,
)
from starledger.plans.load_rule import (
    source_rows_in_date_range,
    loaded_rows,
    lines_with_orders,
)
from starledger.plans.measures import COMPLETED
from starledger.plans.star import Star, order_totals
from starledger.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from starledger.sources.tables import Sources

# Proxy column for an order line's product attributes. It may reference a product that is not
# loaded; the deferred join in ``label`` drops those rows.
_REFERENCED_PRODUCT_ID = "named_product_id"
_PRODUCT_COLUMNS = DIM_PRODUCT.selectable - {"product_id", "full_date"}


class SourceStar(Star):
    """A star that joins rows from ``sources`` and computes KPIs or reads them from ``rollups``."""

    def __init__(
        self, sources: Sources, calendar: Calendar, rollups: Star | None = None
    ) -> None:
        self.spark = sources.spark
        self.sources = sources
        self.calendar = calendar
        self._rollups = rollups

    @classmethod
    def from_folder(
        cls, spark: SparkSession, source_dir: str, calendar: Calendar = DEFAULT_CALENDAR
    ) -> SourceStar:
        return cls(Sources.from_folder(spark, source_dir), calendar)

    def with_kpis_from(self, rollups: Star) -> SourceStar:
        """Return a copy that reads KPIs from ``rollups``, which may be a KPI-only warehouse."""
        return SourceStar(self.sources, rollups.calendar, rollups)

    @property
    def stores_kpis(self) -> bool:
        return self._rollups is not None

    def select(
        self, table: RowTable, *columns: str, days: DateRange | None = None
    ) -> DataFrame:
        is_full_range = days in (None, self.calendar.span)
        star = self if is_full_range else self._narrowed(table, days)
        get_dimension = partial(star._pruned, columns)
        if _REFERENCED_PRODUCT_ID in columns and _PRODUCT_COLUMNS.isdisjoint(columns):
            customers = get_dimension(DIM_CUSTOMER).drop("full_date")
            df = lines_with_orders(star.sources, self.calendar.span, customers)
        else:
            by_order = is_full_range and table is FACT_SALES and "order_id" in columns
            join_orders_last = (
                by_order
                and self.gathers_orders()
                and not is_broadcastable(get_dimension(DIM_PRODUCT))
            )
            df = loaded_rows(
                table,
                star.sources,
                self.calendar.span,
                get_dimension,
                orders_last=join_orders_last,
            )
        if not is_full_range:
            df = df.filter(days.holds("full_date"))
        if table is FACT_SALES:
            proxy_columns = {_REFERENCED_PRODUCT_ID: F.col("product_id")}
            df = df.withColumns(
                line_revenue() | date_parts("full_date") | proxy_columns
            )
        return df.select(*dict.fromkeys(columns))

    def gathers_orders(self) -> bool:
        return self.sources.link(ORDER_ITEMS, ORDERS).gathers_keys

    def stand_in(self, table: RowTable, column: str) -> str:
        """Defer the product join until after aggregation if products are too large to broadcast."""
        is_product_column = table is FACT_SALES and column in _PRODUCT_COLUMNS
        return (
            _REFERENCED_PRODUCT_ID
            if is_product_column and not is_broadcastable(self.sources[PRODUCTS])
            else column
        )

    def label(
        self, table: RowTable, df: DataFrame, columns: Sequence[str]
    ) -> DataFrame:
        if _REFERENCED_PRODUCT_ID in df.columns:
            missing_columns = sorted(
                _PRODUCT_COLUMNS.intersection(columns).difference(df.columns)
            )
            products = self.select(DIM_PRODUCT, "product_id", *missing_columns)
            df = df.join(
                products.toDF(_REFERENCED_PRODUCT_ID, *missing_columns),
                _REFERENCED_PRODUCT_ID,
            )
        return super().label(table, df, columns)

    def kpis(
        self, grain: str, kpis: Sequence[Kpi], days: DateRange | None = None
    ) -> DataFrame:
        if self._rollups is not None:
            return self._rollups.kpis(grain, kpis, days)
        days = days or self.calendar.span
        scan_range = (
            days if grain == "day" else DateRange(days.first, self.calendar.end)
        )
        daily_dfs = (
            self.daily_values(terms, scan_range)
            for terms in group_terms_by_table(kpis).values()
        )
        periods = roll_up(union_all(daily_dfs), self.calendar, grain, kpis)
        return periods.filter(days.holds("period_start"))

    def daily_values(
        self, terms: Sequence[Kpi], days: DateRange | None = None
    ) -> DataFrame:
        """Return ``full_date, kpi_name, label, value`` for additive KPIs that share a table."""
        labels = [term.lookup.label for term in terms if term.lookup]
        measure_columns = (column for term in terms for column in term.measure.columns)
        df = self.select(
            terms[0].measure.table, "full_date", *labels, *measure_columns, days=days
        )
        totals = daily_totals(df, terms, "full_date", lambda lookup: lookup.label)
        label = F.coalesce("member", F.lit(TOTAL_LABEL))
        return totals.select("full_date", "kpi_name", label.alias("label"), "value")

    def orders(self) -> DataFrame:
        """Return orders of any status that fall within the calendar and have a loaded customer."""
        orders = source_rows_in_date_range(self.sources, ORDERS, self.calendar.span)
        customers = self._loaded(DIM_CUSTOMER).drop("full_date")
        return self.sources.link(ORDERS, CUSTOMERS).join(orders, customers)

    def product_lines(self) -> DataFrame:
        """Return lines that have a loaded product, with revenue, without checking their orders."""
        link = self.sources.link(ORDER_ITEMS, PRODUCTS)
        product_ids = IdSet(self._loaded(DIM_PRODUCT).select(DIM_PRODUCT.id))
        return product_ids.join(link.table, "left_semi", link).withColumns(
            line_revenue()
        )

    def sold_orders(self, *columns: str) -> DataFrame:
        # Pre-aggregate lines per order before the shuffle for the join to orders.
        completed = self.orders().filter(F.col("order_status") == COMPLETED)
        orders = (
            order_totals(self.product_lines()).hint("merge").join(completed, "order_id")
        )
        return orders.select("order_id", *columns, "line_count", "net_revenue")

    def _loaded(self, table: RowTable) -> DataFrame:
        return loaded_rows(table, self.sources, self.calendar.span, self._loaded)

    def _pruned(self, columns: Sequence[str], dimension: RowTable) -> DataFrame:
        """Prune to the id and ``columns``, as Spark decides to broadcast on the pruned size."""
        df = self._loaded(dimension)
        return df.select(
            *(name for name in df.columns if name in (dimension.id, *columns))
        )

    def _narrowed(self, table: RowTable, days: DateRange) -> SourceStar:
        """Push a date filter to the other side of the order join as an ``order_id`` range."""
        if not table.through_order or is_broadcastable(self.sources[table.source]):
            return self
        dated_table, other_table = (
            (ORDERS, table.source) if table is FACT_SALES else (table.source, ORDERS)
        )
        in_window_df = self.sources[dated_table].filter(
            days.holds(dated_table.date_column)
        )
        candidates = filter_to_range(
            self.sources[other_table], in_window_df, "order_id"
        )
        return SourceStar(
            self.sources.replace({other_table: candidates}), self.calendar
        )
