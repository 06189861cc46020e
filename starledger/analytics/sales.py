"""Sales breakdowns, rankings and trends that are not precomputed in the KPI fact tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.dates import date_literal
from starledger.functions.money import (
    EXACT_DECIMAL,
    delta_columns,
    coalesce_zero,
    to_report_amount,
)
from starledger.operators.distinct import count_distinct, flag_first_occurrence
from starledger.operators.frames import explode_dimensions, sum_by
from starledger.operators.numbering import add_row_numbers
from starledger.periods import DateRange
from starledger.plans.layout import FACT_SALES, LABEL_COLUMNS, ORDER_COLUMNS
from starledger.plans.measures import COMPLETED, RETURNED
from starledger.plans.star import Star

SLICE_DIMENSIONS = ("country", "segment", "category", "brand", "channel")


def order_month() -> Column:
    return F.trunc("full_date", "month").alias("month_start")


def revenue_by(
    star: Star, column: str, date_range: DateRange | None = None
) -> DataFrame:
    """Sum ``net_revenue`` by ``column``, as a decimal rounded to cents."""
    lines = star.sold_lines(
        star.stand_in(FACT_SALES, column), "net_revenue", days=date_range
    )
    revenue = star.sums(FACT_SALES, lines, [column], {"net_revenue": "net_revenue"})
    return revenue.withColumn("net_revenue", F.round("net_revenue", 2))


def shipment_mode_revenue(star: Star, trailing_days: int | None = None) -> DataFrame:
    """Return ``shipment_mode_name, net_revenue`` for the full calendar or a trailing window."""
    date_range = (
        None if trailing_days is None else star.calendar.trailing(trailing_days)
    )
    revenue = revenue_by(star, "shipment_mode_name", date_range)
    return revenue.withColumn("net_revenue", to_report_amount("net_revenue"))


def get_top_brands(star: Star, count: int = 1) -> DataFrame:
    """Return ``brand_name, net_revenue`` for the latest month's top ``count`` brands by revenue."""
    revenue = revenue_by(star, "brand_name", star.calendar.latest("month"))
    top_brands = revenue.orderBy(F.desc("net_revenue"), "brand_name").limit(count)
    return top_brands.withColumn("net_revenue", to_report_amount("net_revenue"))


def rank_products(star: Star) -> DataFrame:
    """Rank all products by descending net revenue, returning ``position, product_name, value``."""
    ordering = [F.desc("net_revenue"), "product_name"]
    ranked = add_row_numbers(revenue_by(star, "product_name"), {"position": ordering})
    return ranked.select(
        "position", "product_name", to_report_amount("net_revenue").alias("value")
    )


def get_monthly_top_products_by_category(star: Star, count: int = 5) -> DataFrame:
    """Return the top ``count`` product names by units sold for each month and category.

    Spark applies the rank limit both before and after the shuffle, so large categories stay cheap.
    """
    label_cols = ["category_name", "product_name"]
    lines = star.sold_lines(
        "full_date",
        *(star.stand_in(FACT_SALES, name) for name in label_cols),
        "quantity",
    )
    group_cols = ["month_start", *label_cols]
    units_sold = star.sums(
        FACT_SALES,
        lines.select("*", order_month()),
        group_cols,
        {"items_sold": "quantity"},
    )
    rank_window = Window.partitionBy("month_start", "category_name")
    position = F.row_number().over(
        rank_window.orderBy(F.desc("items_sold"), "product_name")
    )
    return units_sold.select(
        "month_start",
        "category_name",
        position.alias("position"),
        "product_name",
        "items_sold",
    ).filter(F.col("position") <= count)


def category_discounts(star: Star) -> DataFrame:
    """Return ``category_name, avg_discount, line_count`` for completed order lines.

    ``avg_discount`` is the unweighted mean discount rate.
    """
    avg_discount = F.sum("discount_rate").cast("double") / F.count("*")
    return (
        star.sold_lines("category_name", "discount_rate")
        .groupBy("category_name")
        .agg(avg_discount.alias("avg_discount"), F.count("*").alias("line_count"))
    )


def _aggregate_grouping_sets(
    star: Star,
    lines: DataFrame,
    group_cols: Sequence[str],
    grouping_sets: Sequence[Sequence[str | Column]],
    sum_cols: Mapping[str, str],
) -> DataFrame:
    """Aggregate ``sum_cols`` and ``completed_orders`` by ``group_cols`` for each grouping set.

    A grouping set supplies a column name or literal for each entry in ``group_cols``, and every
    line contributes to every set. When an order's lines are co-located, orders are counted within
    each partition and only partial aggregates are shuffled.
    """
    grouping_fields = [
        [
            (F.col(key) if isinstance(key, str) else key).alias(name)
            for key, name in zip(keys, group_cols, strict=True)
        ]
        for keys in grouping_sets
    ]

    def explode_grouping_sets(
        df: DataFrame, order_count_cols: Sequence[str]
    ) -> DataFrame:
        structs = (
            F.struct(*fields, F.col(count_col).alias("_order"))
            for fields, count_col in zip(grouping_fields, order_count_cols, strict=True)
        )
        return df.select(F.inline(F.array(*structs)), *sum_cols.values())

    if not star.gathers_orders():
        exploded = explode_grouping_sets(lines, ["order_id"] * len(grouping_sets))
        return count_distinct(
            exploded, group_cols, "_order", "completed_orders", sum_cols
        )

    order_level_cols = {*ORDER_COLUMNS, "month_start"}
    line_level_keys = [
        [key for key in keys if isinstance(key, str) and key not in order_level_cols]
        for keys in grouping_sets
    ]
    flags = [
        ("_".join(["_first", *keys]), flag_first_occurrence("order_id", *keys))
        for keys in line_level_keys
    ]
    exploded = explode_grouping_sets(
        lines.withColumns(dict(flags)), [name for name, _ in flags]
    )
    return sum_by(exploded, group_cols, {"completed_orders": "_order", **sum_cols})


def compute_breakdowns(
    star: Star, dimensions: Sequence[str] = (*SLICE_DIMENSIONS, "product")
) -> DataFrame:
    """Compute the four sales metrics per ``dimension`` and ``label`` in one scan of order lines."""
    label_cols = {dimension: LABEL_COLUMNS[dimension] for dimension in dimensions}
    sum_cols = {
        "gross_revenue": "gross_revenue",
        "net_revenue": "net_revenue",
        "items_sold": "quantity",
    }
    lines = star.sold_lines(*label_cols.values(), "order_id", *sum_cols.values())
    grouping_sets = [
        (F.lit(dimension), label_col) for dimension, label_col in label_cols.items()
    ]
    totals = _aggregate_grouping_sets(
        star, lines, ["dimension", "label"], grouping_sets, sum_cols
    )
    return totals.select(
        "dimension",
        "label",
        *(
            to_report_amount(name).alias(name)
            for name in (*sum_cols, "completed_orders")
        ),
    )


def compute_monthly_growth(
    star: Star, dimensions: Sequence[str] = SLICE_DIMENSIONS
) -> DataFrame:
    """Compute month-over-month net revenue growth for each dimension label and calendar month."""
    label_cols = {dimension: LABEL_COLUMNS[dimension] for dimension in dimensions}
    monthly_revenue = (
        star.sold_lines("full_date", *label_cols.values(), "net_revenue")
        .select(order_month(), *label_cols.values(), "net_revenue")
        .select("month_start", explode_dimensions(label_cols), "net_revenue")
        .groupBy("dimension", "label", "month_start")
        .agg(F.sum("net_revenue").alias("net_revenue"))
    )
    # Each label has at most one entry per month, so its history is small enough for a map column.
    history = monthly_revenue.groupBy("dimension", "label").agg(
        F.map_from_entries(
            F.collect_list(F.struct("month_start", "net_revenue"))
        ).alias("history")
    )
    first_month = date_literal(star.calendar.start.replace(day=1))
    end_date = date_literal(star.calendar.end)
    months = F.sequence(first_month, end_date, F.expr("INTERVAL 1 MONTH"))
    month = F.col("month_start")
    current = coalesce_zero(F.try_element_at("history", month))
    previous = F.when(
        month > first_month,
        coalesce_zero(F.try_element_at("history", F.add_months(month, -1))),
    )
    return history.withColumn("month_start", F.explode(months)).select(
        "dimension", "label", "month_start", *delta_columns(current, previous)
    )


def build_monthly_cube(star: Star) -> DataFrame:
    """Cube monthly revenue, units and distinct orders by country, segment, category and channel.

    An order has a single country, segment and channel, so order counts are additive across those
    dimensions. Only category requires aggregating the lines both with and without it; the other
    three dimensions are cubed from those aggregates.
    """
    order_dims = ["country_code", "segment_name", "channel_name"]
    lines = star.sold_lines(
        "full_date", *order_dims, "category_name", "order_id", "net_revenue", "quantity"
    )
    lines_with_month = lines.select("*", order_month())
    category_sets = [
        ("month_start", category, *order_dims)
        for category in ("category_name", F.lit(None))
    ]
    base_cols = ["month_start", "category_name"]
    sum_cols = {"net_revenue": "net_revenue", "items_sold": "quantity"}
    base_totals = _aggregate_grouping_sets(
        star, lines_with_month, base_cols + order_dims, category_sets, sum_cols
    )

    grouping_sets = [
        [*base_cols, *subset]
        for size in range(4)
        for subset in combinations(order_dims, size)
    ]
    metric_cols = [*sum_cols, "completed_orders"]
    return (
        base_totals.groupingSets(grouping_sets, *base_cols, *order_dims)
        .agg(*(F.sum(name).alias(name) for name in metric_cols))
        .select(
            "month_start",
            "country_code",
            "segment_name",
            "category_name",
            "channel_name",
            *metric_cols,
        )
    )


def brand_returns(star: Star) -> DataFrame:
    """Compute monthly completed and returned orders, returned revenue and return rate by brand."""
    status = F.col("order_status")
    lines = star.select(
        FACT_SALES, "full_date", "brand_name", "order_status", "order_id", "net_revenue"
    )
    lines = lines.filter(status.isin(COMPLETED, RETURNED)).select("*", order_month())
    group_cols = ["month_start", "brand_name"]
    sum_cols = {"returned_revenue": F.when(status == RETURNED, F.col("net_revenue"))}
    status_totals = count_distinct(
        lines, [*group_cols, "order_status"], "order_id", "orders", sum_cols
    )

    completed_orders, returned_orders = (
        F.sum(F.when(status == name, F.col("orders")).otherwise(0))
        for name in (
            COMPLETED,
            RETURNED,
        )
    )
    return status_totals.groupBy(group_cols).agg(
        completed_orders.alias("completed_orders"),
        returned_orders.alias("returned_orders"),
        coalesce_zero(F.sum("returned_revenue"))
        .cast(EXACT_DECIMAL)
        .alias("returned_revenue"),
        (returned_orders / F.sum("orders")).alias("return_rate"),
    )
