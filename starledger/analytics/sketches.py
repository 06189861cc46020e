"""Approximate non-additive metrics using compact, mergeable sketches."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.analytics.sales import order_month
from starledger.functions.dates import date_literal
from starledger.operators.frames import explode_dimensions
from starledger.plans.layout import FACT_SALES, TOTAL_LABEL
from starledger.plans.star import Star

# 2 ** 13 registers: about 1.1% standard error in at most 8 kB per sketch.
HLL_PRECISION = 13
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
QUANTILE_ACCURACY = 2_000
MERGE_FAN_IN = 64


def order_sketches(star: Star) -> DataFrame:
    """Build a HyperLogLog ``sketch`` of completed orders for each month, category and brand."""
    return (
        star.sold_lines("full_date", "category_name", "brand_name", "order_id")
        .groupBy(order_month(), "category_name", "brand_name")
        .agg(F.hll_sketch_agg("order_id", HLL_PRECISION).alias("sketch"))
    )


def estimate_orders_from_sketches(sketches: DataFrame) -> DataFrame:
    """Estimate monthly distinct orders by brand, by category and overall from sketches alone."""
    label_cols = {
        "brand": "brand_name",
        "category": "category_name",
        "total": "everything",
    }
    return (
        sketches.withColumn("everything", F.lit(TOTAL_LABEL))
        .select("month_start", explode_dimensions(label_cols), "sketch")
        .groupBy("month_start", "dimension", "label")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_orders"))
    )


def estimate_trailing_buyers(star: Star, days: int = 30) -> DataFrame:
    """Estimate distinct buyers per channel and date over a trailing window of ``days`` days.

    Daily sketches, rather than individual order lines, are exploded into the overlapping windows.
    """
    customer_col = star.stand_in(FACT_SALES, "customer_id")
    daily_sketches = (
        star.sold_lines("full_date", "channel_name", customer_col)
        .groupBy("full_date", "channel_name")
        .agg(F.hll_sketch_agg(customer_col, HLL_PRECISION).alias("sketch"))
    )
    last_window_end = F.least(
        F.date_add("full_date", days - 1), date_literal(star.calendar.end)
    )
    return (
        daily_sketches.withColumn(
            "kpi_date", F.explode(F.sequence("full_date", last_window_end))
        )
        .groupBy("kpi_date", "channel_name")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("approx_buyers"))
    )


def estimate_order_value_quantiles(star: Star) -> DataFrame:
    """Compute ``order_count`` and approximate order value ``QUANTILES`` per month and segment.

    Each quantile is an observed order value with a relative rank error of at most
    ``1 / QUANTILE_ACCURACY``.
    """
    order_value = F.col("net_revenue").cast("double")
    quantiles = F.percentile_approx(
        order_value, list(QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        star.sold_orders("full_date", "segment_name")
        .groupBy(order_month(), "segment_name")
        .agg(
            F.count("*").alias("order_count"),
            *(quantiles[index].alias(name) for index, name in enumerate(QUANTILES)),
        )
    )


def find_frequent_products(star: Star, one_in: int = 10_000) -> DataFrame:
    """Find products that appear on at least 1 in ``one_in`` completed order lines.

    Returns ``product_id, approx_lines, total_lines``. Each task keeps a fixed-size frequent-items
    sketch, which avoids counting the long tail. With ``N`` lines, counts are never underestimated
    and are overestimated by at most ``N / (2 * one_in)``.
    """
    # The sketch error is at most 3.5 * N / table size, where table size >= 4/3 * max_items_tracked.
    max_items_tracked = 6 * one_in
    product_col = star.stand_in(FACT_SALES, "product_id")
    shard_id = (F.spark_partition_id() / MERGE_FAN_IN).cast("int")
    shard_sketches = (
        star.sold_lines(product_col)
        .withColumn("shard", shard_id)
        .groupBy("shard")
        .agg(
            F.expr(
                f"approx_top_k_accumulate({product_col}, {max_items_tracked})"
            ).alias("sketch"),
            F.count("*").alias("lines"),
        )
    )
    # Group by a constant: the sketch functions fail on the empty row of a global aggregate.
    merged_sketch = shard_sketches.groupBy(F.lit("all lines")).agg(
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked})").alias("sketch"),
        F.sum("lines").alias("total_lines"),
    )
    frequent_products = (
        merged_sketch.select(
            F.inline(F.expr(f"approx_top_k_estimate(sketch, {2 * one_in})")),
            "total_lines",
        )
        .toDF(product_col, "approx_lines", "total_lines")
        .filter(F.col("approx_lines") * one_in >= F.col("total_lines"))
    )
    return star.label(
        FACT_SALES, frequent_products, ["product_id", "approx_lines", "total_lines"]
    )
