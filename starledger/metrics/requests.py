"""Validation of a table of saved metric requests against the semantic model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.metrics.model import DEFAULT_MODEL, SemanticModel
from starledger.metrics.query import SORT_DIRECTIONS, PREVIOUS_PERIOD
from starledger.operators.frames import first_matching_condition, create_local_table

ROLLUP = "rollup"
FACTS = "facts"


def validate_requests(
    requests_df: DataFrame, model: SemanticModel = DEFAULT_MODEL
) -> DataFrame:
    """Fill in request defaults and add ``error``, ``source`` and ``kpi_name`` columns.

    Applies the rules of ``MetricQuery.check``, but records the failure's ``kind`` in ``error``
    instead of raising. For valid requests, ``source`` is either ``rollup``, with the matching KPI
    in ``kpi_name``, or ``facts``.
    """
    filled_df = requests_df.fillna(
        {"grain": "day", "aggregate_over_time": False, "order_direction": "desc"}
    )
    filled_df = filled_df.withColumn("dimensions", F.coalesce("dimensions", F.array()))

    is_comparison = F.col("compare_to").isNotNull()
    has_dimensions = F.array_size("dimensions") > 0
    has_window = F.col("trailing_days").isNotNull() | F.col("day_offset").isNotNull()
    is_ranked = F.col("order_by_metric").isNotNull() | F.col("row_limit").isNotNull()
    error = first_matching_condition(
        {
            "metric": F.isnull("allowed_grains"),
            "grain": ~F.array_contains("allowed_grains", F.col("grain")),
            "dimensions": F.array_size(
                F.array_except("dimensions", "allowed_dimensions")
            )
            > 0,
            "window": (F.col("trailing_days") < 1) | (F.col("day_offset") < 0),
            "comparison": is_comparison
            & ((F.col("compare_to") != PREVIOUS_PERIOD) | has_dimensions | has_window),
            "ranking": ~F.col("order_direction").isin(*SORT_DIRECTIONS)
            | (F.col("row_limit") < 1)
            | (F.col("order_by_metric") != F.col("metric"))
            | (is_comparison & is_ranked),
        }
    )
    matching_kpi = F.when(~has_dimensions, F.col("total_kpi")).when(
        F.array_size("dimensions") == 1,
        F.try_element_at("sliced_kpis", F.get("dimensions", 0)),
    )
    can_use_rollup = F.isnull("error") & (F.lit(model.prefer_rollups) | is_comparison)
    source = F.when(F.col("kpi_name").isNotNull(), ROLLUP).when(
        F.isnull("error"), FACTS
    )
    return (
        filled_df.join(
            F.broadcast(_build_rules_table(requests_df.sparkSession, model)),
            "metric",
            "left",
        )
        .withColumn("error", error)
        .withColumn("kpi_name", F.when(can_use_rollup, matching_kpi))
        .select(*requests_df.columns, "error", source.alias("source"), "kpi_name")
    )


def _build_rules_table(spark: SparkSession, model: SemanticModel) -> DataFrame:
    """Convert the model to a lookup table with one row per metric."""
    rows = []
    for name, metric in model.metrics.items():
        total_kpi = model.stored_kpi(name)
        sliced_kpis = {
            dimension: model.stored_kpi(name, [dimension])
            for dimension in metric.dimensions
        }
        sliced_kpis = {
            dimension: kpi.name for dimension, kpi in sliced_kpis.items() if kpi
        }
        rows.append(
            (
                name,
                metric.grains,
                metric.dimensions,
                total_kpi and total_kpi.name,
                sliced_kpis,
            )
        )
    return create_local_table(
        spark,
        rows,
        "metric string, allowed_grains array<string>, allowed_dimensions array<string>,"
        " total_kpi string, sliced_kpis map<string, string>",
    )
