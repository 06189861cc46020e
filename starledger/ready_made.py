"""Registry of built-in jobs. Each takes a Spark session and ``JobInputs`` or a source folder."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.analytics import jobs as analytics
from starledger.inputs import Inputs, JobInputs
from starledger.metrics import jobs as metrics
from starledger.operators.frames import prepend_literal_columns, union_all
from starledger.operators.numbering import add_row_numbers
from starledger.periods import Calendar
from starledger.quality import jobs as quality
from starledger.reports import jobs as reports
from starledger.sources import jobs as sources
from starledger.streaming import jobs as streaming
from starledger.warehouse import jobs as warehouse
from starledger.warehouse.transient import load_temporary_warehouse

REVIEW_CALENDAR = Calendar(date(2024, 12, 1), 567)

# Business review analyses: job name -> (label column, value column, whether to rank by value).
REVIEW_SPECS = {
    "top_customers": ("customer_id", "net_revenue", True),
    "top_brand_this_month": ("brand_name", "net_revenue", True),
    "revenue_by_shipment_mode": ("shipment_mode_name", "net_revenue", False),
    "avg_discount_by_category": ("category_name", "avg_discount", False),
}


def get_builtin_jobs() -> dict[str, Callable[[SparkSession, Inputs], DataFrame]]:
    """Return each ``jobs`` module's public functions and the business review job, keyed by name."""
    return {
        name: function
        for module in (
            warehouse,
            sources,
            quality,
            metrics,
            reports,
            analytics,
            streaming,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function) and inspect.getmodule(function) is module
        if not name.startswith("_")
    } | {"analyze_published_warehouse": analyze_published_warehouse}


def run_on_warehouse(
    spark: SparkSession, job_name: str, warehouse_dir: str
) -> DataFrame:
    """Run a job on a published warehouse, using its calendar. The job must not need sources."""
    return get_builtin_jobs()[job_name](spark, JobInputs(warehouse_dir=warehouse_dir))


def analyze_published_warehouse(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Run the four ``REVIEW_SPECS`` analyses and return ``job, label, position, value``.

    If no published warehouse is given, the sources are first loaded into a temporary one.
    ``REVIEW_CALENDAR`` is used when ``inputs`` is a plain source folder.
    """
    inputs = (
        inputs if isinstance(inputs, JobInputs) else JobInputs(inputs, REVIEW_CALENDAR)
    )
    warehouse_dir = (
        inputs.warehouse_dir or load_temporary_warehouse(spark, inputs).folder
    )

    def run_analysis(
        job_name: str, label_column: str, value_column: str, rank_by_value: bool
    ) -> DataFrame:
        ordering = (
            [F.desc(value_column), label_column] if rank_by_value else [label_column]
        )
        df = run_on_warehouse(spark, job_name, warehouse_dir).select(
            label_column, value_column
        )
        numbered_df = add_row_numbers(df, {"position": ordering})
        select_exprs = [
            f"string({label_column}) AS label",
            "int(position) AS position",
            f"{value_column} AS value",
        ]
        return prepend_literal_columns(
            numbered_df.selectExpr(*select_exprs), job=job_name
        )

    return union_all(
        run_analysis(job_name, *spec) for job_name, spec in REVIEW_SPECS.items()
    )
