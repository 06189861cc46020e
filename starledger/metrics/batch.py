"""Batch evaluation of a table of metric requests.

Requests stay in a DataFrame throughout, so the number of Spark jobs is independent of the request
count. Requests that differ only in id, sort order or limit are deduplicated and computed once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import astuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.dates import date_literal
from starledger.functions.money import delta_columns, coalesce_zero
from starledger.metrics.batch_values import compute_query_values
from starledger.metrics.model import DEFAULT_MODEL, SemanticModel
from starledger.metrics.query import MetricQuery
from starledger.metrics.requests import validate_requests
from starledger.operators.frames import create_local_table, map_values, union_all
from starledger.operators.numbering import add_row_numbers
from starledger.periods import GRAINS, Calendar
from starledger.plans.star import Star
from starledger.sources.schemas import METRIC_REQUESTS
from starledger.storage.scratch import materialize

# Spark's default window group limit threshold: the largest rank filter that it applies both
# before and after a window's shuffle.
SHORTLIST = 1_000

_QUERY_KEY = [
    "metric",
    "source",
    "grain",
    "dimensions",
    "first_day",
    "last_day",
    "dated",
    "compares",
]
_IDENTITY_COLUMNS = ["request_id", "metric", "source", "error"]
_PRESENTATION_COLUMNS = ["grain", "compares", "sign", "row_limit"]


def answer_requests(
    star: Star, requests: DataFrame, model: SemanticModel = DEFAULT_MODEL
) -> DataFrame:
    """Evaluate a table of requests, with the same results as ``run_metric_query`` on each.

    Every row has ``request_id``, ``metric``, ``source`` and ``error``. An invalid request produces
    one row with only these columns. A result row adds ``position``, ``kpi_date`` (for a daily
    request), ``labels`` (in request order) and ``value``. For a comparison, ``kpi_date`` and
    ``value`` describe the current period, and ``previous_period_start``, ``previous_value``,
    ``delta_value`` and ``delta_pct`` are also set.
    """
    requests_df = materialize(
        _assign_query_ids(validate_requests(requests, model), star.calendar)
    )
    queries_df = requests_df.filter(F.col("request_id") == F.col("question"))
    is_ranked = F.col("order_by_metric").isNotNull() | F.col("row_limit").isNotNull()
    sort_sign = F.when(
        is_ranked, F.when(F.col("order_direction") == "asc", 1).otherwise(-1)
    ).otherwise(0)
    options_df = requests_df.withColumn("sign", sort_sign).select(
        *_IDENTITY_COLUMNS, *_PRESENTATION_COLUMNS, "question"
    )

    results_df = _rank_values(
        materialize(compute_query_values(star, queries_df, model)), options_df
    )
    within_limit = F.col("position") <= F.coalesce("row_limit", "position")
    values_df = results_df.filter(~F.col("compares") & within_limit).select(
        *_IDENTITY_COLUMNS,
        "position",
        "kpi_date",
        "labels",
        F.col("value").cast("double"),
    )
    comparisons_df = _build_comparisons(results_df.filter("compares"), star.calendar)
    invalid_df = requests_df.filter(F.col("error").isNotNull()).select(
        _IDENTITY_COLUMNS
    )
    return union_all([values_df, comparisons_df, invalid_df], fill_missing=True)


def run_metric_queries(
    star: Star,
    queries: Sequence[tuple[Mapping[str, str], MetricQuery]],
    model: SemanticModel = DEFAULT_MODEL,
) -> DataFrame:
    """Run ``(tags, query)`` pairs as one batch. Any invalid query raises ``MetricQueryError``.

    Returns the output of ``answer_requests``, with each query's tags as additional columns.
    """
    for _, query in queries:
        query.check(model, star.calendar)
    rows = [
        (request_id, *astuple(query)) for request_id, (_, query) in enumerate(queries)
    ]
    columns = {**METRIC_REQUESTS.columns, "row_limit": "bigint"}
    ddl = ", ".join(f"{column} {data_type}" for column, data_type in columns.items())
    results_df = answer_requests(star, create_local_table(star.spark, rows, ddl), model)

    tag_names = list(dict.fromkeys(name for tags, _ in queries for name in tags))
    rows = [
        (request_id, *map(tags.get, tag_names))
        for request_id, (tags, _) in enumerate(queries)
    ]
    schema = ", ".join(["request_id bigint", *(f"{name} string" for name in tag_names)])
    return results_df.join(create_local_table(star.spark, rows, schema), "request_id")


def _rank_values(values_df: DataFrame, options_df: DataFrame) -> DataFrame:
    """Join query values to their requests and add a per-request row number, ``position``.

    For requests with a small limit, most rows beyond the limit are dropped before the shuffle.
    """
    sort_keys = [F.col("sign") * F.col("value"), "kpi_date", "labels"]
    has_small_limit = F.coalesce(F.col("row_limit") <= SHORTLIST, F.lit(False))
    position = F.row_number().over(Window.partitionBy("request_id").orderBy(*sort_keys))
    top_k_df = values_df.join(
        options_df.filter(has_small_limit), "question"
    ).withColumn("position", position)
    full_sort_df = values_df.join(options_df.filter(~has_small_limit), "question")
    return add_row_numbers(
        full_sort_df, {"position": sort_keys}, "request_id", stored=True
    ).unionByName(top_k_df.filter(F.col("position") <= SHORTLIST))


def _assign_query_ids(validated_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Add each request's date range and query id.

    The query id, ``question``, is the smallest ``request_id`` among equivalent requests.
    """
    is_comparison = F.col("compare_to").isNotNull()
    has_previous_period = F.col("grain").isin(
        [grain for grain in GRAINS if calendar.has_previous(grain)]
    )
    error = F.coalesce("error", F.when(is_comparison & ~has_previous_period, "periods"))

    def days_ago(days: Column) -> Column:
        return F.date_sub(
            date_literal(calendar.end), F.least(days, F.lit(calendar.days))
        )

    is_valid = F.isnull("error")
    is_trailing = is_valid & F.col("trailing_days").isNotNull()
    is_single_day = is_valid & ~is_trailing & F.col("day_offset").isNotNull()
    comparison_starts = {
        grain: date_literal(calendar.latest(grain, 2).first) for grain in GRAINS
    }
    first_day = (
        F.when(is_comparison, map_values("grain", comparison_starts))
        .when(is_trailing, days_ago(F.col("trailing_days") - 1))
        .when(is_single_day, days_ago(F.col("day_offset")))
        .otherwise(date_literal(calendar.start))
    )
    resolved_df = validated_df.withColumn("error", error).withColumns(
        {
            "source": F.when(is_valid, F.col("source")),
            "first_day": first_day,
            "last_day": F.when(is_single_day, first_day).otherwise(
                date_literal(calendar.end)
            ),
            "compares": is_comparison,
            "dated": is_comparison
            | ((F.col("grain") == "day") & ~F.col("aggregate_over_time")),
        }
    )
    query_ids_df = (
        resolved_df.filter(is_valid)
        .groupBy(_QUERY_KEY)
        .agg(F.min("request_id").alias("question"))
    )
    return resolved_df.join(query_ids_df, _QUERY_KEY, "left")


def _build_comparisons(periods_df: DataFrame, calendar: Calendar) -> DataFrame:
    """Pivot the current and previous period values of each comparison into one result row."""
    current_start, previous_start = (
        map_values(
            "grain",
            {grain: date_literal(calendar.latest(grain, n).first) for grain in GRAINS},
        )
        for n in (1, 2)
    )
    pivoted_df = periods_df.groupBy(*_IDENTITY_COLUMNS, "grain").agg(
        coalesce_zero(
            F.max(F.when(F.col("kpi_date") == current_start, F.col("value")))
        ).alias("now"),
        coalesce_zero(
            F.max(F.when(F.col("kpi_date") == previous_start, F.col("value")))
        ).alias("before"),
    )
    return pivoted_df.select(
        *_IDENTITY_COLUMNS,
        F.lit(1).alias("position"),
        current_start.alias("kpi_date"),
        F.array().alias("labels"),
        previous_start.alias("previous_period_start"),
        *delta_columns(F.col("now"), F.col("before")),
    ).withColumnRenamed("current_value", "value")
