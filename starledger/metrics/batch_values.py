"""Compute the values of many metric queries with one scan of each table.

A query is a request without its id, sort order and limit, identified by the ``question`` column.
Rows are pre-aggregated independently of individual queries. Each query is then exploded into the
days of its date range and joined to those aggregates, or to the stored KPIs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.functions.money import CENTS_DECIMAL
from starledger.metrics.cuts import GroupingSet, GroupingSetTotals
from starledger.metrics.model import SemanticModel
from starledger.metrics.requests import FACTS, ROLLUP
from starledger.operators.frames import (
    create_local_table,
    map_values,
    prepend_literal_columns,
    union_all,
)
from starledger.periods import GRAINS, Calendar, DateRange
from starledger.plans.kpis import (
    KPIS,
    additive_terms,
    terms_to_fractions,
    fraction_value,
)
from starledger.plans.layout import ROW_TABLES, TOTAL_LABEL
from starledger.plans.star import Star
from starledger.session import run_concurrently

# Broadcast up to this many (query, day) pairs. Above this, use a salted sort-merge join.
MAX_BROADCAST_DAYS = 500_000
NUM_SALTS = 16
# Maximum number of grouping sets whose dates are broadcast to one scan. The built-in model has
# at most 128 per table.
CUTS_PER_SCAN = 256

_SCHEMA = f"question bigint, kpi_date date, labels array<string>, value {CENTS_DECIMAL}"


@dataclass(frozen=True)
class _ScanRequirement:
    """The data to read for a group of queries with the same shape."""

    source: str
    metric: str
    grain: str
    kpi_name: str | None
    dimension_set: list[str]
    dated: bool
    windows: list[list[date]]
    question_days: int


def compute_query_values(
    star: Star, questions: DataFrame, model: SemanticModel
) -> DataFrame:
    """Return ``question, kpi_date, labels, value`` rows for validated, deduplicated requests.

    ``questions`` has one row per query id (``question``), with the request columns plus
    ``first_day``, ``last_day``, ``dated`` (group by date) and ``compares`` (compare periods).
    """
    questions = _route_queries(star, questions)
    requirements = _collect_scan_requirements(questions)
    plan_builders = [partial(create_local_table, star.spark, [], _SCHEMA)]
    if rollup_reqs := [req for req in requirements if req.source == ROLLUP]:
        queries_df = questions.filter(F.col("source") == ROLLUP)
        plan_builders.append(
            partial(_aggregate_from_rollups, star, queries_df, rollup_reqs)
        )
    fact_reqs = [req for req in requirements if req.source == FACTS]
    queries_df = questions.filter(F.col("source") == FACTS)
    for table in ROW_TABLES.values():
        table_reqs = [
            req for req in fact_reqs if model.metrics[req.metric].measure.table is table
        ]
        grouping_sets = _build_grouping_sets(table_reqs, model)
        for offset in range(0, len(grouping_sets), CUTS_PER_SCAN):
            totals = GroupingSetTotals(
                table, grouping_sets[offset : offset + CUTS_PER_SCAN], model
            )
            plan_builders.append(
                partial(_aggregate_from_facts, star, queries_df, table_reqs, totals)
            )
    return union_all(run_concurrently(star.spark, plan_builders))


def _route_queries(star: Star, questions: DataFrame) -> DataFrame:
    """Route daily rollup breakdowns to the fact tables when no KPIs are stored, saving a scan.

    They differ from fact breakdowns only in excluding rows with a label equal to ``TOTAL_LABEL``.
    """
    is_daily_rollup = (F.col("source") == ROLLUP) & (F.col("grain") == "day")
    is_daily_breakdown = is_daily_rollup & (F.array_size("dimensions") > 0)
    use_facts = is_daily_breakdown & F.lit(not star.stores_kpis)
    return questions.withColumns(
        {
            "source": F.when(use_facts, FACTS).otherwise(F.col("source")),
            "hides_total": use_facts,
            "dimension_set": F.sort_array(F.array_distinct("dimensions")),
        }
    )


def _collect_scan_requirements(questions: DataFrame) -> list[_ScanRequirement]:
    """Collect the scan requirements to the driver.

    The result size is bounded by the model and the calendar, regardless of the request count.
    """
    group_keys = ["source", "metric", "grain", "kpi_name", "dimension_set", "dated"]
    summary_df = questions.groupBy(group_keys).agg(
        F.collect_set(F.array("first_day", "last_day")),
        F.sum(F.datediff("last_day", "first_day") + 1),
    )
    requirements = (_ScanRequirement(*row) for row in summary_df.collect())
    return sorted(requirements, key=lambda req: (req.metric, req.dimension_set))


def _build_grouping_sets(
    needs: Sequence[_ScanRequirement], model: SemanticModel
) -> list[GroupingSet]:
    grouping_sets: dict[tuple, GroupingSet] = {}
    for req in needs:
        measure = model.metrics[req.metric].measure
        dimensions = tuple(req.dimension_set)
        key = (measure.filters, measure.distinct_column, dimensions)
        grouping_set = grouping_sets.setdefault(key, GroupingSet(dimensions))
        for first_day, last_day in req.windows:
            grouping_set.require(req.metric, first_day, last_day, req.dated)
    return list(grouping_sets.values())


def _join_query_windows(
    totals_df: DataFrame,
    label_columns: Sequence[str],
    questions: DataFrame,
    join_keys: Sequence[str],
    needs: Sequence[_ScanRequirement],
    calendar: Calendar,
) -> DataFrame:
    """Join each total to the queries covering its date, adding ``question`` and ``kpi_date``."""
    period_starts = {
        grain: calendar.period_start(grain, "full_date") for grain in GRAINS
    }
    kpi_date = F.when(F.col("dated"), map_values("grain", period_starts)).alias(
        "kpi_date"
    )
    query_days_df = questions.withColumn(
        "full_date", F.explode(F.sequence("first_day", "last_day"))
    ).select("question", "full_date", kpi_date, *join_keys)
    if sum(req.question_days for req in needs) <= MAX_BROADCAST_DAYS:
        return totals_df.join(F.broadcast(query_days_df), [*join_keys, "full_date"])
    salted_df = totals_df.withColumn(
        "salt", F.pmod(F.hash("full_date", *label_columns), F.lit(NUM_SALTS))
    )
    replicated_df = query_days_df.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(NUM_SALTS - 1)))
    )
    return salted_df.join(
        replicated_df.hint("merge"), [*join_keys, "full_date", "salt"]
    )


def _with_null_rows(terms_df: DataFrame, questions: DataFrame) -> DataFrame:
    """Add a row of nulls for each query that must return a result even when no data matches."""
    always_has_result = (F.col("compares") | ~F.col("dated")) & (
        F.array_size("dimensions") == 0
    )
    return union_all(
        [terms_df, questions.filter(always_has_result).select("question")],
        fill_missing=True,
    )


def _aggregate_from_rollups(
    star: Star, questions: DataFrame, needs: Sequence[_ScanRequirement]
) -> DataFrame:
    grain_dfs = []
    for grain in GRAINS:
        if grain_reqs := [req for req in needs if req.grain == grain]:
            kpis = [KPIS[name] for name in sorted({req.kpi_name for req in grain_reqs})]
            days = [
                day for req in grain_reqs for window in req.windows for day in window
            ]
            kpis_df = star.kpis(
                grain, additive_terms(kpis), DateRange(min(days), max(days))
            )
            grain_dfs.append(
                prepend_literal_columns(terms_to_fractions(kpis_df, kpis), grain=grain)
            )

    is_breakdown = F.col("label") != TOTAL_LABEL
    kpis_df = union_all(grain_dfs).withColumnRenamed("period_start", "full_date")
    totals_df = kpis_df.withColumns(
        {"sliced": is_breakdown, "label": F.when(is_breakdown, F.col("label"))}
    )
    queries_df = questions.withColumn("sliced", F.array_size("dimensions") > 0)
    join_keys = ["grain", "kpi_name", "sliced"]
    terms_df = _join_query_windows(
        totals_df, ["label"], queries_df, join_keys, needs, star.calendar
    )
    value = fraction_value(F.sum("dividend"), F.sum("divisor"), 2).cast(CENTS_DECIMAL)
    return (
        _with_null_rows(terms_df, questions)
        .groupBy("question", "kpi_date", "label")
        .agg(value.alias("value"))
        .select(
            "question",
            "kpi_date",
            F.array_compact(F.array("label")).alias("labels"),
            "value",
        )
    )


def _aggregate_from_facts(
    star: Star,
    questions: DataFrame,
    needs: Sequence[_ScanRequirement],
    cuts: GroupingSetTotals,
) -> DataFrame:
    lookup_rows = [
        (m, gs.dimensions, i) for i, gs in enumerate(cuts.cuts) for m in gs.metrics
    ]
    lookup_df = create_local_table(
        star.spark, lookup_rows, "metric string, dimension_set array<string>, cut int"
    )
    queries_df = questions.join(F.broadcast(lookup_df), ["metric", "dimension_set"])
    label_columns = cuts.slots
    bucket_totals_df = cuts.per_stretch(star)
    terms_df = _join_query_windows(
        bucket_totals_df,
        [*label_columns.values()],
        queries_df,
        ["cut"],
        needs,
        star.calendar,
    )
    totals_df = cuts.added_up(
        _with_null_rows(terms_df, queries_df), ["question", "kpi_date"]
    )
    return (
        totals_df.join(
            questions.select("question", "metric", "dimensions", "hides_total"),
            "question",
        )
        .withColumn("labels", _labels_in_request_order(label_columns))
        .filter(~(F.col("hides_total") & F.array_contains("labels", TOTAL_LABEL)))
        .select("question", "kpi_date", "labels", cuts.value().alias("value"))
    )


def _labels_in_request_order(label_columns: dict[str, str]) -> Column:
    labels = F.array(
        *(F.col(column).cast("string") for column in label_columns.values())
    )
    label_map = F.map_from_arrays(F.lit(list(label_columns)), labels).cast(
        "map<string, string>"
    )
    return F.transform("dimensions", lambda name: F.element_at(label_map, name))
