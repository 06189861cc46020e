"""Helpers for building and combining DataFrames and column expressions."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping, Sequence
from functools import cache, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


@cache
def parse_schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], ddl: str
) -> DataFrame:
    """Create a small local relation that has a known size and needs no Python worker to read."""
    schema = parse_schema(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union ``dfs`` by column name, optionally filling missing columns with null."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def prepend_literal_columns(rows: DataFrame, /, **literals: object) -> DataFrame:
    """Prepend one literal column to ``rows`` for each keyword argument."""
    return rows.select(
        *(F.lit(value).alias(name) for name, value in literals.items()), "*"
    )


def sum_by(
    rows: DataFrame, group_columns: Iterable[str], sums: Mapping[str, Column | str]
) -> DataFrame:
    """Sum each expression in ``sums`` per group, using its key as the output column name."""
    return rows.groupBy(*group_columns).agg(
        *(F.sum(expr).alias(name) for name, expr in sums.items())
    )


def count_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute ``table_name, row_count`` for all tables, including empty ones, in a single job."""
    spark = next(iter(tables.values())).sparkSession
    zero_counts_df = create_local_table(
        spark, [(name, 0) for name in tables], "table_name string, rows int"
    )
    tagged_dfs = (
        prepend_literal_columns(df.select(), table_name=name, rows=1)
        for name, df in tables.items()
    )
    return (
        union_all([zero_counts_df, *tagged_dfs])
        .groupBy("table_name")
        .agg(F.sum("rows").alias("row_count"))
    )


def filter_to_range(rows: DataFrame, reference_df: DataFrame, column: str) -> DataFrame:
    """Filter ``rows`` to the min/max range of ``column`` in ``reference_df``.

    As a pre-filter for a join on that column, this drops no matches, and it lets the scan skip
    most of a table whose ids increase over time. The bounds are computed eagerly because
    predicate pushdown requires literals.
    """
    min_value, max_value = reference_df.agg(F.min(column), F.max(column)).first()
    return rows.where(F.col(column).between(F.lit(min_value), F.lit(max_value)))


def any_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.or_, conditions, F.lit(False))


def all_of(conditions: Iterable[Column]) -> Column:
    return reduce(operator.and_, conditions, F.lit(True))


def case_when(cases: Iterable[tuple[Column, object]]) -> Column:
    """Build a CASE WHEN expression from ``(condition, value)`` pairs, defaulting to null."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, F.when(*first))


def first_matching_condition(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none match."""
    return case_when((condition, name) for name, condition in conditions.items())


def map_values(column: str, mapping: Mapping[object, object]) -> Column:
    """Look up each value of ``column`` in ``mapping``, returning null for unmapped values."""
    key = F.col(column)
    return case_when((key == candidate, value) for candidate, value in mapping.items())


def explode_dimensions(label_columns: Mapping[str, str]) -> Column:
    """Unpivot label columns into ``(dimension, label)`` rows so one scan serves every breakdown."""
    pairs = (
        F.struct(F.lit(dimension).alias("dimension"), F.col(column).alias("label"))
        for dimension, column in label_columns.items()
    )
    return F.inline(F.array(*pairs))
