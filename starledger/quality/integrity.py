"""Key constraint checks for a published warehouse, as Parquet does not enforce them."""

from __future__ import annotations

from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.operators.distinct import count_distinct
from starledger.operators.frames import (
    create_local_table,
    sum_by,
    prepend_literal_columns,
    union_all,
)
from starledger.operators.id_sets import IdSet
from starledger.operators.skew import ManyToOne, is_broadcastable
from starledger.plans.layout import DIM_DATE, DIM_KPI, RowTable
from starledger.warehouse.reader import Warehouse

_CHECK_COLUMNS = ["table_name", "column_name", "rule"]


class KeyIntegrityError(RuntimeError):
    """A warehouse has duplicate or orphaned keys."""


def validate_key_integrity(warehouse: Warehouse) -> None:
    """Raise ``KeyIntegrityError`` if ``key_violations`` reports any violations."""
    if (
        failed_checks := key_violations(warehouse)
        .filter(F.col("violations") > 0)
        .collect()
    ):
        columns = ", ".join(
            sorted(f"{row.table_name}.{row.column_name}" for row in failed_checks)
        )
        raise KeyIntegrityError(
            f"{warehouse.folder} has repeated or dangling keys in {columns}."
        )


def key_violations(warehouse: Warehouse) -> DataFrame:
    """Return ``table_name, column_name, rule, row_count, violations`` for every key column.

    The ``unique`` rule counts null and duplicate values of a surrogate key or id. The
    ``resolves`` rule counts rows whose foreign key is missing from its dimension.
    """
    dimension_by_key = {"date_key": DIM_DATE, "kpi_key": DIM_KPI}
    dimension_by_key |= {lookup.key: lookup.table for lookup in warehouse.held_lookups}
    dimension_by_key |= {
        table.key: table.name
        for table in warehouse.held_row_tables
        if not table.is_fact
    }

    unique_keys = {name: [key] for key, name in dimension_by_key.items()}
    unique_keys |= {
        table.name: [table.key, table.id] for table in warehouse.held_row_tables
    }
    unique_keys |= {table.name: ["kpi_fact_key"] for table in warehouse.held_kpi_tables}
    foreign_keys = {
        name: [
            c
            for c in warehouse.table(name).columns
            if c not in unique_columns and _referenced_key(c) in dimension_by_key
        ]
        for name, unique_columns in unique_keys.items()
    }

    checks = [
        (name, column, rule, 0, 0)
        for rule, tables in (("unique", unique_keys), ("resolves", foreign_keys))
        for name, columns in tables.items()
        for column in columns
    ]
    schema = "table_name string, column_name string, rule string, row_count long, violations long"
    results = [
        create_local_table(warehouse.spark, checks, schema),
        _count_duplicate_keys(_unpivot_key_columns(warehouse, unique_keys)),
    ]
    get_parent_keys = cache(
        lambda parent: IdSet(warehouse.table(parent.name).select(parent.key))
    )
    for fact in warehouse.held_row_tables:
        if fact.is_fact and not is_broadcastable(warehouse.table(fact.name)):
            for parent in fact.parents:
                foreign_keys[fact.name].remove(parent.key)
                results.append(
                    _count_orphans_by_row(
                        warehouse, fact, parent.key, get_parent_keys(parent)
                    )
                )
    if referenced_keys := {
        _referenced_key(column)
        for columns in foreign_keys.values()
        for column in columns
    }:
        parent_keys_df = _unpivot_key_columns(
            warehouse,
            {
                name: [key]
                for key, name in dimension_by_key.items()
                if key in referenced_keys
            },
        )
        results.append(
            _count_orphans_by_value(
                _unpivot_key_columns(warehouse, foreign_keys), parent_keys_df.distinct()
            )
        )
    return sum_by(
        union_all(results),
        _CHECK_COLUMNS,
        {"row_count": "row_count", "violations": "violations"},
    )


def _referenced_key(column: str) -> str:
    """Return the dimension key a column references. Role-playing date keys map to ``date_key``."""
    return "date_key" if column.endswith("date_key") else column


def _unpivot_key_columns(
    warehouse: Warehouse, keys_by_table: dict[str, list[str]]
) -> DataFrame:
    """Unpivot key columns to ``table_name, column_name, value``, scanning each table once."""
    return union_all(
        prepend_literal_columns(
            warehouse.table(name).unpivot([], keys, "column_name", "value"),
            table_name=name,
        )
        for name, keys in keys_by_table.items()
        if keys
    )


def _count_duplicate_keys(keys_df: DataFrame) -> DataFrame:
    sum_exprs = {"row_count": F.lit(1)}
    counts = count_distinct(
        prepend_literal_columns(keys_df, rule="unique"),
        _CHECK_COLUMNS,
        "value",
        "keys",
        sum_exprs,
    )
    violation_count = F.col("row_count") - F.col("keys")
    return counts.select(
        *_CHECK_COLUMNS, "row_count", violation_count.alias("violations")
    )


def _count_orphans_by_row(
    warehouse: Warehouse, fact: RowTable, key: str, parent_keys: IdSet
) -> DataFrame:
    """Count orphans row by row: customer and product cardinality is too high to pre-aggregate."""
    fact_df = warehouse.table(fact.name)
    orphans = parent_keys.join(fact_df, "left_anti", ManyToOne(fact_df, key, fact.id))
    counts = fact_df.agg(F.count("*").alias("row_count")).crossJoin(
        orphans.agg(F.count("*").alias("violations"))
    )
    return prepend_literal_columns(
        counts, table_name=fact.name, column_name=key, rule="resolves"
    )


def _count_orphans_by_value(
    foreign_keys_df: DataFrame, parent_keys_df: DataFrame
) -> DataFrame:
    """Count orphans, pre-aggregating by key so that each distinct value is looked up once."""
    column = F.col("column_name")
    referenced_key = F.when(column.endswith("date_key"), "date_key").otherwise(column)
    value_counts = (
        prepend_literal_columns(foreign_keys_df, rule="resolves")
        .groupBy(*_CHECK_COLUMNS, referenced_key.alias("target"), "value")
        .count()
    )
    joined_df = value_counts.join(
        parent_keys_df.toDF("owner", "target", "value"), ["target", "value"], "left"
    )
    orphan_count = F.when(F.isnull("owner"), F.col("count")).otherwise(0)
    return joined_df.select(
        *_CHECK_COLUMNS,
        F.col("count").alias("row_count"),
        orphan_count.alias("violations"),
    )
