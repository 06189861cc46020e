"""Shared test helpers for comparing Spark results with each other and with DuckDB."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping
from contextlib import redirect_stdout
from datetime import datetime
from functools import partial
from io import StringIO
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from starledger import Star, Warehouse
from starledger.expected import expected_sql, with_shared_definitions
from starledger.operators.frames import parse_schema
from starledger.periods import GRAINS
from starledger.plans.kpis import KPIS
from starledger.plans.layout import ROW_TABLES
from starledger.session import run_concurrently
from starledger.sources.schemas import TableSchema

SPARK_TYPES = {
    "varchar": "string",
    "integer": "int",
    "varchar[]": "array<string>",
    "timestamp with time zone": "timestamp",
}


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``folder``."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.read_parquet(str(files)).create_view(path.stem)
    return connection


def query_duckdb(folder: str | Path, sql: str) -> list[tuple]:
    """Return the rows of a DuckDB query, which may use shared definitions like ``sold_lines``."""
    with connect_duckdb(folder) as connection:
        return connection.sql(with_shared_definitions(sql)).fetchall()


def sort_rows(rows) -> list[tuple]:
    """Return rows as sorted tuples, comparing doubles last so rounding cannot reorder them."""

    def sort_key(row: tuple) -> list:
        values = sorted(row, key=lambda value: isinstance(value, float))
        return [
            (type(value).__name__, value if value is not None else 0)
            for value in values
        ]

    return sorted(map(tuple, rows), key=sort_key)


def collect_sorted(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame as sorted tuples, selecting only ``columns`` if given."""
    return sort_rows((frame.select(*columns) if columns else frame).collect())


def collect_rows(frame: DataFrame) -> list[tuple]:
    """Collect a DataFrame as tuples, preserving row order."""
    return [tuple(row) for row in frame.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that the rows are equal, with a small relative tolerance for doubles."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for got, wanted in zip(actual, expected, strict=True):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{got}, expected {wanted}"


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-14)
    return got == wanted


def assert_matches_sql(result_df: DataFrame, job: str, folder: str | Path) -> None:
    assert_matches_statement(result_df, expected_sql(job), folder)


def assert_matches_statement(
    result_df: DataFrame, sql: str, folder: str | Path
) -> None:
    """Assert that ``result_df`` matches the query's schema and rows, in order if it is sorted."""
    with connect_duckdb(folder) as connection:
        relation = connection.sql(sql)
        dtypes = [
            SPARK_TYPES.get(dtype, dtype)
            for dtype in (str(t).lower() for t in relation.types)
        ]
        expected_schema = list(zip(relation.columns, dtypes, strict=True))
        expected_rows = [
            tuple(map(_normalize_timestamp, row)) for row in relation.fetchall()
        ]
    assert (
        result_df.dtypes == expected_schema
    ), f"{result_df.dtypes}, expected {expected_schema}"
    normalize_order = list if re.search(r"^ORDER BY", sql, re.MULTILINE) else sort_rows
    assert_same_rows(
        normalize_order(collect_rows(result_df)), normalize_order(expected_rows)
    )


def _normalize_timestamp(value: object) -> object:
    """Convert a timestamp to naive local time, matching what Spark returns from ``collect``."""
    return (
        value.astimezone().replace(tzinfo=None)
        if isinstance(value, datetime)
        else value
    )


def write_tables(folder: Path, tables: Mapping[TableSchema, list[tuple]]) -> str:
    """Write one Parquet file per table and return the folder path."""
    for table, rows in tables.items():
        records = [dict(zip(table.columns, row, strict=True)) for row in rows]
        arrow_table = pa.Table.from_pylist(
            records, to_arrow_schema(parse_schema(table.ddl))
        )
        pq.write_table(arrow_table, folder / f"{table.name}.parquet")
    return str(folder)


def collect_star_contents(star: Star) -> dict[str, list[tuple]]:
    """Collect a star's rows and KPIs with labels and natural keys instead of surrogate keys."""
    views = {
        name: star.select(table, *table.view_columns)
        for name, table in ROW_TABLES.items()
    }
    views |= {grain: star.kpis(grain, list(KPIS.values())) for grain in GRAINS}
    return _collect_dataframes(star.spark, views)


def collect_warehouse_tables(warehouse: Warehouse) -> dict[str, list[tuple]]:
    """Collect the stored rows of every warehouse table, including surrogate keys."""
    return _collect_dataframes(
        warehouse.spark,
        {name: warehouse.table(name) for name in warehouse.release.tables},
    )


def _collect_dataframes(
    spark: SparkSession, dfs: dict[str, DataFrame]
) -> dict[str, list[tuple]]:
    rows = run_concurrently(spark, (partial(collect_sorted, df) for df in dfs.values()))
    return dict(zip(dfs, rows, strict=True))


def get_final_plan(frame: DataFrame) -> str:
    """Execute ``frame`` and return its final physical plan after adaptive query execution."""
    frame.collect()
    with redirect_stdout(StringIO()) as output:
        frame.explain()
    return output.getvalue().split("\n+- == Initial Plan ==")[0]
