"""Read input tables from files, a catalog or DataFrames and apply their declared schemas."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Mapping
from datetime import date
from functools import cache, partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.functions.dates import date_literal
from starledger.operators.skew import (
    HotKeys,
    ManyToOne,
    find_hot_keys,
    tasks_for_tables,
)
from starledger.sources.schemas import OPERATIONAL_TABLES, TableSchema


class Sources:
    """The input tables, looked up by schema: ``sources[CUSTOMERS]``.

    ``read_table`` may be any reader, including JDBC. It is called lazily on first access, so a
    job requires only the tables that it uses.
    """

    def __init__(
        self, spark: SparkSession, read_table: Callable[[TableSchema], DataFrame]
    ) -> None:
        self.spark = spark
        self._open = cache(lambda table: conform_to_schema(read_table(table), table))
        self._hot_keys = cache(self._count_foreign_keys)
        self._tasks = cache(lambda table: tasks_for_tables(self[table]))
        self._counting: dict[TableSchema, Lock] = defaultdict(Lock)

    @classmethod
    def from_folder(
        cls,
        spark: SparkSession,
        folder: str,
        file_format: str = "parquet",
        **options: str,
    ) -> Sources:
        """Read tables from ``<folder>/<name>.<file_format>``, each a file or a folder of files.

        With the ``header`` option, CSV columns are matched by name. Reading fails on a malformed
        CSV or JSON value, or if the CSV files in a table's folder have different headers.
        """
        options = {"mode": "FAILFAST", "enforceSchema": "false", **options}
        has_header = (
            file_format == "csv" and str(options.get("header")).lower() == "true"
        )

        def read_table(table: TableSchema) -> DataFrame:
            reader = spark.read.format(file_format).options(**options)
            schema = table.ddl
            path = f"{folder}/{table.name}.{file_format}"
            if has_header:
                header = reader.load(path).columns
                dtypes = {
                    name: table.columns.get(name.lower(), "string") for name in header
                }
                schema = ", ".join(
                    f"`{name}` {dtype}" for name, dtype in dtypes.items()
                )
            return reader.schema(schema or table.ddl).load(path)

        return cls(spark, read_table)

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str | None = None) -> Sources:
        """Read tables or views by name from the Spark catalog."""
        prefix = f"{database}." if database else ""
        return cls(spark, lambda table: spark.table(prefix + table.name))

    def __getitem__(self, table: TableSchema) -> DataFrame:
        return self._open(table)

    def link(self, child: TableSchema, parent: TableSchema) -> ManyToOne:
        """Return the many-to-one join from ``child`` to ``parent`` on their foreign key.

        Hot keys are computed for all of a table's foreign keys together, then cached.
        """

        def get_hot_keys() -> HotKeys:
            with self._counting[child]:
                return self._hot_keys(child)[parent.key]

        get_task_count = partial(self.tasks_for, child, parent)
        return ManyToOne(
            self[child], parent.key, child.key, get_hot_keys, get_task_count
        )

    def tasks_for(self, *tables: TableSchema) -> int:
        """Return the task count needed to shuffle the largest of ``tables`` without spilling.

        Returns 0 if any task count is sufficient.
        """
        return max(map(self._tasks, tables), default=0)

    def replace(self, overrides: Mapping[TableSchema, DataFrame]) -> Sources:
        """Return a copy of these sources with some tables replaced by the given DataFrames."""
        overrides = dict(overrides)
        return Sources(
            self.spark,
            lambda table: overrides[table] if table in overrides else self[table],
        )

    def as_of(self, day: date) -> Sources:
        """Filter operational tables to rows dated on or before ``day``, for historical loads."""

        def read_table(table: TableSchema) -> DataFrame:
            if table in OPERATIONAL_TABLES and table.date_column:
                return self[table].filter(F.col(table.date_column) <= date_literal(day))
            return self[table]

        return Sources(self.spark, read_table)

    def _count_foreign_keys(self, child: TableSchema) -> dict[str, HotKeys]:
        keys = [
            t.key
            for t in OPERATIONAL_TABLES
            if t.key in child.columns and t.key != child.key
        ]
        return dict(
            zip(keys, find_hot_keys(self[child], *([key] for key in keys)), strict=True)
        )


def conform_to_schema(df: DataFrame, table: TableSchema) -> DataFrame:
    """Select the columns of ``table`` in schema order and cast them to their declared types."""
    return df.selectExpr(
        *(
            f"CAST({column} AS {dtype}) AS {column}"
            for column, dtype in table.columns.items()
        )
    )
