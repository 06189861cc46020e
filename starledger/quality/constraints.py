"""Not-null, primary key, foreign key and label checks for the source tables."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.operators.distinct import (
    count_distinct,
    bitmap_word_index,
    find_bitmap_words_with_duplicates,
)
from starledger.operators.frames import (
    any_of,
    first_matching_condition,
    prepend_literal_columns,
    union_all,
)
from starledger.operators.id_sets import IdSet
from starledger.periods import Calendar
from starledger.plans.keyed import extract_source_labels
from starledger.plans.layout import LOOKUPS, SLICE_LOOKUPS, TOTAL_LABEL
from starledger.sources.feeds import Feed
from starledger.sources.schemas import (
    CUSTOMERS,
    FOREIGN_KEYS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    TICKETS,
    TableSchema,
)
from starledger.sources.tables import Sources
from starledger.storage.scratch import materialize


class InvalidSourceError(ValueError):
    """A source table violates a constraint that the warehouse relies on."""


def validate_sources(sources: Sources, tables: Sequence[TableSchema]) -> None:
    """Raise ``InvalidSourceError`` on nulls in required columns or duplicate primary keys."""
    if not tables:
        return
    keys_df = union_all(
        sources[table].select(
            F.lit(table.name).alias("table_name"),
            F.col(table.key).alias("id"),
            any_of(F.isnull(column) for column in table.required).alias("incomplete"),
        )
        for table in tables
    )
    sum_exprs = {
        "incomplete_rows": F.col("incomplete").cast("int"),
        "keyed_rows": F.col("id").isNotNull().cast("int"),
    }
    errors = []
    for stats in count_distinct(
        keys_df, ["table_name"], "id", "ids", sum_exprs
    ).collect():
        if stats.incomplete_rows:
            errors.append(
                f"{stats.table_name}: {stats.incomplete_rows} rows lack a required value"
            )
        if duplicate_count := stats.keyed_rows - stats.ids:
            errors.append(
                f"{stats.table_name}: {duplicate_count} rows repeat a primary key"
            )
    if errors:
        raise InvalidSourceError("; ".join(sorted(errors)))


def null_counts(sources: Sources, tables: Sequence[TableSchema]) -> DataFrame:
    """Count the nulls in every required column.

    Output columns: ``table_name, column_name, row_count, null_count, passed``.
    """

    def count_nulls(table: TableSchema) -> DataFrame:
        null_count_exprs = (
            F.count_if(F.isnull(column)).alias(column) for column in table.required
        )
        wide_df = sources[table].agg(F.count("*").alias("row_count"), *null_count_exprs)
        long_df = wide_df.unpivot(
            "row_count", table.required, "column_name", "null_count"
        )
        return prepend_literal_columns(
            long_df.select("column_name", "row_count", "null_count"),
            table_name=table.name,
        )

    return union_all(map(count_nulls, tables)).withColumn(
        "passed", F.col("null_count") == 0
    )


def find_duplicate_keys(sources: Sources, tables: Sequence[TableSchema]) -> DataFrame:
    """Return ``table_name, key_value, row_count, variant_count`` for every duplicate key.

    A feed uses its target table's key, and its envelope columns are ignored when comparing rows,
    so one variant means redeliveries and more mean different versions. Only ids are shuffled to
    find candidate duplicates; full rows are compared only for those candidates.
    """
    payload_schemas = {
        table: table.target if isinstance(table, Feed) else table for table in tables
    }
    keyed_dfs = {
        table: prepend_literal_columns(
            sources[table], table_name=table.name
        ).withColumn("key_value", F.col(schema.key))
        for table, schema in payload_schemas.items()
    }
    ids = union_all(df.select("table_name", "key_value") for df in keyed_dfs.values())
    candidate_words = materialize(
        find_bitmap_words_with_duplicates(ids, ["table_name"], "key_value")
    )
    variants = union_all(
        df.withColumn("word", bitmap_word_index("key_value"))
        .join(
            candidate_words.filter(F.col("table_name") == table.name),
            "word",
            "left_semi",
        )
        .groupBy("table_name", "key_value", *payload_schemas[table].columns)
        .count()
        .select("table_name", "key_value", "count")
        for table, df in keyed_dfs.items()
    )
    return (
        variants.groupBy("table_name", "key_value")
        .agg(F.sum("count").alias("row_count"), F.count("*").alias("variant_count"))
        .filter(F.col("row_count") > 1)
    )


def find_source_orphans(sources: Sources) -> DataFrame:
    """Find non-null foreign keys that have no matching parent row.

    Output columns: ``table_name, row_id, column_name, missing_id``.
    """
    parent_ids = {
        parent: IdSet(sources[parent].select(parent.key)) for _, parent in FOREIGN_KEYS
    }

    def find_orphans(child: TableSchema, parent: TableSchema) -> DataFrame:
        child_df = sources[child].dropna(subset=parent.key)
        orphans = parent_ids[parent].join(
            child_df, "left_anti", sources.link(child, parent)
        )
        return orphans.select(
            F.lit(child.name).alias("table_name"),
            F.col(child.key).alias("row_id"),
            F.lit(parent.key).alias("column_name"),
            F.col(parent.key).alias("missing_id"),
        )

    return union_all(find_orphans(child, parent) for child, parent in FOREIGN_KEYS)


def find_invalid_labels(sources: Sources) -> DataFrame:
    """Return ``dimension, label, problem, row_count`` for every invalid lookup label.

    A ``reserved`` label collides with the total member, a ``blank`` one is empty or all spaces,
    and a ``variant`` differs from another only in leading or trailing spaces or ASCII case.
    """
    normalized_label = F.translate(F.trim("label"), ascii_uppercase, ascii_lowercase)
    labels = materialize(
        extract_source_labels(sources, list(LOOKUPS.values()))
        .groupBy("dimension", "label")
        .agg(F.count("*").alias("row_count"))
        .withColumn("folded", normalized_label)
    )
    variant_counts = labels.groupBy("dimension", "folded").agg(
        F.count("*").alias("spellings")
    )
    has_total = F.col("dimension").isin([lookup.name for lookup in SLICE_LOOKUPS])
    problem = first_matching_condition(
        {
            "reserved": has_total & (F.col("label") == TOTAL_LABEL),
            "blank": F.col("folded") == "",
            "variant": F.col("spellings") > 1,
        }
    )
    return (
        labels.join(variant_counts, ["dimension", "folded"])
        .select("dimension", "label", problem.alias("problem"), "row_count")
        .dropna(subset="problem")
    )


def find_dropped_rows(sources: Sources, calendar: Calendar) -> DataFrame:
    """Return ``table_name, row_id, reason`` for every source row that the load drops.

    The reason is the first failed check: ``order`` (missing), ``date`` (outside the calendar),
    then ``customer`` and ``product`` (missing or not loaded).
    """

    def with_date_flag(table: TableSchema) -> DataFrame:
        return sources[table].withColumn(
            "date_ok", calendar.span.holds(table.date_column)
        )

    def get_loaded_ids(table: TableSchema, flag_column: str) -> DataFrame:
        return (
            with_date_flag(table)
            .filter("date_ok")
            .select(table.key, F.lit(True).alias(flag_column))
        )

    def join_parent_flags(
        child: TableSchema, df: DataFrame, parent: TableSchema
    ) -> DataFrame:
        """Left join the parent's flags. The child's own date flag takes precedence."""
        new_columns = [
            name for name in parent_dfs[parent].columns if name not in df.columns
        ]
        flags = parent_dfs[parent].select(parent.key, *new_columns)
        return sources.link(child, parent).join(df, flags, "left")

    parent_dfs = {
        CUSTOMERS: get_loaded_ids(CUSTOMERS, "customer_ok"),
        PRODUCTS: get_loaded_ids(PRODUCTS, "product_ok"),
    }
    parent_dfs[ORDERS] = join_parent_flags(
        ORDERS, with_date_flag(ORDERS), CUSTOMERS
    ).withColumn("order_ok", F.lit(True))
    lines = join_parent_flags(ORDER_ITEMS, sources[ORDER_ITEMS], ORDERS)
    flagged_dfs = {
        CUSTOMERS: with_date_flag(CUSTOMERS),
        PRODUCTS: with_date_flag(PRODUCTS),
        ORDER_ITEMS: join_parent_flags(ORDER_ITEMS, lines, PRODUCTS),
        PAYMENTS: join_parent_flags(PAYMENTS, with_date_flag(PAYMENTS), ORDERS),
        TICKETS: join_parent_flags(TICKETS, with_date_flag(TICKETS), CUSTOMERS),
    }

    def with_drop_reason(table: TableSchema, df: DataFrame) -> DataFrame:
        checks = [
            name
            for name in ("order", "date", "customer", "product")
            if f"{name}_ok" in df.columns
        ]
        reason = first_matching_condition(
            {check: ~F.col(f"{check}_ok").eqNullSafe(True) for check in checks}
        )
        reasons_df = df.select(F.col(table.key).alias("row_id"), reason.alias("reason"))
        return prepend_literal_columns(reasons_df, table_name=table.name)

    return union_all(with_drop_reason(*entry) for entry in flagged_dfs.items()).dropna(
        subset="reason"
    )
