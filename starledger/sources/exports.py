"""Parse raw text exports into typed tables and quarantine invalid lines.

Each export line holds one ``|``-delimited row of the table it names. There is no quoting or
trimming, and an empty field is null.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.operators.frames import (
    any_of,
    case_when,
    first_matching_condition,
    prepend_literal_columns,
    union_all,
)
from starledger.session import run_concurrently
from starledger.sources.schemas import OPERATIONAL_TABLES, PRICE, RATE, TableSchema
from starledger.storage.releases import Release
from starledger.storage.scratch import materialize

ACCEPTED = "accepted"
QUARANTINE = "quarantine"

# Required text format per type. Casting alone would also accept spaces, exponents and "2025-1".
FIELD_FORMATS = {
    "bigint": r"-?[0-9]{1,18}",
    PRICE: r"-?[0-9]{1,18}(\.[0-9]{1,2})?",
    RATE: r"-?[0-9]{1,18}(\.[0-9]{1,4})?",
    "date": r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}",
}


def validate_export_lines(lines: DataFrame) -> DataFrame:
    """Validate export lines, adding a ``verdict`` and, for well-formed lines, a ``record_id``.

    The verdict is the first match among ``unknown_table``, ``field_count``, ``missing_value``,
    ``bad_value``, ``duplicate_key`` and ``accepted``. When well-formed lines share a key, the one
    with the smallest ``line_id`` is accepted.
    """
    rejection_reason = case_when(
        (F.col("table_name") == table.name, _rejection_reason(table))
        for table in OPERATIONAL_TABLES
    ).otherwise("unknown_table")
    record_id = F.when(F.isnull("defect"), F.get("fields", 0).try_cast("bigint"))
    validated = (
        _split(lines)
        .withColumn("defect", rejection_reason)
        .withColumn("record_id", record_id)
    )
    validated = materialize(validated.drop("fields"))

    # Join back on the unique line id so that a heavily duplicated key does not cause skew.
    first_occurrences = (
        validated.filter(F.isnull("defect"))
        .groupBy("table_name", "record_id")
        .agg(F.min("line_id").alias("line_id"))
        .select("line_id", F.lit(ACCEPTED).alias("first"))
    )
    verdict = F.coalesce("defect", "first", F.lit("duplicate_key"))
    return validated.join(first_occurrences, "line_id", "left").select(
        "line_id", "table_name", "line_text", verdict.alias("verdict"), "record_id"
    )


def split_exports_by_table(lines: DataFrame) -> dict[str, DataFrame]:
    """Split an export batch into six typed tables and a ``quarantine`` table, keyed by name.

    Rejected lines go to the quarantine. Each typed table ends with the source ``line_id`` column.
    """
    is_accepted = F.col("verdict") == ACCEPTED
    destination = F.when(is_accepted, F.col("table_name")).otherwise(QUARANTINE)
    validated = materialize(
        validate_export_lines(lines).withColumn("destination", destination),
        "destination",
    )

    def filter_by_destination(name: str) -> DataFrame:
        return validated.filter(F.col("destination") == name).drop("destination")

    tables = {
        table.name: _parse_typed_rows(filter_by_destination(table.name), table)
        for table in OPERATIONAL_TABLES
    }
    return tables | {QUARANTINE: filter_by_destination(QUARANTINE)}


def ingest_exports(lines: DataFrame, folder: str) -> Release:
    """Split an export batch with ``split_exports_by_table`` and publish the resulting tables."""
    draft = Release.open(lines.sparkSession, folder).draft()
    run_concurrently(
        draft.spark,
        (partial(draft.replace, *t) for t in split_exports_by_table(lines).items()),
    )
    return draft.publish()


def line_outcomes(release: Release) -> DataFrame:
    """Return the validation result of every line, read back from the published tables."""
    columns = ["line_id", "table_name", "verdict", "record_id"]
    accepted = (
        prepend_literal_columns(
            release.read(table.name), table_name=table.name, verdict=ACCEPTED
        )
        .withColumnRenamed(table.key, "record_id")
        .select(columns)
        for table in OPERATIONAL_TABLES
    )
    return union_all([*accepted, release.read(QUARANTINE).select(columns)])


def _split(lines: DataFrame) -> DataFrame:
    return lines.withColumn("fields", F.split("line_text", r"\|"))


def _field_columns(table: TableSchema) -> dict[str, Column]:
    return {
        column: F.get("fields", index) for index, column in enumerate(table.columns)
    }


def _rejection_reason(table: TableSchema) -> Column:
    fields = _field_columns(table)
    non_string_columns = {
        column: dtype for column, dtype in table.columns.items() if dtype != "string"
    }
    return first_matching_condition(
        {
            "field_count": ~F.array_size("fields").eqNullSafe(len(fields)),
            "missing_value": any_of(fields[column] == "" for column in table.required),
            "bad_value": any_of(
                _is_malformed(fields[column], dtype)
                for column, dtype in non_string_columns.items()
            ),
        }
    )


def _is_malformed(text: Column, dtype: str) -> Column:
    matches_format = text.rlike(rf"\A{FIELD_FORMATS[dtype]}\z")
    return F.when(matches_format, text.try_cast(dtype).isNull()).otherwise(text != "")


def _parse_typed_rows(accepted_lines: DataFrame, table: TableSchema) -> DataFrame:
    typed_columns = (
        F.when(text != "", text.cast(table.columns[column])).alias(column)
        for column, text in _field_columns(table).items()
    )
    return _split(accepted_lines).select(*typed_columns, "line_id")
