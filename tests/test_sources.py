"""Tests for reading tables, validating text exports and merging feeds into operational tables."""

from datetime import date
from decimal import Decimal

import pytest

from starledger import Sources
from starledger.operators.frames import create_local_table
from starledger.sources.exports import (
    QUARANTINE,
    ingest_exports,
    validate_export_lines,
    line_outcomes,
)
from starledger.sources.feeds import CUSTOMER_FEED, TICKET_FEED
from starledger.sources.merge import classify_merge_actions, merge_into_table
from starledger.sources.schemas import (
    CUSTOMERS,
    EXPORT_LINES,
    OPERATIONAL_TABLES,
    ORDER_ITEMS,
    TICKETS,
)
from tests.small_shop import day, delivery
from tests.support import collect_sorted


@pytest.mark.parametrize("file_format", ["parquet", "orc", "json", "csv"])
def test_tables_round_trip_in_every_format(spark, sources, folder, file_format):
    for table in (TICKETS, ORDER_ITEMS):
        sources[table].write.format(file_format).save(
            f"{folder}/{table.name}.{file_format}"
        )
        loaded_df = Sources.from_folder(spark, folder, file_format)[table]
        assert (loaded_df.dtypes, collect_sorted(loaded_df)) == (
            sources[table].dtypes,
            collect_sorted(sources[table]),
        )


def test_csv_columns_are_resolved_by_header_name(spark, tmp_path):
    header = "customer_id,note,signup_date,segment,country,status"
    (tmp_path / "customers.csv").write_text(
        f"{header}\n1,x,2025-01-29,consumer,US,active\n"
    )
    customers_df = Sources.from_folder(spark, str(tmp_path), "csv", header="true")[
        CUSTOMERS
    ]
    assert collect_sorted(customers_df, "customer_id", "country", "segment") == [
        (1, "US", "consumer")
    ]


@pytest.mark.parametrize(
    "file_format, text",
    [("csv", "1,1,12x,2025-01-30,delivery,high,open"), ("json", '{"order_id": "12x"}')],
)
def test_malformed_optional_field_raises_instead_of_becoming_null(
    spark, tmp_path, file_format, text
):
    # The order ID is intentionally malformed.
    (tmp_path / f"{TICKETS.name}.{file_format}").write_text(text)
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        Sources.from_folder(spark, str(tmp_path), file_format)[TICKETS].collect()


def test_catalog_tables_are_cast_to_the_declared_schema(spark, sources):
    untyped_df = sources[CUSTOMERS].selectExpr(
        "1 AS extra", *(f"string({c}) {c}" for c in CUSTOMERS.columns)
    )
    untyped_df.createOrReplaceTempView(CUSTOMERS.name)
    assert collect_sorted(Sources.from_catalog(spark)[CUSTOMERS]) == collect_sorted(
        sources[CUSTOMERS]
    )


def test_as_of_excludes_later_rows_and_keeps_undated_rows(sources):
    january_sources = sources.as_of(day("01-31"))
    assert collect_sorted(january_sources[CUSTOMERS], "customer_id") == [(1,), (3,)]
    assert january_sources[ORDER_ITEMS].count() == 8


# Synthetic export lines, most of them intentionally malformed.
VALIDATION_CASES = [
    ("customers", '7|0001-01-01| XA|a"b|x', "accepted"),
    ("customers", "007|2025-01-01|XB|s|x", "duplicate_key"),
    ("customers", "8|2025-02-30|XA|s|x", "bad_value"),
    ("customers", "8|2024-02-29|XA|s|x", "accepted"),
    ("customers", "9|0000-01-01|XA|s|x", "bad_value"),
    ("customers", "9|2025-1-01|XA|s|x", "bad_value"),
    ("customers", "9\n|2025-01-01|XA|s|x", "bad_value"),
    ("customers", "+9|2025-01-01|XA|s|x", "bad_value"),
    ("customers", "1000000000000000000|2025-01-01|XA|s|x", "bad_value"),
    ("customers", "nine|2025-01-01|XA|s|", "missing_value"),
    ("customers", "9|2025-01-01|XA|s|x|", "field_count"),
    ("customers", "", "field_count"),
    ("customers", None, "field_count"),
    ("CUSTOMERS", "9|2025-01-01|XA|s|x", "unknown_table"),
    (None, None, "unknown_table"),
    ("order_items", "7|1|1|-2|9999999999.99|-9.9999", "accepted"),
    ("order_items", "2|1|1|1|10000000000|0", "bad_value"),
    ("order_items", "2|1|1|1|1.999|0", "bad_value"),
    ("order_items", "2|1|1|1|1.|0", "bad_value"),
    ("order_items", "2|1|1|1|1|10", "bad_value"),
    ("support_tickets", "1|1||2025-01-01|t|p|open", "accepted"),
    ("support_tickets", "2|1|none|2025-01-01|t|p|open", "bad_value"),
]


@pytest.fixture
def lines(spark):
    return create_local_table(
        spark,
        [(line_id, *case[:2]) for line_id, case in enumerate(VALIDATION_CASES)],
        EXPORT_LINES.ddl,
    )


def test_each_line_gets_the_first_matching_validation_outcome(lines):
    assert [
        row[1:4] for row in collect_sorted(validate_export_lines(lines))
    ] == VALIDATION_CASES


def test_accepted_and_quarantined_lines_reconcile_with_input(lines, folder):
    release = ingest_exports(lines, folder)
    assert set(release.tables) == {
        QUARANTINE,
        *(table.name for table in OPERATIONAL_TABLES),
    }
    assert collect_sorted(release.read("customers"))[0] == (
        7,
        date(1, 1, 1),
        " XA",
        'a"b',
        "x",
        0,
    )
    assert collect_sorted(release.read("order_items"), "discount_rate") == [
        (Decimal("-9.9999"),)
    ]
    assert collect_sorted(release.read("support_tickets"), "order_id") == [(None,)]
    assert [row[1:4] for row in collect_sorted(release.read(QUARANTINE))] == [
        case for case in VALIDATION_CASES if case[2] != "accepted"
    ]
    assert collect_sorted(line_outcomes(release), "line_id") == collect_sorted(
        lines, "line_id"
    )


def test_order_id_is_the_only_nullable_ticket_field(spark):
    changes_df = delivery(
        spark, TICKET_FEED, "1@0:1,1,,2025-02-01,t,p,open 2@0:,1,1,2025-02-01,t,,open"
    )
    assert collect_sorted(TICKET_FEED.accepted(changes_df), "change_id") == [(1,)]
    assert collect_sorted(TICKET_FEED.rejected(changes_df), "reason") == [
        ("missing ticket_id, priority",)
    ]


def test_merge_upserts_latest_complete_version_and_is_idempotent(
    spark, sources, folder
):
    changes_df = delivery(
        spark,
        CUSTOMER_FEED,
        """1@5:1,2025-01-29,CH,consumer,active  2@5:1,2025-01-29,FR,consumer,active
           3@1:1,2025-01-29,PL,consumer,active  4@9:1,2025-01-29,,consumer,active
           4@9:1,2025-01-29,,consumer,active    5@1:2,2025-02-01,DE,enterprise,inactive
           6@1:9,1970-01-01,US,consumer,active  6@1:9,1970-01-01,US,consumer,active""",
    )
    merged = merge_into_table(CUSTOMER_FEED, sources[CUSTOMERS], changes_df, folder)
    actions_df = classify_merge_actions(
        CUSTOMERS, sources[CUSTOMERS], merged.read("customers")
    )
    assert collect_sorted(actions_df, "customer_id", "country", "action") == [
        (1, "FR", "updated"),
        (2, "DE", "unchanged"),
        (3, "US", "unchanged"),
        (9, "US", "inserted"),
    ]
    quarantine_df = merged.read(CUSTOMER_FEED.quarantine_table)
    assert collect_sorted(quarantine_df, "change_id", "reason") == [
        (4, "missing country")
    ]
    rerun = merge_into_table(CUSTOMER_FEED, sources[CUSTOMERS], changes_df, folder)
    assert rerun.version == merged.version

    late_changes_df = delivery(
        spark,
        CUSTOMER_FEED,
        "7@2:1,2025-01-29,UK,s,active 8@2:2,2025-02-01,UK,s,active",
    )
    merged = merge_into_table(
        CUSTOMER_FEED, sources[CUSTOMERS], late_changes_df, folder
    )
    assert collect_sorted(merged.read("customers"), "customer_id", "country")[:2] == [
        (1, "FR"),
        (2, "UK"),
    ]
