"""Tests that incremental updates exactly match a full reload of the changed sources."""

from datetime import timedelta

import pytest

from starledger import (
    InvalidSourceError,
    NotLoadedError,
    Sources,
    SourceStar,
    Warehouse,
    extend_calendar,
    load_exports,
    load_warehouse,
    merge_feeds,
)
from starledger.operators.frames import create_local_table
from starledger.periods import DEFAULT_CALENDAR
from starledger.quality.integrity import key_violations
from starledger.sources.feeds import CUSTOMER_FEED, FEEDS, ORDER_FEED, PAYMENT_FEED
from starledger.sources.schemas import (
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PAYMENTS,
    PRODUCTS,
    TICKETS,
)
from starledger.warehouse.inspection import line_changes
from starledger.warehouse.updates import add_feed_labels
from tests.small_shop import WEEK, day, delivery, shop
from tests.support import collect_star_contents, collect_sorted


def apply_feeds(sources, changes_by_feed):
    return sources.replace(
        {
            feed.target: feed.overlay(
                sources[feed.target], feed.latest(feed.accepted(changes_df))
            )
            for feed, changes_df in changes_by_feed.items()
        }
    )


def assert_equals_full_reload(warehouse, sources):
    assert collect_star_contents(warehouse) == collect_star_contents(
        SourceStar(sources, warehouse.calendar)
    )
    assert collect_sorted(key_violations(warehouse).filter("violations > 0")) == []


def test_extend_calendar_backfills_earlier_rows_that_depend_on_new_rows(
    spark, own_warehouse
):
    updated_sources = shop(
        spark,
        {
            CUSTOMERS: "4,2025-02-05,CH,consumer,active",
            PRODUCTS: "0,2025-02-05,fan,cooling,acme,5.00,active",
            ORDERS: "8,4,2025-01-30,kiosk,standard,completed 9,1,2025-02-05,web,drone,completed",
            ORDER_ITEMS: "9,8,1,1,10.00,0 10,1,0,1,5.00,0 11,9,0,2,5.00,0.5",
            PAYMENTS: "8,8,2025-01-30,cash,10.00,paid 9,3,2025-02-05,card,7.00,refunded",
            TICKETS: "4,4,,2025-01-31,billing,urgent,open",
        },
    )
    extended = extend_calendar(own_warehouse, updated_sources, day("02-05"))
    assert extended.table("dim_date").count() == 8
    assert_equals_full_reload(extended, updated_sources)

    original_folders = own_warehouse.release.tables["fact_order_items"].folders
    assert set(original_folders) < set(
        extended.release.tables["fact_order_items"].folders
    )
    rerun = extend_calendar(
        Warehouse.open(spark, extended.folder), updated_sources, day("02-05")
    )
    assert rerun.release.version == extended.release.version


def test_extend_calendar_rejects_duplicate_keys(spark, own_warehouse):
    invalid_sources = shop(
        spark, {PAYMENTS: "8,1,2025-02-05,card,1.00,paid 8,1,2025-02-05,card,2.00,paid"}
    )
    with pytest.raises(InvalidSourceError):
        extend_calendar(own_warehouse, invalid_sources, day("02-05"))
    assert Warehouse.open(spark, own_warehouse.folder).calendar == WEEK


def test_order_changes_insert_update_and_delete_line_items(
    spark, sources, own_warehouse
):
    changes_by_feed = {
        ORDER_FEED: delivery(
            spark,
            ORDER_FEED,
            """1@1:1,1,2025-02-04,phone,standard,completed
               2@1:3,2,2099-12-31,partner,standard,completed
               3@1:7,1,2025-02-03,web,standard,completed
               4@1:5,1,2025-02-03,web,standard,completed
               5@2:4,2,2025-02-03,web,,cancelled""",
        )
    }
    merged = merge_feeds(own_warehouse, sources, changes_by_feed)
    assert_equals_full_reload(merged, apply_feeds(sources, changes_by_feed))
    diff_df = line_changes(own_warehouse, merged)
    assert collect_sorted(diff_df, "order_item_id", "action", "order_date") == [
        (1, "updated", day("02-04")),
        (2, "updated", day("02-04")),
        (4, "deleted", day("02-01")),
        (8, "inserted", day("02-03")),
    ]
    keys = collect_sorted(
        merged.table("fact_order_items"), "order_item_fact_key", "order_item_id"
    )
    assert keys == [(key, key) for key in (1, 2, 3, 5, 6, 7, 8)]
    quarantine_df = merged.release.read(ORDER_FEED.quarantine_table)
    assert collect_sorted(quarantine_df, "change_id", "reason") == [
        (5, "missing shipment_mode")
    ]

    rerun = merge_feeds(Warehouse.open(spark, merged.folder), sources, changes_by_feed)
    assert rerun.release.version == merged.release.version


def test_merge_does_not_rewrite_unaffected_partitions_or_fact_tables(
    spark, sources, own_warehouse
):
    changes_df = delivery(spark, PAYMENT_FEED, "1@1:4,4,2025-02-03,wallet,41.00,paid")
    before = own_warehouse.release.tables
    after = merge_feeds(
        own_warehouse, sources, {PAYMENT_FEED: changes_df}
    ).release.tables
    assert after["fact_order_items"] == before["fact_order_items"]
    (unchanged_folder,) = set(after["fact_payments"].folders) & set(
        before["fact_payments"].folders
    )
    assert unchanged_folder.endswith("month_key=202501")


def test_dimension_only_change_does_not_rewrite_fact_tables(
    spark, sources, own_warehouse
):
    changes_df = delivery(
        spark, CUSTOMER_FEED, "1@1:1,2025-01-29,US,consumer,suspended"
    )
    before = own_warehouse.release.tables
    after = merge_feeds(
        own_warehouse, sources, {CUSTOMER_FEED: changes_df}
    ).release.tables
    rewritten_tables = {
        name for name in before if after[name] != before[name] and "kpis" not in name
    }
    assert rewritten_tables == {"dim_customer"}


def test_feed_merges_and_calendar_extensions_are_order_independent(
    spark, odd_dir, folder
):
    sources = Sources.from_folder(spark, odd_dir)
    end = DEFAULT_CALENDAR.end
    updated = load_warehouse(
        sources, DEFAULT_CALENDAR.through(end - timedelta(days=20)), folder
    )
    updated = merge_feeds(
        updated,
        sources,
        {feed: sources[feed].filter("change_id >= 0") for feed in FEEDS},
    )
    updated = extend_calendar(updated, sources, end)
    updated = merge_feeds(
        updated,
        sources,
        {feed: sources[feed].filter("change_id < 99") for feed in FEEDS},
    )
    assert_equals_full_reload(
        updated, apply_feeds(sources, {feed: sources[feed] for feed in FEEDS})
    )


def test_reload_preserves_merged_versions_and_reset_discards_them(
    spark, sources, own_warehouse
):
    feed_text = "1@1:4,4,2025-02-03,wallet,41.00,paid 2@1:5,5,,card,30.00,paid"
    changes_by_feed = {PAYMENT_FEED: delivery(spark, PAYMENT_FEED, feed_text)}
    folder = merge_feeds(own_warehouse, sources, changes_by_feed).folder
    reloaded = load_warehouse(sources, WEEK, folder)
    assert_equals_full_reload(reloaded, apply_feeds(sources, changes_by_feed))
    assert collect_sorted(
        reloaded.table(PAYMENT_FEED.quarantine_table), "change_id"
    ) == [(2,)]
    reset = load_warehouse(sources, WEEK, folder, reset=True, tables=["fact_payments"])
    assert (4, 40) in collect_sorted(
        reset.table("fact_payments"), "payment_id", "payment_amount"
    )


def test_export_rows_are_inserted_once_and_persist_after_reload(
    spark, sources, own_warehouse
):
    new_rows = {
        ORDERS: "8,1,2025-01-30,kiosk,standard,completed",
        ORDER_ITEMS: "9,8,1,2,10.00,0.5",
        PAYMENTS: "8,8,2025-02-05,cash,10.00,paid",
    }
    raw_lines = [(table.name, row.replace(",", "|")) for table, row in new_rows.items()]
    # Add an existing key, a duplicate key and an intentionally truncated line.
    raw_lines += [
        ("order_items", text) for text in ("1|1|1|9|1|0", "9|8|1|7|1|0", "10|8")
    ]
    rows = [(line_id, *line) for line_id, line in enumerate(raw_lines)]
    lines_df = create_local_table(
        spark, rows, "line_id long, table_name string, line_text string"
    )

    updated = load_exports(own_warehouse, sources, lines_df, day("02-05"))
    assert_equals_full_reload(updated, shop(spark, new_rows))
    reasons = collect_sorted(updated.table("export_quarantine"), "line_id", "reason")
    assert reasons == [(3, "known_key"), (4, "duplicate_key"), (5, "field_count")]
    assert load_exports(updated, sources, lines_df, day("02-05")) is updated
    assert (
        load_warehouse(sources, WEEK, updated.folder).table("fact_order_items").count()
        == 8
    )


def test_feed_labels_are_added_once_even_from_incomplete_rows(spark, own_warehouse):
    changes_by_feed = {
        CUSTOMER_FEED: delivery(spark, CUSTOMER_FEED, "1@1:,,CH,all, 2@1:1,,AT,,")
    }
    updated = add_feed_labels(own_warehouse, changes_by_feed)
    assert collect_sorted(updated.table("dim_country"))[2:] == [
        (3, "US"),
        (4, "AT"),
        (5, "CH"),
    ]
    assert (
        updated.release.tables["dim_segment"]
        == own_warehouse.release.tables["dim_segment"]
    )
    assert (
        add_feed_labels(updated, changes_by_feed).release.version
        == updated.release.version
    )


def test_kpi_only_warehouse_rejects_incremental_updates(sources, folder):
    kpi_warehouse = load_warehouse(sources, WEEK, folder, tables=["fact_daily_kpis"])
    with pytest.raises(NotLoadedError, match="can only be reloaded"):
        extend_calendar(kpi_warehouse, sources, day("02-05"))
