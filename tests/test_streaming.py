"""Tests that streaming jobs produce the same tables regardless of batch boundaries or failures."""

import random
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from starledger import SourceStar
from starledger.sources.feeds import (
    CUSTOMER_FEED,
    ORDER_FEED,
    PAYMENT_FEED,
    TICKET_FEED,
)
from starledger.sources.schemas import CUSTOMERS, ORDER_ITEMS, ORDERS, PAYMENTS
from starledger.storage.files import create_text_atomically
from starledger.storage.releases import Draft
from starledger.streaming import consumer
from starledger.streaming.customers import CustomerDimension
from starledger.streaming.deliveries import landing_stream
from starledger.streaming.lines import SalesLines
from starledger.streaming.matching import PaymentMatcher, union_orders_and_payments
from starledger.streaming.totals import DailySales, PaymentsByMethod, WeeklyTickets
from tests.small_shop import WEEK, day, delivery, parse_dataframe
from tests.support import assert_matches_sql, collect_sorted

FEED_JOBS = {
    "stream_daily_sales_kpis": (ORDER_FEED, DailySales),
    "stream_ticket_kpis": (TICKET_FEED, WeeklyTickets),
    "stream_payments_by_method": (
        PAYMENT_FEED,
        lambda star, folder: PaymentsByMethod(star.spark, folder),
    ),
    "stream_customer_dimension": (
        CUSTOMER_FEED,
        lambda star, folder: CustomerDimension(
            star.sources[CUSTOMERS], star.calendar, folder
        ),
    ),
}


def shuffled_stream(spark, source_dir, table, landing_dir: Path, deliveries=5):
    """Return a stream of the table's rows, split randomly into `deliveries` micro-batches."""
    arrow_table = pq.read_table(f"{source_dir}/{table.name}.parquet")
    shuffled_indices = random.Random(2).sample(
        range(len(arrow_table)), len(arrow_table)
    )
    (landing_dir / table.name).mkdir()
    for i in range(deliveries):
        pq.write_table(
            arrow_table.take(shuffled_indices[i::deliveries]),
            landing_dir / table.name / f"{i}.parquet",
        )
    return landing_stream(
        spark, table, str(landing_dir / table.name), maxFilesPerTrigger="1"
    )


def run_with_injected_crashes(job, stream, monkeypatch):
    """Run the job, crashing it before publishing its second batch and after publishing its third."""
    original_publish = Draft.publish
    pending_crashes = [(1, "before"), (2, "after")]

    def publish_with_crashes(draft):
        def maybe_crash(phase):
            if pending_crashes and pending_crashes[0] == (
                draft.properties.get("batch_id"),
                phase,
            ):
                raise OSError(f"crash {pending_crashes.pop(0)}")

        maybe_crash("before")
        release = original_publish(draft)
        maybe_crash("after")
        return release

    monkeypatch.setattr(Draft, "publish", publish_with_crashes)
    for _ in range(2):
        with pytest.raises(StreamingQueryException, match="crash"):
            job.start(stream).awaitTermination()
    job.start(stream).awaitTermination()


@pytest.mark.parametrize("name", FEED_JOBS)
def test_out_of_order_feed_matches_sql_after_crashes_and_compaction(
    spark, odd_dir, tmp_path, folder, monkeypatch, name
):
    monkeypatch.setattr(consumer, "COMPACT_EVERY", 2)
    feed, create_job = FEED_JOBS[name]
    star = SourceStar.from_folder(spark, odd_dir)
    job = create_job(star, folder)
    run_with_injected_crashes(
        job, shuffled_stream(spark, odd_dir, feed, tmp_path), monkeypatch
    )
    assert_matches_sql(job.result(), name, odd_dir)
    rejected_rows = collect_sorted(feed.rejected(star.sources[feed]).distinct())
    assert (
        rejected_rows
        and collect_sorted(job.published().read(feed.quarantine_table)) == rejected_rows
    )
    assert len(job.published().tables[feed.versions_table].folders) == 2


def test_shuffled_orders_and_payments_are_matched_exactly_once(
    spark, odd_dir, tmp_path, folder, monkeypatch
):
    monkeypatch.setattr(consumer, "COMPACT_EVERY", 2)
    job = PaymentMatcher(spark, folder)
    streams = (
        shuffled_stream(spark, odd_dir, table, tmp_path) for table in (ORDERS, PAYMENTS)
    )
    run_with_injected_crashes(job, union_orders_and_payments(*streams), monkeypatch)
    assert_matches_sql(job.result(), "stream_order_payment_match", odd_dir)


def test_replaying_last_batch_does_not_duplicate_sales_lines(
    spark, odd_dir, tmp_path, folder
):
    job = SalesLines(SourceStar.from_folder(spark, odd_dir), folder)
    stream = shuffled_stream(spark, odd_dir, ORDER_ITEMS, tmp_path, deliveries=3)
    job.start(stream).awaitTermination()
    # Simulate a crash after writing the last batch but before committing it to the checkpoint.
    commit_files = list(Path(folder, "_checkpoint", "commits").glob("*2*"))
    assert commit_files
    for commit_file in commit_files:
        commit_file.unlink()
    job.start(stream).awaitTermination()
    assert_matches_sql(job.result(), "stream_fact_order_items", odd_dir)


def test_missing_or_recreated_checkpoint_is_rejected(spark, odd_dir, tmp_path, folder):
    job = PaymentsByMethod(spark, folder)
    stream = shuffled_stream(spark, odd_dir, PAYMENT_FEED, tmp_path, deliveries=1)
    job.start(stream).awaitTermination()
    copied_job = PaymentsByMethod(spark, str(tmp_path / "without_checkpoint"))
    shutil.copytree(
        folder, copied_job.folder, ignore=shutil.ignore_patterns("_checkpoint")
    )
    with pytest.raises(consumer.CheckpointMismatchError):
        copied_job.start(stream)
    create_text_atomically(
        spark, f"{copied_job.folder}/_checkpoint", "metadata", '{"id": "another"}'
    )
    with pytest.raises(consumer.CheckpointMismatchError):
        copied_job.process(
            delivery(spark, PAYMENT_FEED, "1@1:1,1,2025-02-01,card,5.00,paid"), 0
        )


def test_aggregate_row_is_removed_when_its_group_becomes_empty(spark, folder):
    job = PaymentsByMethod(spark, folder)
    job.process(delivery(spark, PAYMENT_FEED, "1@1:1,1,2025-02-01,card,5.00,paid"), 0)
    assert collect_sorted(job.result()) == [(day("02-01"), "card", 5, 0, 1)]
    job.process(
        delivery(spark, PAYMENT_FEED, "2@3:1,1,2025-02-02,card,0.00,refunded"), 1
    )
    job.process(delivery(spark, PAYMENT_FEED, "3@2:1,1,2025-02-01,cash,9.00,paid"), 2)
    assert collect_sorted(job.result()) == [(day("02-02"), "card", 0, 0, 1)]


def test_late_arriving_stale_version_does_not_restore_removed_customer(
    spark, sources, folder
):
    job = CustomerDimension(sources[CUSTOMERS], WEEK, folder)
    job.process(
        delivery(spark, CUSTOMER_FEED, "1@5:1,1970-01-01,US,consumer,active"), 0
    )
    job.process(
        delivery(
            spark,
            CUSTOMER_FEED,
            "2@4:1,2025-01-30,US,s,active 3@4:3,2025-01-30,US,s,active",
        ),
        1,
    )
    assert collect_sorted(job.result(), "customer_id", "last_change_id") == [
        (2, None),
        (3, 3),
    ]


def test_payment_is_buffered_only_until_its_order_arrives(spark, folder):
    def build_batch(orders, payments):
        return union_orders_and_payments(
            parse_dataframe(spark, ORDERS, orders),
            parse_dataframe(spark, PAYMENTS, payments),
        )

    job = PaymentMatcher(spark, folder)
    job.process(
        build_batch("", "1,1,2025-01-31,card,1.00,paid 2,1,2025-02-01,card,1.00,paid"),
        0,
    )
    assert (collect_sorted(job.result()), job.published().read("waiting").count()) == (
        [],
        2,
    )
    job.process(
        build_batch(
            "1,1,2025-01-01,web,standard,completed", "3,1,2024-12-31,card,1.00,paid"
        ),
        1,
    )
    job.process(build_batch("", "4,1,2025-01-01,card,1.00,paid"), 2)
    assert collect_sorted(job.result(), "payment_id", "days_to_pay") == [
        (1, 30),
        (4, 0),
    ]
    assert job.published().read("waiting").isEmpty()
