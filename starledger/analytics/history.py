"""SCD Type 2 customer history, with revenue attributed to each version."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starledger.functions.dates import date_literal
from starledger.functions.money import coalesce_zero
from starledger.operators.frames import sum_by
from starledger.operators.numbering import add_row_numbers
from starledger.plans.load_rule import source_rows_in_date_range
from starledger.plans.measures import COMPLETED
from starledger.plans.source_star import SourceStar
from starledger.plans.star import order_totals
from starledger.sources.feeds import CUSTOMER_FEED
from starledger.sources.schemas import CUSTOMERS, ORDERS
from starledger.storage.scratch import materialize

_TRACKED_COLUMNS = [column for column in CUSTOMERS.columns if column != CUSTOMERS.key]
_SECONDS_PER_DAY = 86_400


def build_customer_versions(customers: DataFrame, change_feed: DataFrame) -> DataFrame:
    """Build SCD Type 2 rows: ``customer_id, version, valid_from, valid_to`` and tracked columns.

    A customer's history starts with their current row, if any, followed by their complete change
    feed rows in chronological order. Unchanged states do not create a version. ``valid_from`` is
    null for the first version and ``valid_to`` is null for the last. Adjacent versions are
    self-joined on version number, so a long history is distributed across tasks.
    """
    grouped_changes = CUSTOMER_FEED.accepted(change_feed).groupBy(
        "customer_id", "changed_at"
    )
    changes = grouped_changes.agg(
        F.max_by(F.struct(*_TRACKED_COLUMNS), "change_id").alias("state")
    )
    snapshot = customers.select(
        "customer_id", F.struct(*_TRACKED_COLUMNS).alias("state")
    )
    states = _assign_version_numbers(
        changes.unionByName(snapshot, allowMissingColumns=True)
    )
    with_previous = _join_adjacent_version(states, -1, "state", "before")
    changed_states = with_previous.filter("state IS DISTINCT FROM before")
    versions = _join_adjacent_version(
        _assign_version_numbers(changed_states.drop("before")),
        1,
        "changed_at",
        "valid_to",
    )
    valid_from = F.when(F.col("version") > 1, F.col("changed_at")).alias("valid_from")
    return versions.select("customer_id", "version", valid_from, "valid_to", "state.*")


def add_sales_per_version(versions: DataFrame, star: SourceStar) -> DataFrame:
    """Add each version's ``completed_orders`` and ``net_revenue`` within the calendar range.

    An order is attributed to the latest version that started on or before the order date, in UTC.
    Orders and versions are pre-aggregated to one row per customer and day, which bounds the
    window partition size for hot customer keys.
    """
    date_range = star.calendar.span
    orders = source_rows_in_date_range(star.sources, ORDERS, date_range).filter(
        F.col("order_status") == COMPLETED
    )
    daily_sales = sum_by(
        order_totals(star.product_lines()).join(orders, "order_id"),
        ["customer_id", "full_date"],
        {"completed_orders": F.lit(1), "net_revenue": "net_revenue"},
    )
    epoch_day = F.floor(F.unix_seconds("valid_from") / _SECONDS_PER_DAY)
    start_date = F.date_from_unix_date(epoch_day.cast("int"))
    version_starts = (
        versions.withColumn(
            "full_date", F.greatest(start_date, date_literal(date_range.first))
        )
        .filter(date_range.holds("full_date"))
        .groupBy("customer_id", "full_date")
        .agg(F.max("version").alias("version"))
    )
    active_version = F.max("version").over(
        Window.partitionBy("customer_id").orderBy("full_date")
    )
    attributed_sales = daily_sales.unionByName(
        version_starts, allowMissingColumns=True
    ).withColumn("version", active_version)
    join_keys = ["customer_id", "version"]
    metric_cols = ["completed_orders", "net_revenue"]
    version_totals = sum_by(
        attributed_sales, join_keys, {name: name for name in metric_cols}
    )
    return versions.join(version_totals, join_keys, "left").withColumns(
        {name: coalesce_zero(name) for name in metric_cols}
    )


def _assign_version_numbers(states: DataFrame) -> DataFrame:
    orderings = {"version": [F.asc_nulls_first("changed_at")]}
    return materialize(
        add_row_numbers(states.drop("version"), orderings, within="customer_id")
    )


def _join_adjacent_version(
    states: DataFrame, offset: int, column: str, alias: str
) -> DataFrame:
    adjacent_versions = states.select("customer_id", F.col("version") - offset, column)
    join_keys = ["customer_id", "version"]
    return states.join(adjacent_versions.toDF(*join_keys, alias), join_keys, "left")
