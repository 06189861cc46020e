"""Built-in jobs that load, update and inspect a warehouse. Results are read from its tables."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starledger.inputs import Inputs, get_calendar, load_sources
from starledger.operators.frames import prepend_literal_columns
from starledger.periods import Calendar
from starledger.plans.kpis import KPIS, TOTAL_KPIS
from starledger.plans.layout import (
    DIM_CUSTOMER,
    DIM_DATE,
    DIM_PRODUCT,
    FACT_PAYMENTS,
    FACT_SALES,
    FACT_TICKETS,
    KPI_TABLES,
    LOOKUPS,
    ROW_TABLES,
    TRANSACTION_FACTS,
    RowTable,
)
from starledger.plans.measures import MEASURES
from starledger.plans.star import union_all_grains
from starledger.quality.integrity import validate_key_integrity
from starledger.sources.feeds import (
    CUSTOMER_FEED,
    FEEDS,
    ORDER_FEED,
    PAYMENT_FEED,
    TICKET_FEED,
    Feed,
)
from starledger.sources.schemas import EXPORT_LINES
from starledger.storage.files import create_text_atomically
from starledger.storage.scratch import create_scratch_folder
from starledger.warehouse import inspection
from starledger.warehouse.guide import join_key_distribution, render_sql_guide
from starledger.warehouse.load import WarehouseLoad, load_warehouse
from starledger.warehouse.reader import Warehouse
from starledger.warehouse.transient import (
    load_temporary_warehouse,
    get_or_load_warehouse,
)
from starledger.warehouse.updates import (
    add_feed_labels,
    extend_calendar,
    load_exports,
    merge_feeds,
)
from starledger.warehouse.views import create_views

QUARTER_DAYS = 90
GUIDE_FILE = "SQL_GUIDE.md"

_LOOKUP_TABLES = [lookup.table for lookup in LOOKUPS.values()]
_KPI_FACTS = [table.name for table in KPI_TABLES.values()]


def build_warehouse(
    spark: SparkSession, inputs: Inputs, folder: str | None = None
) -> DataFrame:
    """Publish all 19 tables, register SQL views, and return row counts and revenue totals."""
    folder = folder or create_scratch_folder(spark, "warehouse")
    warehouse = load_warehouse(
        load_sources(spark, inputs), get_calendar(inputs), folder
    )
    create_views(warehouse)
    return inspection.control_totals(warehouse)


def warehouse_row_counts(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Open a warehouse from its folder and return the row counts of its 19 tables."""
    return Warehouse.open(
        spark, get_or_load_warehouse(spark, inputs).folder
    ).row_counts()


def describe_warehouse(
    spark: SparkSession, inputs: Inputs, folder: str | None = None
) -> DataFrame:
    """Write the warehouse's SQL guide to ``folder`` and return its join key distribution."""
    warehouse = get_or_load_warehouse(spark, inputs)
    create_text_atomically(
        spark,
        folder or create_scratch_folder(spark, "guide"),
        GUIDE_FILE,
        render_sql_guide(warehouse),
    )
    return join_key_distribution(warehouse, (fact.name for fact in TRANSACTION_FACTS))


def refresh_warehouse(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Reload a first-quarter warehouse from the full sources to show lookup keys are stable."""
    before, after = _load_twice(spark, inputs, reset=False)
    added_in = F.when(F.isnull("key_before"), 2).otherwise(1)
    members = inspection.member_changes(before, after).select(
        "dimension",
        "label",
        F.col("key_after").alias("member_key"),
        added_in.alias("added_in"),
    )
    usage = members.join(
        inspection.member_usage(after), ["dimension", "member_key"], "left"
    )
    return usage.fillna({"row_count": 0}).select(*members.columns, "row_count")


def reset_warehouse(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Reset and rebuild a first-quarter warehouse, then compare lookup keys before and after."""
    return inspection.member_changes(*_load_twice(spark, inputs, reset=True))


def resume_warehouse_load(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Stop a reload after the facts stage, then resume; return published row counts after each."""
    sources = load_sources(spark, inputs)
    folder = create_scratch_folder(spark, "warehouse")

    def count_published_rows(stage: str) -> DataFrame:
        return prepend_literal_columns(
            Warehouse.open(spark, folder).row_counts([DIM_DATE, *ROW_TABLES]),
            stage=stage,
        )

    load_warehouse(sources, _first_quarter(inputs), folder)
    WarehouseLoad(sources, get_calendar(inputs), folder, run_id="reload").run_through(
        "facts"
    )
    after_stop = count_published_rows("after_stop")
    load_warehouse(sources, get_calendar(inputs), folder, run_id="reload")
    return after_stop.unionByName(count_published_rows("after_restart"))


def append_next_day(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Run the nightly incremental load for one day and return every metric before and after."""
    sources = load_sources(spark, inputs)
    today = get_calendar(inputs).end
    previous_calendar = get_calendar(inputs).through(today - timedelta(days=1))
    before = load_warehouse(
        sources, previous_calendar, create_scratch_folder(spark, "warehouse")
    )
    after = extend_calendar(before, sources, today)
    kpi_diff = inspection.compare_release_kpis(
        before, after, TOTAL_KPIS, as_reported=True
    )
    metric = F.col("kpi_name").alias("metric")
    return kpi_diff.select(
        "grain", "period_start", "period_end", metric, "old_value", "new_value"
    )


def load_export_delivery(
    spark: SparkSession, inputs: Inputs, new_days: int = 3
) -> DataFrame:
    """Ingest a batch of text exports, extend the calendar, and count rows before and after."""
    sources = load_sources(spark, inputs)
    before = load_temporary_warehouse(spark, inputs)
    end_date = before.calendar.end + timedelta(days=new_days)
    after = load_exports(before, sources, sources[EXPORT_LINES], end_date)
    return inspection.daily_growth(before, after)


def load_lookup_dimensions(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load the nine lookup dimensions and return their members."""
    return load_temporary_warehouse(spark, inputs, tables=_LOOKUP_TABLES).members()


def load_dim_customer(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load customers who signed up in the calendar range, with surrogate, date and lookup keys."""
    return _load_temporary_table(spark, inputs, DIM_CUSTOMER.name)


def load_dim_product(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load products launched in the calendar range, with surrogate, date and lookup keys."""
    return _load_temporary_table(spark, inputs, DIM_PRODUCT.name)


def load_fact_order_items(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load the sales fact: order lines of every status, with their keys and revenue."""
    return _load_temporary_table(spark, inputs, FACT_SALES.name)


def load_fact_payments(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load the payment fact, resolving each payment's customer through its order."""
    return _load_temporary_table(spark, inputs, FACT_PAYMENTS.name)


def load_fact_support_tickets(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load the support fact, enriching each ticket with the customer's country and segment."""
    return _load_temporary_table(spark, inputs, FACT_TICKETS.name)


def load_daily_kpis(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load the daily KPIs: eleven totals and six KPIs sliced by one dimension each."""
    return _load_temporary_table(spark, inputs, KPI_TABLES["day"].name).drop(
        "kpi_fact_key"
    )


def load_weekly_kpis(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load the seventeen KPIs for each Monday-to-Sunday week, clipped to the calendar range."""
    return _load_temporary_table(spark, inputs, KPI_TABLES["week"].name).drop(
        "kpi_fact_key"
    )


def load_monthly_kpis(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Load the seventeen KPIs for each month, clipped to the calendar range."""
    return _load_temporary_table(spark, inputs, KPI_TABLES["month"].name).drop(
        "kpi_fact_key"
    )


def star_sales(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the SQL view of order lines with the labels of their nine dimensions."""
    return _load_view(spark, inputs, "star_sales", [FACT_SALES.name])


def star_payments(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the SQL view of payments with their date, customer and method."""
    return _load_view(spark, inputs, "star_payments", [FACT_PAYMENTS.name])


def star_support(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the SQL view of tickets with their date, customer, type and priority."""
    return _load_view(spark, inputs, "star_support", [FACT_TICKETS.name])


def star_kpis(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Return the SQL view of KPI rows at all three grains, with names and labels."""
    return _load_view(spark, inputs, "star_kpis", _KPI_FACTS)


def upsert_lookup_members(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Upsert labels from the change feeds into the lookup dimensions."""
    sources = load_sources(spark, inputs)
    before = load_temporary_warehouse(spark, inputs, tables=_LOOKUP_TABLES)
    after = add_feed_labels(before, {feed: sources[feed] for feed in FEEDS})
    return inspection.member_changes(before, after).select(
        "dimension",
        "label",
        F.col("key_after").alias("member_key"),
        F.isnull("key_before").alias("is_new"),
    )


def merge_order_changes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Merge the order feed into the sales fact and return inserted, updated and deleted lines."""
    before, after = _load_and_merge(
        spark, inputs, [ORDER_FEED], tables=[FACT_SALES.name]
    )
    return inspection.line_changes(before, after)


def merge_payment_changes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Merge the payment feed into the payment fact and return the resulting rows."""
    return _merged_fact(spark, inputs, PAYMENT_FEED, FACT_PAYMENTS).select(
        "payment_id",
        "order_id",
        "customer_id",
        "payment_date",
        "payment_method",
        "payment_amount",
        "payment_status",
        "from_feed",
    )


def merge_ticket_changes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Merge the ticket feed into the support fact and return the resulting rows."""
    return _merged_fact(spark, inputs, TICKET_FEED, FACT_TICKETS)


def restate_revenue_kpis(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Merge the order and customer feeds and return the stored revenue KPI values that changed."""
    revenue_kpis = [
        kpi for kpi in KPIS.values() if kpi.measure == MEASURES["net_revenue"]
    ]
    feeds = [ORDER_FEED, CUSTOMER_FEED]
    tables = [FACT_SALES.name, *_KPI_FACTS]
    before, after = _load_and_merge(
        spark, inputs, feeds, tables=tables, kpis=revenue_kpis
    )
    kpi_diff = inspection.compare_release_kpis(before, after, revenue_kpis).drop(
        "period_end"
    )
    return kpi_diff.filter(~F.col("old_value").eqNullSafe(F.col("new_value")))


def merge_all_feeds(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Merge all four feeds into a warehouse, reload it, and return every metric at each stage."""
    initial, merged = _load_and_merge(spark, inputs, list(FEEDS))
    validate_key_integrity(merged)
    reloaded = load_warehouse(
        load_sources(spark, inputs), merged.calendar, merged.folder
    )
    join_keys = ["grain", "period_start", "metric"]

    def read_kpis(warehouse: Warehouse, name: str) -> DataFrame:
        kpi_df = union_all_grains(warehouse.reported_kpis, TOTAL_KPIS)
        return kpi_df.select("grain", "period_start", "kpi_name", "value").toDF(
            *join_keys, name
        )

    joined_df = read_kpis(initial, "old_value").join(
        read_kpis(merged, "merged_value"), join_keys
    )
    return joined_df.join(read_kpis(reloaded, "reloaded_value"), join_keys)


def _first_quarter(inputs: Inputs) -> Calendar:
    calendar = get_calendar(inputs)
    return Calendar(calendar.start, min(calendar.days, QUARTER_DAYS))


def _load_temporary_table(spark: SparkSession, inputs: Inputs, name: str) -> DataFrame:
    return load_temporary_warehouse(spark, inputs, tables=[name]).table(name)


def _load_view(
    spark: SparkSession, inputs: Inputs, name: str, tables: list[str]
) -> DataFrame:
    create_views(get_or_load_warehouse(spark, inputs, tables=tables, validate=False))
    return spark.table(name)


def _load_twice(
    spark: SparkSession, inputs: Inputs, reset: bool
) -> tuple[Warehouse, Warehouse]:
    sources = load_sources(spark, inputs)
    folder = create_scratch_folder(spark, "warehouse")
    quarter = _first_quarter(inputs)
    initial = load_warehouse(sources.as_of(quarter.end), quarter, folder)
    return initial, load_warehouse(sources, get_calendar(inputs), folder, reset=reset)


def _load_and_merge(
    spark: SparkSession, inputs: Inputs, feeds: list[Feed], **options
) -> tuple[Warehouse, Warehouse]:
    sources = load_sources(spark, inputs)
    before = load_temporary_warehouse(spark, inputs, **options)
    return before, merge_feeds(before, sources, {feed: sources[feed] for feed in feeds})


def _merged_fact(
    spark: SparkSession, inputs: Inputs, feed: Feed, fact: RowTable
) -> DataFrame:
    _, after = _load_and_merge(spark, inputs, [feed], tables=[fact.name])
    return inspection.rows_with_origin(after, fact, feed)
