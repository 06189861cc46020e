"""Predefined jobs that ingest exports and change feeds, writing their output to scratch space."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starledger.inputs import Inputs, load_sources
from starledger.sources.exports import ingest_exports, line_outcomes
from starledger.sources.feeds import CUSTOMER_FEED
from starledger.sources.merge import classify_merge_actions, merge_into_table
from starledger.sources.schemas import CUSTOMERS, EXPORT_LINES
from starledger.storage.scratch import create_scratch_folder


def ingest_source_exports(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Write valid export lines to typed tables, quarantine the rest, and return all verdicts."""
    lines = load_sources(spark, inputs)[EXPORT_LINES]
    return line_outcomes(ingest_exports(lines, create_scratch_folder(spark, "exports")))


def merge_customer_changes(spark: SparkSession, inputs: Inputs) -> DataFrame:
    """Upsert the customer feed into the customer table and return each row's merge action."""
    sources = load_sources(spark, inputs)
    customers = sources[CUSTOMERS]
    folder = create_scratch_folder(spark, "customers")
    merged = merge_into_table(CUSTOMER_FEED, customers, sources[CUSTOMER_FEED], folder)
    return classify_merge_actions(CUSTOMERS, customers, merged.read(CUSTOMERS.name))
