"""Support ticket volume by customer, ticket and order attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.functions.money import coalesce_zero
from starledger.operators.frames import explode_dimensions
from starledger.plans.layout import FACT_TICKETS, LABEL_COLUMNS
from starledger.plans.measures import MEASURES
from starledger.plans.source_star import SourceStar
from starledger.plans.star import Star

SUPPORT_METRICS = ("ticket_count", "open_ticket_count")
SUPPORT_DIMENSIONS = ("country", "segment", "ticket_type", "priority")


def breakdowns(star: Star, dimensions: Sequence[str] = SUPPORT_DIMENSIONS) -> DataFrame:
    """Return ticket counts as ``metric, dimension, label, value``, omitting zero counts."""
    label_cols = {dimension: LABEL_COLUMNS[dimension] for dimension in dimensions}
    return (
        star.select(FACT_TICKETS, *label_cols.values(), "ticket_status")
        .select(explode_dimensions(label_cols), "ticket_status")
        .groupBy("dimension", "label")
        .agg(
            *(
                F.count_if(MEASURES[name].qualifies).alias(name)
                for name in SUPPORT_METRICS
            )
        )
        .unpivot(["dimension", "label"], SUPPORT_METRICS, "metric", "tickets")
        .filter(F.col("tickets") > 0)
        .select(
            "metric",
            "dimension",
            "label",
            F.col("tickets").cast("double").alias("value"),
        )
    )


def summarize_tickets_by_shipment_mode(star: SourceStar) -> DataFrame:
    """Compute order counts, ticket counts and mean days to a ticket by shipment mode and channel.

    Reads the source tables to include orders without lines, which no fact table contains.
    Tickets are pre-aggregated to one row per order before the join.
    """
    epoch_day = F.unix_date("full_date")
    tickets_per_order = (
        star.select(FACT_TICKETS, "order_id", "full_date")
        .groupBy("order_id")
        .agg(F.count("*").alias("tickets"), F.sum(epoch_day).alias("ticket_days"))
    )
    total_days_to_ticket = F.sum(F.col("ticket_days") - F.col("tickets") * epoch_day)
    return (
        star.orders()
        .join(tickets_per_order, "order_id", "left")
        .groupBy("shipment_mode_name", "channel_name")
        .agg(
            F.count("*").alias("order_count"),
            F.count("tickets").alias("orders_with_tickets"),
            coalesce_zero(F.sum("tickets")).alias("ticket_count"),
            (total_days_to_ticket / F.sum("tickets")).alias("avg_days_to_ticket"),
        )
    )
