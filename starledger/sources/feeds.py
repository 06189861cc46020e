"""Change data capture (CDC) feeds: full row versions, delivered at least once and in any order.

Valid versions of a row are ordered by ``changed_at``, then ``change_id``, and the latest is kept.
Any feed version takes precedence over the row in the operational table. The result does not
depend on arrival order, so redelivered and late-arriving rows need no special handling.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starledger.operators.id_sets import IdSet
from starledger.sources.schemas import CUSTOMERS, ORDERS, PAYMENTS, TICKETS, TableSchema

ENVELOPE_COLUMNS = {
    "change_id": "bigint",
    "changed_at": "timestamp",
    "received_at": "timestamp",
}
VERSION_ORDER = ("changed_at", "change_id")


@dataclass(frozen=True, eq=False, kw_only=True)
class Feed(TableSchema):
    """The change feed of the operational table ``target``."""

    target: TableSchema

    @classmethod
    def of(cls, target: TableSchema, name: str) -> Feed:
        return cls(
            name, {**ENVELOPE_COLUMNS, **target.columns}, target.optional, target=target
        )

    @property
    def quarantine_table(self) -> str:
        return f"{self.name}_quarantine"

    @property
    def versions_table(self) -> str:
        return f"{self.name}_versions"

    @property
    def version(self) -> Column:
        """A feed row as a struct, ordered so that the latest version sorts last."""
        return F.struct(*VERSION_ORDER, *self.target.columns)

    def accepted(self, df: DataFrame) -> DataFrame:
        """Return the rows with no nulls in required columns."""
        return df.dropna(subset=self.required)

    def rejected(self, df: DataFrame) -> DataFrame:
        """Return the rows missing required values, with a ``reason`` that lists those columns."""
        missing = F.concat_ws(
            ", ", *(F.when(F.isnull(name), name) for name in self.required)
        )
        return df.filter(missing != "").withColumn(
            "reason", F.concat(F.lit("missing "), missing)
        )

    def latest(self, versions: DataFrame) -> DataFrame:
        """Return the latest version for each key.

        Uses an aggregate rather than a window, so that partial aggregation reduces the versions
        of a hot key before the shuffle.
        """
        return (
            versions.groupBy(self.target.key)
            .agg(F.max(self.version).alias("v"))
            .select("v.*")
        )

    def replacements(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        """Return one row per key where an ``incoming`` version supersedes all ``existing`` ones.

        The ``before`` and ``after`` columns are version structs; ``before`` is null for a new key.
        """
        key = self.target.key
        version = self.version.alias("version")
        all_versions = existing.select(
            key, version, F.lit(True).alias("held")
        ).unionByName(incoming.select(key, version, F.lit(False).alias("held")))
        version_pairs = all_versions.groupBy(key).agg(
            F.max(F.when(F.col("held"), F.col("version"))).alias("before"),
            F.max("version").alias("after"),
        )
        return version_pairs.filter(~F.col("after").eqNullSafe(F.col("before")))

    def as_versions(self, current: DataFrame) -> DataFrame:
        """Add null version columns to operational rows, so that any feed row supersedes them."""
        return current.withColumns(
            {name: F.lit(None).cast(ENVELOPE_COLUMNS[name]) for name in VERSION_ORDER}
        )

    def overlay(self, current: DataFrame, latest_versions: DataFrame) -> DataFrame:
        """Return the operational table with ``latest_versions`` upserted by key."""
        unchanged = IdSet(latest_versions.select(self.target.key)).join(
            current, "left_anti"
        )
        return unchanged.unionByName(latest_versions.select(*self.target.columns))


CUSTOMER_FEED = Feed.of(CUSTOMERS, "customer_feed")
ORDER_FEED = Feed.of(ORDERS, "order_feed")
PAYMENT_FEED = Feed.of(PAYMENTS, "payment_feed")
TICKET_FEED = Feed.of(TICKETS, "ticket_feed")
FEEDS = (CUSTOMER_FEED, ORDER_FEED, PAYMENT_FEED, TICKET_FEED)
