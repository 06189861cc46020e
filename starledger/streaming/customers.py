"""Customer dimension maintained from the customer change feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starledger.periods import Calendar
from starledger.sources.feeds import CUSTOMER_FEED
from starledger.sources.schemas import CUSTOMERS
from starledger.storage.keyed_tables import replace_rows
from starledger.storage.releases import Draft
from starledger.streaming.consumer import FeedConsumer


class CustomerDimension(FeedConsumer):
    """Maintains the current state of every customer who signed up within the calendar range.

    The table is sorted by id, and a micro-batch rewrites only the affected files. A customer
    whose signup date moves out of range is deleted from the table but kept in the changelog, so
    a late-arriving older version cannot reinsert them.
    """

    table = "current_customers"

    def __init__(self, customers: DataFrame, calendar: Calendar, folder: str) -> None:
        super().__init__(CUSTOMER_FEED, customers, folder)
        self.calendar = calendar

    def update(self, draft: Draft, changes_df: DataFrame) -> None:
        changes_df = changes_df.filter(self.calendar.span.holds("signup_date"))
        last_change_id = F.col("change_id").alias("last_change_id")
        upserts_df = changes_df.filter(F.col("sign") > 0).select(
            *CUSTOMERS.columns, last_change_id
        )
        if self.table in draft:
            retracted_keys_df = changes_df.filter(F.col("sign") < 0).select(
                CUSTOMERS.key
            )
            replace_rows(draft, self.table, retracted_keys_df, upserts_df)
        else:
            draft.replace(self.table, upserts_df)

    def result(self) -> DataFrame:
        return self.published().read(self.table)
