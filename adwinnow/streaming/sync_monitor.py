"""Monitor the primary connector for late and missing deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from adwinnow.functions.dates import is_late_arriving
from adwinnow.functions.sql_text import aggregate_exprs
from adwinnow.operators.fetches import FetchRequest, build_date_spine
from adwinnow.operators.raw_layer import ACCOUNT_DAY_KEY
from adwinnow.sources.warehouse import Warehouse
from adwinnow.sources.workspace import cached
from adwinnow.streaming.batches import TableStream

REQUESTS_TABLE = "fallback_requests"


class SyncMonitorStream(TableStream):
    """Counts ``deliveries`` per account-day and maintains fallback ``requests`` for missing days.

    Status is derived by joining the counts to the expected days, so gaps are detected even if no
    batch arrives. There is no watermark: any row marks its day as delivered, however late it is.
    Days not yet expected are counted too, since a later run may expect more accounts or days.
    """

    name = "sync_monitor"
    table = "ad_daily"
    columns = (*ACCOUNT_DAY_KEY, "synced_at")

    def __init__(self, warehouse: Warehouse, expected: FetchRequest) -> None:
        super().__init__(warehouse)
        self.expected = expected
        self.deliveries = warehouse.state(
            "sync_deliveries", "account_id", by_month=True
        )
        self.requests = warehouse.table(REQUESTS_TABLE)

    def transform(self, df: DataFrame) -> DataFrame:
        return df.select(
            *ACCOUNT_DAY_KEY,
            lit(1).alias("row_count"),
            is_late_arriving("synced_at", "date")
            .eqNullSafe(True)
            .cast("int")
            .alias("late_rows"),
            col("synced_at").alias("first_synced_at"),
            col("synced_at").alias("last_synced_at"),
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        with cached(_aggregate_deliveries(batch_df)) as counts_df:
            self.deliveries.merge(counts_df, _aggregate_deliveries, label)
        self.requests.replace(
            self.read().filter(col("status") == "missing").select(*ACCOUNT_DAY_KEY)
        )

    def read(self) -> DataFrame:
        """Return every expected account-day with its delivery metrics and ``status``."""
        status = (
            when(col("row_count") == 0, "missing")
            .when(col("late_rows") == col("row_count"), "late")
            .otherwise("on_time")
        )
        return (
            build_date_spine(self.warehouse.spark, self.expected)
            .join(self.deliveries.read(), ACCOUNT_DAY_KEY, "left")
            .fillna(0, ["row_count", "late_rows"])
            .withColumn("status", status)
        )


def _aggregate_deliveries(deliveries: DataFrame) -> DataFrame:
    agg_exprs = aggregate_exprs(
        row_count="sum(row_count)",
        late_rows="sum(late_rows)",
        first_synced_at="min(first_synced_at)",
        last_synced_at="max(last_synced_at)",
    )
    return deliveries.groupBy(*ACCOUNT_DAY_KEY).agg(*agg_exprs)
