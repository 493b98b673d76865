"""Stream delivery receipts from the alert sender."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adwinnow.operators import alerts
from adwinnow.operators.alerts import ALERT_KEY
from adwinnow.sources.stored import StoredTable
from adwinnow.sources.warehouse import Warehouse
from adwinnow.sources.workspace import cached
from adwinnow.streaming.batches import TableStream


class AcknowledgementStream(TableStream):
    """Upserts the ``states`` of each batch's alerts and appends delivered alerts to the history.

    This excludes them from the pending winners without modifying the queue. A duplicate attempt
    can be logged arbitrarily late, so attempts are deduplicated against a state table rather than
    within a watermark.
    """

    name = "acknowledgements"
    table = "alert_receipts"
    columns = (*ALERT_KEY, "status", "sent_at")

    def __init__(
        self, warehouse: Warehouse, queue: StoredTable, history: StoredTable
    ) -> None:
        super().__init__(warehouse)
        self.queue = queue
        self.history = history
        self.attempts = warehouse.state("live_alert_attempts", "ad_name")
        self.states = warehouse.state("alert_states", "ad_name")

    def transform(self, df: DataFrame) -> DataFrame:
        return df.filter(alerts.has_alert_key()).select(*self.columns)

    def apply(self, batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            partitions = self.attempts.merge(batch_df, lambda df: df.distinct(), label)
            attempts_df = self.attempts.read(partitions).join(
                batch_df.select(*ALERT_KEY), ALERT_KEY, "left_semi"
            )
            with cached(alerts.alert_states(attempts_df)) as states_df:
                self.states.upsert(states_df, ALERT_KEY, label)
                delivered_df = alerts.rows_to_report(
                    self.queue.read(), self.history.read(), states_df
                )
                self.history.append(delivered_df, label)

    def read(self) -> DataFrame:
        """Return the state of every alert that was ever queued or attempted."""
        return alerts.with_queued_alerts(self.states.read(), self.queue.read())
