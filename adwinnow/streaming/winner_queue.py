"""Streaming winner detection.

A late row can change every subsequent running total of its creative, so there is no watermark. Each
batch is merged into the stored standings, and only the affected ad names are re-evaluated.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from adwinnow.operators.fact import (
    IMPORT_COLUMN_MAPPING,
    rename_to_fact_columns,
    with_cleaned_urls,
)
from adwinnow.operators.launch_gate import PendingLaunchBuffer
from adwinnow.operators.queue import (
    enrich_winners,
    identity_digest,
    filter_unqueued,
    filter_unreported,
)
from adwinnow.operators.standings import WinnerStandings
from adwinnow.settings import Settings
from adwinnow.sources.schemas import QUEUE
from adwinnow.sources.stored import StoredTable
from adwinnow.sources.warehouse import Warehouse
from adwinnow.sources.workspace import run_concurrently
from adwinnow.streaming.batches import TableStream

_COLUMNS = (
    "ad_name",
    "ad_id",
    "campaign_name",
    "date",
    "spend",
    "revenue",
    "purchases",
)
_IDENTITY_COLUMNS = (
    "ad_name",
    "ad_id",
    "campaign_name",
    "date",
    "creative_facebook_url_fixed",
)


class WinnerQueueStream(TableStream):
    """Appends each batch's new winners to the queue.

    Rows for ads with a future creation date are buffered until then. A multi-day query thus needs
    a ``clock``, such as ``lambda: datetime.now(UTC).date()``, in place of ``settings.today``.
    """

    name = "winner_queue"
    table = "ad_daily"
    columns = (
        *(IMPORT_COLUMN_MAPPING.get(name, name) for name in _COLUMNS),
        "ad_created_time",
        "link_url",
    )

    def __init__(
        self,
        warehouse: Warehouse,
        queue: StoredTable,
        read_history: Callable[[], DataFrame],
        thumbnails: DataFrame,
        settings: Settings,
        clock: Callable[[], date] | None = None,
    ) -> None:
        super().__init__(warehouse)
        self.queue = queue
        self.read_history = read_history
        self.thumbnails = thumbnails
        self.settings = settings
        self.clock = clock or (lambda: settings.today)
        self.gate = PendingLaunchBuffer(warehouse, "live_arrivals")
        self.standings = WinnerStandings(warehouse, "live", settings.winners)
        self.identities = warehouse.state("live_identities", "ad_name")

    def transform(self, df: DataFrame) -> DataFrame:
        named_ads_df = with_cleaned_urls(rename_to_fact_columns(df)).filter(
            col("ad_name").isNotNull()
        )
        return named_ads_df.select(
            *_COLUMNS, "ad_created_time", "creative_facebook_url_fixed"
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Process a batch. Writes are idempotent per label, so a replay skips committed ones."""
        self._count_released()
        self.gate.admit(batch_df, self.clock(), label)
        self._count_released()

    def read(self) -> DataFrame:
        """Return the current unreported winners in the queue schema."""
        return self._queue_rows(self.standings.winners(), self.identities.read())

    def _count_released(self) -> None:
        label = self.gate.table.last_label()
        if label is None or self.queue.number_of(label):
            return
        released_df = self.gate.released()
        merge_fn = partial(identity_digest, settings=self.settings)
        winners_df, partitions = run_concurrently(
            self.warehouse.spark,
            lambda: self.standings.add(released_df, label),
            lambda: self.identities.merge(
                released_df.select(*_IDENTITY_COLUMNS), merge_fn, label
            ),
        )
        candidates_df = self._queue_rows(winners_df, self.identities.read(partitions))
        self.queue.append(
            filter_unqueued(candidates_df, self.queue.read()).select(*QUEUE), label
        )

    def _queue_rows(self, winners_df: DataFrame, identities_df: DataFrame) -> DataFrame:
        unreported_df = filter_unreported(
            winners_df, self.read_history(), self.settings.winners
        )
        enriched_df = enrich_winners(
            unreported_df, identities_df, self.thumbnails, self.settings
        )
        return enriched_df.select(*QUEUE)
