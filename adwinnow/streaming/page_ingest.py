"""Streaming ingestion of JSON report pages."""

from __future__ import annotations

from pyspark.sql import DataFrame

from adwinnow.operators import insights, pages
from adwinnow.settings import ActionRules
from adwinnow.sources.schemas import INSIGHT_PAGES
from adwinnow.sources.state import collect_partition_values
from adwinnow.sources.warehouse import Warehouse
from adwinnow.sources.workspace import cached
from adwinnow.streaming.batches import TableStream

RECORD_COLUMNS = (*pages.FETCH_KEY, *pages.ARRIVAL_ORDER, *insights.TYPED_COLUMNS)


class PageIngestStream(TableStream):
    """Maintains one typed row per fetch, ad and day in ``records`` and quarantines malformed pages.

    Deduplication keeps the earliest page's record regardless of batch order, which streaming
    ``dropDuplicates`` cannot guarantee. A batch rewrites only the affected fetch-day partitions.
    """

    name = "page_ingest"
    table = "insight_pages"
    columns = tuple(INSIGHT_PAGES)

    def __init__(self, warehouse: Warehouse, rules: ActionRules) -> None:
        super().__init__(warehouse)
        self.rules = rules
        self.records = warehouse.table("live_insight_records", partition_by="fetch_day")
        self.quarantine = warehouse.table("live_quarantined_pages")

    def transform(self, df: DataFrame) -> DataFrame:
        normalized_df = insights.normalize_insights(pages.parse_pages(df), self.rules)
        return normalized_df.select(
            *dict.fromkeys([*RECORD_COLUMNS, *INSIGHT_PAGES, "reason"])
        )

    def apply(self, batch_df: DataFrame, label: str) -> None:
        with cached(batch_df):
            self.quarantine.append(pages.bad_pages(batch_df), label)
            records_df = pages.select_page_records(batch_df, RECORD_COLUMNS)
            fetch_days = collect_partition_values(records_df, "fetch_day")
            if self.records.exists():
                records_df = records_df.unionByName(self.records.read(fetch_days))
            self.records.append(
                pages.deduplicate_page_records(records_df), label, replacing=fetch_days
            )
