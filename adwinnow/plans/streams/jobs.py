"""Jobs that run a streaming query over all available input and return its state.

Each job reads the Parquet files in ``landing_dir`` if given, and otherwise replays its input table
as ``batches`` micro-batches. Rerunning with the same ``output_dir`` resumes from the checkpoint.
To keep a query running, start its class from ``adwinnow.streaming`` with a trigger interval.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from adwinnow.operators.fetches import FetchRequest
from adwinnow.operators.pages import RECORD_KEY
from adwinnow.plans.alerting.jobs import HISTORY_TABLE, QUEUE_TABLE
from adwinnow.plans.inputs import read_current_thumbnails
from adwinnow.settings import DEFAULTS, Settings
from adwinnow.sources.tables import DataDir, read_enabled_accounts
from adwinnow.sources.warehouse import Warehouse
from adwinnow.sources.workspace import materialize, run_concurrently
from adwinnow.streaming.acknowledgements import AcknowledgementStream
from adwinnow.streaming.batches import TableStream, read_stream, replay
from adwinnow.streaming.campaign_totals import CampaignTotalsStream
from adwinnow.streaming.page_ingest import PageIngestStream
from adwinnow.streaming.sync_monitor import SyncMonitorStream
from adwinnow.streaming.winner_queue import WinnerQueueStream

DEFAULT_BATCHES = 3


def stream_winner_queue(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Queue winners as import rows arrive and return the current unreported winners."""
    warehouse = Warehouse(spark, output_dir)
    queue_table, thumbnails_df = run_concurrently(
        spark,
        lambda: warehouse.copy_of(data_dir, QUEUE_TABLE),
        lambda: materialize(read_current_thumbnails(warehouse, data_dir)),
    )
    read_history = partial(warehouse.current, data_dir, HISTORY_TABLE)
    stream = WinnerQueueStream(
        warehouse, queue_table, read_history, thumbnails_df, settings
    )
    _catch_up(stream, data_dir, landing_dir, batches)
    return stream.read().select(
        "ad_name", "ad_id", "winner_type", "achieved_date", "spend", "revenue", "bonus"
    )


def stream_page_ingest(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Ingest incoming report pages into typed records, deduplicated by fetch, ad and day."""
    warehouse = Warehouse(spark, output_dir)
    stream = PageIngestStream(warehouse, settings.actions)
    _catch_up(stream, data_dir, landing_dir, batches)
    return stream.records.read().select(
        *RECORD_KEY,
        "page_id",
        "ad_name",
        "amount_spent",
        "purchases",
        "purchases_conversion_value",
    )


def stream_campaign_daily_kpis(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Maintain daily campaign totals, replacing an ad-day's metrics when it is restated."""
    warehouse = Warehouse(spark, output_dir)
    stream = CampaignTotalsStream(warehouse)
    _catch_up(stream, data_dir, landing_dir, batches)
    return stream.read()


def stream_sync_monitor(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Track which account-days the connector delivered and maintain backfill requests for gaps."""
    warehouse = Warehouse(spark, output_dir)
    accounts = read_enabled_accounts(spark, data_dir)
    expected_coverage = FetchRequest(accounts, settings.history_start, settings.today)
    stream = SyncMonitorStream(warehouse, expected_coverage)
    _catch_up(stream, data_dir, landing_dir, batches)
    return stream.read()


def stream_alert_acknowledgements(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Track each alert's attempts and deliveries, moving delivered alerts to the history table."""
    warehouse = Warehouse(spark, output_dir)
    queue_table = warehouse.copy_of(data_dir, QUEUE_TABLE)
    history_table = warehouse.copy_of(data_dir, HISTORY_TABLE, missing_ok=True)
    stream = AcknowledgementStream(warehouse, queue_table, history_table)
    _catch_up(stream, data_dir, landing_dir, batches)
    return stream.read()


def _catch_up(
    stream: TableStream, data_dir: DataDir, landing_dir: str | None, batches: int
) -> None:
    if landing_dir:
        source_df = read_stream(stream.warehouse.spark, landing_dir, stream.table)
    else:
        source_df = replay(stream, data_dir, batches)
    stream.catch_up(source_df)
