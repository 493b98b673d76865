"""Restartable daily pipeline from both raw sources to the alert outbox."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit

from adwinnow.functions.dates import utc_midnight
from adwinnow.operators.alerts import ALERT_KEY
from adwinnow.operators.fact import CREATIVE_AGE_COLUMN
from adwinnow.plans.alerting.jobs import (
    QUEUE_TABLE,
    publish_pending_alerts,
    merge_winners,
)
from adwinnow.plans.ingestion.jobs import load_fallback, get_requested_records
from adwinnow.plans.inputs import (
    read_current_fact,
    read_current_thumbnails,
    build_month_to_date_request,
)
from adwinnow.plans.modelling.jobs import publish_fact
from adwinnow.plans.raw_layer.jobs import failover_raw_layer
from adwinnow.settings import DEFAULTS, Settings
from adwinnow.sources.stored import WRITE_COLUMN
from adwinnow.sources.tables import DataDir, validate_table_schemas, read_table
from adwinnow.sources.warehouse import Warehouse

# Each stage returns the rows it wrote and an optional note for the run log.
StageResult = tuple[DataFrame, str | None]


class DailyRun:
    """The stages of a daily run. Each stage reads only persisted tables and is idempotent."""

    def __init__(
        self, warehouse: Warehouse, data_dir: DataDir, settings: Settings
    ) -> None:
        self.spark = warehouse.spark
        self.warehouse = warehouse
        self.data_dir = data_dir
        self.settings = settings
        self.label = f"daily-{settings.today}"
        self.run_log = warehouse.table("run_log")

    def run(self) -> None:
        """Run the stages not yet recorded in ``run_log`` for this run date."""
        for stage in (
            self.fallback_load,
            self.raw_layer,
            self.ad_fact,
            self.queue,
            self.outbox,
        ):
            label = f"{self.label}-{stage.__name__}"
            if not self.run_log.number_of(label):
                self._run_and_record(stage, label)

    def fallback_load(self) -> StageResult:
        request = build_month_to_date_request(self.spark, self.data_dir, self.settings)
        loaded_at = utc_midnight(self.settings.today)
        insights_df = read_table(self.spark, self.data_dir, "insights")
        records = get_requested_records(insights_df, request, self.settings)
        result = load_fallback(
            self.warehouse,
            self.data_dir,
            records,
            request,
            self.settings,
            loaded_at,
            self.label,
        )
        if result.blocked_by:
            return (
                result.rows,
                f"not loaded: no records for accounts {', '.join(result.blocked_by)}",
            )
        return result.rows, None

    def raw_layer(self) -> StageResult:
        return failover_raw_layer(self.spark, self.data_dir, self.warehouse.path), None

    def ad_fact(self) -> StageResult:
        return (
            publish_fact(
                self.warehouse, self.data_dir, self.settings, [CREATIVE_AGE_COLUMN]
            ),
            None,
        )

    def queue(self) -> StageResult:
        fact_df = read_current_fact(self.warehouse, self.data_dir, self.settings)
        thumbnails = read_current_thumbnails(self.warehouse, self.data_dir)
        merged_df = merge_winners(
            self.warehouse,
            self.data_dir,
            fact_df,
            thumbnails,
            self.settings,
            self.label,
        )
        return merged_df.filter("inserted"), None

    def outbox(self) -> StageResult:
        return publish_pending_alerts(self.warehouse, self.data_dir), None

    def alerts(self) -> DataFrame:
        """Return the pending alerts, flagging those queued only by this run as ``newly_queued``."""
        queue = self.warehouse.table(QUEUE_TABLE)
        previously_queued_df = (
            queue.read_numbered()
            .filter(col(WRITE_COLUMN) != queue.number_of(self.label))
            .select(*ALERT_KEY, lit(False).alias("newly_queued"))
            .distinct()
        )
        pending_df = self.warehouse.table("pending_alerts").read()
        return (
            pending_df.select(
                *ALERT_KEY, "ad_id", "achieved_date", "spend", "revenue", "bonus"
            )
            .join(previously_queued_df, ALERT_KEY, "left")
            .fillna({"newly_queued": True})
        )

    def _run_and_record(self, stage: Callable[[], StageResult], label: str) -> None:
        output_df, note = stage()
        log_entry = output_df.agg(
            lit(self.settings.today).alias("run_date"),
            lit(stage.__name__).alias("stage"),
            count("*").alias("row_count"),
            lit(note).cast("string").alias("note"),
        )
        self.run_log.append(log_entry, label)


def daily_run_end_to_end(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run fallback load, failover, fact table, winner merge and alerts for ``settings.today``.

    Each completed stage is recorded in ``run_log`` with its row count, and a restart resumes at the
    first incomplete stage. A blocked fallback load is logged there, and the run continues with
    previously loaded data. Subsequent daily runs append only new fallback rows and rewrite only the
    month partitions that changed; other partitions keep the creative age as of their last write.
    Returns the pending alerts.
    """
    validate_table_schemas(spark, data_dir, "ad_daily", "raw_extract")
    daily_run = DailyRun(Warehouse(spark, output_dir), data_dir, settings)
    daily_run.run()
    return daily_run.alerts()
