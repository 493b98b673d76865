"""Jobs that conform both sources to one schema and upsert restated ad-days."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from adwinnow.functions.measures import KPI_MEASURES
from adwinnow.operators import ad_days, raw_layer
from adwinnow.operators.fact import rename_to_fact_columns
from adwinnow.settings import DEFAULTS, Settings
from adwinnow.sources.increments import Batch, apply_new_rows
from adwinnow.sources.stored import with_source_file
from adwinnow.sources.tables import DataDir, read_table, resolve_table_source
from adwinnow.sources.warehouse import Warehouse


def conform_raw_extract(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Conform the fallback raw table to the primary schema and drop duplicates from reruns."""
    return raw_layer.conform_extract(read_table(spark, data_dir, "raw_extract"))


def failover_raw_layer(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Publish ``raw_layer``: the primary import plus fallback rows for its missing account-days."""
    warehouse = Warehouse(spark, output_dir)
    ad_daily = read_table(spark, data_dir, "ad_daily")
    if not isinstance(resolve_table_source(data_dir, "ad_daily"), DataFrame):
        ad_daily = with_source_file(ad_daily)
    combined_df = raw_layer.union_with_fallback(
        ad_daily, warehouse.current(data_dir, "raw_extract")
    )
    return warehouse.publish_by_month("raw_layer", combined_df)


def upsert_restated_ad_days(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Upsert newly synced import rows into ``current_ad_days``, which has one row per ad and day.

    The first run builds the table from the rows synced before ``cutoff``, by default the start of
    the month. Every run then applies the rows synced since, rewriting only the affected partitions.
    Rows without an ad id or date are quarantined. Returns the table with this run's changes.
    """
    warehouse = Warehouse(spark, output_dir)
    ad_day_state = warehouse.state("current_ad_days", "ad_id", by_month=True)
    quarantine = warehouse.table("quarantined_import_rows")

    def process_batch(batch: Batch) -> None:
        quarantine.append(batch.rows.filter(~ad_days.has_ad_day_key()), batch.label)
        partitions = ad_day_state.cells_of(batch.rows.filter(ad_days.has_ad_day_key()))
        existing_df = ad_day_state.stored(partitions, batch.rows)
        merged_df = ad_days.upsert_ad_days(
            with_source_file(existing_df), with_source_file(batch.rows)
        )
        ad_day_state.rewrite(
            partitions, merged_df.withColumn("batch", lit(batch.label)), batch.label
        )

    batch = apply_new_rows(
        read_table(spark, data_dir, "ad_daily"),
        warehouse.table("current_ad_days_input"),
        ad_day_state.table,
        process_batch,
        cutoff=cutoff or settings.month_start,
        today=settings.today,
    )
    is_current_batch = col("batch") == batch.label
    previous_cols = ("previous_spend", "previous_revenue")
    return rename_to_fact_columns(ad_day_state.read()).select(
        *ad_days.AD_DAY_KEY,
        "synced_at",
        *KPI_MEASURES,
        when(is_current_batch, col("change")).otherwise("kept").alias("change"),
        *(when(is_current_batch, col(name)).alias(name) for name in previous_cols),
    )
