"""Jobs that build the fact table, its intermediate models and the daily performance table."""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from adwinnow.functions.naming import NAME_FIELDS, NAME_TAGS
from adwinnow.operators import ad_days, fact, hierarchy, history, taxonomy
from adwinnow.plans.inputs import (
    read_current_import,
    read_current_thumbnails,
    read_hierarchy,
    read_thumbnails,
)
from adwinnow.settings import DEFAULTS, Settings
from adwinnow.sources.increments import Batch, apply_new_rows
from adwinnow.sources.schemas import METADATA_COLUMNS
from adwinnow.sources.state import CELL_COLUMN, collect_partition_values
from adwinnow.sources.tables import DataDir, validate_table_schemas, read_table
from adwinnow.sources.warehouse import Warehouse
from adwinnow.sources.workspace import materialize, run_concurrently, splits_of_at_most

# Keep input splits small: each task sorts its rows, which expand to about 10x their size on disk.
_SPLIT_BYTES = 32 * 2**20


def publish_fact(
    warehouse: Warehouse,
    data_dir: DataDir,
    settings: Settings,
    ignored_columns: Collection[str] = (),
) -> DataFrame:
    """Refresh ``ad_fact``. Changes limited to ``ignored_columns`` don't rewrite a month partition."""
    thumbnails = read_current_thumbnails(warehouse, data_dir)
    ad_daily = read_current_import(warehouse, data_dir)
    enriched_df = fact.with_name_columns(ad_daily, thumbnails, settings, by_month=True)
    fact_df = fact.select_fact_columns(enriched_df, settings.today)
    with splits_of_at_most(warehouse.spark, _SPLIT_BYTES):
        return warehouse.publish_by_month(
            "ad_fact", fact_df, ignored_columns, is_clustered=True
        )


def build_ad_fact(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish ``ad_fact``: launched ads' rows with taxonomy, repaired URLs and calendar columns.

    The raw layer and fallback loads are read from ``output_dir`` if they exist there.
    """
    validate_table_schemas(
        spark, data_dir, "ad_daily", "raw_extract", optional=METADATA_COLUMNS
    )
    return publish_fact(Warehouse(spark, output_dir), data_dir, settings)


def refresh_fact_incrementally(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    cutoff: date | None = None,
) -> DataFrame:
    """Append newly synced rows to ``incremental_ad_fact`` and return the changes per ad name.

    The first run builds the table from the rows synced before ``cutoff``, by default the start of
    the month. New rows are appended; a partition is rewritten only if it contains an ad name whose
    earliest creation date has changed. Existing rows keep the creative age and thumbnails from the
    run that inserted them.
    """
    warehouse = Warehouse(spark, output_dir)
    fact_state = warehouse.state("incremental_ad_fact", "ad_name", by_month=True)
    name_state = warehouse.state("ad_fact_names", "ad_name")
    change_log = warehouse.table("ad_fact_changes")
    thumbnails = materialize(read_current_thumbnails(warehouse, data_dir))

    def process_batch(batch: Batch) -> None:
        batch_fact_df = fact_state.with_cell(
            fact.build_fact_rows(batch.rows, batch.today)
        )
        batch_summary = materialize(fact.summarize_by_name(batch_fact_df, CELL_COLUMN))
        changes = fact.detect_fact_changes(
            name_state.stored(name_state.cells_of(batch_summary), batch_summary),
            batch_summary,
        )
        changes = change_log.read_write(change_log.append(changes, batch.label))

        first_created_df = changes.selectExpr(
            "ad_name",
            "first_created_after AS adset_first_created_time",
            "rows_after - rows_before AS name_rows",
        )
        batch_settings = settings.updated({"today": batch.today})
        enriched_df = fact.with_name_columns(
            batch.rows, thumbnails, batch_settings, first_created_df
        )
        new_df = fact.select_fact_columns(enriched_df, batch.today)
        stale_partitions = collect_partition_values(
            changes.select(explode("stale_partitions").alias(CELL_COLUMN)), CELL_COLUMN
        )
        updated_df = fact.update_first_created_dates(
            fact_state.stored(stale_partitions, new_df), changes
        )
        fact_state.rewrite(
            stale_partitions, new_df.unionByName(updated_df), batch.label
        )
        name_state.merge(batch_summary, fact.combine_summaries, batch.label)

    batch = apply_new_rows(
        read_table(spark, data_dir, "ad_daily").filter(
            fact.is_launched(settings.today)
        ),
        warehouse.table("incremental_ad_fact_input"),
        name_state.table,
        process_batch,
        cutoff=cutoff or settings.month_start,
        today=settings.today,
    )
    return change_log.read_write(change_log.number_of(batch.label)).drop(
        "stale_partitions"
    )


def build_performance_daily(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Publish ``performance_daily``: current ad-day metrics with their hierarchy and ratios.

    Rows without an ad id or date are quarantined in ``unkeyed_import_rows``.
    """
    warehouse = Warehouse(spark, output_dir)
    ad_daily = read_table(spark, data_dir, "ad_daily")
    performance_df, _ = run_concurrently(
        spark,
        lambda: hierarchy.performance_daily(ad_daily, read_hierarchy(spark, data_dir)),
        lambda: warehouse.publish(
            "unkeyed_import_rows", ad_daily.filter(~ad_days.has_ad_day_key())
        ),
    )
    return warehouse.publish_by_month("performance_daily", performance_df)


def build_hierarchy_history(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Publish ``hierarchy_history``: each ad's point-in-time parents, budget and active status."""
    snapshots = (
        read_table(spark, data_dir, name) for name in ("ads", "adsets", "campaigns")
    )
    history_df = history.hierarchy_history(*snapshots)
    return Warehouse(spark, output_dir).publish("hierarchy_history", history_df)


def launched_ad_days(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return rows for ads created by today, with creative age, week and first creation date."""
    ad_daily = read_table(spark, data_dir, "ad_daily")
    fact_df = fact.build_fact_rows(ad_daily, settings.today)
    first_created_df = fact.get_first_created_dates(ad_daily, settings.today)
    return fact.join_on_ad_name(fact_df, first_created_df).select(
        "ad_id",
        "ad_name",
        "date",
        "ad_created_time",
        "days_till_creative_launched",
        "week_first_day",
        "adset_first_created_time",
    )


def campaign_taxonomy(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Parse the campaign type and format from each campaign name."""
    campaigns = read_table(spark, data_dir, "ad_daily").groupBy("campaign").count()
    return taxonomy.with_campaign_taxonomy(campaigns, "campaign").select(
        "campaign", "campaign_type", "campaign_format", col("count").alias("row_count")
    )


def ad_name_fields(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse the positional fields of each ad name, under either naming convention."""
    return taxonomy.with_name_attributes(
        _read_ad_names(spark, data_dir), settings, NAME_FIELDS
    )


def ad_name_tags(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Parse each ad name's iteration, creative type, editor, product, strategist and launch date."""
    return taxonomy.with_name_attributes(
        _read_ad_names(spark, data_dir), settings, NAME_TAGS
    )


def thumbnail_lookup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return exactly one thumbnail and link per ad name in the fallback raw table."""
    return read_thumbnails(spark, data_dir)


def repair_creative_urls(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each import row's thumbnail and link, filling blanks from the ad name lookup."""
    ad_daily = read_table(spark, data_dir, "ad_daily")
    return fact.build_url_repair_report(ad_daily, read_thumbnails(spark, data_dir))


def ad_rename_history(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each ad's name history. Renames split a creative's spend and can lower its level."""
    return ad_days.build_name_history(read_table(spark, data_dir, "ad_daily"))


def _read_ad_names(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return read_table(spark, data_dir, "ad_daily").select("ad_name").distinct()
