"""Input readers shared across jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adwinnow.operators.fact import (
    build_fact_rows,
    with_creative_age,
    rename_to_fact_columns,
)
from adwinnow.operators.fetches import FetchRequest
from adwinnow.operators.hierarchy import build_current_hierarchy
from adwinnow.operators.thumbnails import build_thumbnail_lookup
from adwinnow.settings import Settings
from adwinnow.sources.schemas import AD_DAILY
from adwinnow.sources.stored import StoredTable
from adwinnow.sources.tables import DataDir, read_enabled_accounts, read_table
from adwinnow.sources.warehouse import Warehouse


def read_import(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Read the full primary import, including unlaunched ads, with fact table column names."""
    return rename_to_fact_columns(read_table(spark, data_dir, "ad_daily"))


def read_fact(spark: SparkSession, data_dir: DataDir, settings: Settings) -> DataFrame:
    """Build fact rows directly from the primary import."""
    return build_fact_rows(read_table(spark, data_dir, "ad_daily"), settings.today)


def read_thumbnails(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Build the URL lookup by ad name. It is empty until the first fallback load."""
    return build_thumbnail_lookup(
        read_table(spark, data_dir, "raw_extract", missing_ok=True)
    )


def read_current_thumbnails(warehouse: Warehouse, data_dir: DataDir) -> DataFrame:
    """Build the ``read_thumbnails`` lookup, including fallback loads stored in the warehouse."""
    return build_thumbnail_lookup(
        warehouse.current(data_dir, "raw_extract", missing_ok=True)
    )


def read_current_import(warehouse: Warehouse, data_dir: DataDir) -> DataFrame:
    """Read the warehouse's raw layer if it exists, otherwise the primary import."""
    raw_layer = warehouse.table("raw_layer")
    if raw_layer.exists():
        return raw_layer.read().select(*AD_DAILY)
    return read_table(warehouse.spark, data_dir, "ad_daily")


def read_current_fact(
    warehouse: Warehouse,
    data_dir: DataDir,
    settings: Settings,
    fact_path: str | None = None,
) -> DataFrame:
    """Read the fact table at ``fact_path`` or in the warehouse, or build it if there is neither.

    Rows are built from ``read_current_import``. Creative age is recomputed as of today on read, so
    stored month partitions don't need a daily rewrite.
    """
    fact_table = (
        StoredTable(warehouse.spark, fact_path)
        if fact_path
        else warehouse.table("ad_fact")
    )
    if fact_path or fact_table.exists():
        return with_creative_age(fact_table.read(), settings.today)
    return build_fact_rows(read_current_import(warehouse, data_dir), settings.today)


def read_hierarchy(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return build_current_hierarchy(
        *(read_table(spark, data_dir, name) for name in ("ads", "adsets", "campaigns"))
    )


def build_month_to_date_request(
    spark: SparkSession, data_dir: DataDir, settings: Settings
) -> FetchRequest:
    """Build the default fallback request: all enabled accounts, month to date."""
    return FetchRequest(
        read_enabled_accounts(spark, data_dir), settings.month_start, settings.today
    )
