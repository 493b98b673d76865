"""Jobs that traverse brief lineage and shared-asset links to any depth."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adwinnow.operators import lineage
from adwinnow.settings import DEFAULTS, Settings
from adwinnow.sources.tables import DataDir, read_table


def brief_lineage(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Trace each brief through its ancestors to the root concept, flagging cycles."""
    return lineage.build_brief_lineage(
        read_table(spark, data_dir, "ad_daily"), settings.naming
    )


def brief_family_performance(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up spend, revenue and winners for each brief across all of its iterations."""
    return lineage.aggregate_brief_families(
        read_table(spark, data_dir, "ad_daily"), settings
    )


def creative_identity_groups(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Group ad names linked by renames or shared thumbnails into one creative, with totals."""
    return lineage.build_identity_groups(read_table(spark, data_dir, "ad_daily"))
