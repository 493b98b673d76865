"""Jobs that compute totals, KPIs and trends for dashboards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from adwinnow.operators import hierarchy, kpis, sketches, trends
from adwinnow.plans.inputs import read_fact, read_import
from adwinnow.settings import DEFAULTS, Settings
from adwinnow.sources.tables import DataDir, read_table
from adwinnow.sources.warehouse import Warehouse


def campaign_period_kpis(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the standard KPIs per campaign by day, week (starting Sunday) and month."""
    kpis_df = kpis.compute_period_kpis(
        read_fact(spark, data_dir, settings), ["campaign_id"]
    )
    warehouse = Warehouse(spark, output_dir)
    return warehouse.publish("campaign_period_kpis", kpis_df, partition_by="grain")


def performance_breakdown(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    grain: str = "week",
    dimensions: Sequence[str] = ("account_id", "campaign_type", "angle"),
) -> DataFrame:
    """Compute the standard KPIs by day, week or month and any hierarchy or taxonomy columns."""
    return kpis.compute_kpi_breakdown(
        read_fact(spark, data_dir, settings), settings, grain, dimensions
    )


def taxonomy_monthly_kpis(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the standard KPIs by month, campaign type and format, product and iteration."""
    return kpis.compute_taxonomy_monthly_kpis(
        read_fact(spark, data_dir, settings), settings
    )


def hierarchy_rollup(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Roll up totals and standard KPIs at every level, from individual ads to all accounts."""
    return kpis.hierarchy_rollup(read_import(spark, data_dir))


def creative_funnel(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each creative's drop-off through the video and purchase funnels."""
    return kpis.compute_creative_funnel(read_import(spark, data_dir))


def top_ads_per_campaign(
    spark: SparkSession, data_dir: DataDir, top_n: int = 3
) -> DataFrame:
    """Return the top creatives by revenue per campaign and month, with their revenue share."""
    return kpis.get_top_creatives_per_campaign(read_import(spark, data_dir), top_n)


def spend_concentration(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Rank all creatives by spend to show how concentrated spend and revenue are."""
    return kpis.compute_spend_concentration(read_import(spark, data_dir))


def rolling_ad_kpis(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compute each creative's rolling 7-day spend, ROAS and CTR alongside the prior 7 days."""
    return trends.compute_rolling_kpis(read_import(spark, data_dir))


def creative_fatigue_curve(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute CTR and ROAS decay by ad age in weeks, per angle."""
    return trends.compute_fatigue_curve(read_import(spark, data_dir), settings)


def campaign_spend_anomalies(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Detect daily spend spikes and drops relative to each campaign's recent median."""
    return trends.detect_spend_anomalies(read_import(spark, data_dir))


def adset_budget_pacing(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Compare each ad set's daily spend with the budget in effect on that day."""
    adsets_df = read_table(spark, data_dir, "adsets")
    return hierarchy.compute_budget_pacing(read_import(spark, data_dir), adsets_df)


def approx_active_ads(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct active ads and creatives by account and month, with rollups across them.

    Stores one small sketch per account and month in ``activity_sketches`` and derives the
    estimates for every scope from those sketches.
    """
    monthly_sketches_df = sketches.activity_sketches(read_import(spark, data_dir))
    published_df = Warehouse(spark, output_dir).publish(
        "activity_sketches", monthly_sketches_df
    )
    return sketches.estimate_active_counts(published_df)


def approx_kpi_percentiles(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Estimate percentiles of ad-day spend, CTR, CPC and ROAS per account and month."""
    return sketches.compute_kpi_percentiles(read_import(spark, data_dir))
