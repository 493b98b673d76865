"""Jobs that check the data quality of the sources and the alert history."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline, size

from adwinnow.operators import alerts, hierarchy, quality
from adwinnow.operators.fetches import FetchRequest, backfill
from adwinnow.operators.insights import with_base_metrics
from adwinnow.plans.inputs import read_fact, read_hierarchy
from adwinnow.settings import DEFAULTS, Settings
from adwinnow.sources.tables import DataDir, read_enabled_accounts, read_table
from adwinnow.sources.warehouse import Warehouse
from adwinnow.sources.workspace import cached


def validate_insight_records(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """List the invalid values that lenient parsing would coerce to zero or null.

    Each record is written in full to either ``clean_insights`` or ``quarantined_insights``.
    """
    warehouse = Warehouse(spark, output_dir)
    is_valid = size("faults") == 0
    records = read_table(spark, data_dir, "insights")
    with cached(quality.with_validation_errors(records)) as validated_df:
        warehouse.publish(
            "clean_insights", validated_df.filter(is_valid).drop("faults")
        )
        invalid_df = warehouse.publish(
            "quarantined_insights", validated_df.filter(~is_valid)
        )
    return invalid_df.select("ingest_seq", inline("faults"))


def import_quality_report(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report missing keys and duplicate, late and anomalous import rows per account and month."""
    return quality.compute_import_quality(
        read_table(spark, data_dir, "ad_daily"), settings
    )


def reconcile_sources(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Reconcile primary and fallback metrics per ad, for account-days present in both sources."""
    return quality.reconcile(
        read_table(spark, data_dir, "ad_daily"),
        read_table(spark, data_dir, "raw_extract"),
    )


def hierarchy_orphans(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find delivering ads that don't resolve to an ad set and campaign, and the spend affected."""
    ad_daily = read_table(spark, data_dir, "ad_daily")
    return hierarchy.find_orphaned_ads(ad_daily, read_hierarchy(spark, data_dir))


def naming_convention_audit(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find ad names that violate the naming conventions and parse incorrectly, with their spend."""
    return quality.find_naming_violations(
        read_table(spark, data_dir, "ad_daily"), settings.naming
    )


def reported_winner_audit(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Audit past alerts against current data for duplicates, bad labels and unsupported levels."""
    history_df = read_table(spark, data_dir, "reported_winners")
    return alerts.audit_history(
        history_df, read_fact(spark, data_dir, settings), settings.winners
    )


def cost_valued_revenue(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    accounts: Sequence[str] | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Report each campaign's fallback revenue that is imputed from cost for unreported values.

    Covers the same rows as ``fallback_extract_load`` with the same options. Defaults to the
    enabled accounts for the month to date.
    """
    records = with_base_metrics(read_table(spark, data_dir, "insights"))
    request = FetchRequest(
        read_enabled_accounts(spark, data_dir) if accounts is None else accounts,
        first_day or settings.month_start,
        last_day or settings.today,
    )
    return quality.compute_cost_valued_revenue(
        backfill(records, request), settings.actions
    )


def partly_delivered_days(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find account-days where the connector skipped active ads. Failover never backfills these."""
    return quality.find_incomplete_days(
        read_table(spark, data_dir, "ad_daily"), read_table(spark, data_dir, "ads")
    )


def repeat_inflated_winners(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find winners whose level, date or bonus depends on duplicate or restated import rows."""
    return quality.find_duplicate_inflated_winners(
        read_fact(spark, data_dir, settings), settings.winners
    )
