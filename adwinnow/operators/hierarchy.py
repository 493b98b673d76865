"""The account > campaign > ad set > ad hierarchy, from its snapshot tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, desc, last, lit, struct, when

from adwinnow.functions.dates import utc_date
from adwinnow.functions.measures import (
    KPI_MEASURES,
    ratio,
    standard_ratios,
    sums,
    sums_or_zero,
)
from adwinnow.functions.text import is_non_empty
from adwinnow.operators.ad_days import current_ad_days
from adwinnow.operators.fact import rename_to_fact_columns
from adwinnow.operators.joins import join_lookup
from adwinnow.operators.ordering import first_per_key
from adwinnow.sources.workspace import materialize

AD_ATTRIBUTES = (
    "ad_name",
    "adset_id",
    "adset_name",
    "campaign_id",
    "campaign_name",
    "account_id",
)


def build_current_hierarchy(
    ads: DataFrame, adsets: DataFrame, campaigns: DataFrame
) -> DataFrame:
    """Each ad's ``AD_ATTRIBUTES`` by the latest syncs, and which links of its chain were found."""

    def latest(snapshots: DataFrame, entity: str, *columns: str) -> DataFrame:
        newest = first_per_key(snapshots, [f"{entity}_id"], [desc("synced_at")])
        return newest.select(
            f"{entity}_id", *columns, lit(True).alias(f"{entity}_found")
        )

    named_campaigns = campaigns.withColumnRenamed("campaign", "campaign_name")
    parents = join_lookup(
        latest(adsets, "adset", "adset_name", "campaign_id"),
        latest(named_campaigns, "campaign", "campaign_name", "account_id"),
        ["campaign_id"],
        spread_by=["adset_id"],
        count_from=adsets,
    )
    # Only stored rows have a true size; that of a join is guessed as the product of its sides.
    current_ads = latest(ads, "ad", "ad_name", "adset_id")
    parents = materialize(parents)
    return materialize(
        join_lookup(current_ads, parents, ["adset_id"], ["ad_id"], count_from=ads)
    )


def performance_daily(ad_daily: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """The current figures of each ad-day, with the ad's attributes and the standard ratios."""
    metrics = current_ad_days(rename_to_fact_columns(ad_daily)).select(
        "ad_id", "date", *KPI_MEASURES
    )
    return (
        metrics.join(hierarchy, "ad_id", "left")
        .select("ad_id", "date", *AD_ATTRIBUTES, *KPI_MEASURES)
        .withColumns(standard_ratios())
    )


def find_orphaned_ads(ad_daily: DataFrame, hierarchy: DataFrame) -> DataFrame:
    """Delivering ads whose chain breaks: where it first does, and the spend behind them."""
    delivery = (
        ad_daily.filter(is_non_empty("ad_id"))
        .groupBy("ad_id")
        .agg(
            count("*").alias("row_count"),
            *sums("spend"),
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
        )
    )
    breaks = [
        when(
            col(f"{entity}_found").isNull(),
            struct(
                lit(entity).alias("broken_at"), col(f"{entity}_id").alias("missing_id")
            ),
        )
        for entity in ("ad", "adset", "campaign")
    ]
    return (
        delivery.join(hierarchy, "ad_id", "left")
        .filter(col("campaign_found").isNull())
        .withColumn("first_break", coalesce(*breaks))
        .select(
            "ad_id", "first_break.*", "row_count", "spend", "first_date", "last_date"
        )
    )


def compute_budget_pacing(ad_daily: DataFrame, adsets: DataFrame) -> DataFrame:
    """Each ad set's daily spend against the budget in force on that day.

    The as-of join lays spend and snapshots on one timeline per ad set, at most one row a day,
    and carries the last snapshot forward.
    """
    day = ["adset_id", "date"]
    spent = ad_daily.dropna(subset=day).groupBy(*day).agg(*sums_or_zero("spend"))
    snapshots = first_per_key(
        adsets.withColumn("date", utc_date("synced_at")), day, [desc("synced_at")]
    ).select(*day, struct("daily_budget", "status").alias("snapshot"))
    so_far = Window.partitionBy("adset_id").orderBy("date")
    timeline = spent.join(snapshots, day, "full").withColumn(
        "snapshot", last("snapshot", ignorenulls=True).over(so_far)
    )
    spend = col("spend")
    budget = col("snapshot.daily_budget")
    pacing = (
        when(col("snapshot").isNull(), "no_snapshot")
        .when(budget.isNull() | (budget <= 0), "no_budget")
        .when(spend > budget, "over")
        .when(spend * 2 < budget, "under")
        .otherwise("on_pace")
    )
    return timeline.filter(spend.isNotNull()).select(
        *day,
        "spend",
        "snapshot.*",
        when(budget > 0, ratio(spend, budget)).alias("utilisation"),
        pacing.alias("pacing"),
    )
