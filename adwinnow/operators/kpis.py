"""Totals and standard ratios at any grain. Ratios always come from sums, never from averages.

The operators take DataFrames with the fact table's column names.
"""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    grouping,
    inline,
    lit,
    struct,
    when,
)

from adwinnow.functions.dates import month_start, week_start
from adwinnow.functions.measures import (
    KPI_MEASURES,
    MONEY_SUM_TYPE,
    exact,
    money_sums,
    ratio,
    compare_ratio,
    standard_ratios,
    sums,
    sums_or_zero,
)
from adwinnow.functions.naming import CAMPAIGN_FIELDS, NAME_FIELDS, NAME_TAGS
from adwinnow.operators.joins import join_lookup
from adwinnow.operators.ordering import top_n_per_key, with_running_sums
from adwinnow.operators.taxonomy import with_campaign_taxonomy, with_name_attributes
from adwinnow.settings import Amount, SelectionCriteria, Settings
from adwinnow.sources.workspace import materialize

GRAINS = {"day": col, "week": week_start, "month": month_start}
HIERARCHY = ("account_id", "campaign_id", "adset_id", "ad_id")


def kpi_sum_exprs() -> list[Column]:
    """Return sum expressions for the ``KPI_MEASURES``, which can also re-aggregate their output."""
    return [
        *money_sums("spend", "revenue"),
        *sums("purchases", "clicks", "impressions"),
    ]


def compute_kpis(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute the ``KPI_MEASURES`` and standard ratios per key."""
    return df.groupBy(*keys).agg(*kpi_sum_exprs()).withColumns(standard_ratios())


def find_criteria_winners(fact: DataFrame, criteria: SelectionCriteria) -> DataFrame:
    """Return creatives that meet all five thresholds, compared as exact decimals. Nulls fail."""
    return compute_kpis(fact.filter(col("ad_name").isNotNull()), "ad_name").filter(
        (compare_ratio("clicks", "impressions", criteria.min_ctr) >= 0)
        & (compare_ratio("revenue", "spend", criteria.min_roas) >= 0)
        & (compare_ratio("spend", "purchases", criteria.max_cpa) <= 0)
        & (col("spend") >= exact(criteria.min_spend))
        & (col("purchases") >= criteria.min_purchases)
    )


def compute_period_kpis(
    df: DataFrame, dimensions: Sequence[str], grains: Sequence[str] = tuple(GRAINS)
) -> DataFrame:
    """Compute KPIs per grain, period and dimensions. Weeks and months roll up from daily sums."""
    periods = [
        struct(lit(grain).alias("grain"), _period_start(grain)) for grain in grains
    ]
    daily = df.groupBy("date", *dimensions).agg(*kpi_sum_exprs())
    exploded = daily.select("*", inline(array(*periods)))
    return compute_kpis(exploded, "grain", "period_start", *dimensions)


def compute_kpi_breakdown(
    fact: DataFrame, settings: Settings, grain: str, dimensions: Sequence[str]
) -> DataFrame:
    """Compute KPIs at one of the ``GRAINS`` by any hierarchy, campaign or ad name attributes.

    Rows are pre-aggregated by name, so that attributes are not parsed from every daily row.
    """
    name_dims = [name for name in dimensions if name in NAME_FIELDS + NAME_TAGS]
    sources = dict.fromkeys(name_dims, "ad_name") | dict.fromkeys(
        CAMPAIGN_FIELDS, "campaign_name"
    )
    keys = list(dict.fromkeys(sources.get(name, name) for name in dimensions))
    totals = fact.groupBy(_period_start(grain), *keys).agg(*kpi_sum_exprs())
    if name_dims:
        totals = with_name_attributes(totals, settings, name_dims)
    if "campaign_name" in keys:
        totals = with_campaign_taxonomy(totals)
    return compute_kpis(totals, "period_start", *dimensions)


def compute_taxonomy_monthly_kpis(fact: DataFrame, settings: Settings) -> DataFrame:
    """Compute monthly KPIs and creative counts by campaign type, format, product and iteration."""
    tags = ["product", "iteration_x_netnew"]
    keys = ["month_start", "campaign_type", "campaign_format"]
    campaigns = fact.groupBy(
        month_start("date").alias("month_start"), "campaign_name", "ad_name"
    ).agg(*kpi_sum_exprs())
    creatives = (
        with_campaign_taxonomy(campaigns)
        .groupBy(*keys, "ad_name")
        .agg(*kpi_sum_exprs())
    )
    return (
        with_name_attributes(creatives, settings, tags)
        .groupBy(*keys, *tags)
        .agg(count("ad_name").alias("name_count"), *kpi_sum_exprs())
        .withColumns(standard_ratios())
    )


def hierarchy_rollup(df: DataFrame) -> DataFrame:
    """Roll up KPIs at every ``depth`` from grand total to ad, with the share of parent spend."""
    depth = col("depth")
    rollup_depth = sum(1 - grouping(name).cast("long") for name in HIERARCHY)
    nodes = materialize(
        df.groupBy(*HIERARCHY)
        .agg(*kpi_sum_exprs())
        .rollup(*HIERARCHY)
        .agg(rollup_depth.alias("depth"), *kpi_sum_exprs())
    )
    if nodes.isEmpty():
        # Spark's rollup emits no grand total row for empty input.
        grand_total = df.sparkSession.range(1).toDF("depth")
        nodes = nodes.unionByName(grand_total, allowMissingColumns=True)

    def build_path(length: Column) -> Column:
        return when(length >= 0, F.slice(array(*HIERARCHY), 1, length.cast("int")))

    parents = nodes.filter(depth < len(HIERARCHY)).select(
        build_path(depth).alias("parent"), col("spend").alias("parent_spend")
    )
    children = nodes.withColumn("parent", build_path(depth - 1))
    ratios = {**standard_ratios(), "share_of_parent": ratio("spend", "parent_spend")}
    return (
        join_lookup(children, parents, ["parent"], HIERARCHY)
        .withColumns(ratios)
        .select("depth", *HIERARCHY, *KPI_MEASURES, *ratios)
    )


def compute_creative_funnel(df: DataFrame) -> DataFrame:
    """Compute step counts and conversion rates of the video and purchase funnels per creative."""
    steps = {
        "impressions": "impressions",
        "link_clicks": "link_clicks",
        "three_second_video_plays": "three_second_video_plays",
        "complete_plays": "videoplaysat100",
        "carts": "add_to_cart",
        "checkouts": "initiate_checkout",
        "purchases": "purchases",
    }
    rates = {
        "hook_rate": ratio("three_second_video_plays", "impressions"),
        "hold_rate": ratio("complete_plays", "three_second_video_plays"),
        "link_ctr": ratio("link_clicks", "impressions"),
        "cart_rate": ratio("carts", "link_clicks"),
        "checkout_rate": ratio("checkouts", "carts"),
        "purchase_rate": ratio("purchases", "checkouts"),
        "mean_play_seconds": ratio("seconds_played", "timed_plays"),
    }
    seconds = col("average_play_time")
    plays = col("video_plays")
    has_play_time = (F.abs(seconds) < float("inf")) & (plays > 0)
    totals = df.groupBy("ad_name").agg(
        *(F.sum(source).alias(step) for step, source in steps.items()),
        F.sum(when(has_play_time, seconds * plays)).alias("seconds_played"),
        F.sum(when(has_play_time, plays)).alias("timed_plays"),
    )
    return totals.withColumns(rates).select("ad_name", *steps, *rates)


def get_top_creatives_per_campaign(
    df: DataFrame, top_n: int = 3, min_spend: Amount = 100
) -> DataFrame:
    """Return the top creatives by revenue per campaign and month, with their revenue share."""
    group_keys = ["campaign_id", "month_start"]
    valid_df = df.dropna(subset=["campaign_id", "ad_name", "date"]).withColumn(
        "month_start", month_start("date")
    )
    candidates = (
        valid_df.groupBy(*group_keys, "ad_name")
        .agg(*sums("spend", "revenue"))
        .filter((col("spend") >= exact(min_spend)) & col("revenue").isNotNull())
    )
    totals = valid_df.groupBy(*group_keys).agg(
        F.sum("revenue").alias("campaign_revenue")
    )
    ranked = top_n_per_key(
        candidates, group_keys, [desc("revenue"), "ad_name"], top_n, "place"
    )
    return ranked.join(totals, group_keys).select(
        *group_keys,
        col("place").cast("long"),
        "ad_name",
        "spend",
        "revenue",
        ratio("revenue", "spend").alias("roas"),
        ratio("revenue", "campaign_revenue").alias("revenue_share"),
    )


def compute_spend_concentration(
    df: DataFrame,
    head_cutoff: Amount = Decimal("0.8"),
    middle_cutoff: Amount = Decimal("0.95"),
) -> DataFrame:
    """Rank creatives by spend, with cumulative shares and a head, middle or tail tier."""
    creatives = (
        df.filter(col("ad_name").isNotNull())
        .groupBy("ad_name")
        .agg(*sums_or_zero("spend", "revenue"))
        .filter(col("spend") > 0)
    )
    sum_exprs = {
        "spend_rank": lit(1),
        "cumulative_spend": col("spend"),
        "cumulative_revenue": col("revenue"),
    }
    ranked = with_running_sums(
        creatives, [], [desc("spend"), "ad_name"], sum_exprs, totals=True
    )
    cumulative_spend = col("cumulative_spend").cast(MONEY_SUM_TYPE)
    preceding_spend = cumulative_spend - col("spend")
    total_spend = col("final_cumulative_spend").cast(MONEY_SUM_TYPE)
    tier = (
        when(preceding_spend < total_spend * exact(head_cutoff), "head")
        .when(preceding_spend < total_spend * exact(middle_cutoff), "middle")
        .otherwise("tail")
    )
    return ranked.select(
        "ad_name",
        "spend_rank",
        "spend",
        "revenue",
        cumulative_spend.alias("cumulative_spend"),
        ratio(cumulative_spend, total_spend).alias("cumulative_spend_share"),
        ratio("cumulative_revenue", "final_cumulative_revenue").alias(
            "cumulative_revenue_share"
        ),
        tier.alias("tier"),
    )


def _period_start(grain: str) -> Column:
    if grain not in GRAINS:
        raise ValueError(f"the grain must be one of {', '.join(GRAINS)}, not {grain!r}")
    return GRAINS[grain]("date").alias("period_start")
