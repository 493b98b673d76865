"""Analyses built on the winner rule: attribution, time to win and threshold sensitivity."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_min,
    count,
    count_if,
    create_map,
    datediff,
    explode,
    greatest,
    lit,
    median,
    posexplode,
    transform,
    when,
)

from adwinnow.functions.dates import month_start
from adwinnow.functions.levels import meets_min_roas, next_spend_threshold
from adwinnow.functions.measures import (
    MONEY_SUM_TYPE,
    exact,
    money_sums,
    ratio,
    sum_where,
    zero_if_null,
)
from adwinnow.functions.naming import canonical_name
from adwinnow.operators import winners
from adwinnow.operators.joins import join_lookup, prefilter_by_keys
from adwinnow.operators.taxonomy import with_name_attributes
from adwinnow.settings import Amount, Settings, WinnerRules
from adwinnow.sources.workspace import materialize

HIT_RATE_DIMENSIONS = (
    "angle",
    "hook",
    "awareness",
    "copywriter",
    "product",
    "creativestrategist",
    "iteration_x_netnew",
)


def compute_bonus_payouts(fact_df: DataFrame, settings: Settings) -> DataFrame:
    """Aggregate winner counts and bonuses by achievement month, strategist and editor."""
    payee_cols = ["creativestrategist", "editor"]
    payouts_df = with_name_attributes(
        winners.get_highest_levels(fact_df, settings.winners), settings, payee_cols
    )
    level_counts = [
        count_if(F.col("level_num") == level).alias(f"level_{level}")
        for level in settings.winners.levels
    ]
    return payouts_df.groupBy(
        month_start("achieved_date").alias("month_start"), *payee_cols
    ).agg(
        *level_counts,
        F.sum("bonus").alias("total_bonus"),
        *money_sums("spend_at_level", "revenue_at_level"),
    )


def sweep_thresholds(
    fact_df: DataFrame, min_spends: Sequence[int], min_roas_percents: Sequence[int]
) -> DataFrame:
    """Compute the winner count and post-win performance for each spend and ROAS threshold pair.

    All pairs are evaluated in a single pass over the running totals.
    """
    threshold_pairs = list(product(min_spends, min_roas_percents))
    first_win_aggs = [
        F.expr(
            f"""min(struct(date, lifetime_spend AS spend, lifetime_revenue AS revenue)) FILTER (
                    WHERE lifetime_spend >= {min_spend:d}
                      AND lifetime_revenue * 100 >= lifetime_spend * {min_roas_percent:d})"""
        )
        for min_spend, min_roas_percent in threshold_pairs
    ]
    wins_df = (
        winners.compute_running_totals(fact_df.filter(F.col("ad_name").isNotNull()))
        .groupBy("ad_name")
        .agg(*money_sums("spend", "revenue"), array(*first_win_aggs).alias("wins"))
        .select("spend", "revenue", posexplode("wins").alias("pair", "win"))
        .filter(F.col("win").isNotNull())
    )
    amounts = {
        "spend_to_win": F.col("win.spend"),
        "later_spend": F.col("spend") - F.col("win.spend"),
        "later_revenue": F.col("revenue") - F.col("win.revenue"),
    }
    totals_df = wins_df.groupBy("pair").agg(
        count("*").alias("winners"),
        *(F.sum(expr).alias(name) for name, expr in amounts.items()),
    )
    grid_df = fact_df.sparkSession.range(len(threshold_pairs), numPartitions=1).toDF(
        "pair"
    )
    thresholds = lit([list(pair) for pair in threshold_pairs])[F.col("pair")].cast(
        "array<long>"
    )
    return grid_df.join(totals_df, "pair", "left").select(
        thresholds[0].alias("min_spend"),
        thresholds[1].alias("min_roas_percent"),
        zero_if_null("winners").alias("winners"),
        *(zero_if_null(name).cast(MONEY_SUM_TYPE).alias(name) for name in amounts),
        ratio("later_revenue", "later_spend").alias("later_roas"),
    )


def build_watchlist(
    fact_df: DataFrame, settings: Settings, close_ratio: Amount = Decimal("0.8")
) -> DataFrame:
    """Classify each creative with recent spend as 'fading', 'close', 'holding' or 'testing'.

    'close' requires the minimum ROAS and at least ``close_ratio`` of the next level's spend threshold.
    """
    rules = settings.winners
    is_recent = F.col("date").between(settings.recent_start, settings.today)
    recent_aggs = [
        sum_where(is_recent, name).cast(MONEY_SUM_TYPE).alias(f"recent_{name}")
        for name in ("spend", "revenue")
    ]
    level = F.col("level_num")
    spend = zero_if_null("spend")
    revenue = zero_if_null("revenue")
    next_threshold = next_spend_threshold(level, rules)
    spend_to_next = when(
        next_threshold.isNotNull(), greatest(next_threshold - spend, lit(0))
    )
    meets_recent_roas = meets_min_roas(
        F.col("recent_spend"), F.col("recent_revenue"), rules
    )
    advice = (
        when((level > 0) & ~meets_recent_roas, "fading")
        .when(
            (spend >= next_threshold * exact(close_ratio))
            & meets_min_roas(spend, revenue, rules),
            "close",
        )
        .when(level > 0, "holding")
        .otherwise("testing")
    )
    return (
        winners.compute_creative_outcomes(fact_df, rules, *recent_aggs)
        .filter(F.col("recent_spend") > 0)
        .select(
            "ad_name",
            level,
            spend.alias("spend"),
            revenue.alias("revenue"),
            "recent_spend",
            "recent_revenue",
            spend_to_next.cast(MONEY_SUM_TYPE).alias("spend_to_next"),
            advice.alias("advice"),
        )
    )


def compute_hit_rates(
    fact_df: DataFrame,
    settings: Settings,
    dimensions: Sequence[str] = HIT_RATE_DIMENSIONS,
) -> DataFrame:
    """Compute the share of winners and the ROAS for each value of each ad name attribute."""
    outcomes_df = winners.compute_creative_outcomes(fact_df, settings.winners)
    winner_count = count_if(F.col("level_num") > 0)
    attribute_map = create_map(
        *(col for name in dimensions for col in (lit(name), name))
    )
    return (
        with_name_attributes(outcomes_df, settings, dimensions)
        .select(
            "level_num",
            "spend",
            "revenue",
            explode(attribute_map).alias("dimension", "value"),
        )
        .groupBy("dimension", "value")
        .agg(
            count("*").alias("name_count"),
            winner_count.alias("winners"),
            ratio(winner_count, count("*")).alias("hit_rate"),
            *money_sums("spend", "revenue"),
        )
        .withColumn("roas", ratio("revenue", "spend"))
    )


def summarize_launch_cohorts(fact_df: DataFrame, rules: WinnerRules) -> DataFrame:
    """Summarize winner counts, time to win and spend on non-winners by launch month."""
    outcomes_df = winners.compute_creative_outcomes(
        fact_df, rules, F.min("date").alias("launch_date")
    )
    days_to_milestones = transform(
        "milestones",
        lambda milestone: zero_if_null(
            datediff(milestone["achieved_date"], "launch_date")
        ),
    )
    days_to_win = F.col("days_to_win")
    return (
        outcomes_df.filter(F.col("launch_date").isNotNull())
        .withColumn("days_to_win", array_min(days_to_milestones))
        .groupBy(month_start("launch_date").alias("launch_month"))
        .agg(
            count("*").alias("launched"),
            count(days_to_win).alias("winners"),
            count_if(days_to_win < 7).alias("won_in_7_days"),
            count_if(days_to_win < 30).alias("won_in_30_days"),
            count_if(array_contains("milestones.level_num", 3)).alias(
                "level_3_winners"
            ),
            # An exact median is cheap here: it stores one count per distinct value, and cardinality is low.
            median(days_to_win).alias("median_days_to_win"),
            sum_where(days_to_win.isNull(), "spend")
            .cast(MONEY_SUM_TYPE)
            .alias("spend_on_others"),
        )
    )


def find_name_variant_winners(fact_df: DataFrame, rules: WinnerRules) -> DataFrame:
    """Find creatives with multiple name variants and compare their best individual and merged levels."""
    names_df = fact_df.select("ad_name").dropna().distinct()
    names_df = materialize(
        names_df.withColumn("canonical_name", F.expr(canonical_name("ad_name")))
    )
    multi_variant_df = (
        names_df.groupBy("canonical_name")
        .agg(count("*").alias("variant_count"))
        .filter(F.col("variant_count") > 1)
    )
    variants_df = materialize(
        join_lookup(
            names_df, multi_variant_df, ["canonical_name"], ["ad_name"]
        ).dropna()
    )
    # Emit each daily row twice: under its own spelling, and under a null spelling that rolls up all variants.
    spelling = F.col("spelling")
    daily_df = (
        winners.compute_daily_totals(prefilter_by_keys(fact_df, variants_df, "ad_name"))
        .join(variants_df, "ad_name")
        .withColumn("spelling", explode(array("ad_name", lit(None))))
    )
    keys = ["canonical_name", "spelling"]

    def get_merged_value(name: str) -> Column:
        return F.max(when(spelling.isNull(), F.col(name)))

    return (
        winners.aggregate_outcomes(
            winners.compute_daily_levels(daily_df, rules, keys), rules, keys=keys
        )
        .groupBy("canonical_name")
        .agg(
            count(spelling).alias("variant_count"),
            F.max(when(spelling.isNotNull(), F.col("level_num"))).alias(
                "best_single_level"
            ),
            get_merged_value("level_num").alias("merged_level"),
            get_merged_value("highest.achieved_date").alias("merged_achieved_date"),
            get_merged_value("spend").alias("spend"),
        )
    )
