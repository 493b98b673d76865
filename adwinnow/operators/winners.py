"""Apply the winner rule to assign levels to creatives.

A creative is identified by its ad name, across all ad IDs. Its metrics are aggregated by day and
then accumulated in date order. A day qualifies when cumulative spend has reached a level's threshold
and cumulative revenue is at least ``min_roas`` times that spend. Levels can be skipped and are never
lost.

The daily aggregation runs first and combines map-side before the shuffle, so the running totals
process at most one row per day, even for a hot key such as an evergreen name with a third of all rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    explode,
    expr,
    lag,
    size,
    when,
)

from adwinnow.functions.dates import calendar_months_between, month_start
from adwinnow.functions.levels import level_bonus, qualifying_level, level_label
from adwinnow.functions.measures import (
    MONEY_SUM_TYPE,
    money_sums,
    ratio,
    sums,
    zero_if_null,
)
from adwinnow.functions.sql_text import aggregate_exprs
from adwinnow.settings import WinnerRules

CREATIVE_KEY = ("ad_name",)
NEW_WINNER = "New Winner"

_PEAK_COLUMNS = (
    "total_lifetime_spend",
    "total_lifetime_revenue",
    "total_lifetime_conversions",
)
LIFETIME_TOTALS = (*_PEAK_COLUMNS, "lifetime_roas")

# A row from ``compute_daily_levels`` as a struct that sorts by level, then date.
MILESTONE_EXPR = """struct(
    level_num, date AS achieved_date, lifetime_spend AS spend_at_level,
    lifetime_revenue AS revenue_at_level, lifetime_conversions AS conversions_at_level)"""


def compute_daily_totals(
    fact_df: DataFrame, keys: Sequence[str] = CREATIVE_KEY
) -> DataFrame:
    """Sum spend, revenue and purchases per creative and date."""
    return fact_df.groupBy(*keys, "date").agg(
        *money_sums("spend", "revenue"), *sums("purchases")
    )


def compute_running_totals(
    fact_df: DataFrame, keys: Sequence[str] = CREATIVE_KEY
) -> DataFrame:
    """Return daily totals with cumulative ``lifetime_`` sums, ordered by date with nulls first."""
    running_window = (
        Window.partitionBy(*keys)
        .orderBy("date")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return compute_daily_totals(fact_df, keys).withColumns(
        {
            "lifetime_spend": F.sum("spend").over(running_window).cast(MONEY_SUM_TYPE),
            "lifetime_revenue": F.sum("revenue")
            .over(running_window)
            .cast(MONEY_SUM_TYPE),
            "lifetime_conversions": F.sum("purchases").over(running_window),
        }
    )


def with_level(running_totals_df: DataFrame, rules: WinnerRules) -> DataFrame:
    """Add the ``level_num`` that each day's running totals qualify for, or null if none."""
    level = qualifying_level(col("lifetime_spend"), col("lifetime_revenue"), rules)
    return running_totals_df.withColumn("level_num", level)


def compute_daily_levels(
    fact_df: DataFrame, rules: WinnerRules, keys: Sequence[str] = CREATIVE_KEY
) -> DataFrame:
    """Compute daily running totals and levels for creatives with a non-null ad name."""
    return with_level(
        compute_running_totals(fact_df.filter(col("ad_name").isNotNull()), keys), rules
    )


def aggregate_outcomes(
    daily_levels_df: DataFrame,
    rules: WinnerRules,
    *extra_aggs: Column,
    keys: Sequence[str] = CREATIVE_KEY,
) -> DataFrame:
    """Aggregate ``compute_daily_levels`` output to one row per creative, without another shuffle.

    Each row has the net ``spend`` and ``revenue``, the ``LIFETIME_TOTALS`` (peak running totals,
    which refunds do not reduce), ``milestones`` (the first qualifying day per level, lowest level
    first), the ``highest`` milestone, its ``level_num`` (0 if none) and any ``extra_aggs``.
    """
    milestone_exprs = [
        f"min({MILESTONE_EXPR}) FILTER (WHERE level_num = {n})" for n in rules.levels
    ]
    aggs = aggregate_exprs(
        total_lifetime_spend="max(lifetime_spend)",
        total_lifetime_revenue="max(lifetime_revenue)",
        total_lifetime_conversions="max(lifetime_conversions)",
        level_num="coalesce(max(level_num), 0)",
        milestones=f"array_compact(array({', '.join(milestone_exprs)}))",
        highest=f"coalesce({', '.join(reversed(milestone_exprs))})",
    )
    totals_df = daily_levels_df.groupBy(*keys).agg(
        *money_sums("spend", "revenue"), *aggs, *extra_aggs
    )
    return _with_lifetime_roas(totals_df)


def combine_outcomes(period_outcomes_df: DataFrame) -> DataFrame:
    """Roll up per-period outcomes into each ad name's ``LIFETIME_TOTALS`` and ``highest`` milestone."""
    aggs = aggregate_exprs(
        **{name: f"max({name})" for name in _PEAK_COLUMNS},
        highest="min_by(highest, struct(-level_num, highest.achieved_date))",
    )
    named_df = period_outcomes_df.filter(col("ad_name").isNotNull())
    return _with_lifetime_roas(named_df.groupBy("ad_name").agg(*aggs))


def compute_creative_outcomes(
    fact_df: DataFrame, rules: WinnerRules, *extra_aggs: Column
) -> DataFrame:
    """Return the ``aggregate_outcomes`` row for every creative with a non-null ad name."""
    return aggregate_outcomes(compute_daily_levels(fact_df, rules), rules, *extra_aggs)


def milestone_columns(milestone_expr: str) -> list[Column]:
    """Flatten a milestone struct into ``level_num``, ``winner_type``, ``achieved_date`` and metrics."""
    fields = (
        "achieved_date",
        "spend_at_level",
        "revenue_at_level",
        "conversions_at_level",
    )
    level = expr(f"{milestone_expr}.level_num")
    roas = ratio(
        f"{milestone_expr}.revenue_at_level", f"{milestone_expr}.spend_at_level"
    )
    return [
        level.alias("level_num"),
        level_label(level).alias("winner_type"),
        *(expr(f"{milestone_expr}.{name} AS {name}") for name in fields),
        roas.alias("roas_at_level"),
    ]


def get_qualifying_days(fact_df: DataFrame, rules: WinnerRules) -> DataFrame:
    """Return every day on which a creative qualified, with its level and cumulative metrics."""
    qualifying_df = compute_daily_levels(fact_df, rules).filter(
        col("level_num").isNotNull()
    )
    return qualifying_df.select("ad_name", *milestone_columns(MILESTONE_EXPR))


def milestones(fact_df: DataFrame, rules: WinnerRules) -> DataFrame:
    """Return the first qualifying day per creative and level."""
    exploded_df = _compute_winner_outcomes(fact_df, rules, CREATIVE_KEY).withColumn(
        "step", explode("milestones")
    )
    return exploded_df.select("ad_name", *milestone_columns("step"))


def get_highest_levels(
    fact_df: DataFrame, rules: WinnerRules, keys: Sequence[str] = CREATIVE_KEY
) -> DataFrame:
    """Return each winner's highest milestone and the bonus for that level only."""
    bonus = level_bonus(col("highest.level_num"), rules)
    return _compute_winner_outcomes(fact_df, rules, keys).select(
        *keys, *milestone_columns("highest"), bonus.alias("bonus")
    )


def compute_progressions(milestones_df: DataFrame) -> DataFrame:
    """Compare each milestone with the same creative's previous milestone in level order."""
    level_window = Window.partitionBy("ad_name").orderBy("level_num")
    month_window = Window.partitionBy("ad_name", month_start("achieved_date"))
    achieved_date = col("achieved_date")
    previous_date = col("previous_achievement_date")
    progressions_df = milestones_df.withColumns(
        {
            "previous_level": lag("winner_type").over(level_window),
            "previous_achievement_date": lag(achieved_date).over(level_window),
            "path": collect_list(col("level_num").cast("string")).over(level_window),
            "month_max_level": when(
                achieved_date.isNotNull(), F.max("level_num").over(month_window)
            ),
        }
    )
    months_elapsed = calendar_months_between(achieved_date, previous_date)
    path = when(size("path") > 1, array_join("path", ">")).otherwise(NEW_WINNER)
    return progressions_df.select(
        "ad_name",
        "level_num",
        achieved_date,
        "previous_level",
        previous_date,
        months_elapsed.alias("months_since_last_level"),
        months_elapsed.eqNullSafe(0).alias("is_same_month_progression"),
        (zero_if_null(months_elapsed) != 0).alias("is_cross_month_progression"),
        path.alias("progression_path"),
        "month_max_level",
    )


def detect_level_changes(
    names_df: DataFrame, before_df: DataFrame, after_df: DataFrame
) -> DataFrame:
    """Return each ad name's ``after_df`` row with its previous level and date and the ``change`` type.

    ``before_df`` and ``after_df`` are outputs of ``get_highest_levels``.
    """
    old_df = before_df.select(
        "ad_name",
        col("level_num").alias("old_level"),
        col("achieved_date").alias("old_date"),
    )
    old_level = col("old_level")
    new_level = col("level_num")
    change_type = (
        when((old_level == 0) & (new_level > 0), "new_winner")
        .when((old_level > 0) & (new_level == 0), "revoked")
        .when(new_level > old_level, "promoted")
        .when(new_level < old_level, "lowered")
        .when(~col("old_date").eqNullSafe(col("achieved_date")), "redated")
        .otherwise("unchanged")
    )
    return (
        names_df.join(old_df, "ad_name", "left")
        .join(after_df, "ad_name", "left")
        .fillna(0, ["old_level", "level_num"])
        .withColumn("change", change_type)
    )


def _with_lifetime_roas(totals_df: DataFrame) -> DataFrame:
    roas = ratio("total_lifetime_revenue", "total_lifetime_spend")
    return totals_df.withColumn("lifetime_roas", roas)


def _compute_winner_outcomes(
    fact_df: DataFrame, rules: WinnerRules, keys: Sequence[str]
) -> DataFrame:
    qualifying_df = compute_daily_levels(fact_df, rules, keys).filter(
        col("level_num").isNotNull()
    )
    return aggregate_outcomes(qualifying_df, rules, keys=keys)
