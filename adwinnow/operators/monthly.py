"""Monthly revenue rankings of creatives. Null names are ranked; null dates form their own month."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    col,
    collect_list,
    count,
    desc_nulls_last,
    lit,
    sort_array,
    when,
)

from adwinnow.functions.dates import month_label, month_start
from adwinnow.functions.measures import exact, money_sums
from adwinnow.functions.text import null_if_empty
from adwinnow.operators.ordering import top_n_per_key, with_running_sums
from adwinnow.settings import WinnerRules


def compute_monthly_performance(fact: DataFrame, rules: WinnerRules) -> DataFrame:
    """Sum spend and revenue by month and ad name, keeping groups that meet the minimum spend."""
    by_month = fact.groupBy(month_start("date").alias("month_start"), "ad_name")
    return filter_ranking_eligible(by_month.agg(*money_sums("spend", "revenue")), rules)


def filter_ranking_eligible(totals: DataFrame, rules: WinnerRules) -> DataFrame:
    """Apply the minimum spend to totals already aggregated by ad name and ``month_start``."""
    return totals.filter(col("spend") >= exact(rules.min_monthly_spend)).select(
        month_label("month_start").alias("month_year"),
        "ad_name",
        col("spend").alias("monthly_spend"),
        col("revenue").alias("monthly_revenue"),
    )


def rank_by_monthly_revenue(monthly: DataFrame) -> DataFrame:
    """Add ``revenue_rank`` to every row, distributing large months across multiple tasks."""
    return with_running_sums(
        monthly, ["month_year"], _revenue_sort_order(), {"revenue_rank": lit(1)}
    )


def get_monthly_top_performers(monthly: DataFrame) -> DataFrame:
    """Return the top-ranked row of each month. This is much cheaper than ranking every row."""
    return top_n_per_key(
        monthly, ["month_year"], _revenue_sort_order(), 1, "revenue_rank"
    )


def summarize_top_performer_months(ranked: DataFrame) -> DataFrame:
    """Summarize each named creative's best rank and the months, if any, when it ranked first."""
    is_top_performer = col("revenue_rank") == 1
    top_months = sort_array(collect_list(when(is_top_performer, col("month_year"))))
    return (
        ranked.filter(col("ad_name").isNotNull())
        .groupBy("ad_name")
        .agg(
            F.max(is_top_performer.cast("long")).alias("was_monthly_top_performer"),
            null_if_empty(array_join(top_months, ", ")).alias(
                "months_as_top_performer"
            ),
            count("*").alias("ranked_months"),
            F.min("revenue_rank").alias("best_rank"),
        )
    )


def _revenue_sort_order() -> list[Column]:
    return [desc_nulls_last("monthly_revenue"), asc_nulls_last("ad_name")]
