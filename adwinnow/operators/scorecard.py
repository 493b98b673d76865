"""Build the scorecard: each creative's profile, lifetime totals, winner level and top-performer months."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from adwinnow.functions.dates import month_start
from adwinnow.functions.levels import level_bonus
from adwinnow.functions.measures import zero_if_null
from adwinnow.functions.sql_text import columns
from adwinnow.operators import monthly, winners
from adwinnow.operators.profiles import build_creative_profiles
from adwinnow.settings import Settings
from adwinnow.sources.workspace import materialize

# Scorecard columns, in output order.
SCORECARD_COLUMNS = """
    ad_name ad_id campaign_id campaign_name adset_id adset_name
    ad_creative_link creative_thumbnail_url_fixed creative_facebook_url_fixed
    creative_type copywriter creativestrategist actor editor week_tag awareness angle hook product
    brief_number lifetime_spend lifetime_revenue iteration_netnew date
    total_lifetime_spend total_lifetime_revenue total_lifetime_conversions lifetime_roas
    highest_winner_type highest_level_num highest_level_achieved_date
    spend_at_level revenue_at_level conversions_at_level roas_at_level
    reported_spend reported_revenue reported_roas
    is_monthly_highest_flag bonus_amount was_monthly_top_performer months_as_top_performer
""".split()

# Aliases that dashboards expect, mapped to their source columns.
_COLUMN_RENAMES = {
    "lifetime_spend": "total_lifetime_spend",
    "lifetime_revenue": "total_lifetime_revenue",
    "highest_winner_type": "winner_type",
    "highest_level_num": "level_num",
    "highest_level_achieved_date": "achieved_date",
    "reported_spend": "spend_at_level",
    "reported_revenue": "revenue_at_level",
    "reported_roas": "roas_at_level",
}


def build_scorecard(
    fact_df: DataFrame, thumbnails_df: DataFrame, settings: Settings
) -> DataFrame:
    """Return the ``SCORECARD_COLUMNS`` for each ad name. A null name gets only a profile.

    Daily metrics are aggregated once, by ad name and month. The result is reused for both the
    lifetime totals and the monthly top performers.
    """
    rules = settings.winners
    daily_df = winners.with_level(winners.compute_running_totals(fact_df), rules)
    with_month_df = daily_df.withColumn("month_start", month_start("date"))
    monthly_df = materialize(
        winners.aggregate_outcomes(
            with_month_df, rules, keys=["ad_name", "month_start"]
        )
    )
    lifetime_df = winners.combine_outcomes(monthly_df).select(
        "ad_name", *winners.LIFETIME_TOTALS, *winners.milestone_columns("highest")
    )
    top_performers_df = monthly.get_monthly_top_performers(
        monthly.filter_ranking_eligible(monthly_df, rules)
    )
    return (
        build_creative_profiles(fact_df, thumbnails_df, settings)
        .join(lifetime_df, "ad_name", "left")
        .join(
            monthly.summarize_top_performer_months(top_performers_df), "ad_name", "left"
        )
        .withColumns(
            {
                **columns(_COLUMN_RENAMES),
                # The all-time highest level is also its month's highest, unless its date is null.
                "is_monthly_highest_flag": col("achieved_date")
                .isNotNull()
                .cast("long"),
                "bonus_amount": zero_if_null(level_bonus(col("level_num"), rules)),
                "was_monthly_top_performer": zero_if_null("was_monthly_top_performer"),
            }
        )
        .selectExpr(*SCORECARD_COLUMNS)
    )
