"""Flatten the ad platform's report records, whose values are all strings, into typed metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, explode

from adwinnow.functions import actions
from adwinnow.functions.measures import sums_or_zero
from adwinnow.functions.parsing import (
    parse_date,
    parse_integer,
    parse_money,
    parse_number,
)
from adwinnow.functions.sql_text import columns
from adwinnow.settings import ActionRules, Conversion

IDENTIFIERS = (
    "campaign_id",
    "campaign_name",
    "adset_id",
    "adset_name",
    "ad_id",
    "ad_name",
)
BASE_METRICS = ("clicks_all", "link_clicks", "amount_spent", "impressions")
ACTION_COUNTS = (
    "purchases",
    "initiated_checkout",
    "add_to_cart",
    "three_second_video_plays",
)
ACTION_VALUES = (
    "purchases_conversion_value",
    "initiated_checkout_value",
    "add_to_cart_value",
)
VIDEO_METRICS = ("video_plays", "video_plays_at_100_percent", "video_average_play_time")
TYPED_COLUMNS = (
    "day",
    *IDENTIFIERS,
    *BASE_METRICS,
    *ACTION_COUNTS,
    *ACTION_VALUES,
    *VIDEO_METRICS,
)


def with_base_metrics(insights: DataFrame) -> DataFrame:
    """Parse scalar fields: null strings become '', invalid numbers 0 and invalid dates null."""
    typed_exprs = {
        **{name: f"coalesce({name}, '')" for name in IDENTIFIERS},
        "clicks_all": f"coalesce({parse_number('clicks')}, 0)",
        "link_clicks": f"coalesce({parse_number('inline_link_clicks')}, 0)",
        "amount_spent": f"coalesce({parse_money('spend')}, 0)",
        "impressions": f"coalesce({parse_number('impressions')}, 0)",
        "day": parse_date("date_start"),
    }
    return insights.withColumns(columns(typed_exprs))


def with_action_counts(insights: DataFrame, rules: ActionRules) -> DataFrame:
    """Add the ``ACTION_COUNTS`` from each record's ``actions`` array."""
    counts = {
        "purchases": actions.first_nonzero_count("actions", rules.purchase.count_types),
        "initiated_checkout": actions.first_nonzero_count(
            "actions", rules.checkout.count_types
        ),
        "add_to_cart": actions.first_nonzero_count("actions", rules.cart.count_types),
        "three_second_video_plays": actions.first_nonzero_count(
            "actions", [rules.video_view]
        ),
    }
    return insights.withColumns(columns(counts))


def with_action_values(insights: DataFrame, rules: ActionRules) -> DataFrame:
    """Add the ``ACTION_VALUES`` to records that already have the ``ACTION_COUNTS``."""

    def build_value_expr(conversion: Conversion, count_col: str) -> str:
        reported = actions.first_positive_amount(
            "action_values", conversion.value_types
        )
        fallback = actions.amount_from_unit_cost(
            count_col, "cost_per_action_type", conversion.value_types
        )
        return f"coalesce({reported}, {fallback if rules.cost_fallback else 'NULL'}, 0)"

    values = {
        "purchases_conversion_value": build_value_expr(rules.purchase, "purchases"),
        "initiated_checkout_value": build_value_expr(
            rules.checkout, "initiated_checkout"
        ),
        "add_to_cart_value": build_value_expr(rules.cart, "add_to_cart"),
    }
    return insights.withColumns(columns(values))


def with_video_metrics(insights: DataFrame, rules: ActionRules) -> DataFrame:
    """Add the ``VIDEO_METRICS``. The play time is the sum of its entries, in seconds."""
    plays = actions.extract_action_values("video_play_actions", [rules.video_view])
    completions = actions.first_nonzero_count(
        "video_p100_watched_actions", [rules.video_complete]
    )
    play_time = actions.sum_numbers("video_avg_time_watched_actions.value")
    metrics = {
        "video_plays": actions.sum_integers(plays),
        "video_plays_at_100_percent": completions,
        "video_average_play_time": f"{play_time} / {rules.play_time_divisor:d}",
    }
    return insights.withColumns(columns(metrics))


def normalize_insights(insights: DataFrame, rules: ActionRules) -> DataFrame:
    """Add every typed metric. Spark prunes those that are not selected downstream."""
    with_counts = with_action_counts(with_base_metrics(insights), rules)
    return with_video_metrics(with_action_values(with_counts, rules), rules)


def aggregate_by_action_type(insights: DataFrame) -> DataFrame:
    """Sum counts and values per campaign, day and action type, for every reported type."""
    parsed = (
        with_base_metrics(insights)
        .selectExpr(
            "*", "stack(2, true, actions, false, action_values) AS (is_count, entries)"
        )
        .withColumn("entry", explode("entries"))
        .filter("entry IS NOT NULL")
        .selectExpr(
            "campaign_id",
            "day",
            "entry.action_type",
            f"if(is_count, {parse_integer('entry.value')}, NULL) AS action_count",
            f"if(is_count, NULL, {parse_money('entry.value')}) AS action_value",
        )
    )
    is_invalid = col("action_count").isNull() & col("action_value").isNull()
    return parsed.groupBy("campaign_id", "day", "action_type").agg(
        *sums_or_zero("action_count", "action_value"),
        count("*").alias("entries"),
        count_if(is_invalid).alias("bad_entries"),
    )
