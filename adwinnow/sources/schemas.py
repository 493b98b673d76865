"""Input table schemas, as ordered mappings of column name to Spark SQL type."""

from __future__ import annotations

from collections.abc import Mapping

from adwinnow.functions.measures import MONEY_TYPE, MONEY_SUM_TYPE

Schema = Mapping[str, str]

ACTION_LIST = "array<struct<action_type:string,value:string>>"

AD_DAILY = {
    "ad_id": "string",
    "ad_name": "string",
    "campaign_id": "string",
    "campaign": "string",
    "adset_id": "string",
    "adset_name": "string",
    "ad_created_time": "string",
    "date": "date",
    "creative_thumbnail_url": "string",
    "link_url": "string",
    "spend": MONEY_TYPE,
    "action_values_omni_purchase": MONEY_TYPE,
    "clicks": "bigint",
    "impressions": "bigint",
    "link_clicks": "bigint",
    "actions_add_to_cart": "bigint",
    "actions_initiate_checkout": "bigint",
    "actions_offsite_conversion_fb_pixel_purchase": "bigint",
    "three_second_video_plays": "bigint",
    "video_avg_time_watched_actions_video_view": "double",
    "video_p100_watched_actions_video_view": "bigint",
    "video_play_actions_video_view": "bigint",
    "account_id": "string",
    "synced_at": "timestamp",
}

REPORT_FIELDS = {
    "campaign_id": "string",
    "campaign_name": "string",
    "adset_id": "string",
    "adset_name": "string",
    "ad_id": "string",
    "ad_name": "string",
    "spend": "string",
    "clicks": "string",
    "impressions": "string",
    "actions": ACTION_LIST,
    "action_values": ACTION_LIST,
    "cost_per_action_type": ACTION_LIST,
    "video_play_actions": ACTION_LIST,
    "video_p100_watched_actions": ACTION_LIST,
    "video_avg_time_watched_actions": ACTION_LIST,
    "date_start": "string",
    "inline_link_clicks": "string",
}

INSIGHTS = {
    "ingest_seq": "bigint",
    "account_id": "string",
    "refetch_day": "date",
    **REPORT_FIELDS,
}

INSIGHT_PAGES = {
    "page_id": "bigint",
    "account_id": "string",
    "fetch_day": "date",
    "page_no": "bigint",
    "fetched_at": "timestamp",
    "body": "string",
}

CREATIVES = {
    "response_id": "bigint",
    "ad_id": "string",
    "status": "int",
    "body": "string",
}

EXTRACT_METRICS = {
    "clicks_all": "double",
    "link_clicks": "double",
    "amount_spent": MONEY_TYPE,
    "impressions": "double",
    "video_plays": "bigint",
    "video_plays_at_100_percent": "bigint",
    "three_second_video_plays": "bigint",
    "video_average_play_time": "double",
    "purchases": "bigint",
    "purchases_conversion_value": MONEY_TYPE,
    "initiated_checkout": "bigint",
    "initiated_checkout_value": MONEY_TYPE,
    "add_to_cart": "bigint",
    "add_to_cart_value": MONEY_TYPE,
}

EXTRACT = {
    "account_id": "string",
    "campaign_id": "string",
    "campaign_name": "string",
    "ad_id": "string",
    "ad_name": "string",
    "adset_id": "string",
    "adset_name": "string",
    **EXTRACT_METRICS,
    "creative_facebook_url": "string",
    "country": "string",
    "currency": "string",
    "creative_thumbnail_url": "string",
    "adset_creation_time": "timestamp",
    "day": "date",
}

RAW_EXTRACT = {
    "load_seq": "bigint",
    **EXTRACT,
    **dict.fromkeys(EXTRACT_METRICS, "string"),
    "loaded_at": "timestamp",
}

AD_ACCOUNTS = {"account_id": "string", "account_name": "string", "enabled": "boolean"}

CAMPAIGNS = {
    "campaign_id": "string",
    "account_id": "string",
    "campaign": "string",
    "status": "string",
    "synced_at": "timestamp",
}

ADSETS = {
    "adset_id": "string",
    "campaign_id": "string",
    "adset_name": "string",
    "daily_budget": MONEY_TYPE,
    "status": "string",
    "synced_at": "timestamp",
}

ADS = {
    "ad_id": "string",
    "adset_id": "string",
    "ad_name": "string",
    "ad_created_time": "string",
    "status": "string",
    "synced_at": "timestamp",
}

QUEUE = {
    "ad_id": "string",
    "ad_name": "string",
    "spend": MONEY_SUM_TYPE,
    "revenue": MONEY_SUM_TYPE,
    "campaign_name": "string",
    "roas": "double",
    "editor": "string",
    "brief_type": "string",
    "segment": "string",
    "creative_facebook_url": "string",
    "achieved_date": "date",
    "winner_type": "string",
    "bonus": "bigint",
    "is_same_month_progression": "boolean",
    "is_cross_month_progression": "boolean",
    "previous_level": "string",
    "previous_achievement_date": "date",
    "months_since_last_level": "bigint",
    "progression_path": "string",
}

HISTORY = {**QUEUE, "reported_at": "timestamp"}

ALERT_RECEIPTS = {
    "receipt_id": "bigint",
    "ad_name": "string",
    "winner_type": "string",
    "status": "int",
    "sent_at": "timestamp",
}

TABLES: Mapping[str, Schema] = {
    "ad_daily": AD_DAILY,
    "insights": INSIGHTS,
    "insight_pages": INSIGHT_PAGES,
    "creatives": CREATIVES,
    "raw_extract": RAW_EXTRACT,
    "ad_accounts": AD_ACCOUNTS,
    "campaigns": CAMPAIGNS,
    "adsets": ADSETS,
    "ads": ADS,
    "unreported_winners": QUEUE,
    "reported_winners": HISTORY,
    "alert_receipts": ALERT_RECEIPTS,
}

# Ingestion metadata: a row's source and arrival time. Not required to build the fact table.
METADATA_COLUMNS = ("account_id", "synced_at", "load_seq", "loaded_at")

# Alternative column headers used in the primary connector's exports.
HEADER_ALIASES: Mapping[str, Mapping[str, str]] = {
    "ad_daily": {"three_second_video_plays": "3-second video plays"},
}


def to_ddl(schema: Schema) -> str:
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
