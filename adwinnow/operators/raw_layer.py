"""Raw layer: build the fallback extract, conform it to the primary schema, and handle failover."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, lit, struct

from adwinnow.functions.measures import MONEY_TYPE
from adwinnow.functions.parsing import parse_money, parse_number
from adwinnow.operators.creatives import creative_urls, with_creative_urls
from adwinnow.operators.joins import build_key_set
from adwinnow.operators.ordering import first_per_key
from adwinnow.settings import Platform
from adwinnow.sources.schemas import AD_DAILY, EXTRACT, RAW_EXTRACT

ACCOUNT_DAY_KEY = ["account_id", "date"]

_LOAD_KEY = ["account_id", "ad_id", "day"]

# Maps primary import columns to their fallback equivalents where the names differ.
FALLBACK_COLUMN_MAPPING = {
    "campaign": "campaign_name",
    "date": "day",
    "link_url": "creative_facebook_url",
    "spend": "amount_spent",
    "action_values_omni_purchase": "purchases_conversion_value",
    "clicks": "clicks_all",
    "actions_add_to_cart": "add_to_cart",
    "actions_initiate_checkout": "initiated_checkout",
    "actions_offsite_conversion_fb_pixel_purchase": "purchases",
    "video_avg_time_watched_actions_video_view": "video_average_play_time",
    "video_p100_watched_actions_video_view": "video_plays_at_100_percent",
    "video_play_actions_video_view": "video_plays",
    "synced_at": "loaded_at",
}


def build_extract(
    records: DataFrame, creatives: DataFrame, platform: Platform, *extra_columns: str
) -> DataFrame:
    """Map typed, deduplicated records to the extract, with ``ingest_seq`` and ``extra_columns``."""
    placeholder_columns = {
        "country": lit(""),
        "currency": lit(""),
        "adset_creation_time": lit(None).cast("timestamp"),
    }
    return (
        with_creative_urls(records, creative_urls(creatives, platform))
        .withColumns(placeholder_columns)
        .select("ingest_seq", *EXTRACT, *extra_columns)
    )


def build_raw_load(
    extract: DataFrame, raw_extract: DataFrame, loaded_at: datetime
) -> DataFrame:
    """Convert the extract to raw table rows with string metrics, sequenced after earlier loads.

    ``load_seq`` is ``ingest_seq`` plus an offset, which preserves arrival order without a sort.
    """
    max_load_seq = raw_extract.agg(F.max("load_seq")).scalar()
    min_ingest_seq = extract.agg(F.min("ingest_seq")).scalar()
    load_seq = col("ingest_seq") - min_ingest_seq + 1 + coalesce(max_load_seq, lit(0))
    sequenced = extract.withColumns({"load_seq": load_seq, "loaded_at": lit(loaded_at)})
    return sequenced.selectExpr(
        *(f"cast({name} AS {dtype})" for name, dtype in RAW_EXTRACT.items())
    )


def filter_new_or_changed(extract: DataFrame, raw_extract: DataFrame) -> DataFrame:
    """Keep rows for ad-days that are new or differ from their latest load in the raw table."""
    row_struct = f"struct({', '.join(f'cast({name} AS {RAW_EXTRACT[name]})' for name in EXTRACT)})"
    latest_loaded = first_per_key(raw_extract, _LOAD_KEY, [desc("load_seq")])
    latest_incoming = first_per_key(extract, _LOAD_KEY, [desc("ingest_seq")])
    loaded = latest_loaded.selectExpr(f"{row_struct} AS loaded")
    ad_day_key = struct(*_LOAD_KEY)
    unchanged = latest_incoming.join(
        loaded, expr(f"{row_struct} = loaded"), "left_semi"
    )
    return extract.join(
        unchanged.select(ad_day_key.alias("same")),
        ad_day_key == col("same"),
        "left_anti",
    )


def conform_extract(raw_extract: DataFrame) -> DataFrame:
    """Conform each ad-day's latest load to the primary schema. Unparseable metrics become null."""

    def conform_column(name: str, dtype: str) -> str:
        source = FALLBACK_COLUMN_MAPPING.get(name, name)
        if dtype == MONEY_TYPE:
            return parse_money(source)
        return (
            f"{dtype}({parse_number(source)})"
            if dtype in ("bigint", "double")
            else source
        )

    latest_loaded = first_per_key(raw_extract, _LOAD_KEY, [desc("load_seq")])
    return latest_loaded.withColumn(
        "ad_created_time", lit(None).cast("string")
    ).selectExpr(
        *(
            f"{conform_column(name, dtype)} AS {name}"
            for name, dtype in AD_DAILY.items()
        )
    )


def union_with_fallback(ad_daily: DataFrame, raw_extract: DataFrame) -> DataFrame:
    """Union all primary rows with fallback rows for account-days missing from the primary source.

    Primary rows are not shuffled and keep any extra columns. Only the selected fallback rows are
    deduplicated. ``origin`` identifies the source of each row.
    """
    join_key = ["account_id", "day"]
    primary_days = build_key_set(
        ad_daily.selectExpr("account_id", "date AS day"), join_key
    )
    dated_rows = raw_extract.filter(col("day").isNotNull())
    fallback_rows = conform_extract(
        dated_rows.join(primary_days, join_key, "left_anti")
    )
    return ad_daily.withColumn("origin", lit("primary")).unionByName(
        fallback_rows.withColumn("origin", lit("fallback")), allowMissingColumns=True
    )
