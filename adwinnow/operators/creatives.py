"""Extract link and thumbnail URLs from the ad platform's responses to per-ad creative requests."""

from __future__ import annotations

from http import HTTPStatus

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, count, desc, lit, max_by, when

from adwinnow.functions.json_text import (
    preserve_number_literals,
    parse_json,
    parse_strict_object,
    restored,
)
from adwinnow.functions.measures import zero_if_null
from adwinnow.functions.text import is_non_empty, null_if_empty
from adwinnow.operators.ordering import first_per_key
from adwinnow.settings import Platform

URL_COLUMNS = ("creative_facebook_url", "creative_thumbnail_url")

REPLY_SCHEMA = """
    creative struct<
        object_story_spec: struct<
            link_data: struct<link: string>,
            video_data: struct<link: string>>,
        effective_object_story_id: string,
        thumbnail_url: string,
        image_url: string>
"""


def creative_urls(creatives: DataFrame, platform: Platform) -> DataFrame:
    """Extract each ad's link and thumbnail from its latest response; '' if failed or malformed."""
    body = col("body")
    is_success = col("status") == HTTPStatus.OK.value
    is_valid_json = parse_strict_object(body, "id string").isNotNull()
    latest = first_per_key(
        creatives.filter(is_non_empty("ad_id")), ["ad_id"], [desc("response_id")]
    )
    response = parse_json(preserve_number_literals(body), REPLY_SCHEMA)
    parsed = latest.select(
        "ad_id", when(is_success & is_valid_json, response).alias("reply")
    )

    def get_field(path: str) -> Column:
        return null_if_empty(restored(col(f"reply.creative.{path}")))

    link = coalesce(
        get_field("object_story_spec.link_data.link"),
        get_field("object_story_spec.video_data.link"),
        concat(lit(platform.story_prefix), get_field("effective_object_story_id")),
        lit(""),
    )
    thumbnail = coalesce(get_field("thumbnail_url"), get_field("image_url"), lit(""))
    return parsed.select(
        "ad_id",
        link.alias("creative_facebook_url"),
        thumbnail.alias("creative_thumbnail_url"),
    )


def with_creative_urls(ad_days: DataFrame, urls: DataFrame) -> DataFrame:
    """Join each ad's URLs to its rows, defaulting to '' for ads without a response.

    Run this after deduplication: with about one row per ad per day, the join key is not skewed.
    """
    return ad_days.join(urls, "ad_id", "left").fillna("", list(URL_COLUMNS))


def get_ads_to_fetch(insights: DataFrame, creatives: DataFrame) -> DataFrame:
    """Return the ads that need a creative request, with the outcome of their latest request."""
    ads = (
        insights.filter(is_non_empty("ad_id"))
        .groupBy("account_id", "ad_id")
        .agg(count("*").alias("record_count"))
    )
    response_stats = creatives.groupBy("ad_id").agg(
        count("*").alias("replies"),
        max_by("status", "response_id").cast("long").alias("last_status"),
    )
    outcome = (
        when(col("replies").isNull(), "never_asked")
        .when(col("last_status") == HTTPStatus.OK.value, "answered")
        .otherwise("failed")
    )
    return ads.join(response_stats, "ad_id", "left").select(
        *ads.columns,
        zero_if_null("replies").alias("reply_count"),
        "last_status",
        outcome.alias("outcome"),
    )
