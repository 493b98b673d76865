"""Build the daily ad fact table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    datediff,
    expr,
    lit,
    when,
)

from adwinnow.functions.dates import utc_date, week_start
from adwinnow.functions.measures import MONEY_SUM_TYPE, money_sums, sums
from adwinnow.functions.parsing import is_on_or_before, parse_timestamp
from adwinnow.functions.sql_text import aggregate_exprs
from adwinnow.functions.text import null_if_empty, strip
from adwinnow.operators.joins import join_lookup_by_group, join_lookup
from adwinnow.operators.taxonomy import with_campaign_taxonomy, with_name_attributes
from adwinnow.operators.thumbnails import alias_lookup_urls
from adwinnow.settings import Settings
from adwinnow.sources.workspace import materialize

# Maps fact table column names to import column names, where they differ.
IMPORT_COLUMN_MAPPING = {
    "campaign_name": "campaign",
    "ad_creative_link": "link_url",
    "revenue": "action_values_omni_purchase",
    "add_to_cart": "actions_add_to_cart",
    "initiate_checkout": "actions_initiate_checkout",
    "purchases": "actions_offsite_conversion_fb_pixel_purchase",
    "average_play_time": "video_avg_time_watched_actions_video_view",
    "videoplaysat100": "video_p100_watched_actions_video_view",
    "video_plays": "video_play_actions_video_view",
}

CREATIVE_AGE_COLUMN = "days_till_creative_launched"

# The columns of the fact table, in order.
FACT_COLUMNS = """
    ad_id ad_name campaign_id campaign_name adset_id adset_name adset_created_time
    campaign_type campaign_format
    brief_number hook iteration_x_netnew parent_brief_id angle creativetype copywriter na_col
    editor week_tag awareness ad_launch_date product subangle creativestrategist actor script
    mechanism scrollstopper_3sec_vid_id hook_text_3secs_id rootcause
    creative_thumbnail_url_fixed creative_facebook_url_fixed
    revenue add_to_cart initiate_checkout purchases three_second_video_plays average_play_time
    videoplaysat100 video_plays clicks impressions link_clicks ad_creative_link spend
    ad_created_time date week_first_day days_till_creative_launched adset_first_created_time
""".split()


def rename_to_fact_columns(ad_daily: DataFrame) -> DataFrame:
    """Rename import columns to their fact table names."""
    return ad_daily.withColumnsRenamed(
        {source: target for target, source in IMPORT_COLUMN_MAPPING.items()}
    )


def with_cleaned_urls(df: DataFrame) -> DataFrame:
    """Initialize both ``_fixed`` URL columns from the row's trimmed URLs, or null if blank."""
    return df.withColumns(
        {
            "creative_thumbnail_url_fixed": null_if_empty(
                strip("creative_thumbnail_url")
            ),
            "creative_facebook_url_fixed": null_if_empty(strip("ad_creative_link")),
        }
    )


def is_launched(today: date) -> Column:
    """Return whether an import row's creation time is missing or no later than today. Never null."""
    return expr(
        f"coalesce({is_on_or_before('ad_created_time', today)}, ad_created_time IS NULL)"
    )


def build_fact_rows(ad_daily: DataFrame, today: date) -> DataFrame:
    """Filter to launched ads and add the row-level fact columns.

    This requires no shuffle and is sufficient for the winner and KPI operators. The two
    ``_fixed`` URLs are not yet filled from the lookup, so blank source URLs are null.
    """
    return _with_row_level_columns(ad_daily.filter(is_launched(today)), today)


def _with_row_level_columns(launched: DataFrame, today: date) -> DataFrame:
    cleaned = with_cleaned_urls(rename_to_fact_columns(launched))
    parsed = cleaned.withColumn(
        "ad_created_time", expr(parse_timestamp("ad_created_time"))
    )
    return with_creative_age(parsed, today).withColumns(
        {
            "adset_created_time": col("ad_created_time"),
            "week_first_day": week_start("date"),
        }
    )


def with_creative_age(fact: DataFrame, today: date) -> DataFrame:
    age_days = datediff(lit(today), utc_date("ad_created_time"))
    return fact.withColumn(CREATIVE_AGE_COLUMN, age_days.cast("long"))


def get_first_created_dates(ad_daily: DataFrame, today: date) -> DataFrame:
    """Return each ad name's earliest creation date among launched rows, and its ``name_rows`` count.

    Null names form their own group. An ad's creation time repeats on every daily row, so rows are
    grouped first to parse each distinct string only once.
    """
    earliest_date = utc_date(f"min({parse_timestamp('ad_created_time')})")
    return (
        ad_daily.groupBy("ad_name", "ad_created_time")
        .count()
        .groupBy("ad_name")
        .agg(
            when(earliest_date <= today, earliest_date).alias(
                "adset_first_created_time"
            ),
            F.sum("count").alias("name_rows"),
        )
    )


def join_on_ad_name(df: DataFrame, name_lookup: DataFrame) -> DataFrame:
    """Join a lookup to daily rows on ``ad_name``, distributing skewed keys across tasks.

    The lookup is materialized first so that, if it is small, the daily rows need no shuffle. If it
    includes ``name_rows``, skewed keys are detected without counting the daily rows.
    """
    materialized = materialize(name_lookup)
    has_counts = "name_rows" in materialized.columns
    skew_kwargs = (
        {"count_from": materialized, "rows_each": col("name_rows")}
        if has_counts
        else {}
    )
    lookup = materialized.drop("name_rows")
    return join_lookup(
        df, lookup, ["ad_name"], ["ad_id", "date"], match_nulls=True, **skew_kwargs
    )


def with_name_columns(
    ad_daily: DataFrame,
    thumbnails: DataFrame,
    settings: Settings,
    first_created: DataFrame | None = None,
    by_month: bool = False,
) -> DataFrame:
    """Add all columns derived from the ad name to the launched import rows, keeping duplicates.

    The columns are computed once per name and added in a single join. Pass ``first_created`` when
    the input covers only part of each name's history. With ``by_month``, the join also partitions
    the rows by month, so they can be written without another shuffle.
    """
    if first_created is None:
        first_created = get_first_created_dates(ad_daily, settings.today)
    names = first_created.join(alias_lookup_urls(thumbnails), "ad_name", "left")
    launched = ad_daily.filter(is_launched(settings.today))
    name_lookup = with_name_attributes(names, settings)
    if not by_month:
        return join_on_ad_name(launched, name_lookup)
    month = expr("coalesce(year(date) * 100 + month(date), 0)")
    return join_lookup_by_group(
        launched, name_lookup.drop("name_rows"), "ad_name", month, ["ad_id", "date"]
    )


def select_fact_columns(df: DataFrame, today: date) -> DataFrame:
    """Derive and select ``FACT_COLUMNS`` from ``with_name_columns`` output, without a shuffle."""
    repaired = fill_missing_urls(_with_row_level_columns(df, today))
    return with_campaign_taxonomy(repaired).selectExpr(*FACT_COLUMNS)


def fill_missing_urls(df: DataFrame) -> DataFrame:
    """Fill null ``_fixed`` URLs with the joined ``alias_lookup_urls`` values as is, including ''."""
    thumbnail_col = "creative_thumbnail_url_fixed"
    link_col = "creative_facebook_url_fixed"
    return df.withColumns(
        {
            thumbnail_col: coalesce(thumbnail_col, "lookup_thumbnail"),
            link_col: coalesce(link_col, "lookup_link"),
        }
    )


def build_url_repair_report(ad_daily: DataFrame, thumbnails: DataFrame) -> DataFrame:
    """Report each import row's original URLs, its repaired URLs and their sources."""

    def get_url_source(url_type: str) -> Column:
        return (
            when(col(f"own_{url_type}").isNotNull(), "own")
            .when(col(f"lookup_{url_type}").isNotNull(), "lookup")
            .otherwise("none")
            .alias(f"{url_type}_source")
        )

    cleaned = with_cleaned_urls(rename_to_fact_columns(ad_daily))
    joined = join_on_ad_name(cleaned, alias_lookup_urls(thumbnails)).withColumns(
        {
            "own_thumbnail": col("creative_thumbnail_url_fixed"),
            "own_link": col("creative_facebook_url_fixed"),
        }
    )
    return fill_missing_urls(joined).select(
        "ad_id",
        "ad_name",
        "date",
        "own_thumbnail",
        "own_link",
        "creative_thumbnail_url_fixed",
        "creative_facebook_url_fixed",
        get_url_source("thumbnail"),
        get_url_source("link"),
    )


def summarize_by_name(fact: DataFrame, partition_col: str) -> DataFrame:
    """Aggregate fact rows by ad name for ``detect_fact_changes``, collecting their ``partitions``."""
    return fact.groupBy("ad_name").agg(
        count("*").alias("row_count"),
        *money_sums("spend"),
        F.min("date").alias("oldest_date"),
        utc_date("min(ad_created_time)").alias("first_created"),
        collect_set(partition_col).alias("partitions"),
    )


def combine_summaries(summaries: DataFrame) -> DataFrame:
    return summaries.groupBy("ad_name").agg(
        *sums("row_count"),
        *money_sums("spend"),
        *aggregate_exprs(
            oldest_date="min(oldest_date)",
            first_created="min(first_created)",
            partitions="array_distinct(flatten(collect_list(partitions)))",
        ),
    )


def detect_fact_changes(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Compute the changes for each ad name with new rows, given two ``summarize_by_name`` outputs.

    New rows can change a name's earliest creation date, which is denormalized onto all its rows.
    ``rows_corrected`` counts the stale rows, and ``stale_partitions`` lists their partitions.
    """
    old = existing.selectExpr("struct(*) AS old")
    new = incoming.selectExpr("struct(*) AS new")
    spend_after = "coalesce(old.spend + new.spend, old.spend, new.spend)"
    first_created_after = "least(old.first_created, new.first_created)"
    date_changed = (
        f"old IS NOT NULL AND NOT {first_created_after} <=> old.first_created"
    )
    return new.join(old, expr("new.ad_name <=> old.ad_name"), "left").selectExpr(
        "new.ad_name",
        "coalesce(old.row_count, 0) AS rows_before",
        "coalesce(old.row_count, 0) + new.row_count AS rows_after",
        f"cast({spend_after} AS {MONEY_SUM_TYPE}) AS spend_after",
        "new.oldest_date AS oldest_added_date",
        "old.first_created AS first_created_before",
        f"{first_created_after} AS first_created_after",
        f"if({date_changed}, old.row_count, 0) AS rows_corrected",
        f"if({date_changed}, old.partitions, array()) AS stale_partitions",
    )


def update_first_created_dates(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Update existing fact rows with the earliest creation dates from ``detect_fact_changes``."""
    updates = changes.filter(col("rows_corrected") > 0).select(
        "ad_name", "first_created_after"
    )
    joined = join_lookup(
        existing, updates, ["ad_name"], ["ad_id", "date"], match_nulls=True
    )
    corrected_date = coalesce("first_created_after", "adset_first_created_time")
    return joined.withColumn("adset_first_created_time", corrected_date).drop(
        "first_created_after"
    )
