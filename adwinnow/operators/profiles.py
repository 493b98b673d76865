"""Build one profile row per creative.

These operators accept either the stored fact table or the output of ``build_fact_rows``. They join
the thumbnail lookup after aggregating by ad name, which avoids joining the daily rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, greatest, when

from adwinnow.functions.sql_text import aggregate_exprs, columns
from adwinnow.functions.text import starts_with_any
from adwinnow.operators.taxonomy import with_name_attributes
from adwinnow.operators.thumbnails import alias_lookup_urls
from adwinnow.operators.winners import CREATIVE_KEY
from adwinnow.settings import Settings

PARENT_COLUMNS = ("campaign_name", "campaign_id", "adset_id", "adset_name")

# Ad name attributes included in a profile, two of which are renamed in the output.
_ATTRIBUTES = """
    creativetype iteration_x_netnew copywriter creativestrategist actor editor week_tag awareness
    angle hook product brief_number
""".split()
_COLUMN_RENAMES = {
    "creativetype": "creative_type",
    "iteration_x_netnew": "iteration_netnew",
}

PROFILE_COLUMNS = (
    *("ad_name", "ad_id", "campaign_id", "campaign_name", "adset_id", "adset_name"),
    *(_COLUMN_RENAMES.get(name, name) for name in _ATTRIBUTES),
    "date",
    "ad_creative_link",
    "platform_url",
)


def first_ad_exprs(parent_columns: Sequence[str]) -> list[Column]:
    """Build aggregates for the ID, ``first_date`` and parents of the earliest row with an ad ID.

    ``ad_id`` is part of the queue key, so it must stay stable as later days are loaded.
    """
    fields = ", ".join(["date", "ad_id", *parent_columns])
    first_row = (
        f"min(struct(ad_id IS NULL AS unidentified, date IS NULL AS undated, {fields}))"
    )
    parent_exprs = {
        name: f"coalesce({first_row}.{name}, min({name}))" for name in parent_columns
    }
    return aggregate_exprs(
        ad_id=f"{first_row}.ad_id", first_date=f"{first_row}.date", **parent_exprs
    )


def aggregate_ad_versions(fact: DataFrame, *columns: str) -> DataFrame:
    """Return the first ``date`` and the ``last_date`` per ad name, ad ID and ``columns``.

    String min/max requires a sort. Running this hash aggregate first avoids sorting the daily rows.
    """
    date_exprs = aggregate_exprs(date="min(date)", last_date="max(date)")
    return fact.groupBy("ad_name", "ad_id", *columns).agg(*date_exprs)


def platform_link(link: Column, settings: Settings) -> Column:
    """Return the link if it points to the ad platform, else null. Only its prefix is checked."""
    return when(starts_with_any(link, settings.platform.link_prefixes), link)


def resolve_creative_identifiers(
    fact: DataFrame,
    thumbnails: DataFrame,
    settings: Settings,
    parent_columns: Sequence[str],
    *extra_aggs: Column,
    keys: Sequence[str] = CREATIVE_KEY,
) -> DataFrame:
    """Return each creative's ``first_ad_exprs`` columns, max ``platform_url`` and lookup URLs."""
    link = col("creative_facebook_url_fixed")
    creatives = fact.groupBy(*keys).agg(
        *first_ad_exprs(parent_columns),
        F.max(platform_link(link, settings)).alias("platform_url"),
        bool_or(link.isNull()).alias("lacks_a_link"),
        *extra_aggs,
    )
    fallback_link = when(
        col("lacks_a_link"), platform_link(col("lookup_link"), settings)
    )
    return creatives.join(alias_lookup_urls(thumbnails), "ad_name", "left").withColumn(
        "platform_url", greatest("platform_url", fallback_link)
    )


def build_creative_profiles(
    fact: DataFrame, thumbnails: DataFrame, settings: Settings
) -> DataFrame:
    """Return ``PROFILE_COLUMNS`` and the max repaired URLs per ad name, including the null name."""
    thumbnail = "creative_thumbnail_url_fixed"
    link = "creative_facebook_url_fixed"
    url_columns = ("ad_creative_link", thumbnail, link)
    extra_aggs = aggregate_exprs(
        date="max(last_date)",
        lacks_a_thumbnail=f"bool_or({thumbnail} IS NULL)",
        **{name: f"max({name})" for name in url_columns},
    )
    versions = aggregate_ad_versions(fact, *PARENT_COLUMNS, *url_columns)
    creatives = resolve_creative_identifiers(
        versions, thumbnails, settings, PARENT_COLUMNS, *extra_aggs
    )
    url_exprs = {
        thumbnail: f"greatest({thumbnail}, if(lacks_a_thumbnail, lookup_thumbnail, NULL))",
        link: f"greatest({link}, if(lacks_a_link, lookup_link, NULL))",
        "ad_creative_link": "if(ad_name IS NULL, NULL, ad_creative_link)",
        "platform_url": "if(ad_name IS NULL, NULL, platform_url)",
    }
    enriched = with_name_attributes(creatives, settings, _ATTRIBUTES)
    return enriched.withColumns(columns(url_exprs)).withColumnsRenamed(_COLUMN_RENAMES)
