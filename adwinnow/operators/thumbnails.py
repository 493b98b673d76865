"""Build a lookup of thumbnails and links by ad name from the fallback source's raw table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct


def build_thumbnail_lookup(raw_extract_df: DataFrame) -> DataFrame:
    """Deduplicate to one thumbnail and link per ad name, both from the same source row.

    Taking the maximum pair is deterministic and gives a blank pair only if all pairs are blank.
    """
    url_cols = ["creative_thumbnail_url", "creative_facebook_url"]
    return (
        raw_extract_df.groupBy("ad_name", *url_cols)
        .count()
        .groupBy("ad_name")
        .agg(
            F.max(struct(*url_cols)).alias("urls"),
            F.sum("count").alias("source_rows"),
            count("*").alias("distinct_pairs"),
        )
        .select("ad_name", "urls.*", "source_rows", "distinct_pairs")
    )


def alias_lookup_urls(thumbnails_df: DataFrame) -> DataFrame:
    """Alias the URL columns from ``build_thumbnail_lookup`` to avoid colliding with imported columns."""
    return thumbnails_df.filter(col("ad_name").isNotNull()).select(
        "ad_name",
        col("creative_thumbnail_url").alias("lookup_thumbnail"),
        col("creative_facebook_url").alias("lookup_link"),
    )
