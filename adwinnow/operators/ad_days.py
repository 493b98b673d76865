"""Deduplicate the import to one row per ad and day; later syncs supersede earlier ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    greatest,
    lag,
    lead,
    lit,
    struct,
    when,
    xxhash64,
)

from adwinnow.functions.measures import KPI_MEASURES
from adwinnow.functions.text import is_non_empty
from adwinnow.operators.fact import IMPORT_COLUMN_MAPPING
from adwinnow.operators.joins import split_by_bloom_filter
from adwinnow.operators.ordering import first_per_key
from adwinnow.sources.schemas import AD_DAILY
from adwinnow.sources.workspace import materialize

AD_DAY_KEY = ["ad_id", "date"]

# Deduplication keeps the row that sorts highest by these columns. Nulls sort lowest.
PRECEDENCE_COLUMNS = ("synced_at", *KPI_MEASURES)


def has_ad_day_key() -> Column:
    """Return whether a row has a non-empty ad ID and a date. The result is never null."""
    return is_non_empty("ad_id") & col("date").isNotNull()


def current_ad_days(
    df: DataFrame,
    keys: Sequence[str] = ("date", "ad_id"),
    precedence: Sequence[str] = PRECEDENCE_COLUMNS,
) -> DataFrame:
    """Return the current row for each ad-day. The defaults expect fact table column names.

    The date comes first in the key because ad IDs share a prefix, which makes them slow to sort.
    """
    return first_per_key(
        df.filter(has_ad_day_key()), keys, [desc(name) for name in precedence]
    )


def upsert_ad_days(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert import rows into a table of current ad-days, regardless of arrival order.

    Adds ``change`` ('kept', 'inserted' or 'updated') and, for updates, the previous spend and
    revenue. Most keys are unique, so duplicates are found by counting key hashes and only those
    rows are shuffled and merged. Extra columns of ``incoming`` are null on merged rows.
    """
    old, new = (
        df.select(*incoming.columns, xxhash64(*AD_DAY_KEY).alias("ad_day"))
        for df in (existing, incoming.filter(has_ad_day_key()))
    )
    hash_counts = (
        old.select("ad_day").union(new.select("ad_day")).groupBy("ad_day").count()
    )
    duplicate_hashes = materialize(hash_counts.filter("count > 1").select("ad_day"))
    old, unchanged = split_by_bloom_filter(old, duplicate_hashes, "ad_day")
    new, inserted = split_by_bloom_filter(new, duplicate_hashes, "ad_day")
    unique = unchanged.withColumn("change", lit("kept")).unionByName(
        inserted.withColumn("change", lit("inserted"))
    )
    return _merge_with_change_type(old, new).unionByName(
        unique.drop("ad_day"), allowMissingColumns=True
    )


def _merge_with_change_type(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    precedence = _import_precedence()
    old, new = col("old"), col("new")
    latest = current_ad_days(incoming, precedence=precedence)
    joined = latest.select(*AD_DAY_KEY, struct(*precedence).alias("new")).join(
        existing.select(*AD_DAY_KEY, struct(*precedence).alias("old")),
        AD_DAY_KEY,
        "full",
    )
    change_type = (
        when(new.isNull(), "kept").when(old.isNull(), "inserted").otherwise("updated")
    )
    previous = when(new.isNotNull(), old)
    return joined.withColumn("current", greatest(old, new)).select(
        *(name if name in AD_DAY_KEY else f"current.{name}" for name in AD_DAILY),
        change_type.alias("change"),
        previous["spend"].alias("previous_spend"),
        previous[IMPORT_COLUMN_MAPPING["revenue"]].alias("previous_revenue"),
    )


def build_name_history(ad_daily: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each ad's names and their validity periods."""
    named = ad_daily.filter(is_non_empty("ad_name"))
    daily_names = current_ad_days(named, precedence=["synced_at", "ad_name"])
    ad_window = Window.partitionBy("ad_id").orderBy("date")
    name_changed = ~col("ad_name").eqNullSafe(lag("ad_name").over(ad_window))
    versions = (
        daily_names.withColumn("renamed", name_changed)
        .withColumn("version", count_if("renamed").over(ad_window))
        .groupBy("ad_id", "version", "ad_name")
        .agg(F.min("date").alias("valid_from"), count("*").alias("days_reported"))
    )
    valid_to = lead("valid_from").over(Window.partitionBy("ad_id").orderBy("version"))
    return versions.select(
        "ad_id",
        "version",
        "ad_name",
        "valid_from",
        valid_to.alias("valid_to"),
        "days_reported",
    )


def _import_precedence() -> list[str]:
    """Return the import names of ``PRECEDENCE_COLUMNS``, then the rest as deterministic tiebreakers."""
    sort_cols = [IMPORT_COLUMN_MAPPING.get(name, name) for name in PRECEDENCE_COLUMNS]
    return sort_cols + [name for name in AD_DAILY if name not in sort_cols + AD_DAY_KEY]
