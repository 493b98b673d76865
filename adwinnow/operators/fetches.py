"""Completeness checks for fallback fetches: duplicates, missing days, backfill and empty accounts.

A fetch is keyed by ``(account_id, refetch_day)``; a null ``refetch_day`` marks the account's
full-range fetch. These operators expect the output of ``with_base_metrics``.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    count_if,
    date_add,
    explode,
    lit,
    min_by,
    when,
)

from adwinnow.functions.dates import date_range
from adwinnow.functions.measures import zero_if_null
from adwinnow.functions.text import null_if_empty
from adwinnow.operators.joins import BYTES_PER_ENTRY, broadcast_if_small
from adwinnow.operators.ordering import first_per_key
from adwinnow.sources.workspace import materialize

RECORD_KEY = ("account_id", "refetch_day", "ad_id", "day")


@dataclass(frozen=True)
class FetchRequest:
    """The accounts and inclusive date range requested from the fallback."""

    accounts: Sequence[str]
    first_day: date
    last_day: date

    @property
    def day_count(self) -> int:
        return (self.last_day - self.first_day).days + 1


def build_date_spine(spark: SparkSession, request: FetchRequest) -> DataFrame:
    """Build one ``(account_id, date)`` row for each requested account and day."""
    accounts = lit(list(request.accounts)).cast("array<string>")
    day = date_add(lit(request.first_day), col("id").cast("int"))
    day_offsets = spark.range(max(request.day_count, 0))
    return day_offsets.select(explode(accounts).alias("account_id"), day.alias("date"))


def deduplicate_records(records: DataFrame) -> DataFrame:
    """Keep the first ingested record for each ad and day within a fetch."""
    return first_per_key(records, RECORD_KEY, ["ingest_seq"])


def build_duplicate_report(records: DataFrame) -> DataFrame:
    """Report each key's first ingested record, its record count and whether spend values differ."""
    return records.groupBy(*RECORD_KEY).agg(
        F.min("ingest_seq").alias("ingest_seq"),
        min_by("amount_spent", "ingest_seq").alias("amount_spent"),
        count("*").alias("copies"),
        (F.min("amount_spent") != F.max("amount_spent")).alias("spend_differs"),
    )


def find_missing_days(records: DataFrame, request: FetchRequest) -> DataFrame:
    """Return the ``(account_id, day)`` pairs missing from non-empty range fetches."""
    expected_days = date_range(request.first_day, request.last_day)
    return (
        _filter_requested_accounts(records, request)
        .filter(_is_range_record(request.first_day, request.last_day))
        .groupBy("account_id")
        .agg(collect_set("day").alias("present"))
        .select(
            "account_id", explode(array_except(expected_days, "present")).alias("day")
        )
    )


def build_missing_day_report(records: DataFrame, request: FetchRequest) -> DataFrame:
    """Report each missing day with the number of records its refetch returned."""
    refetch_counts = (
        _filter_requested_accounts(records, request)
        .filter(col("refetch_day").isNotNull())
        .groupBy("account_id", col("refetch_day").alias("day"))
        .count()
    )
    return (
        find_missing_days(records, request)
        .join(refetch_counts, ["account_id", "day"], "left")
        .select("account_id", "day", zero_if_null("count").alias("refetch_records"))
    )


def backfill(records: DataFrame, request: FetchRequest) -> DataFrame:
    """Deduplicate the range fetches and backfill entirely missing days from refetched records.

    Partially loaded days are never backfilled. ``backfilled`` flags the added records.
    """
    missing_days = find_missing_days(records, request).selectExpr(
        "account_id", "day AS refetch_day", "true AS is_missing"
    )
    bytes_per_day = sum(len(account) + BYTES_PER_ENTRY for account in request.accounts)
    missing_days = broadcast_if_small(missing_days, request.day_count * bytes_per_day)
    is_backfill = F.expr("is_missing AND coalesce(day, refetch_day) = refetch_day")
    deduplicated = deduplicate_records(
        _filter_requested_accounts(records, request)
        .join(missing_days, ["account_id", "refetch_day"], "left")
        .filter(_is_range_record(request.first_day, request.last_day) | is_backfill)
        .drop("is_missing")
    )
    return deduplicated.withColumn("backfilled", col("refetch_day").isNotNull())


def find_empty_accounts(extract: DataFrame, accounts: Sequence[str]) -> list[str]:
    """Return the requested accounts that have no rows in the extract."""
    present = extract.filter(col("account_id").isin(*accounts)).agg(
        collect_set("account_id")
    )
    return sorted(set(accounts) - set(present.first()[0]))


def check_account_fetches(
    records: DataFrame, ad_accounts: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Summarize each account's range fetch and flag whether an empty fetch blocks the load."""
    in_range = col("in_range")
    count_exprs = {
        "range_records": count_if(in_range),
        "days_present": count_distinct(when(in_range, col("day"))),
        "ad_count": count_distinct(when(in_range, null_if_empty("ad_id"))),
        "undated_records": count_if(in_range & col("day").isNull()),
        "out_of_range_records": count_if(~in_range & col("refetch_day").isNull()),
    }
    fetch_stats = (
        records.withColumn("in_range", _is_range_record(first_day, last_day))
        .groupBy("account_id")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    fetch_status = (
        when(col("enabled").isNull(), "unknown")
        .when(~col("enabled"), "disabled")
        .when(col("range_records") == 0, "empty")
        .when(col("days_present") <= (last_day - first_day).days, "gaps")
        .otherwise("complete")
    )
    report = materialize(
        fetch_stats.join(ad_accounts, "account_id", "full")
        .fillna(0, list(count_exprs))
        .select("account_id", *count_exprs, fetch_status.alias("verdict"))
    )
    is_blocked = not report.filter(col("verdict") == "empty").isEmpty()
    return report.withColumn("run_blocked", lit(is_blocked))


def _filter_requested_accounts(records: DataFrame, request: FetchRequest) -> DataFrame:
    return records.filter(col("account_id").isin(*request.accounts))


def _is_range_record(first_day: date, last_day: date) -> Column:
    day = col("day")
    return col("refetch_day").isNull() & coalesce(
        day.between(first_day, last_day), lit(True)
    )
