"""Jobs that transform fallback source data into typed, backfilled ad-day rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit

from adwinnow.operators import creatives, fetches, insights, pages, raw_layer
from adwinnow.operators.fetches import FetchRequest
from adwinnow.operators.ordering import with_running_sums
from adwinnow.plans.inputs import build_month_to_date_request
from adwinnow.settings import DEFAULTS, Settings
from adwinnow.sources.stored import WRITE_COLUMN
from adwinnow.sources.tables import (
    DataDir,
    read_enabled_accounts,
    read_landed_pages,
    read_table,
)
from adwinnow.sources.warehouse import COPY, Warehouse
from adwinnow.sources.workspace import cached, materialize

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class FallbackLoad:
    """Result of a fallback load: the typed rows and any empty accounts that blocked the append."""

    rows: DataFrame
    blocked_by: Sequence[str]


def get_requested_records(
    insights_df: DataFrame, request: FetchRequest, settings: Settings
) -> DataFrame:
    """Return a request's backfilled records, flattened first to avoid shuffling action arrays."""
    return fetches.backfill(
        insights.normalize_insights(insights_df, settings.actions), request
    )


def load_fallback(
    warehouse: Warehouse,
    data_dir: DataDir,
    records: DataFrame,
    request: FetchRequest,
    settings: Settings,
    loaded_at: datetime,
    label: str | None = None,
) -> FallbackLoad:
    """Write typed records as a request's extract files, then append them to the raw table.

    A ``label`` identifies a scheduled load, which is applied only once and skips rows that are
    unchanged since previous loads into this warehouse.
    """
    creative_responses = read_table(warehouse.spark, data_dir, "creatives")
    extract_df = raw_layer.build_extract(records, creative_responses, settings.platform)
    table_name = f"extracts/{request.first_day}_{request.last_day}"
    extract_table = warehouse.table(
        table_name, partition_by="account_id", compression="zstd"
    )
    write_number = extract_table.append(extract_df, replacing=request.accounts)
    # Spark reads an empty-string partition value back as null.
    written_df = extract_table.read_write(write_number).fillna({"account_id": ""})
    empty_accounts = fetches.find_empty_accounts(written_df, request.accounts)
    if empty_accounts:
        log.warning(
            "fallback load blocked: no records for accounts %s",
            ", ".join(empty_accounts),
        )
    else:
        if label and (existing_table := warehouse.table("raw_extract")).exists():
            is_previous_load = ~col(WRITE_COLUMN).isin(
                existing_table.number_of(COPY), existing_table.number_of(label) or 0
            )
            in_range = col("day").between(request.first_day, request.last_day) | isnull(
                "day"
            )
            previous_df = existing_table.read_numbered().filter(
                is_previous_load & in_range
            )
            written_df = materialize(
                raw_layer.filter_new_or_changed(written_df, previous_df)
            )
        raw_extract = warehouse.copy_of(data_dir, "raw_extract")
        raw_extract.append(
            raw_layer.build_raw_load(written_df, raw_extract.read(), loaded_at), label
        )
    return FallbackLoad(written_df.drop("ingest_seq"), empty_accounts)


def fallback_extract_load(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    accounts: Sequence[str] | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Extract a date range from the fallback source, write it and append it to the raw table.

    Records are flattened, deduplicated, backfilled and enriched with creative URLs. A rerun
    overwrites the files for the same accounts and range. If any account has no records, a warning
    is logged and nothing is appended. Defaults to the enabled accounts for the month to date.
    Returns this run's rows.
    """
    request = FetchRequest(
        read_enabled_accounts(spark, data_dir) if accounts is None else accounts,
        first_day or settings.month_start,
        last_day or settings.today,
    )
    warehouse = Warehouse(spark, output_dir)
    records = get_requested_records(
        read_table(spark, data_dir, "insights"), request, settings
    )
    return load_fallback(
        warehouse, data_dir, records, request, settings, datetime.now(UTC)
    ).rows


def ingest_insight_pages(
    spark: SparkSession,
    data_dir: DataDir,
    output_dir: str | None = None,
    landing_dir: str | None = None,
) -> DataFrame:
    """Parse JSON report pages into a table of raw records, and quarantine malformed pages.

    Pages are read from ``insight_pages``, or from JSON Lines files in ``landing_dir``. Pages
    ingested by a previous run are skipped. Returns the full records table.
    """
    warehouse = Warehouse(spark, output_dir)
    records_table = warehouse.table("insight_records", partition_by="fetch_day")
    quarantine = warehouse.table("quarantined_pages")
    if landing_dir:
        pages_df = read_landed_pages(spark, landing_dir)
    else:
        pages_df = read_table(spark, data_dir, "insight_pages")
    if records_table.exists():
        pages_df = pages_df.join(
            records_table.read().filter(col("position") == 0), "page_id", "left_anti"
        )
    with cached(pages.parse_pages(records_table.clustered(pages_df))) as parsed_df:
        malformed_df = pages.bad_pages(parsed_df)
        quarantine.append(
            malformed_df.subtract(quarantine.read())
            if quarantine.exists()
            else malformed_df
        )
        records_table.append(pages.select_page_records(parsed_df), is_clustered=True)
    return records_table.read()


def load_insight_pages(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Ingest JSON report pages and load their records into the fallback raw table.

    Equivalent to ``ingest_insight_pages`` followed by ``fallback_extract_load`` for the enabled
    accounts, by default for the previous month. Records are deduplicated within each single-day
    fetch, so undated records from different fetches are all kept. Returns the typed rows.
    """
    last_day = last_day or settings.month_start - timedelta(days=1)
    accounts = read_enabled_accounts(spark, data_dir)
    request = FetchRequest(accounts, first_day or last_day.replace(day=1), last_day)
    warehouse = Warehouse(spark, output_dir)
    ingested_df = ingest_insight_pages(spark, data_dir, warehouse.path, landing_dir)
    date_cols = (col("fetch_day"), coalesce("day", "fetch_day"))
    fetch_in_range, record_in_range = (
        date_col.between(request.first_day, request.last_day) for date_col in date_cols
    )
    enabled_df = ingested_df.filter(col("account_id").isin(accounts))
    normalized_df = insights.normalize_insights(enabled_df, settings.actions)
    deduplicated_df = pages.deduplicate_page_records(
        normalized_df.filter(fetch_in_range & record_in_range)
    )
    deduplicated_df = materialize(
        deduplicated_df.select(
            "account_id", *pages.ARRIVAL_ORDER, *insights.TYPED_COLUMNS
        )
    )
    records = with_running_sums(
        deduplicated_df, [], pages.ARRIVAL_ORDER, {"ingest_seq": lit(1)}
    )
    return load_fallback(
        warehouse, data_dir, records, request, settings, datetime.now(UTC)
    ).rows


def page_fetch_completeness(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Check each single-day fetch's pagination to find fetches that lost records to a bad page."""
    return pages.check_fetch_completeness(read_table(spark, data_dir, "insight_pages"))


def insight_base_metrics(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Return each insight record's identifiers, day, spend, clicks and impressions."""
    return _read_insight_records(spark, data_dir).select(
        "ingest_seq", "account_id", *insights.IDENTIFIERS, *insights.BASE_METRICS, "day"
    )


def insight_action_counts(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each insight record's purchase, checkout, cart and three-second view counts."""
    counts_df = insights.with_action_counts(
        read_table(spark, data_dir, "insights"), settings.actions
    )
    return counts_df.select("ingest_seq", *insights.ACTION_COUNTS)


def insight_action_revenue(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each record's purchase, checkout and cart value, or count times cost if unreported."""
    counts_df = insights.with_action_counts(
        read_table(spark, data_dir, "insights"), settings.actions
    )
    values_df = insights.with_action_values(counts_df, settings.actions)
    return values_df.select("ingest_seq", *insights.ACTION_VALUES)


def insight_video_metrics(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each insight record's video plays, completed plays and play time."""
    records = insights.with_video_metrics(
        read_table(spark, data_dir, "insights"), settings.actions
    )
    return records.select("ingest_seq", *insights.VIDEO_METRICS)


def action_type_totals(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Aggregate conversions and their values by campaign, day and action type, for all types."""
    return insights.aggregate_by_action_type(read_table(spark, data_dir, "insights"))


def dedupe_insight_records(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Keep the first record per ad and day in each fetch, and flag conflicting duplicates."""
    return fetches.build_duplicate_report(_read_insight_records(spark, data_dir))


def missing_account_days(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the month-to-date days for which an enabled account's range fetch has no records."""
    request = build_month_to_date_request(spark, data_dir, settings)
    return fetches.build_missing_day_report(
        _read_insight_records(spark, data_dir), request
    )


def backfill_missing_days(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Deduplicate the month's range fetches and backfill fully missing days from refetches."""
    request = build_month_to_date_request(spark, data_dir, settings)
    backfilled_df = fetches.backfill(_read_insight_records(spark, data_dir), request)
    return backfilled_df.select(
        "ingest_seq", "account_id", "ad_id", "day", "amount_spent", "backfilled"
    )


def account_fetch_check(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize each account's month-to-date fetch and flag whether the load would be blocked."""
    ad_accounts = read_table(spark, data_dir, "ad_accounts")
    records = _read_insight_records(spark, data_dir)
    return fetches.check_account_fetches(
        records, ad_accounts, settings.month_start, settings.today
    )


def creative_urls(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each ad's link and thumbnail from its latest creative response; blank if it failed."""
    return creatives.creative_urls(
        read_table(spark, data_dir, "creatives"), settings.platform
    )


def creative_fetch_list(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """List ads that need a creative request, with their last status so failures can be retried."""
    return creatives.get_ads_to_fetch(
        read_table(spark, data_dir, "insights"),
        read_table(spark, data_dir, "creatives"),
    )


def _read_insight_records(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    return insights.with_base_metrics(read_table(spark, data_dir, "insights"))
