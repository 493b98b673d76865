"""Jobs that backfill connector outages from the fallback source and report its contribution."""

from __future__ import annotations

import uuid
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from adwinnow.functions.dates import utc_midnight
from adwinnow.functions.sql_text import aggregate_exprs
from adwinnow.operators import outages, raw_layer
from adwinnow.operators.fact import is_launched
from adwinnow.plans.ingestion.jobs import fallback_extract_load
from adwinnow.plans.inputs import build_month_to_date_request
from adwinnow.plans.modelling.jobs import build_ad_fact
from adwinnow.plans.raw_layer.jobs import failover_raw_layer
from adwinnow.plans.streams.jobs import stream_sync_monitor
from adwinnow.plans.winners.jobs import highest_winner_level, winner_scorecard
from adwinnow.settings import DEFAULTS, Settings
from adwinnow.sources.tables import DataDir, read_table
from adwinnow.sources.warehouse import Warehouse
from adwinnow.streaming.sync_monitor import REQUESTS_TABLE


def recover_outages(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    first_day: date | None = None,
    last_day: date | None = None,
) -> DataFrame:
    """Backfill account-days the connector missed from the fallback and report any still missing.

    Updates the sync monitor, then fulfills its requests from ``first_day`` to ``last_day`` (all by
    default) using the month's report records or, failing that, single-day report pages. Rows are
    appended to the raw table and propagated to the raw layer. Each request is loaded at most once;
    unfulfilled requests are retried on the next run. Returns each request with its ``outcome`` and
    the totals loaded for it by recovery runs in this output directory.
    """
    first_day = first_day or settings.history_start
    last_day = last_day or settings.today
    warehouse = Warehouse(spark, output_dir)
    monitor_overrides = {
        "history_start": min(first_day, settings.history_start),
        "today": max(last_day, settings.today),
    }
    stream_sync_monitor(
        spark, data_dir, settings.updated(monitor_overrides), warehouse.path, batches=1
    )
    requests_df = warehouse.read(REQUESTS_TABLE).filter(
        col("date").between(first_day, last_day)
    )

    raw_extract_table = warehouse.copy_of(data_dir, "raw_extract")
    recovered_table = warehouse.table("recovered_records")

    def load_last_recovery() -> None:
        if label := recovered_table.last_label():
            recovered_df = recovered_table.read_write(recovered_table.number_of(label))
            loaded_at = utc_midnight(settings.today)
            raw_extract_table.append(
                raw_layer.build_raw_load(
                    recovered_df, raw_extract_table.read(), loaded_at
                ),
                label,
            )

    load_last_recovery()
    pending_df = outages.filter_unloaded_requests(requests_df, raw_extract_table.read())
    if recovered_table.exists():
        pending_df = pending_df.join(
            recovered_table.read(), raw_layer.ACCOUNT_DAY_KEY, "left_anti"
        )
    insights_df, pages_df, creative_responses_df = (
        read_table(spark, data_dir, name)
        for name in ("insights", "insight_pages", "creatives")
    )
    fetch_request = build_month_to_date_request(spark, data_dir, settings)
    records_df = outages.match_records_to_requests(
        pending_df, insights_df, fetch_request, pages_df, settings.actions
    )
    extract_df = raw_layer.build_extract(
        records_df, creative_responses_df, settings.platform, "date", "outcome"
    )
    recovered_table.append(extract_df, f"recovery/{uuid.uuid4().hex}")
    load_last_recovery()

    failover_raw_layer(spark, data_dir, warehouse.path)
    return outages.summarize_request_outcomes(
        requests_df, recovered_table.read(), raw_extract_table.read()
    )


def fallback_to_scorecard(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Run the fallback load, failover, fact and scorecard jobs and report the fallback's impact.

    The four jobs share only ``output_dir``, so they can also be run individually. Returns each
    creative with its fact row count per source and its winner level based on primary data alone.
    """
    warehouse = Warehouse(spark, output_dir)
    fallback_extract_load(spark, data_dir, settings, warehouse.path)
    raw_layer_df = failover_raw_layer(spark, data_dir, warehouse.path)
    build_ad_fact(spark, data_dir, settings, warehouse.path)
    scorecard_df = winner_scorecard(spark, data_dir, settings, warehouse.path)

    count_exprs = {
        f"{origin}_rows": f"count_if(origin = '{origin}')"
        for origin in ("primary", "fallback")
    }
    launched_df = raw_layer_df.filter(is_launched(settings.today))
    origin_counts_df = launched_df.groupBy(col("ad_name").alias("name")).agg(
        *aggregate_exprs(**count_exprs)
    )
    primary_levels_df = highest_winner_level(spark, data_dir, settings)
    return (
        scorecard_df.join(origin_counts_df, expr("ad_name <=> name"))
        .join(
            primary_levels_df.selectExpr("ad_name", "level_num AS primary_level_num"),
            "ad_name",
            "left",
        )
        .select(
            *("ad_name", *count_exprs, "lifetime_spend", "lifetime_revenue"),
            *("highest_level_num", "highest_level_achieved_date", "bonus_amount"),
            *(
                "primary_level_num",
                "creative_thumbnail_url_fixed",
                "creative_facebook_url_fixed",
            ),
        )
    )
