"""Tests for primary connector outages: detection, backfill and propagation to the scorecard."""

import json
from datetime import date

import pytest

from adwinnow import DEFAULTS
from adwinnow.plans.daily.jobs import daily_run_end_to_end
from adwinnow.plans.recovery.jobs import fallback_to_scorecard, recover_outages
from adwinnow.plans.streams.jobs import stream_sync_monitor
from adwinnow.sources.warehouse import Warehouse
from tests.support import assert_rows, stopping_at, values
from tests.tables import LandingZone, ad_day, entries, page

CREATIVE_RESPONSE = {
    "ad_id": "1",
    "status": 200,
    "body": json.dumps({"creative": {"thumbnail_url": "t"}}),
}


def make_monitor_settings(history_start: str, today: str):
    dates = {"history_start": history_start, "today": today}
    return DEFAULTS.updated(
        {name: date.fromisoformat(day) for name, day in dates.items()}
    )


def record(day, spend, **overrides):
    return {
        "ad_id": "1",
        "ad_name": "a",
        "date_start": day,
        "spend": str(spend),
        **overrides,
    }


def test_monitor_marks_days_without_data_as_missing(
    spark, tables, tmp_path, output_dir
):
    data_dir = tables(ad_accounts=[{}])
    landing = LandingZone(tmp_path, "ad_daily")
    requests = Warehouse(spark, output_dir).table("fallback_requests")

    def run_monitor(today):
        settings = make_monitor_settings("2025-12-27", today)
        status_df = stream_sync_monitor(
            spark, data_dir, settings, output_dir, str(landing.folder)
        )
        return values(status_df.orderBy("date"), "status"), requests.read().count()

    assert run_monitor("2025-12-27") == (["missing"], 1)
    landing.deliver(
        *(ad_day("a", f"2025-12-{day}", synced_at="2025-12-29") for day in (27, 28))
    )
    assert run_monitor("2025-12-28") == (["late", "on_time"], 0)
    assert run_monitor("2025-12-31") == (["late", "on_time", *["missing"] * 3], 3)


@pytest.mark.parametrize("stop", [("recovered_records", 1), ("raw_extract", 2)])
def test_outage_across_month_boundary_is_backfilled_exactly_once(
    spark, tables, output_dir, stop
):
    data_dir = tables(
        ad_accounts=[{}],
        ad_daily=[ad_day("a", "2025-12-03", 1)],
        raw_extract=[{"ad_id": "1", "day": "2025-11-29", "amount_spent": "2"}],
        insight_pages=[
            page(
                record("2025-11-30", 4),
                record("", 8, ad_id="2"),
                fetch_day="2025-11-30",
            ),
            page(record("2025-12-01", 99), fetch_day="2025-12-01"),
        ],
        insights=[
            record("2025-12-01", 16),
            record("2025-12-01", 99),
            record("2025-12-03", 99),
        ],
        creatives=[CREATIVE_RESPONSE],
    )
    date_range = {"first_day": date(2025, 11, 29), "last_day": date(2025, 12, 3)}
    with stopping_at(*stop):
        recover_outages(spark, data_dir, output_dir=output_dir, **date_range)
    assert_rows(
        recover_outages(spark, data_dir, output_dir=output_dir, **date_range),
        "date outcome loaded_rows rows_with_thumbnail spend",
        ("2025-11-29", "already_loaded", 0, 0, 0),
        ("2025-11-30", "from_pages", 2, 1, 12),
        ("2025-12-01", "from_insights", 1, 1, 16),
        ("2025-12-02", "open", 0, 0, 0),
    )
    get_table = Warehouse(spark, output_dir).table
    assert sorted(values(get_table("raw_extract").read(), "load_seq")) == [1, 2, 3, 4]
    assert sorted(values(get_table("raw_layer").read(), "spend")) == [1, 2, 4, 16]
    assert date(2025, 12, 2) in values(get_table("fallback_requests").read(), "date")


def test_fallback_load_updates_scorecard_idempotently(spark, tables, output_dir):
    data_dir = tables(
        ad_accounts=[{}],
        ad_daily=[ad_day("a", "2025-12-01", 1000, 2000), ad_day(None, "2025-12-01", 1)],
        insights=[
            record("2025-12-01", 99),
            record("2025-12-02", 4000, action_values=entries("purchase=8000")),
            record("2025-12-02", 3, ad_id="2", ad_name="new"),
        ],
        creatives=[CREATIVE_RESPONSE],
    )
    for _ in range(2):
        assert_rows(
            fallback_to_scorecard(spark, data_dir, output_dir=output_dir),
            """ad_name primary_rows fallback_rows lifetime_spend highest_level_num
            primary_level_num creative_thumbnail_url_fixed""",
            ("a", 1, 1, 5000, 2, 1, "t"),
            ("new", 0, 1, 3, None, None, ""),
            (None, 1, 0, None, None, None, None),
        )
    get_table = Warehouse(spark, output_dir).table
    fact_df = get_table("ad_fact").read().filter("ad_name = 'a'")
    assert values(fact_df, "creative_thumbnail_url_fixed") == ["t", "t"]
    assert len(get_table("winner_scorecard").read().columns) == 42


def test_daily_run_writes_only_changes_since_previous_run(spark, tables, output_dir):
    historical_row = ad_day(
        "old", "2025-01-10", 1, ad_id="2", ad_created_time="2025-01-01"
    )
    insights_by_run_date = {
        "2025-12-30": [record("2025-12-29", 1), record("2025-12-30", 2)],
        "2025-12-31": [
            record("2025-12-29", 1),
            record("2025-12-30", 4),
            record("2025-12-31", 8),
        ],
    }
    for today, insights in insights_by_run_date.items():
        data_dir = tables(
            ad_accounts=[{}], ad_daily=[historical_row], insights=insights
        )
        daily_run_end_to_end(
            spark, data_dir, make_monitor_settings("2025-01-01", today), output_dir
        )

    get_table = Warehouse(spark, output_dir).table
    spends = values(get_table("raw_extract").read().orderBy("load_seq"), "amount_spent")
    assert list(map(float, spends)) == [1, 2, 4, 8]
    for table in ("raw_layer", "ad_fact"):
        monthly_df = (
            get_table(table).read_numbered().groupBy("month", "write").sum("spend")
        )
        assert_rows(monthly_df, "*", ("2025-01", 1, 1), ("2025-12", 2, 13))
