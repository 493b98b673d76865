"""Tests that streaming results are independent of batching, interruptions and restarts."""

from datetime import date
from itertools import batched
from pathlib import Path

import pytest

from adwinnow import DEFAULTS
from adwinnow.operators.fetches import FetchRequest
from adwinnow.plans.alerting.jobs import read_queue
from adwinnow.plans.catalog import jobs
from adwinnow.plans.streams.jobs import (
    stream_alert_acknowledgements,
    stream_campaign_daily_kpis,
    stream_page_ingest,
    stream_winner_queue,
)
from adwinnow.sources.warehouse import Warehouse
from adwinnow.streaming.batches import read_stream
from adwinnow.streaming.sync_monitor import SyncMonitorStream
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    run_cases_concurrently,
    stopping_at,
    values,
)
from tests.tables import LandingZone, ad_day, page, make_winner_row, write_file

STREAMED_TABLES = {
    "stream_winner_queue": "ad_daily",
    "stream_page_ingest": "insight_pages",
    "stream_campaign_daily_kpis": "ad_daily",
    "stream_sync_monitor": "ad_daily",
    "stream_alert_acknowledgements": "alert_receipts",
}


@pytest.mark.parametrize(
    ("name", "table", "write"),
    [
        ("stream_winner_queue", "live_standings", 2),
        ("stream_page_ingest", "live_insight_records", 2),
        ("stream_campaign_daily_kpis", "live_ad_days", 2),
        ("stream_sync_monitor", "fallback_requests", 1),
        ("stream_alert_acknowledgements", "reported_winners", 2),
    ],
)
def test_stream_recovers_from_mid_batch_failure(
    spark, odd_dir, output_dir, name, table, write
):
    with stopping_at(table, write):
        jobs()[name](spark, odd_dir, output_dir=output_dir, batches=2)
    assert_matches_sql(spark, name, odd_dir, output_dir=output_dir, batches=2)


class TestIncrementalIngestion:
    @pytest.fixture(scope="class")
    @classmethod
    def comparisons(cls, request, spark, odd_dir, tmp_path_factory):
        rows_by_table = generate_edge_case_tables(
            request.config.getoption("--odd-seed")
        )

        def compare_runs(name):
            base_dir = tmp_path_factory.mktemp(name)
            table = STREAMED_TABLES[name]
            landing = LandingZone(base_dir, table)
            job = jobs()[name]
            for rows in batched(
                rows_by_table[table], len(rows_by_table[table]) // 5 + 1
            ):
                landing.deliver(*rows)
                incremental_df = job(
                    spark, landing.among(odd_dir), output_dir=f"{base_dir}/output"
                )
            assert_same_rows(
                incremental_df.collect(), job(spark, odd_dir, batches=1).collect()
            )
            assert not Path(base_dir, "output", "replayed").exists()

        return run_cases_concurrently(request, compare_runs)

    @pytest.mark.parametrize("name", STREAMED_TABLES)
    def test_incremental_runs_match_full_run(self, comparisons, name):
        comparisons[name].result()


def test_rows_appended_to_single_file_are_counted_once(spark, tables, output_dir):
    data_dir = tables()
    row = ad_day("a", "2025-03-01", 1000, 2000)
    for num_copies in (1, 2, 2):
        write_file(Path(data_dir, "ad_daily.parquet"), "ad_daily", [row] * num_copies)
        winners_df = stream_winner_queue(spark, data_dir, output_dir=output_dir)
        assert values(winners_df, "spend") == [1000 * num_copies]


def test_stream_rejects_source_change_on_restart(spark, tables, tmp_path, output_dir):
    original_source_dir = LandingZone(tmp_path, "insight_pages").among(
        data_dir := tables()
    )
    assert stream_page_ingest(
        spark, original_source_dir, output_dir=output_dir
    ).isEmpty()
    with pytest.raises(ValueError, match="another source"):
        stream_page_ingest(spark, data_dir, output_dir=output_dir)


def test_rows_are_excluded_until_ad_launch_date(spark, tables, output_dir):
    data_dir = tables(
        ad_daily=[ad_day("a", "2025-12-31", 1000, 1600, ad_created_time="2026-01-01")]
    )
    queue = Warehouse(spark, output_dir).table("unreported_winners")
    for today, expected_spends in (
        ("2025-12-31", []),
        ("2026-01-01", [1000]),
        ("2026-01-02", [1000]),
    ):
        settings = DEFAULTS.updated({"today": date.fromisoformat(today)})
        winners_df = stream_winner_queue(spark, data_dir, settings, output_dir)
        assert (
            values(winners_df, "spend")
            == values(queue.read(), "spend")
            == expected_spends
        )


def test_winner_queue_is_updated_after_each_batch(spark, tables, tmp_path, output_dir):
    landing = LandingZone(tmp_path, "ad_daily")
    queue = Warehouse(spark, output_dir).table("unreported_winners")

    def process_batch(row):
        winners_df = stream_winner_queue(
            spark, tables(), DEFAULTS, output_dir, landing.deliver(row)
        )
        return values(winners_df, "bonus"), sorted(values(queue.read(), "bonus"))

    assert process_batch(ad_day("a", "2025-03-01", 1000, 1600)) == ([25], [25])
    assert process_batch(ad_day("a", "2025-03-02", 4000, 6400)) == ([50], [25, 50])
    assert process_batch(ad_day("a", "2024-10-01", 1, 0)) == ([], [25, 50])


def test_restatement_replaces_previous_metrics(spark, tables, tmp_path, output_dir):
    landing = LandingZone(tmp_path, "ad_daily")

    def process_batch(*rows):
        totals_df = stream_campaign_daily_kpis(
            spark, tables(), output_dir, landing.deliver(*rows)
        )
        return sorted(values(totals_df, "campaign_id", "ad_count", "spend", "revenue"))

    def make_version(ad_id, sync_day, campaign, spend, revenue):
        overrides = {
            "ad_id": ad_id,
            "campaign_id": campaign,
            "synced_at": f"2025-06-0{sync_day}",
        }
        return ad_day("a", "2025-03-01", spend, revenue, **overrides)

    assert process_batch(
        make_version("1", 2, "x", 5, 50), make_version("2", 2, "y", 1, 10)
    ) == [
        ("x", 1, 5, 50),
        ("y", 1, 1, 10),
    ]
    restated_totals = [("x", 2, 9, None)]
    assert (
        process_batch(
            make_version("1", 4, "x", 7, None), make_version("2", 4, "x", 2, None)
        )
        == restated_totals
    )
    assert process_batch(make_version("1", 3, "z", 99, 99)) == restated_totals


def test_deduplication_keeps_lowest_page_id_regardless_of_arrival_order(
    spark, tables, tmp_path, output_dir
):
    landing = LandingZone(tmp_path, "insight_pages")
    for page_id, expected_id in ((5, 5), (2, 2), (9, 2)):
        landing_dir = landing.deliver(
            page({"ad_id": "1", "spend": page_id}, page_id=page_id)
        )
        records_df = stream_page_ingest(
            spark, tables(), DEFAULTS, output_dir, landing_dir
        )
        assert values(records_df, "page_id", "amount_spent") == [
            (expected_id, expected_id)
        ]


def test_acknowledged_alerts_are_removed_from_queue(spark, tables, output_dir):
    data_dir = tables(
        unreported_winners=[make_winner_row(name, "Level 1 Winner") for name in "abc"],
        alert_receipts=[
            make_winner_row("a", "Level 1 Winner", status=200),
            make_winner_row("b", "Level 1 Winner"),
        ],
    )
    stream_alert_acknowledgements(spark, data_dir, output_dir)
    warehouse = Warehouse(spark, output_dir)
    assert sorted(values(read_queue(warehouse, data_dir), "ad_name")) == ["b", "c"]
    assert values(warehouse.table("reported_winners").read(), "ad_name") == ["a"]


def test_running_monitor_removes_fallback_request_when_late_data_arrives(
    spark, tmp_path, output_dir
):
    landing = LandingZone(tmp_path, "ad_daily")
    landing.deliver(ad_day("a", "2025-01-01", synced_at="2025-01-02T23:59:59"))
    expected_coverage = FetchRequest(["007"], date(2025, 1, 1), date(2025, 1, 2))
    monitor = SyncMonitorStream(Warehouse(spark, output_dir), expected_coverage)
    query = monitor.start(
        read_stream(spark, str(landing.folder), "ad_daily"), every="1 second"
    )
    try:
        query.processAllAvailable()
        assert monitor.requests.read().collect() == [("007", date(2025, 1, 2))]
        landing.deliver(ad_day("a", "2025-01-02", synced_at="2025-11-01"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert monitor.requests.read().isEmpty()
    assert values(monitor.read().orderBy("date"), "status") == ["on_time", "late"]
