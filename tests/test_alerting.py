"""Test the winner alert flow through queue, outbox and history, including failures and reruns."""

import json
from datetime import date
from unittest.mock import patch

import pytest

from adwinnow import DEFAULTS
from adwinnow.operators import alerts
from adwinnow.plans.alerting import jobs
from adwinnow.plans.daily.jobs import daily_run_end_to_end
from adwinnow.sources.warehouse import Warehouse
from tests.support import assert_matches_sql, assert_rows, stopping_at, values
from tests.tables import ad_day, make_winner_row, write_tables

LEVEL_2 = "Level 2 Winner"
DAY = "2025-01-10"


@pytest.fixture(scope="module")
def level_2_winners(tmp_path_factory):
    """Write tables of level 2 winners, each named after its existing history or queue entry."""
    labels = [
        f"Level {level}{suffix}" for level in (1, 2, 3) for suffix in ("", " Winner")
    ]
    queued = [
        make_winner_row("same key", LEVEL_2, ad_id="1", achieved_date=DAY),
        make_winner_row("other date", LEVEL_2, ad_id="1", achieved_date="2025-01-09"),
        make_winner_row("lower level", "Level 1 Winner", ad_id="1", achieved_date=DAY),
    ]
    names = ["nothing", *labels, *(row["ad_name"] for row in queued)]
    rows = [ad_day(name, DAY, 5000, 8000) for name in names]
    return write_tables(
        tmp_path_factory.mktemp("level_2"),
        ad_daily=[*rows, ad_day("no id", DAY, 5000, 8000, ad_id=None)],
        reported_winners=[make_winner_row(label, label) for label in labels],
        unreported_winners=queued,
    )


def test_enqueue_skips_queued_and_reported_winners(spark, level_2_winners, output_dir):
    first, second = (
        jobs.enqueue_new_winners(spark, level_2_winners, output_dir=output_dir)
        for _ in range(2)
    )
    assert sorted(values(first.filter("inserted"), "ad_name")) == [
        *("Level 1", "Level 1 Winner", "Level 3 Winner"),
        *("lower level", "no id", "nothing", "other date"),
    ]
    assert values(second.filter("inserted"), "ad_name") == ["no id"]
    assert second.count() == 3 + 7 + 1


def test_dry_run_matches_next_merge_inserts(spark, level_2_winners, output_dir):
    for new_count, queued_count in ((7, 1), (1, 7)):
        candidates = jobs.winner_candidates(
            spark, level_2_winners, output_dir=output_dir
        )
        counts = dict(candidates.groupBy("outcome").count().collect())
        assert counts == {"new": new_count, "queued": queued_count, "reported": 3}
        merged = jobs.enqueue_new_winners(spark, level_2_winners, output_dir=output_dir)
        inserted = merged.filter("inserted").drop("inserted").collect()
        assert_rows(
            candidates.filter("outcome = 'new'").drop("outcome"), "*", *inserted
        )


def test_queue_row_has_metrics_as_of_achieved_date(spark, tables):
    link = "https://social.example/1"
    rows = [
        ad_day(
            "B101 - x",
            DAY,
            5000,
            9000,
            ad_id="9",
            campaign_name="Brand",
            link_url=f" {link}",
        ),
        ad_day("B101 - x", "2025-01-11", 1, 1, link_url="https://zoo.example"),
    ]
    expected = (
        "9",
        "B101 - x",
        5000,
        9000,
        "Brand",
        1.8,
        "B",
        "B",
        "Default",
        link,
        DAY,
        LEVEL_2,
    )
    queued = jobs.enqueue_new_winners(spark, tables(ad_daily=rows))
    assert_rows(
        queued, "*", (*expected, 50, False, False, None, None, None, "New Winner", True)
    )


def test_strict_merge_skips_same_or_lower_levels(spark, level_2_winners, output_dir):
    first, second = (
        jobs.enqueue_winners_strict(spark, level_2_winners, output_dir=output_dir)
        for _ in range(2)
    )
    assert dict(values(first, "ad_name", "known_level")) == {
        **dict.fromkeys(["Level 1", "Level 1 Winner", "lower level"], 1),
        **dict.fromkeys(["no id", "nothing"], 0),
    }
    assert second.isEmpty()


def test_winners_are_queued_when_fallback_table_is_missing(
    spark, level_2_winners, caplog
):
    table_names = ("ad_daily", "reported_winners", "unreported_winners")
    sources = {name: f"{level_2_winners}/{name}.parquet" for name in table_names}
    assert jobs.enqueue_winners_strict(spark, sources).count() == 5
    assert "no table raw_extract" in caplog.text


def test_winner_is_alerted_exactly_once(spark, tables, output_dir):
    rows = [ad_day('say "hi"', DAY, 5000, 8000, campaign_name="Brand")]
    pending_dir = tables(
        ad_daily=rows, unreported_winners=[make_winner_row(None, LEVEL_2)]
    )
    delivered_dir = tables(
        ad_daily=rows,
        alert_receipts=[make_winner_row('say "hi"', LEVEL_2, status=200)] * 2,
    )
    warehouse = Warehouse(spark, output_dir)

    jobs.enqueue_new_winners(spark, pending_dir, output_dir=output_dir)
    for _ in range(2):
        assert jobs.dispatch_winner_alerts(spark, pending_dir, output_dir).count() == 1
    assert warehouse.table("unaddressable_winners").read().count() == 1

    with stopping_at("reported_winners", write=2):
        jobs.acknowledge_alerts(spark, delivered_dir, output_dir)
    for state in ("moved", "reported"):
        alert_states = jobs.acknowledge_alerts(spark, delivered_dir, output_dir)
        assert_rows(
            alert_states, "state ad_name", ("pending", None), (state, 'say "hi"')
        )

    assert (
        jobs.enqueue_new_winners(spark, delivered_dir, DEFAULTS, output_dir)
        .filter("inserted")
        .isEmpty()
    )
    assert jobs.dispatch_winner_alerts(spark, delivered_dir, output_dir).isEmpty()
    (message,) = map(
        json.loads, values(warehouse.table("alert_outbox").read(), "message")
    )
    assert (
        message.items()
        >= {"ad_name": 'say "hi"', "campaign_name": "Brand", "roas": 1.6}.items()
    )


def test_winner_queued_during_acknowledgement_stays_pending(spark, tables, output_dir):
    data_dir = tables(
        ad_daily=[ad_day("meanwhile", DAY, 5000, 8000)],
        unreported_winners=[make_winner_row("sent", LEVEL_2)],
        alert_receipts=[make_winner_row("sent", LEVEL_2, status=200)],
    )
    rows_to_report = alerts.rows_to_report

    def inject_concurrent_merge(*snapshots):
        jobs.enqueue_new_winners(spark, data_dir, output_dir=output_dir)
        return rows_to_report(*snapshots)

    with patch.object(alerts, "rows_to_report", inject_concurrent_merge):
        alert_states = jobs.acknowledge_alerts(spark, data_dir, output_dir)
    assert_rows(
        alert_states, "ad_name state", ("sent", "moved"), ("meanwhile", "pending")
    )
    assert values(
        jobs.dispatch_winner_alerts(spark, data_dir, output_dir), "ad_name"
    ) == ["meanwhile"]


def test_latency_is_measured_from_first_sync_reaching_level(spark, tables):
    rows = [
        ad_day("a", DAY, 1000, 2000, synced_at="2025-01-11T23:00"),
        ad_day("a", "2025-01-05", 4000, 6000, synced_at="2025-02-01"),
        *[ad_day("revoked", DAY, 2500, 4000, synced_at="2025-01-12")] * 2,
        ad_day("revoked", DAY, 1, synced_at="2025-01-13"),
    ]
    receipts = [
        make_winner_row("a", "Level 1 Winner", status=500, sent_at="2025-01-11T23:30"),
        make_winner_row("a", "Level 1", status=200, sent_at="2025-01-12"),
    ]
    assert_rows(
        jobs.winner_alert_latency(
            spark, tables(ad_daily=rows, alert_receipts=receipts)
        ),
        "*",
        ("a", 1, DAY, "2025-01-11 23:00:00", "2025-01-12", 1, 1, True),
        ("a", 2, DAY, "2025-02-01", None, 22, None, True),
        ("revoked", 2, DAY, "2025-01-12", None, 2, None, False),
    )


def test_catch_up_uses_point_in_time_data_and_resumes(spark, tables, output_dir):
    data_dir = tables(
        ad_daily=[
            ad_day("rises", DAY, 1000, 2000),
            ad_day("rises", "2025-12-26", 4000, 8000, synced_at="2025-12-27T23:59:59"),
            ad_day("created later", DAY, 1000, 2000, ad_created_time="2025-12-29"),
            ad_day("no id", DAY, 1000, 2000, ad_id=None, synced_at="2025-12-30"),
            ad_day("comes back", DAY, 1000, 2000),
            ad_day("comes back", DAY, 0, -999, synced_at="2025-12-26"),
            ad_day("comes back", DAY, 0, 999, synced_at="2025-12-30"),
        ]
    )
    with stopping_at("unreported_winners", write=5):
        jobs.scheduled_runs_catch_up(spark, data_dir, output_dir=output_dir)
    queue = Warehouse(spark, output_dir).table("unreported_winners")
    assert queue.last_label() == "catch_up-2025-12-27"

    inserted = jobs.scheduled_runs_catch_up(
        spark, data_dir, output_dir=output_dir
    ).collect()
    assert sorted((row.run_date.day, row.ad_name, row.bonus) for row in inserted) == [
        (25, "comes back", 25),
        (25, "rises", 25),
        (27, "rises", 50),
        (29, "created later", 25),
        (30, "no id", 25),
        (31, "no id", 25),
    ]
    assert queue.read().count() == 6


def test_daily_run_recovers_from_failure_after_each_stage(spark, odd_dir, output_dir):
    for stage in range(1, 6):
        with stopping_at("run_log", write=stage):
            daily_run_end_to_end(spark, odd_dir, output_dir=output_dir)
    assert_matches_sql(spark, "daily_run_end_to_end", odd_dir, output_dir=output_dir)

    warehouse = Warehouse(spark, output_dir)
    counts = dict(values(warehouse.table("run_log").read(), "stage", "row_count"))

    def count_added_rows(table_name):
        input_df = spark.read.parquet(f"{odd_dir}/{table_name}.parquet")
        return warehouse.table(table_name).read().count() - input_df.count()

    assert count_added_rows("raw_extract") == counts["fallback_load"] > 0
    assert count_added_rows("unreported_winners") == counts["queue"] > 0
    assert warehouse.table("alert_outbox").read().count() == counts["outbox"] > 0


def test_daily_run_continues_after_blocked_load(spark, tables, output_dir):
    earlier_load = {
        "amount_spent": "1000",
        "purchases_conversion_value": "1600",
        "day": DAY,
    }
    data_dir = tables(
        ad_accounts=[{}], raw_extract=[{"ad_name": "from fallback", **earlier_load}]
    )
    for day, newly_queued in ((30, True), (31, False)):
        settings = DEFAULTS.updated({"today": date(2025, 12, day)})
        pending = daily_run_end_to_end(spark, data_dir, settings, output_dir)
        assert values(pending, "ad_name", "newly_queued") == [
            ("from fallback", newly_queued)
        ]
    notes = values(
        Warehouse(spark, output_dir).table("run_log").read().dropna(), "note"
    )
    assert notes == ["not loaded: no records for accounts 007"] * 2
