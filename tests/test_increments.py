"""Tests that incremental jobs process each row exactly once, in any order, with limited I/O."""

from datetime import date, timedelta
from random import Random
from unittest.mock import patch

import pytest

from adwinnow import DEFAULTS
from adwinnow.operators.standings import WinnerStandings
from adwinnow.operators.winners import get_highest_levels
from adwinnow.plans.inputs import read_fact
from adwinnow.plans.modelling.jobs import build_ad_fact, refresh_fact_incrementally
from adwinnow.plans.raw_layer.jobs import upsert_restated_ad_days
from adwinnow.plans.winners.jobs import (
    highest_winner_level,
    refresh_winners_incrementally,
)
from adwinnow.sources.state import BUCKETS_SETTING
from adwinnow.sources.stored import StoredTable
from adwinnow.sources.warehouse import Warehouse
from tests.support import assert_rows, assert_same_rows, session_options
from tests.tables import LandingZone, ad_day


def make_synced_ad_day(synced_at: str, day: int, **fields) -> dict:
    return ad_day("a", f"2025-03-0{day}", 1000, 2000, synced_at=synced_at, **fields)


# One sync split across two batches, with an exact duplicate, then late rows with older timestamps.
DELIVERIES = [
    [
        make_synced_ad_day("2025-11-01", 5),
        make_synced_ad_day("2025-12-05", 6, ad_created_time="2025-02-01"),
    ],
    [
        make_synced_ad_day("2025-12-05", 7),
        make_synced_ad_day("2025-12-05", 6, ad_created_time="2025-02-01"),
    ],
    [
        make_synced_ad_day("2025-12-02", 4),
        make_synced_ad_day("2025-04-01", 1, ad_created_time="2025-01-01"),
    ],
]


@pytest.fixture
def after_each_delivery(spark, tables, tmp_path, output_dir):
    def run(job):
        landing = LandingZone(tmp_path, "ad_daily")
        data = landing.among(tables())
        for rows in DELIVERIES:
            landing.deliver(*rows)
            result_df = job(spark, data, output_dir=output_dir)
        return data, result_df

    return run


def test_upsert_accepts_rows_with_equal_or_older_timestamps(after_each_delivery):
    _, upserted_df = after_each_delivery(upsert_restated_ad_days)
    assert_rows(
        upserted_df,
        "date change",
        *((f"2025-03-0{day}", "inserted") for day in (1, 4)),
        *((f"2025-03-0{day}", "kept") for day in (5, 6, 7)),
    )


def test_incremental_fact_matches_full_build(spark, after_each_delivery, output_dir):
    data, changes_df = after_each_delivery(refresh_fact_incrementally)
    assert_rows(
        changes_df, "*", ("a", 4, 6, 6000, "2025-03-01", "2025-02-01", "2025-01-01", 4)
    )
    refreshed_df = Warehouse(spark, output_dir).read("incremental_ad_fact")
    assert_same_rows(refreshed_df.collect(), build_ad_fact(spark, data).collect())


def test_incremental_winners_match_full_build(spark, after_each_delivery, output_dir):
    data, changes_df = after_each_delivery(refresh_winners_incrementally)
    assert_rows(
        changes_df, "*", ("a", 1, 2, "2025-03-05", "2025-03-06", 5000, "promoted")
    )
    levels_df = Warehouse(spark, output_dir).read("winner_levels")
    assert_same_rows(levels_df.collect(), highest_winner_level(spark, data).collect())


def test_standings_match_full_build_after_out_of_order_batches(
    spark, tables, output_dir
):
    rng = Random(3)
    amounts = [None, -800, 0, 500, 1000, 1600, 4000, 8000, 32000]
    days = [None, *(date(2024, 12, 25) + timedelta(days=9 * n) for n in range(8))]
    standings = WinnerStandings(Warehouse(spark, output_dir), "t", DEFAULTS.winners)
    all_rows = []
    for batch_id in range(3):
        rows = [
            ad_day(str(rng.randrange(60)), rng.choice(days), *rng.choices(amounts, k=2))
            for _ in range(120)
        ]
        all_rows += rows
        standings.add(
            read_fact(spark, tables(ad_daily=rows), DEFAULTS), f"batch/{batch_id}"
        )
    fact_df = read_fact(spark, tables(ad_daily=all_rows), DEFAULTS)
    expected_df = get_highest_levels(fact_df, DEFAULTS.winners)
    assert_same_rows(standings.winners().collect(), expected_df.collect())


def test_single_name_batch_reads_and_writes_small_fraction_of_history(
    spark, tables, output_dir
):
    days = [date(2025, month, day) for month in range(1, 13) for day in (1, 9, 17, 25)]
    history = [ad_day(str(name), day, 100, 200) for name in range(200) for day in days]
    standings = WinnerStandings(Warehouse(spark, output_dir), "t", DEFAULTS.winners)
    with session_options(spark, {BUCKETS_SETTING: "8"}):
        standings.add(read_fact(spark, tables(ad_daily=history), DEFAULTS), "batch/0")

    original_read, scanned_dfs = StoredTable.read, []

    def spy_read(table, *partitions):
        scanned_dfs.append(original_read(table, *partitions))
        return scanned_dfs[-1]

    batch_df = read_fact(
        spark, tables(ad_daily=[ad_day("7", "2025-12-26", 200, 400)]), DEFAULTS
    )
    with patch.object(StoredTable, "read", spy_read):
        winners_df = standings.add(batch_df, "batch/1")
    assert_rows(winners_df, "ad_name level_num achieved_date", ("7", 2, "2025-12-26"))
    written_dfs = [
        state.table.read_write(2) for state in (standings.days, standings.names)
    ]
    assert sum(df.count() for df in scanned_dfs + written_dfs) < len(history) / 15
