"""Test that partition sizes stay bounded and wide rows are not shuffled as tables grow."""

from datetime import date, timedelta
from random import Random

from adwinnow import DEFAULTS
from adwinnow.operators import ordering, queue
from adwinnow.operators.standings import WinnerStandings
from adwinnow.plans.catalog import jobs
from adwinnow.plans.inputs import read_fact
from adwinnow.sources.state import BUCKETS_SETTING
from adwinnow.sources.tables import read_table
from adwinnow.sources.warehouse import Warehouse
from tests.support import assert_rows, session_options
from tests.tables import ad_day

ADS, DAYS, LINK_BYTES = 800, 30, 400
TOTAL_LINK_BYTES = ADS * DAYS * LINK_BYTES


def count_rows_per_partition(df) -> list[int]:
    return df.rdd.glom().map(len).collect()


def shuffled(spark, unit: str = "Bytes") -> int:
    """Return the session's cumulative shuffle write, in bytes or records."""
    sources = (
        spark.sparkContext._jsc.sc().env().metricsSystem().getSourcesByName("executor")
    )
    return sources.head().metricRegistry().counter(f"shuffle{unit}Written").getCount()


def make_month_of_wide_rows() -> list[dict]:
    """Build daily rows in March for each ad, with a random link that compresses poorly."""
    links = [Random(ad).randbytes(LINK_BYTES // 2).hex() for ad in range(ADS)]
    return [
        ad_day(
            f"name {ad // 2}",
            date(2025, 3, day + 1),
            1,
            ad_id=str(ad),
            ad_creative_link=link,
        )
        for day in range(DAYS)
        for ad, link in enumerate(links)
    ]


def make_winning_ad_days(num_names: int) -> list[dict]:
    days = [date(2025, 3, 1) + timedelta(days=offset) for offset in range(2)]
    return [
        ad_day(str(name), day, 1000, 2000) for day in days for name in range(num_names)
    ]


def test_latency_partition_count_scales_with_ad_names(spark, tables, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 100)
    data_dir = tables(ad_daily=make_winning_ad_days(1200))
    sizes = count_rows_per_partition(
        jobs()["winner_alert_latency"](spark, data_dir, DEFAULTS)
    )
    assert sum(sizes) == 1200 and max(sizes) < 100


def test_upsert_shuffles_only_restated_and_unclustered_rows(spark, tables):
    updates = [
        ad_day("name 0", "2025-03-01", 5, synced_at="2025-12-02"),
        ad_day("name 0", "2025-03-02", 3, synced_at="2025-07-01"),
        ad_day("name 0", "2025-04-01", 7, synced_at="2025-12-02"),
        *[ad_day("name 0", "2025-04-02", 9, synced_at="2025-12-02")] * 2,
    ]
    data_dir = tables(ad_daily=make_month_of_wide_rows() + updates)
    bytes_before = shuffled(spark)
    with session_options(spark, {BUCKETS_SETTING: "1"}):
        upserted = jobs()["upsert_restated_ad_days"](spark, data_dir)
    assert 0 < shuffled(spark) - bytes_before < TOTAL_LINK_BYTES / 5
    assert_rows(
        upserted.groupBy("change", "spend", "previous_spend").count(),
        "*",
        ("kept", 1, None, ADS * DAYS - 2),
        ("kept", 3, None, 1),
        ("updated", 5, 1, 1),
        ("inserted", 7, None, 1),
        ("inserted", 9, None, 1),
    )


def test_catch_up_partition_count_scales_with_ad_names(spark, tables, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_TASK", 100)
    ad_daily = read_table(
        spark, tables(ad_daily=make_winning_ad_days(1200)), "ad_daily"
    )
    visible = queue.get_visible_rows(ad_daily, date(2025, 12, 25), DEFAULTS.today)
    sizes = count_rows_per_partition(
        queue.compute_winners_by_run(visible, DEFAULTS.winners, DEFAULTS.today)
    )
    assert sum(sizes) == 1200 and max(sizes) < 100


def test_raw_layer_shuffles_only_fallback_and_unclustered_rows(
    spark, tables, output_dir
):
    primary_rows = make_month_of_wide_rows()
    fallback_rows = [
        {
            "ad_id": row["ad_id"],
            "day": row["date"],
            "creative_facebook_url": row["link_url"],
        }
        for row in primary_rows
    ]
    fallback_only_rows = [
        {"ad_id": "1", "day": "2025-03-31", "amount_spent": spend} for spend in "23"
    ]
    data_dir = tables(
        ad_daily=[*primary_rows, ad_day("a", None, 5)],
        raw_extract=fallback_rows + fallback_only_rows,
    )
    bytes_before, files = shuffled(spark), set()
    for _ in range(2):
        raw_layer = jobs()["failover_raw_layer"](spark, data_dir, output_dir)
        files.update(raw_layer.inputFiles())
    assert 0 < shuffled(spark) - bytes_before < TOTAL_LINK_BYTES / 50
    assert len(files) == 3
    assert raw_layer.columns == [
        *read_table(spark, data_dir, "ad_daily").columns,
        "origin",
    ]
    assert_rows(
        raw_layer.groupBy("origin", "spend").count(),
        "*",
        ("primary", 1, ADS * DAYS),
        ("primary", 5, 1),
        ("fallback", 3, 1),
    )


def test_fact_table_shuffles_text_columns_about_once_per_ad_month(spark, tables):
    data_dir = tables(ad_daily=make_month_of_wide_rows())
    bytes_before = shuffled(spark)
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        fact = jobs()["build_ad_fact"](spark, data_dir)
    assert 0 < shuffled(spark) - bytes_before < TOTAL_LINK_BYTES / 5
    assert fact.count() == ADS * DAYS


def test_late_arriving_row_shuffles_only_history_of_affected_ad_name(
    spark, tables, output_dir
):
    history = [{**row, "ad_name": row["ad_id"]} for row in make_month_of_wide_rows()]
    standings = WinnerStandings(Warehouse(spark, output_dir), "t", DEFAULTS.winners)
    with session_options(spark, {BUCKETS_SETTING: "1"}):
        standings.add(read_fact(spark, tables(ad_daily=history), DEFAULTS), "batch/0")
    late_batch = read_fact(
        spark, tables(ad_daily=[ad_day("7", "2025-03-01", 995, 9000)]), DEFAULTS
    )
    records_before = shuffled(spark, "Records")
    winners = standings.add(late_batch, "batch/1")
    assert 0 < shuffled(spark, "Records") - records_before < len(history) / 4
    assert_rows(winners, "ad_name level_num achieved_date", ("7", 1, "2025-03-05"))
    totals = standings.days.read().selectExpr("count(*) AS days", "sum(spend) AS spend")
    assert_rows(totals, "*", (len(history), len(history) + 995))
