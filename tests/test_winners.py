"""Test winner rules and the scorecard against hand-computed values and a day-by-day replay."""

from datetime import date, timedelta
from decimal import Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from adwinnow import DEFAULTS
from adwinnow.operators.winners import get_highest_levels
from adwinnow.plans.modelling.jobs import build_ad_fact
from adwinnow.plans.winners import jobs
from adwinnow.settings import WinnerRules
from adwinnow.sources.warehouse import Warehouse
from tests.support import assert_same_rows, collect_by_key, stopping_at, values
from tests.tables import ad_day, write_tables

# Daily records for each creative in 2025, formatted as 'month-day spend revenue'.
AD_HISTORIES = {
    "climb": ["01-10 600 900", "01-11 400 700", "02-01 4000 8000", "03-01 15000 30400"],
    "jump": ["01-15 25000 50000"],
    "late": ["01-10 1500 1500", "01-20 500 2500"],
    "fade": ["01-10 1000 2000", "02-10 9000 0"],
    "refund": ["01-10 1000 2000", "01-11 0 -500"],
    "shared": ["01-10 500 800", "01-10 500 800"],
    "edge": ["01-10 1000.70 1601.12"],
    "under": ["01-10 999.99 5000"],
    "zero": ["01-10 0 10"],
    "tiny": ["04-01 99.99 900"],
    None: ["05-01 2000 9000"],
    "second": ["05-01 200 300"],
}


@pytest.fixture(scope="module")
def careers(tmp_path_factory):
    rows = [
        ad_day(name, *f"2025-{record}".split(), ad_id=str(index))
        for name, history in AD_HISTORIES.items()
        for index, record in enumerate(history)
    ]
    return write_tables(tmp_path_factory.mktemp("careers"), ad_daily=rows)


@pytest.fixture(scope="module")
def scorecard(spark, careers):
    jobs.winner_scorecard(spark, careers)
    return collect_by_key(spark.table("winner_scorecard"), "ad_name")


def test_scorecard_reports_levels_dates_and_bonuses(scorecard):
    assert {
        name: (
            row.highest_level_num,
            f"{row.highest_level_achieved_date:%m-%d}",
            row.bonus_amount,
        )
        for name, row in scorecard.items()
        if row.is_monthly_highest_flag
    } == {
        "climb": (3, "03-01", 150),
        "jump": (3, "01-15", 150),
        "late": (1, "01-20", 25),
        **dict.fromkeys(["fade", "refund", "shared", "edge"], (1, "01-10", 25)),
    }
    assert scorecard["late"].spend_at_level == 2000
    assert (
        scorecard["under"].highest_winner_type,
        scorecard["under"].bonus_amount,
    ) == (None, 0)


def test_lifetime_totals_use_max_cumulative_values(scorecard):
    assert scorecard["refund"].total_lifetime_revenue == 2000
    assert scorecard["fade"].lifetime_roas == 0.2
    assert scorecard["zero"].lifetime_roas is None
    assert scorecard[None].total_lifetime_spend is None


def test_month_has_no_top_performer_when_null_ad_name_ranks_first(scorecard):
    assert {
        name: row.months_as_top_performer
        for name, row in scorecard.items()
        if row.was_monthly_top_performer
    } == {"jump": "2025-01", "climb": "2025-02, 2025-03"}


def test_scorecard_view_is_sorted_by_ad_name_nulls_first(scorecard):
    assert list(scorecard) == [None, *sorted(filter(None, AD_HISTORIES))]


def test_materialized_fact_table_produces_same_scorecard(
    spark, careers, scorecard, output_dir
):
    build_ad_fact(spark, careers, output_dir=output_dir)
    actual_df = jobs.winner_scorecard(
        spark, careers, fact_table=f"{output_dir}/ad_fact"
    )
    assert actual_df.collect() == list(scorecard.values())


def test_thresholds_and_bonuses_are_configurable(spark, careers):
    rules = {"spend_floors": [999, 24000], "bonuses": [1, 7], "min_roas": 2}
    winners_df = jobs.highest_winner_level(
        spark, careers, DEFAULTS.updated({"winners": rules})
    )
    assert dict(values(winners_df, "ad_name", "bonus")) == {
        "jump": 7,
        **dict.fromkeys(["climb", "late", "fade", "refund", "under"], 1),
    }
    with pytest.raises(ValueError, match="rise"):
        WinnerRules(spend_floors=(5000, 1000, 20000))


def test_progressions_report_path_and_months_between_levels(spark, careers):
    steps_df = (
        jobs.winner_progressions(spark, careers)
        .filter("ad_name = 'climb'")
        .orderBy("level_num")
    )
    assert values(steps_df, "progression_path", "months_since_last_level") == [
        ("New Winner", None),
        ("1>2", 1),
        ("1>2>3", 1),
    ]


def test_criteria_thresholds_are_inclusive_and_exact(spark, tables):
    limits = {
        "spend": 1250,
        "revenue": 2500,
        "purchases": 50,
        "clicks": 20,
        "impressions": 1000,
    }
    failing_values = dict(
        spend="1250.000001", revenue="2499.999999", purchases=49, impressions=1001
    )
    rows = [
        ad_day(metric, None, **{**limits, metric: value})
        for metric, value in failing_values.items()
    ]
    data = tables(ad_daily=[*rows, ad_day("on the limits", None, **limits)])
    assert values(jobs.criteria_winners(spark, data), "ad_name") == ["on the limits"]


def test_incremental_refresh_updates_levels_for_late_arriving_rows(
    spark, tables, output_dir
):
    initial_and_late_amounts = {
        "new_winner": ((500, 1000), (500, 1000)),
        "promoted": ((1000, 2000), (4000, 8000)),
        "redated": ((1000, 2000), (1000, 2000)),
        "lowered": ((5000, 8000), (1000, 1600)),
        "revoked": ((1000, 1600), (1, 0)),
        "unchanged": ((1000, 2000), (1, 2)),
    }
    late_sync = {"synced_at": "2025-12-05"}
    rows = [ad_day("untouched", "2025-05-01", 1000, 2000)]
    rows += [ad_day("lowered", "2025-04-02", 9, **late_sync)]
    for name, (initial, late) in initial_and_late_amounts.items():
        rows += [
            ad_day(name, "2025-05-01", *initial),
            ad_day(name, "2025-04-01", *late, **late_sync),
        ]
    data = tables(ad_daily=rows)

    def refresh():
        return jobs.refresh_winners_incrementally(spark, data, output_dir=output_dir)

    with stopping_at("winner_levels", write=2):
        refresh()
    assert dict(values(refresh(), "ad_name", "change")) == {
        name: name for name in initial_and_late_amounts
    }
    assert refresh().isEmpty()
    levels_df = Warehouse(spark, output_dir).read("winner_levels")
    assert_same_rows(
        levels_df.collect(), jobs.highest_winner_level(spark, data).collect()
    )


def test_incremental_refresh_includes_ads_launched_since_last_run(
    spark, tables, output_dir
):
    data = tables(
        ad_daily=[ad_day("a", "2025-05-01", 1000, 1600, ad_created_time="2026-01-01")]
    )

    def refresh(today):
        run_settings = DEFAULTS.updated({"today": today})
        return values(
            jobs.refresh_winners_incrementally(spark, data, run_settings, output_dir),
            "change",
        )

    assert refresh(date(2025, 12, 31)) == []
    assert refresh(date(2026, 1, 1)) == ["new_winner"]
    assert refresh(date(2026, 1, 2)) == []
    with pytest.raises(ValueError, match="cannot go back"):
        refresh(date(2026, 1, 1))


AMOUNT_STRATEGY = st.sampled_from(
    [-800, 0, 500, 800, 1000, 1600, 4000, 8000, 32000]
).map(Decimal)
AD_HISTORY_STRATEGY = st.lists(
    st.tuples(st.integers(0, 5), AMOUNT_STRATEGY, AMOUNT_STRATEGY),
    min_size=1,
    max_size=8,
)


@settings(max_examples=4, deadline=None, database=None, derandomize=True)
@given(st.lists(AD_HISTORY_STRATEGY, min_size=25, max_size=25))
def test_highest_levels_match_reference_implementation(spark, ad_histories):
    start_date = date(2025, 1, 1)
    rows = []
    expected = {}
    for index, history in enumerate(ad_histories):
        rows += [
            (str(index), start_date + timedelta(day), *amounts, 1)
            for day, *amounts in history
        ]
        max_level = 0
        for as_of_day in range(6):
            spend = sum(
                daily_spend for day, daily_spend, _ in history if day <= as_of_day
            )
            revenue = sum(
                daily_revenue for day, _, daily_revenue in history if day <= as_of_day
            )
            level = sum(spend >= threshold for threshold in (1000, 5000, 20000))
            if level > max_level and 10 * revenue >= 16 * spend:
                max_level, expected[index] = level, (
                    str(index),
                    level,
                    start_date + timedelta(as_of_day),
                    spend,
                )
    schema = "ad_name string, date date, spend decimal(18,6), revenue decimal(18,6), purchases long"
    actual_df = get_highest_levels(spark.createDataFrame(rows, schema), WinnerRules())
    columns = ("ad_name", "level_num", "achieved_date", "spend_at_level")
    assert_same_rows(values(actual_df, *columns), expected.values())
