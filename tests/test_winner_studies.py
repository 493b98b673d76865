"""Tests for winner totals, profiles, rankings and analyses, using hand-computed results."""

import pytest

from adwinnow.plans.modelling.jobs import build_ad_fact
from adwinnow.plans.winners import jobs
from tests.support import assert_rows
from tests.tables import ad_day, write_tables

SLEEP_AD_NAME = (
    "B101 - Hook - IT - B090 - Sleep - Video - Kim - NA - Sam - WK12 - Aware - THS"
)
DAY = "2025-03-01"


@pytest.fixture(scope="module")
def career(tmp_path_factory):
    """Data for a creative that qualifies, lapses, requalifies, skips a level and has a refund."""
    rows = [
        ad_day("a", None, 100),
        *(
            ad_day("a", "2025-01-01", 450, 800, purchases=1, ad_id=ad_id)
            for ad_id in "12"
        ),
        ad_day("a", "2025-01-02", 1),
        ad_day("a", "2025-01-05", 999, 2400),
        ad_day("a", "2025-02-01", 18000, 36000, purchases=8),
        ad_day("a", "2025-02-02", 5000, -10000),
        ad_day(None, "2025-01-01", 1000, 9000),
    ]
    return write_tables(tmp_path_factory.mktemp("career"), ad_daily=rows)


def test_running_totals_sort_null_dates_first_and_ignore_null_metrics(spark, career):
    assert_rows(
        jobs.running_totals(spark, career),
        "ad_name date revenue lifetime_spend lifetime_revenue lifetime_conversions",
        ("a", None, None, 100, None, None),
        ("a", "2025-01-01", 1600, 1000, 1600, 2),
        ("a", "2025-01-02", None, 1001, 1600, 2),
        ("a", "2025-01-05", 2400, 2000, 4000, 2),
        ("a", "2025-02-01", 36000, 20000, 40000, 10),
        ("a", "2025-02-02", -10000, 25000, 30000, 10),
        (None, "2025-01-01", 9000, 1000, 9000, None),
    )


def test_lifetime_roas_uses_peak_totals_from_different_days(spark, career):
    totals_df = jobs.lifetime_totals(spark, career)
    assert_rows(totals_df, "*", ("a", 25000, 40000, 10, 1.6, 25000, 30000))


def test_creative_can_requalify_for_lapsed_level(spark, career):
    assert_rows(
        jobs.qualifying_days(spark, career),
        "achieved_date level_num roas_at_level",
        ("2025-01-01", 1, 1.6),
        ("2025-01-05", 1, 2),
        ("2025-02-01", 3, 2),
    )


def test_skipped_level_has_no_milestone(spark, career):
    assert_rows(
        jobs.winner_milestones(spark, career),
        "*",
        ("a", 1, "Level 1 Winner", "2025-01-01", 1000, 1600, 2, 1.6),
        ("a", 3, "Level 3 Winner", "2025-02-01", 20000, 40000, 10, 2),
    )


def test_sweep_finds_qualifying_day_per_threshold_pair(spark, career):
    threshold_grid = {"min_spends": [1000, 2500], "min_roas_percents": [160, 201]}
    assert_rows(
        jobs.winner_threshold_sweep(spark, career, **threshold_grid),
        "*",
        (1000, 160, 1, 1000, 24000, 28400, 28400 / 24000),
        (2500, 160, 1, 20000, 5000, -10000, -2),
        (1000, 201, 0, 0, 0, 0, None),
        (2500, 201, 0, 0, 0, 0, None),
    )


@pytest.fixture(scope="module")
def linked(tmp_path_factory):
    rows = [
        ad_day(
            SLEEP_AD_NAME, "2025-01-01", ad_id=None, link_url="https://zoo.example "
        ),
        ad_day(
            SLEEP_AD_NAME,
            "2025-01-02",
            ad_id="9",
            campaign_id="c",
            link_url=" https://social.example",
        ),
        ad_day(
            SLEEP_AD_NAME,
            "2025-01-03",
            ad_id="1",
            link_url="https://social.example.test/1",
        ),
        ad_day(
            SLEEP_AD_NAME,
            None,
            link_url="HTTPS://www.social.example/2",
            creative_thumbnail_url="own",
        ),
        ad_day("borrows", None, link_url=" "),
        ad_day("unknown", None),
        ad_day(None, DAY, link_url="https://social.example/3"),
    ]
    urls = {
        "creative_facebook_url": "https://www.social.example/4",
        "creative_thumbnail_url": "t",
    }
    lookup_rows = [{"ad_name": name, **urls} for name in (SLEEP_AD_NAME, "borrows")]
    return write_tables(
        tmp_path_factory.mktemp("linked"), ad_daily=rows, raw_extract=lookup_rows
    )


def test_profile_uses_first_ad_and_lexicographic_max_urls(spark, linked):
    profiles_df = jobs.ad_profile(spark, linked)
    assert_rows(
        profiles_df,
        "ad_name ad_id campaign_id date ad_creative_link platform_url",
        (
            SLEEP_AD_NAME,
            "9",
            "c",
            "2025-01-03",
            "https://zoo.example ",
            "https://social.example.test/1",
        ),
        ("borrows", "1", None, None, " ", "https://www.social.example/4"),
        ("unknown", "1", None, None, None, None),
        (None, "1", None, DAY, None, None),
    )
    assert_rows(
        profiles_df.filter("hook IS NOT NULL"),
        "creative_type iteration_netnew editor copywriter angle product brief_number",
        ("B", "IT", "B", "Kim", "Sleep", "THS", "B101"),
    )


@pytest.mark.parametrize("is_stored", [False, True])
def test_scorecard_uses_lexicographic_max_of_repaired_urls(
    spark, linked, output_dir, is_stored
):
    if is_stored:
        build_ad_fact(spark, linked, output_dir=output_dir)
    assert_rows(
        jobs.winner_scorecard(spark, linked, output_dir=output_dir),
        "ad_name creative_thumbnail_url_fixed creative_facebook_url_fixed",
        (SLEEP_AD_NAME, "t", "https://zoo.example"),
        ("borrows", "t", "https://www.social.example/4"),
        ("unknown", None, None),
        (None, None, "https://social.example/3"),
    )


@pytest.fixture(scope="module")
def months(tmp_path_factory):
    metrics_by_day = {
        "2025-01-31": {"b": (100, 5), "a": (100, 5), None: (100, 5), "c": (100, None)},
        "2025-02-01": {None: (100, 9), "b": (100, 1), "cheap": ("99.99", 99)},
        "2025-03-01": {"a": (100, 0)},
        None: {"c": (100, -1)},
    }
    rows = [
        ad_day(name, day, *metrics)
        for day, ads in metrics_by_day.items()
        for name, metrics in ads.items()
    ]
    return write_tables(tmp_path_factory.mktemp("months"), ad_daily=rows)


def test_revenue_ranking_breaks_ties_by_name_with_nulls_last(spark, months):
    assert_rows(
        jobs.monthly_revenue_ranking(spark, months),
        "month_year revenue_rank ad_name",
        *(
            ("2025-01", *rank_and_name)
            for rank_and_name in enumerate(["a", "b", None, "c"], start=1)
        ),
        ("2025-02", 1, None),
        ("2025-02", 2, "b"),
        ("2025-03", 1, "a"),
        (None, 1, "c"),
    )


def test_top_rank_in_null_month_is_counted_but_not_listed(spark, months):
    assert_rows(
        jobs.top_performer_months(spark, months),
        "*",
        ("a", 1, "2025-01, 2025-03", 2, 1),
        ("b", 0, None, 2, 2),
        ("c", 1, None, 2, 1),
    )


def test_bonus_is_paid_only_for_highest_level(spark, tables):
    rows = [
        ad_day("h cppn", "2025-02-01", 1000, 2000),
        ad_day("h cppn", "2025-03-31", 4000, 8000),
        ad_day("h2 cppn", DAY, 1000, 1600),
        ad_day("x", None, 20000, 40000),
    ]
    assert_rows(
        jobs.bonus_payouts(spark, tables(ad_daily=rows)),
        "*",
        (DAY, "strategist_3", "H", 1, 1, 0, 75, 6000, 11600),
        (None, None, None, 0, 0, 1, 150, 20000, 40000),
    )


def test_watchlist_classifies_active_creatives(spark, tables):
    recent_metrics = {
        "fading": (10, "15.99"),
        "close": (800, 1280),
        "testing": ("799.99", 9000),
    }
    recent_metrics |= {"holding": (20000, 32000), "stopped": (0, 5)}
    rows = [
        ad_day(name, "2025-12-18", *metrics) for name, metrics in recent_metrics.items()
    ]
    rows += [ad_day(name, "2025-12-17", 4500, 9000) for name in ("fading", "stopped")]
    assert_rows(
        jobs.winner_watchlist(spark, tables(ad_daily=rows)),
        "ad_name level_num recent_spend spend_to_next advice",
        ("fading", 1, 10, 490, "fading"),
        ("close", 0, 800, 200, "close"),
        ("testing", 0, 799.99, 200.01, "testing"),
        ("holding", 3, 20000, None, "holding"),
    )


def test_hit_rates_count_distinct_ad_names(spark, tables):
    rows = [
        *[ad_day(SLEEP_AD_NAME, DAY, 500, 800)] * 2,
        ad_day(f"{SLEEP_AD_NAME}!", DAY, 600),
        ad_day("x", DAY),
    ]
    hit_rates_df = jobs.taxonomy_hit_rates(spark, tables(ad_daily=rows))
    assert_rows(
        hit_rates_df.filter("dimension IN ('angle', 'iteration_x_netnew')"),
        "dimension value name_count winners hit_rate roas",
        ("angle", "Sleep", 2, 1, 0.5, 1),
        ("angle", None, 1, 0, 0, None),
        ("iteration_x_netnew", "IT", 2, 1, 0.5, 1),
        ("iteration_x_netnew", "NN", 1, 0, 0, None),
    )


def test_days_to_win_are_measured_from_first_non_null_date(spark, tables):
    wins = {"six days": ("2025-03-07", 1000), "a week": ("2025-03-08", 1000)}
    wins |= {"a month": ("2025-03-31", 20000), "undated": (None, 1000)}
    rows = [ad_day(name, day, spend, 2 * spend) for name, (day, spend) in wins.items()]
    rows += [ad_day(name, DAY, 7) for name in (*wins, "never")]
    rows += [ad_day("later", "2025-04-30"), ad_day("not launched", None, 1000, 2000)]
    assert_rows(
        jobs.launch_cohort_outcomes(spark, tables(ad_daily=rows)),
        "*",
        (DAY, 5, 4, 2, 3, 1, 6.5, 7),
        ("2025-04-01", 1, 0, 0, 0, 0, None, 0),
    )


def test_merging_name_variants_can_raise_or_lower_level(spark, tables):
    metrics_by_name = {
        "Up  Ad": (500, 800),
        " up\tad - Copy 2 - copy": (500, 800),
        "É": (1, 1),
    }
    metrics_by_name |= {
        "down": (1000, 1600),
        "DOWN": (1, 0),
        "down - copy x": (1, 1),
        "é": (1, 1),
    }
    rows = [ad_day(name, DAY, *metrics) for name, metrics in metrics_by_name.items()]
    assert_rows(
        jobs.name_variant_winners(spark, tables(ad_daily=rows)),
        "*",
        ("up ad", 2, 0, 1, DAY, 1000),
        ("down", 2, 1, 0, None, 1001),
    )
