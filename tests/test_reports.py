"""Tests for dashboard totals, ratios and trends, using hand-computed results."""

import math
from pathlib import Path

from adwinnow.plans.planning.jobs import reallocate_budgets, spend_response_curves
from adwinnow.plans.reports import jobs
from tests.support import assert_rows
from tests.tables import ad_day

SLEEP_AD_NAME = (
    "B101 - Hook - IT - B090 - Sleep - Video - Kim - NA - Sam - WK12 - Aware - THS"
)
PAIN_AD_NAME = "77_img_x_Night_y_Pain"


def test_period_kpis_aggregate_by_day_sunday_based_week_and_month(
    spark, tables, output_dir
):
    rows = [
        ad_day("a", "2025-03-01", 10, 30, purchases=2, clicks=5, impressions=100),
        ad_day("a", "2025-03-02", 30, 10, purchases=0, clicks=15, impressions=900),
        ad_day("a", None, 0),
        ad_day("not launched", "2025-03-02", 99, ad_created_time="2026-01-01"),
    ]
    saturday_kpis = (10, 0.05, 2, 5, 3, 0.4)
    sunday_kpis = (30, 15 / 900, 2, None, 1 / 3, 0)
    assert_rows(
        jobs.campaign_period_kpis(spark, tables(ad_daily=rows), output_dir=output_dir),
        "grain period_start spend ctr cpc cpa roas conversion_rate",
        ("day", "2025-03-01", *saturday_kpis),
        ("day", "2025-03-02", *sunday_kpis),
        ("week", "2025-02-23", *saturday_kpis),
        ("week", "2025-03-02", *sunday_kpis),
        ("month", "2025-03-01", 40, 0.02, 2, 20, 1, 0.1),
        *((grain, None, 0, *[None] * 5) for grain in ("day", "week", "month")),
    )
    partition_dirs = {
        path.name for path in Path(output_dir).glob("campaign_period_kpis/*/grain=*")
    }
    assert partition_dirs == {"grain=day", "grain=week", "grain=month"}


def test_breakdown_groups_by_hierarchy_campaign_and_name_attributes(spark, tables):
    rows = [
        ad_day(SLEEP_AD_NAME, "2025-03-03", 10, 30, campaign_name="US>Scale"),
        ad_day(
            f"{SLEEP_AD_NAME} - Copy",
            "2025-03-08",
            10,
            10,
            campaign_name="EU-Scale-Video",
        ),
        ad_day(SLEEP_AD_NAME, "2025-03-09", 1, 1, campaign_name="US>Scale"),
        ad_day(None, "2025-03-09", 5, campaign_name="Brand", account_id="7"),
    ]
    assert_rows(
        jobs.performance_breakdown(spark, tables(ad_daily=rows)),
        "period_start account_id campaign_type angle spend roas",
        ("2025-03-02", "007", "Scale", "Sleep", 20, 2),
        ("2025-03-09", "007", "Scale", "Sleep", 1, 1),
        ("2025-03-09", "7", None, None, 5, None),
    )


def test_taxonomy_kpis_preserve_whitespace_and_do_not_count_null_names(spark, tables):
    rows = [
        *[ad_day(SLEEP_AD_NAME, "2025-03-31", 1, campaign_name="US>Scale>Video")] * 2,
        ad_day(SLEEP_AD_NAME, "2025-03-01", 4, campaign_name="US>Scale> Video"),
        ad_day(None, "2025-04-01", 8),
    ]
    assert_rows(
        jobs.taxonomy_monthly_kpis(spark, tables(ad_daily=rows)),
        "month_start campaign_type campaign_format product iteration_x_netnew name_count spend",
        ("2025-03-01", "Scale", "Video", "THS", "IT", 1, 2),
        ("2025-03-01", "Scale", " Video", "THS", "IT", 1, 4),
        ("2025-04-01", None, None, None, "NN", 0, 8),
    )


def test_rollup_depth_distinguishes_null_ids_from_subtotals(spark, tables):
    rows = [
        ad_day("a", None, 30, campaign_id="c", adset_id="s"),
        ad_day("a", None, 10, campaign_id="c", adset_id="s", ad_id=None),
        ad_day("a", None, 0),
    ]
    assert_rows(
        jobs.hierarchy_rollup(spark, tables(ad_daily=rows)),
        "depth account_id campaign_id adset_id ad_id spend share_of_parent",
        (0, None, None, None, None, 40, None),
        (1, "007", None, None, None, 40, 1),
        (2, "007", "c", None, None, 40, 1),
        (2, "007", None, None, None, 0, 0),
        (3, "007", "c", "s", None, 40, 1),
        (3, "007", None, None, None, 0, None),
        (4, "007", "c", "s", "1", 30, 0.75),
        (4, "007", "c", "s", None, 10, 0.25),
        (4, "007", None, None, "1", 0, None),
    )


def test_funnel_rates_are_not_capped_and_play_time_is_weighted(spark, tables):
    video_metrics = {
        "impressions": 100,
        "three_second_video_plays": 40,
        "videoplaysat100": 10,
    }
    conversion_metrics = {
        "link_clicks": 4,
        "add_to_cart": 6,
        "initiate_checkout": 0,
        "purchases": 1,
    }
    plays = [(2.0, 30), (6.0, 10), (math.inf, 5), (math.nan, 5), (99.0, 0)]
    rows = [
        ad_day("a", None, average_play_time=seconds, video_plays=n)
        for seconds, n in plays
    ]
    rows += [
        ad_day("a", None, **video_metrics, **conversion_metrics),
        ad_day(None, None),
    ]
    assert_rows(
        jobs.creative_funnel(spark, tables(ad_daily=rows)),
        """ad_name hook_rate hold_rate link_ctr cart_rate checkout_rate purchase_rate
        mean_play_seconds""",
        ("a", 0.4, 0.25, 0.04, 1.5, 0, None, 3),
        (None,) * 8,
    )


def test_top_ads_require_min_spend_but_revenue_share_includes_low_spend_ads(
    spark, tables
):
    metrics_by_name = {
        "b": (100, 200),
        "a": (200, 200),
        "c": (100, 100),
        "d": (100, 50),
    }
    metrics_by_name |= {
        "cheap": ("99.99", 450),
        "no revenue": (900, None),
        None: (900, 900),
    }
    rows = [
        ad_day(name, "2025-03-09", *metrics, campaign_id="c")
        for name, metrics in metrics_by_name.items()
    ]
    assert_rows(
        jobs.top_ads_per_campaign(spark, tables(ad_daily=rows)),
        "month_start place ad_name roas revenue_share",
        ("2025-03-01", 1, "a", 1, 0.2),
        ("2025-03-01", 2, "b", 2, 0.2),
        ("2025-03-01", 3, "c", 1, 0.1),
    )


def test_spend_tier_uses_cumulative_share_of_preceding_names(spark, tables):
    spend_by_name = {"top": 80, "b": 5, "a": 5, "second": 10, "idle": 0, None: 500}
    rows = [ad_day(name, None, spend) for name, spend in spend_by_name.items()]
    assert_rows(
        jobs.spend_concentration(spark, tables(ad_daily=rows)),
        "spend_rank ad_name revenue cumulative_spend_share cumulative_revenue_share tier",
        (1, "top", 0, 0.8, None, "head"),
        (2, "second", 0, 0.9, None, "middle"),
        (3, "a", 0, 0.95, None, "middle"),
        (4, "b", 0, 1, None, "tail"),
    )


def test_rolling_windows_use_calendar_days(spark, tables):
    metrics_by_day = {1: (1, 4), 7: (2, None), 8: (4, 12), 15: (8, 8)}
    rows = [
        ad_day("a", f"2025-03-{day:02}", *metrics)
        for day, metrics in metrics_by_day.items()
    ]
    assert_rows(
        jobs.rolling_ad_kpis(spark, tables(ad_daily=[*rows, ad_day("a", None, 99)])),
        "date active_days_7d spend_7d roas_7d prior_spend_7d prior_roas_7d",
        ("2025-03-01", 1, 1, 4, None, None),
        ("2025-03-07", 2, 3, 4 / 3, None, None),
        ("2025-03-08", 2, 6, 2, 1, 4),
        ("2025-03-15", 1, 8, 1, 6, 2),
    )


def test_fatigue_curve_preserves_ad_age_when_angle_changes(spark, tables):
    def make_row(name, day, clicks, ad_id="1"):
        return ad_day(
            name, f"2025-03-{day:02}", clicks=clicks, impressions=100, ad_id=ad_id
        )

    rows = [
        make_row(SLEEP_AD_NAME, 1, 6),
        make_row(SLEEP_AD_NAME, 7, 4),
        make_row(SLEEP_AD_NAME, 8, 1),
        make_row(PAIN_AD_NAME, 15, 3),
    ]
    rows += [
        make_row(SLEEP_AD_NAME, 20, 2, ad_id="2"),
        make_row(SLEEP_AD_NAME, 20, 99, ad_id=""),
    ]
    assert_rows(
        jobs.creative_fatigue_curve(spark, tables(ad_daily=rows)),
        "angle age_week ad_count ctr ctr_index",
        ("Sleep", 0, 2, 0.04, 1),
        ("Sleep", 1, 1, 0.01, 0.25),
        ("Pain", 2, 1, 0.03, None),
    )


def test_anomalies_require_5x_deviation_from_median_and_seven_days_of_history(
    spark, tables
):
    spends_by_campaign = {
        "spiky": [10, 10, 10, 10, 20, 20, 900, 50, 3],
        "nearly": [*[10] * 7, "49.999999", "2.000001"],
        "idle": [*[0] * 7, 100],
    }
    rows = [
        ad_day("a", f"2025-03-{day:02}", spend, campaign_id=campaign)
        for campaign, daily_spends in spends_by_campaign.items()
        for day, spend in enumerate(daily_spends, start=1)
    ]
    rows.append(ad_day("a", "2025-04-01", 5000, campaign_id="nearly"))
    assert_rows(
        jobs.campaign_spend_anomalies(spark, tables(ad_daily=rows)),
        "campaign_id date history_days median_spend ratio kind",
        ("spiky", "2025-03-08", 7, 10, 5, "spike"),
        ("spiky", "2025-03-09", 8, 15, 0.2, "drop"),
    )


def test_pacing_uses_budget_as_of_each_day(spark, tables):
    budgets = [
        ("02T01:00", 7),
        ("02T23:59", 100),
        ("02T23:59", 100),
        ("06", None),
        ("09", 1),
    ]
    adsets = [
        {"adset_id": "s", "daily_budget": budget, "synced_at": f"2025-03-{ts}"}
        for ts, budget in budgets
    ]
    spends = [None, 100, "100.000001", 50, "49.999999", 5]
    rows = [
        ad_day("a", f"2025-03-0{day}", spend, adset_id="s")
        for day, spend in enumerate(spends, 1)
    ]
    assert_rows(
        jobs.adset_budget_pacing(spark, tables(ad_daily=rows, adsets=adsets)),
        "date spend daily_budget pacing",
        ("2025-03-01", 0, None, "no_snapshot"),
        ("2025-03-02", 100, 100, "on_pace"),
        ("2025-03-03", 100.000001, 100, "over"),
        ("2025-03-04", 50, 100, "on_pace"),
        ("2025-03-05", 49.999999, 100, "under"),
        ("2025-03-06", 5, None, "no_budget"),
    )


def test_budgets_are_allocated_by_revenue_within_floor_and_cap(spark, tables):
    metrics_by_account = {
        "shared": {
            "capped": (10, 900),
            "good": (100, 300),
            "fair": (100, 180),
            "idle": (100, 0),
        },
        "leftover": {"small": (10, 50), "refunded": (100, -5)},
    }
    rows = [
        ad_day("a", "2025-12-18", *metrics, account_id=account, adset_id=adset)
        for account, metrics_by_adset in metrics_by_account.items()
        for adset, metrics in metrics_by_adset.items()
    ]
    rows.append(
        ad_day("a", "2025-12-17", 999, 999, account_id="shared", adset_id="good")
    )
    assert_rows(
        reallocate_budgets(spark, tables(ad_daily=rows)),
        "adset_id new_budget",
        *{
            "capped": 20,
            "good": 150,
            "fair": 90,
            "idle": 50,
            "small": 20,
            "refunded": 50,
        }.items(),
    )


def test_marginal_roas_is_half_of_average_for_square_root_response(spark, tables):
    metrics_by_campaign = {
        "root": [(n * n, 7 * n) for n in range(1, 11)] + [(5, 0)],
        "short": [(n, n) for n in range(1, 10)],
        "flat": [(100 + n, 200) for n in range(10)],
    }
    rows = [
        ad_day("a", f"2025-03-{day:02}", *metrics, campaign_id=campaign)
        for campaign, daily_metrics in metrics_by_campaign.items()
        for day, metrics in enumerate(daily_metrics, start=1)
    ]
    assert_rows(
        spend_response_curves(spark, tables(ad_daily=rows)),
        "campaign_id day_count spend revenue elasticity intercept marginal_roas",
        ("root", 10, 385, 385, 0.5, math.log(7), 0.5),
    )
