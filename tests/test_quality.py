"""Tests for source data quality checks and alert history audits, using hand-computed results."""

from datetime import date

from adwinnow.plans.quality import jobs
from adwinnow.sources.warehouse import Warehouse
from tests.support import assert_rows, values
from tests.tables import ad_day, entries, make_winner_row

VALID_AD_NAME = (
    "B101 - Hook - IT - B090 - Sleep - Video - Kim - NA - Sam - WK 53 - Aware"
)
DAY = "2025-03-01"


def test_validation_quarantines_records_with_any_invalid_field(
    spark, tables, output_dir
):
    valid_record = {
        "ad_id": "1",
        "ad_name": "a",
        "date_start": DAY,
        "spend": "0",
        "actions": [],
    }
    # These invalid values are synthetic.
    bad_fields = {
        "ad_id": "",
        "date_start": "2025-02-30",
        "spend": None,
        "clicks": "-1",
    }
    bad_arrays = {
        "actions": entries("a=1, b=1.0"),
        "action_values": [*entries("a=1.5"), None],
    }
    data_dir = tables(
        insights=[valid_record, valid_record | bad_fields, valid_record | bad_arrays]
    )
    assert_rows(
        jobs.validate_insight_records(spark, data_dir, output_dir),
        "ingest_seq field position problem raw_value",
        (2, "ad_id", 0, "missing", ""),
        (2, "date_start", 0, "unreadable", "2025-02-30"),
        (2, "spend", 0, "missing", None),
        (2, "clicks", 0, "negative", "-1"),
        (3, "actions", 1, "bad_entry", "1.0"),
        (3, "action_values", 1, "bad_entry", None),
    )
    get_table = Warehouse(spark, output_dir).table
    assert_rows(get_table("clean_insights").read(), "ingest_seq spend", (1, "0"))
    assert_rows(
        get_table("quarantined_insights").read(),
        "ingest_seq ad_name",
        (2, "a"),
        (3, "a"),
    )


def test_import_report_counts_each_issue_type(spark, tables):
    on_time = {"synced_at": "2025-03-02T23:59:59"}
    rows = [
        *[ad_day("a", DAY, 1, **on_time)] * 3,
        ad_day("a", DAY, None, 1, **on_time),
        ad_day("a", DAY, 1, -1, synced_at="2025-03-03"),
        *[ad_day(" ", DAY, ad_id="", clicks=2, impressions=1, **on_time)] * 2,
        ad_day("", None, clicks=2, ad_created_time="junk"),
    ]
    assert_rows(
        jobs.import_quality_report(spark, tables(ad_daily=rows)),
        """month_start row_count no_ad_id no_ad_name exact_repeats surplus_rows late_rows
        negative_money clicks_over_impressions dropped_rows""",
        (DAY, 7, 2, 0, 3, 4, 1, 1, 2, 0),
        (None, 1, 0, 1, 0, 0, 0, 0, 0, 1),
    )


def test_reconciliation_compares_only_days_present_in_both_sources(spark, tables):
    primary = [ad_day("a", DAY, 5, ad_id=ad_id) for ad_id in ("cent", "more", "1")]
    primary += [
        ad_day("a", DAY, 99, ad_id="cent", synced_at=DAY),
        ad_day("a", "2025-03-02", 1),
    ]
    spend_by_ad = {"cent": "5.01", "more": "5.010001", "01": "5"}
    fallback = [
        {
            "ad_id": ad_id,
            "day": DAY,
            "amount_spent": spend,
            "purchases_conversion_value": "0",
        }
        for ad_id, spend in spend_by_ad.items()
    ]
    assert_rows(
        jobs.reconcile_sources(spark, tables(ad_daily=primary, raw_extract=fallback)),
        "ad_id primary_spend fallback_spend verdict",
        ("cent", 5, 5.01, "match"),
        ("more", 5, 5.010001, "differs"),
        ("1", 5, None, "primary_only"),
        ("01", None, 5, "fallback_only"),
    )


def test_naming_audit_returns_one_row_per_name_and_violation(spark, tables):
    bad_week_name = VALID_AD_NAME.replace("WK 53", "WK54")
    legacy_name = "_".join("abcdefghijklmn")
    names = [
        VALID_AD_NAME,
        legacy_name,
        None,
        bad_week_name,
        bad_week_name,
        "b101 - é ",
        f"_{legacy_name}",
    ]
    assert_rows(
        jobs.naming_convention_audit(
            spark, tables(ad_daily=[ad_day(n, DAY, 2) for n in names])
        ),
        "ad_name problem row_count spend",
        (bad_week_name, "bad_week", 2, 4),
        (f"_{legacy_name}", "empty_token", 1, 2),
        *(
            ("b101 - é ", problem, 1, 2)
            for problem in ("too_few_tokens", "padded", "lower_case_brief", "non_ascii")
        ),
    )


def test_winner_audit_compares_reported_and_current_levels(spark, tables):
    history = [
        make_winner_row("a", "Level 1", bonus=25, achieved_date=DAY),
        make_winner_row("a", "Level 1 Winner", bonus=25),
        make_winner_row("a", "Level 2 Winner", bonus=50),
        make_winner_row("a", "Level 3"),
        make_winner_row("a", "level 1"),
        make_winner_row("gone", "Level 1"),
        make_winner_row(None, "Level 1"),
    ]
    data_dir = tables(ad_daily=[ad_day("a", DAY, 5000, 8000)], reported_winners=history)
    assert_rows(
        jobs.reported_winner_audit(spark, data_dir),
        """ad_name reported_level times_reported bonus_reported first_achieved_date current_level
        verdict""",
        ("a", 1, 2, 50, DAY, 2, "repeated"),
        ("a", 2, 1, 50, None, 2, "ok"),
        ("a", 3, 1, None, None, 2, "unsupported"),
        ("a", 0, 1, None, None, 2, "bad_label"),
        ("gone", 1, 1, None, None, 0, "unknown_name"),
        (None, 1, 1, None, None, 0, "unknown_name"),
    )


def test_cost_valued_revenue_supports_default_and_custom_date_ranges(spark, tables):
    purchase_fields = {
        "actions": entries("purchase=2"),
        "cost_per_action_type": entries("purchase=5"),
    }
    insights = [
        {"ad_id": "1", "date_start": "2025-02-28", **purchase_fields},
        {
            "ad_id": "2",
            "date_start": DAY,
            "action_values": entries("purchase=30"),
            **purchase_fields,
        },
        {"ad_id": "3", "date_start": "2025-12-31", **purchase_fields},
    ]
    data_dir = tables(insights=insights, ad_accounts=[{}])
    columns = "records records_at_cost revenue revenue_at_cost share_at_cost"
    assert_rows(jobs.cost_valued_revenue(spark, data_dir), columns, (1, 1, 10, 10, 1))
    date_range = {"first_day": date(2025, 2, 28), "last_day": date(2025, 3, 1)}
    assert_rows(
        jobs.cost_valued_revenue(spark, data_dir, **date_range),
        columns,
        (2, 1, 40, 10, 0.25),
    )


def test_incomplete_days_count_ads_with_gaps_unless_paused(spark, tables):
    days_by_ad = {
        "steady": (1, 2, 3, 5),
        "skipped": (1, 5),
        "paused": (1, 5),
        "new": (5,),
        "ended": (1,),
    }
    rows = [
        ad_day("a", f"2025-03-0{day}", ad_id=ad_id)
        for ad_id, days in days_by_ad.items()
        for day in days
    ]
    ads = [{"ad_id": "paused", "status": "PAUSED", "synced_at": "2025-03-03T23:00"}]
    assert_rows(
        jobs.partly_delivered_days(spark, tables(ad_daily=rows, ads=ads)),
        "date ads_present ads_missing missing_share",
        ("2025-03-02", 1, 2, 2 / 3),
        ("2025-03-03", 1, 1, 0.5),
    )


def test_detects_winner_levels_inflated_by_duplicates(spark, tables):
    rows = [
        *[ad_day("doubled", DAY, 600, 1200, ad_id="1")] * 2,
        ad_day("restated", DAY, 4000, 8000, ad_id="2"),
        ad_day("restated", DAY, 4100, 8000, ad_id="2", synced_at="2025-06-02"),
        *[ad_day("without id", DAY, 600, 1200, ad_id=None)] * 2,
    ]
    inflated_df = jobs.repeat_inflated_winners(spark, tables(ad_daily=rows))
    assert sorted(
        values(inflated_df, "ad_name", "counted_bonus", "deduplicated_bonus")
    ) == [
        ("doubled", 25, 0),
        ("restated", 50, 25),
    ]
