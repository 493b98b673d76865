"""Tests for the ad, ad set and campaign hierarchy and brief lineage, with hand-computed results."""

import pytest

from adwinnow.plans.lineage import jobs as lineage
from adwinnow.plans.modelling.jobs import (
    build_hierarchy_history,
    build_performance_daily,
)
from adwinnow.plans.quality.jobs import hierarchy_orphans
from adwinnow.sources.warehouse import Warehouse
from tests.support import assert_rows
from tests.tables import ad_day, write_tables

DAY = "2025-03-01"
OLDER_SYNC = {"synced_at": "2025-01-01"}


@pytest.fixture(scope="module")
def entities(tmp_path_factory):
    """Ad 1 has a full hierarchy. Ads 2, 3 and 01 lack a campaign, ad set and ad respectively."""
    metrics = {"purchases": 2, "clicks": 5, "impressions": 100}
    return write_tables(
        tmp_path_factory.mktemp("entities"),
        campaigns=[
            *[{"campaign_id": "c", "campaign": "Brand"}] * 2,
            {"campaign_id": "c", "campaign": "Old brand", **OLDER_SYNC},
        ],
        adsets=[
            {
                "adset_id": "s",
                "adset_name": "Broad",
                "campaign_id": "c",
                "status": "ARCHIVED",
            },
            {"adset_id": "lost", "campaign_id": "gone"},
        ],
        ads=[
            {"ad_id": "1", "ad_name": "listed", "adset_id": "s"},
            {"ad_id": "2", "adset_id": "lost"},
            {"ad_id": "3"},
            {"ad_id": "3", "adset_id": "s", **OLDER_SYNC},
        ],
        ad_daily=[
            ad_day("imported", DAY, 99, 99, **OLDER_SYNC),
            ad_day("imported", DAY, 10, 30, **metrics),
            ad_day("imported", DAY, 10, None),
            *(
                ad_day("x", DAY, 0, 1, ad_id=ad_id, adset_id="s")
                for ad_id in ("2", "3", "01")
            ),
            ad_day("undated", None, 4, ad_id="2"),
            ad_day("unidentified", DAY, 8, ad_id=""),
        ],
    )


def test_daily_performance_joins_current_metrics_to_latest_entities(
    spark, entities, output_dir
):
    assert_rows(
        build_performance_daily(spark, entities, output_dir),
        "ad_id ad_name adset_id campaign_id campaign_name account_id spend ctr cpa roas",
        ("1", "listed", "s", "c", "Brand", "007", 10, 0.05, 5, 3),
        ("2", None, "lost", "gone", None, None, 0, None, None, None),
        *((ad_id, *[None] * 5, 0, None, None, None) for ad_id in ("3", "01")),
    )
    unkeyed_df = Warehouse(spark, output_dir).table("unkeyed_import_rows").read()
    assert_rows(unkeyed_df, "ad_name spend", ("undated", 4), ("unidentified", 8))


def test_orphans_report_first_missing_hierarchy_level(spark, entities):
    assert_rows(
        hierarchy_orphans(spark, entities),
        "ad_id broken_at missing_id row_count spend first_date last_date",
        ("2", "campaign", "gone", 2, 4, DAY, DAY),
        ("3", "adset", None, 1, 0, DAY, DAY),
        ("01", "ad", "01", 1, 0, DAY, DAY),
    )


def test_history_starts_new_version_when_ad_or_parent_changes(spark, tables):
    def make_snapshot(day, status="ACTIVE", **fields):
        return {"synced_at": f"2025-03-0{day}", "status": status, **fields}

    ad = {"ad_id": "1", "adset_id": "s"}
    adset = {"adset_id": "s", "campaign_id": "c"}
    data = tables(
        ads=[
            *[make_snapshot(2, **ad)] * 2,
            make_snapshot(4, **ad),
            make_snapshot(8, ad_id="1", adset_id="unknown"),
        ],
        adsets=[
            make_snapshot(3, daily_budget=50, **adset),
            make_snapshot(7, **adset),
            make_snapshot(9, **adset),
        ],
        campaigns=[
            make_snapshot(day, status, campaign_id="c", campaign="Brand")
            for day, status in ((1, "ACTIVE"), (5, "PAUSED"), (6, None), (7, "ACTIVE"))
        ],
    )
    assert_rows(
        build_hierarchy_history(spark, data),
        "version valid_from valid_to adset_id daily_budget campaign_name is_active",
        (1, "2025-03-02", "2025-03-03", "s", None, None, False),
        (2, "2025-03-03", "2025-03-05", "s", 50, "Brand", True),
        (3, "2025-03-05", "2025-03-07", "s", 50, "Brand", False),
        (4, "2025-03-07", "2025-03-08", "s", None, "Brand", True),
        (5, "2025-03-08", None, "unknown", None, None, False),
    )


@pytest.fixture(scope="module")
def briefs(tmp_path_factory):
    metrics_by_name = {
        "B100 - a - IT - B100": (1, None),
        "B101 - a - IT - B100": (10, 1),
        "B102 - a - IT - B101": (1000, 1600),
        "B102 - b - IT - B999": (None, None),
        "B200 - a - IT - B050": (2, 2),
        "B300 - a - IT - B301": (4, 4),
        "B301 - a - IT - B300": (4, 4),
        "B10 - a - IT - B100": (8, 8),
    }
    rows = [ad_day(name, DAY, *metrics) for name, metrics in metrics_by_name.items()]
    return write_tables(tmp_path_factory.mktemp("briefs"), ad_daily=rows)


def test_brief_lineage_uses_lowest_parent_id(spark, briefs):
    assert_rows(
        lineage.brief_lineage(spark, briefs),
        "brief parent_brief root_brief depth in_loop",
        ("B100", None, "B100", 0, False),
        ("B101", "B100", "B100", 1, False),
        ("B102", "B101", "B100", 2, False),
        ("B200", "B050", "B050", 1, False),
        ("B300", "B301", None, None, True),
        ("B301", "B300", None, None, True),
    )


def test_family_performance_counts_each_descendant_once(spark, briefs):
    assert_rows(
        lineage.brief_family_performance(spark, briefs),
        "brief descendants generations own_spend family_spend family_revenue family_winners",
        ("B100", 2, 2, 1, 1011, 1601, 1),
        ("B101", 1, 1, 10, 1010, 1601, 1),
        ("B102", 0, 0, 1000, 1000, 1600, 1),
        ("B200", 0, 0, 2, 2, 2, 0),
    )


def test_names_are_grouped_transitively_by_ad_id_and_thumbnail(spark, tables):
    links = zip("bcade", ["1", "1", "2", "t", ""], [None, "t", "\xa0t ", " ", ""])
    rows = [
        ad_day(name, DAY, 1, ad_id=ad, creative_thumbnail_url=url)
        for name, ad, url in links
    ]
    assert_rows(
        lineage.creative_identity_groups(spark, tables(ad_daily=rows)),
        "ad_name group_name group_size group_spend group_revenue",
        *((name, "a", 3, 3, None) for name in "abc"),
        *((name, name, 1, 1, None) for name in "de"),
    )
