"""Tests for the taxonomy, fact table and current ad-days, with hand-computed results."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from adwinnow import DEFAULTS
from adwinnow.operators.taxonomy import with_name_attributes
from adwinnow.plans.modelling import jobs
from adwinnow.plans.raw_layer.jobs import (
    conform_raw_extract,
    failover_raw_layer,
    upsert_restated_ad_days,
)
from adwinnow.sources.tables import (
    SchemaMismatchError,
    validate_table_schemas,
    read_table,
)
from adwinnow.sources.warehouse import Warehouse
from tests.support import (
    assert_matches_sql,
    assert_rows,
    assert_same_rows,
    collect_by_key,
    session_options,
    stopping_at,
    values,
)
from tests.tables import ad_day

JULY_SETTINGS = DEFAULTS.updated({"today": date(2025, 7, 1)})

# Each name's non-null attributes, in the order of NAME_FIELDS and then NAME_TAGS.
EXPECTED_ATTRIBUTES = {
    "B101 - HookA - IT - B090 - Sleep - Video - Kim - NA - Sam - WK12 - Aware - THS": (
        "B101|HookA|B090|Sleep|Kim|NA|WK12|Aware|IT|B|B|THS|2025-03-19"
    ),
    "77_img_x_Night_y_Pain_Kim_z_Ann_S1_M2_SS3_HT4_Diet": (
        "77|Pain|Kim|Night|Ann|S1|M2|SS3|HT4|Diet|NN|G|H|Pain"
    ),
    "b101 - welcome promotion": "b101 - welcome promotion|NN|E|B|IO|strategist_1",
    "B1234 - it - wk5": "B1234|it|NA|IT|B|B",
    "B200 - WK 0": "B200|WK 0|NA|NN|B|B|2024-12-25",
    "9_IT_jkk_cppn": "9|cppn|NN|strategist_3",
    None: "NN",
}


def parse_name_attributes(spark, tables, names, settings):
    data = tables(ad_daily=[{"ad_name": name} for name in names])
    names_df = read_table(spark, data, "ad_daily").select("ad_name")
    return collect_by_key(with_name_attributes(names_df, settings), "ad_name")


def test_parses_name_attributes(spark, tables):
    rows_by_name = parse_name_attributes(
        spark, tables, EXPECTED_ATTRIBUTES, JULY_SETTINGS
    )
    assert {
        name: "|".join(str(value) for value in row[1:] if value is not None)
        for name, row in rows_by_name.items()
    } == EXPECTED_ATTRIBUTES


def test_naming_rules_are_configurable(spark, tables):
    rules = {
        "editor": r"ed:(\w+)",
        "strategists": {"c++": "plus"},
        "new": {"delimiter": "|"},
    }
    settings = DEFAULTS.updated({"today": date(2030, 5, 5), "naming": rules})
    (row,) = parse_name_attributes(
        spark, tables, ["B123|C++|ed:kim|WK2"], settings
    ).values()
    assert (row.hook, row.editor, row.creativestrategist) == ("C++", "KIM", "plus")
    assert row.ad_launch_date == date(2030, 1, 8)


def test_fields_and_tags_have_one_row_per_name(spark, tables):
    data = tables(
        ad_daily=[{"ad_name": name} for name in [None, "", "B123 -  - nn - WK2"] * 2]
    )
    assert_rows(
        jobs.ad_name_fields(spark, data),
        "brief_number hook parent_brief_id na_col",
        *[(None, None, None, None), ("", None, None, None), ("B123", "", "WK2", "NA")],
    )
    assert_rows(
        jobs.ad_name_tags(spark, data),
        "iteration_x_netnew editor ad_launch_date",
        *[("NN", None, None), ("NN", None, None), ("NN", "B", "2025-01-08")],
    )


def test_campaign_tokens_preserve_spaces(spark, tables):
    expected = {
        ("US > Prospecting > Video", " Prospecting ", " Video", 1),
        ("US-Retarget-Static\t", "Retarget", "Static", 1),
        ("US-1>Scale", "Scale", None, 1),
        ("Brand", None, None, 1),
    }
    data = tables(ad_daily=[{"campaign": row[0]} for row in expected])
    assert set(jobs.campaign_taxonomy(spark, data).collect()) == expected


def test_launch_filter_and_calendar_columns(spark, tables):
    invalid_times = [
        "",
        "junk",
        "2025",
        "2025-07-02",
        "2025-07-01T20:00:00-0500",
        "2020-02-30",
    ]
    rows = [
        ad_day("a", "2025-01-04", ad_created_time="2025-03-01T23:30:00-08:00"),
        ad_day("a", "2025-01-05"),
        ad_day("b", "2025-01-06"),
        *(
            ad_day(name, None, ad_created_time=text)
            for text in invalid_times
            for name in "ab"
        ),
    ]
    launched_df = jobs.launched_ad_days(
        spark, tables(ad_daily=rows), JULY_SETTINGS
    ).orderBy("date")
    assert [row[3:] for row in launched_df.collect()] == [
        (datetime(2025, 3, 2, 7, 30), 121, date(2024, 12, 29), date(2025, 3, 2)),
        (None, None, date(2025, 1, 5), date(2025, 3, 2)),
        (None, None, date(2025, 1, 5), None),
    ]


def test_blank_urls_are_filled_from_lookup(spark, tables):
    source_urls = {"padded": " u ", "blank": " ", "blank lookup": None, "unknown": ""}
    lookup = [("padded", "v"), ("blank", "v"), ("blank", ""), ("blank lookup", "")]
    data = tables(
        ad_daily=[
            {"ad_name": name, "link_url": url} for name, url in source_urls.items()
        ],
        raw_extract=[
            {"ad_name": name, "creative_facebook_url": url} for name, url in lookup
        ],
    )
    repaired_df = jobs.repair_creative_urls(spark, data)
    actual = values(repaired_df, "ad_name", "creative_facebook_url_fixed")
    assert dict(actual) == {
        "padded": "u",
        "blank": "v",
        "blank lookup": "",
        "unknown": None,
    }
    assert len(actual) == len(source_urls)


def test_thumbnail_lookup_takes_both_urls_from_same_row(spark, tables):
    pairs = [("t2", ""), ("t1", "link"), ("t1", "link")]
    rows = [
        {"creative_thumbnail_url": thumbnail, "creative_facebook_url": link}
        for thumbnail, link in pairs
    ]
    assert_rows(
        jobs.thumbnail_lookup(spark, tables(raw_extract=rows)),
        "*",
        ("", "t2", "", 3, 2),
    )


def test_reverting_to_previous_name_starts_new_version(spark, tables):
    names = [(1, "a"), (3, "a"), (4, "A"), (4, ""), (5, "A"), (5, "a")]
    rows = [ad_day(name, f"2025-03-0{day}") for day, name in names]
    rows.append(ad_day("z", "2025-03-04", synced_at="2025-03-05"))
    assert_rows(
        jobs.ad_rename_history(spark, tables(ad_daily=rows)),
        "version ad_name valid_from valid_to days_reported",
        (1, "a", "2025-03-01", "2025-03-04", 2),
        (2, "A", "2025-03-04", "2025-03-05", 1),
        (3, "a", "2025-03-05", None, 1),
    )


def test_fallback_metrics_map_to_fact_columns(spark, tables):
    metrics = {
        "amount_spent": (" 1.0000005", "spend", 1.000001),
        "purchases_conversion_value": ("2e0", "revenue", 2),
        "clicks_all": ("3.9", "clicks", 3),
        "link_clicks": ("1e-05", "link_clicks", 0),
        "impressions": ("nan", "impressions", None),
        "add_to_cart": ("4", "add_to_cart", 4),
        "initiated_checkout": ("5", "initiate_checkout", 5),
        "purchases": ("6", "purchases", 6),
        "three_second_video_plays": ("7", "three_second_video_plays", 7),
        "video_average_play_time": ("8.5", "average_play_time", 8.5),
        "video_plays_at_100_percent": ("9", "videoplaysat100", 9),
        "video_plays": ("10", "video_plays", 10),
        "campaign_name": ("None", "campaign_name", "None"),
        "creative_facebook_url": (" u", "ad_creative_link", " u"),
    }
    latest_record = {source: text for source, (text, _, _) in metrics.items()}
    data = tables(raw_extract=[{"amount_spent": "99"}, latest_record])
    conformed_df = conform_raw_extract(spark, data)
    sources = {"ad_daily": conformed_df, "raw_extract": f"{data}/raw_extract.parquet"}
    _, columns, expected = zip(*metrics.values())
    assert_rows(jobs.build_ad_fact(spark, sources), " ".join(columns), expected)


def test_validates_input_schemas(spark, tables):
    data = tables(ad_daily=[ad_day("a", None, three_second_video_plays=5)])
    path = Path(data, "ad_daily.parquet")
    headers = {"three_second_video_plays": "3-second video plays"}
    export_table = pq.read_table(path).rename_columns(headers)
    pq.write_table(export_table, path)
    validate_table_schemas(spark, data, "ad_daily")
    assert values(read_table(spark, data, "ad_daily"), "three_second_video_plays") == [
        5
    ]

    pq.write_table(
        export_table.drop_columns("spend").rename_columns({"campaign": "spend"}), path
    )
    with pytest.raises(
        SchemaMismatchError, match="campaign is missing; ad_daily.spend is string"
    ):
        jobs.build_ad_fact(spark, data)


def test_csv_with_export_headers_builds_same_fact(spark, tables, tmp_path):
    row = ad_day(
        "B101 - a", "2025-01-04", "1000.70", "1601.12", three_second_video_plays=5
    )
    data = tables(ad_daily=[row], raw_extract=[{"ad_name": "B101 - a"}])
    headers = {"ad_name": "Ad_Name", "three_second_video_plays": "3-second video plays"}
    export_df = read_table(spark, data, "ad_daily").drop("account_id", "synced_at")
    export_df.withColumnsRenamed(headers).write.csv(f"{tmp_path}/export", header=True)
    sources = {
        "ad_daily": spark.read.csv(f"{tmp_path}/export", header=True, inferSchema=True),
        "raw_extract": spark.read.parquet(f"{data}/raw_extract.parquet"),
    }
    assert (
        jobs.build_ad_fact(spark, sources).collect()
        == jobs.build_ad_fact(spark, data).collect()
    )
    with session_options(spark, {"spark.sql.session.timeZone": "Asia/Tokyo"}):
        loaded_at = values(read_table(spark, sources, "raw_extract"), "loaded_at")
    assert loaded_at == [datetime(2025, 6, 1)]


def test_failover_skips_days_present_in_primary_source(spark, tables, output_dir):
    loads = [("2025-01-01", "5"), ("2025-01-02", "6"), ("2025-01-02", "7"), (None, "8")]
    data = tables(
        ad_daily=[ad_day("a", "2025-01-01", 1)],
        raw_extract=[
            {"ad_id": "2", "day": day, "amount_spent": spend} for day, spend in loads
        ],
    )
    for _ in range(2):
        raw_layer_df = failover_raw_layer(spark, data, output_dir)
        assert sorted(values(raw_layer_df, "spend", "origin")) == [
            (1, "primary"),
            (7, "fallback"),
        ]


def test_interrupted_fact_refresh_matches_full_build_after_retry(
    spark, odd_dir, output_dir
):
    with stopping_at("incremental_ad_fact", write=2):
        jobs.refresh_fact_incrementally(spark, odd_dir, output_dir=output_dir)
    assert_matches_sql(
        spark, "refresh_fact_incrementally", odd_dir, output_dir=output_dir
    )
    assert jobs.refresh_fact_incrementally(
        spark, odd_dir, output_dir=output_dir
    ).isEmpty()

    warehouse = Warehouse(spark, output_dir)
    assert (
        not warehouse.table("ad_fact_changes")
        .read()
        .filter("rows_corrected > 0")
        .isEmpty()
    )
    refreshed_df = warehouse.read("incremental_ad_fact")
    assert_same_rows(
        refreshed_df.collect(), jobs.build_ad_fact(spark, odd_dir).collect()
    )


def test_upsert_rewrites_only_affected_month_partitions(spark, tables, output_dir):
    rows = [
        ad_day("a", "2025-01-10", 1, 10),
        ad_day("a", "2025-02-10", 2, 20),
        ad_day("a", "2025-02-10", 3, None, synced_at="2025-12-02"),
        ad_day("a", None, 4, synced_at="2025-12-02"),
    ]

    def upsert(*new_rows):
        data = tables(ad_daily=[*rows, *new_rows])
        upserted_df = upsert_restated_ad_days(spark, data, output_dir=output_dir)
        return values(
            upserted_df.orderBy("date"), "spend", "revenue", "change", "previous_spend"
        )

    with stopping_at("current_ad_days", write=2):
        upsert()
    assert upsert() == [(1, 10, "kept", None), (3, None, "updated", 2)]
    assert upsert(ad_day("a", "2025-03-10", 5, synced_at="2025-12-03")) == [
        (1, 10, "kept", None),
        (3, None, "kept", None),
        (5, None, "inserted", None),
    ]
    warehouse = Warehouse(spark, output_dir)
    stored_df = warehouse.table("current_ad_days").read_numbered()
    assert values(stored_df.orderBy("date"), "write") == [1, 3, 4]
    assert values(warehouse.table("quarantined_import_rows").read(), "spend") == [4]
