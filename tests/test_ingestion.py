"""Tests for ingestion from the fallback source, with hand-computed results."""

import json
from datetime import date
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from adwinnow import DEFAULTS
from adwinnow.operators.fetches import FetchRequest, build_date_spine
from adwinnow.plans.ingestion import jobs
from adwinnow.sources.warehouse import Warehouse
from tests.support import assert_rows, collect_by_key, stopping_at, values
from tests.tables import entries, page

THREE_DAY_SETTINGS = DEFAULTS.updated({"today": date(2025, 1, 3)})


def record(day, spend="1", **fields):
    return {"ad_id": "1", "date_start": day, "spend": spend, **fields}


@pytest.fixture
def read_back(spark, tables):
    """Return a helper that runs a job on (record, expected) cases and checks one output column."""

    def assert_column_values(job, column, cases, **options):
        df = job(spark, tables(insights=[insight for insight, _ in cases]), **options)
        assert values(df.orderBy("ingest_seq"), column) == [
            expected for _, expected in cases
        ]

    return assert_column_values


def test_invalid_numbers_default_to_zero(read_back):
    valid = {
        "12.5": "12.5",
        " -3.10 ": "-3.1",
        ".5": "0.5",
        "1e2": "100",
        "0.0000005": "1e-6",
    }
    zeroed = [
        None,
        "x",
        "NaN",
        "inf",
        "12d",
        "1_000",
        "1e11",
        "1e-999999999",
        "0e999999999",
    ]
    cases = [({"spend": text}, Decimal(number)) for text, number in valid.items()]
    read_back(
        jobs.insight_base_metrics,
        "amount_spent",
        cases + [({"spend": t}, 0) for t in zeroed],
    )


def test_partial_or_invalid_dates_parse_to_null(read_back):
    days = {"2025-01-05T10:00": date(2025, 1, 5), "2025-1-5": date(2025, 1, 5)}
    days |= dict.fromkeys(["2025-02-30", "2025", "", "0000-01-01", "2025-1-5T1"])
    read_back(
        jobs.insight_base_metrics,
        "day",
        [({"date_start": t}, d) for t, d in days.items()],
    )


def test_action_counts_use_first_entry_per_type(read_back):
    counts = {
        "purchase=2, purchase=9": 2,
        "purchase=3.0, purchase=9": 0,
        "omni_purchase=4": 0,
    }
    cases = [({"actions": entries(text)}, count) for text, count in counts.items()]
    read_back(jobs.insight_action_counts, "purchases", cases)


def test_checkout_action_types_resolve_in_priority_order(read_back):
    cases = [
        ({"actions": entries("initiations=7, omni_initiated_checkout=0")}, 7),
        ({"actions": entries("initiations=7, omni_initiated_checkout=2")}, 2),
    ]
    read_back(jobs.insight_action_counts, "initiated_checkout", cases)


def test_revenue_uses_first_positive_value_or_falls_back_to_cost(read_back):
    def make_cost_record(count, costs):
        return {
            "actions": entries(f"purchase={count}"),
            "cost_per_action_type": entries(costs),
        }

    cases = [
        ({"action_values": entries("omni_purchase=30, purchase=20")}, 30),
        ({"action_values": entries("purchase=0, purchase=x, omni_purchase=8")}, 8),
        (make_cost_record(3, "purchase=x, omni_purchase=4.111"), Decimal("12.33")),
        (make_cost_record(1, "purchase=0.125"), Decimal("0.12")),
        (make_cost_record(0, "purchase=5"), 0),
        (make_cost_record(99999999999, "purchase=99999999999"), 0),
    ]
    job = jobs.insight_action_revenue
    column = "purchases_conversion_value"
    read_back(job, column, cases)
    no_fallback_settings = DEFAULTS.updated({"actions": {"cost_fallback": False}})
    read_back(
        job,
        column,
        [(make_cost_record(3, "purchase=4"), 0)],
        settings=no_fallback_settings,
    )


def test_extracts_video_metrics_from_action_lists(spark, tables):
    insight = {
        "video_play_actions": entries(
            "video_view=3, other=9, video_view=x, video_view=4"
        ),
        "video_p100_watched_actions": entries("video_view=5"),
        "video_avg_time_watched_actions": entries("a=1500, b=500"),
    }
    assert jobs.insight_video_metrics(spark, tables(insights=[insight])).collect() == [
        (1, 7, 0, 2.0)
    ]


def test_extracts_urls_from_creative_responses(spark, tables):
    def make_response(ad_id, status=200, **creative):
        return {
            "ad_id": ad_id,
            "status": status,
            "body": json.dumps({"creative": creative}),
        }

    both_links = {"video_data": {"link": "video"}, "link_data": {"link": "page"}}
    responses = [
        make_response(
            "links", object_story_spec=both_links, thumbnail_url="t", image_url="i"
        ),
        make_response("story", effective_object_story_id="1_2", image_url="i"),
        make_response("failed", image_url="older"),
        make_response("failed", status=500, image_url="i"),
    ]
    assert set(jobs.creative_urls(spark, tables(creatives=responses)).collect()) == {
        ("links", "page", "t"),
        ("story", "https://www.social.example/1_2", "i"),
        ("failed", "", ""),
    }


def test_backfills_only_fully_missing_days(spark, tables):
    insights = [
        record("2025-01-01", "1"),
        record("2025-01-01", "2"),
        record("2025-01-03", "3"),
        record("2025-01-02", "4", refetch_day="2025-01-02"),
        record("2025-01-03", "5", refetch_day="2025-01-03", ad_id="2"),
    ]
    data = tables(insights=insights, ad_accounts=[{}])
    result_df = jobs.backfill_missing_days(spark, data, THREE_DAY_SETTINGS)
    assert values(result_df.orderBy("day"), "amount_spent", "backfilled") == [
        (1, False),
        (4, True),
        (3, False),
    ]


def test_duplicates_and_missing_days_are_reported_per_fetch(spark, tables):
    refetched = record("2025-01-02", "4", refetch_day="2025-01-02")
    insights = [
        record("2025-01-01", "1"),
        record("2025-01-01", "2"),
        refetched,
        refetched,
    ]
    insights += [record("", "x", ad_id=None), record(None, "0", ad_id="")]
    data = tables(insights=insights, ad_accounts=[{}, {"account_id": "silent"}])
    assert_rows(
        jobs.dedupe_insight_records(spark, data),
        "ingest_seq ad_id day amount_spent copies spend_differs",
        (1, "1", "2025-01-01", 1, 2, True),
        (3, "1", "2025-01-02", 4, 2, False),
        (5, "", None, 0, 2, False),
    )
    missing_df = jobs.missing_account_days(spark, data, THREE_DAY_SETTINGS)
    assert_rows(missing_df, "*", ("007", "2025-01-02", 2), ("007", "2025-01-03", 0))


def test_action_type_totals_are_case_sensitive(spark, tables):
    insight = {
        "actions": entries("a=2, a=-1, a=1.0, A=5"),
        "action_values": entries("a=0.5, b=x"),
    }
    assert_rows(
        jobs.action_type_totals(spark, tables(insights=[insight, insight])),
        "*",
        ("", None, "a", 2, 1, 8, 2),
        ("", None, "A", 10, 0, 2, 0),
        ("", None, "b", 0, 0, 2, 2),
    )


def test_latest_response_determines_creative_refetch(spark, tables):
    responses = [("1", 500), ("1", 200), ("2", 200), ("2", None), ("unused", 200)]
    data = tables(
        insights=[{"ad_id": ad_id} for ad_id in ("1", "1", "2", " 1", "", None)],
        creatives=[{"ad_id": ad_id, "status": status} for ad_id, status in responses],
    )
    assert_rows(
        jobs.creative_fetch_list(spark, data),
        "ad_id record_count reply_count last_status outcome",
        ("1", 2, 2, 200, "answered"),
        ("2", 1, 2, None, "failed"),
        (" 1", 1, 0, None, "never_asked"),
    )


def test_date_spine_is_inclusive_and_empty_when_reversed(spark):
    start_date = date(2024, 2, 28)
    end_date = date(2024, 3, 1)
    assert (
        build_date_spine(spark, FetchRequest(["a", "b"], start_date, end_date)).count()
        == 6
    )
    assert build_date_spine(spark, FetchRequest(["a"], end_date, start_date)).isEmpty()


def test_load_overwrites_own_extracts_and_appends_to_raw_table(
    spark, tables, output_dir
):
    insights = [record("2025-01-01", "1.5"), record("2025-01-01", "2", account_id="7")]
    data = tables(
        insights=insights, raw_extract=[{"load_seq": 40, "amount_spent": "9"}]
    )
    jobs.fallback_extract_load(
        spark, data, THREE_DAY_SETTINGS, output_dir, accounts=["007", "7"]
    )
    rerun_df = jobs.fallback_extract_load(
        spark, data, THREE_DAY_SETTINGS, output_dir, accounts=["007"]
    )

    assert values(rerun_df, "account_id") == ["007"]
    warehouse = Warehouse(spark, output_dir)
    extracts_df = warehouse.table("extracts/2025-01-01_2025-01-03").read_numbered()
    assert sorted(values(extracts_df, "account_id", "write")) == [("007", 2), ("7", 1)]
    parquet_path = next(Path(output_dir, "extracts").rglob("*.parquet"))
    assert pq.read_metadata(parquet_path).row_group(0).column(0).compression == "ZSTD"
    assert sorted(
        values(warehouse.table("raw_extract").read(), "load_seq", "amount_spent")
    ) == [
        (40, "9"),
        (41, "1.500000"),
        (42, "2.000000"),
        (43, "1.500000"),
    ]


def test_empty_account_blocks_append(spark, tables, output_dir, caplog):
    data = tables(
        insights=[record("2025-01-01")], ad_accounts=[{}, {"account_id": "silent"}]
    )
    assert (
        jobs.fallback_extract_load(spark, data, THREE_DAY_SETTINGS, output_dir).count()
        == 1
    )
    assert not Warehouse(spark, output_dir).table("raw_extract").exists()
    assert "silent" in caplog.text
    check_df = jobs.account_fetch_check(spark, data, THREE_DAY_SETTINGS)
    assert sorted(values(check_df, "verdict", "run_blocked")) == [
        ("empty", True),
        ("gaps", True),
    ]


def test_landed_pages_are_ingested_exactly_once(spark, tmp_path, output_dir):
    # The malformed response bodies are synthetic.
    bodies = [
        page(record("a"), record("b"))["body"],
        '{"data": [{}, {"a',
        '{"error": {}}',
        None,
    ]
    envelope = {"account_id": "007", "fetch_day": "2025-11-20", "page_no": 1}
    lines = [
        json.dumps({"page_id": n, "body": body, **envelope})
        for n, body in enumerate(bodies)
    ]
    landing = tmp_path / "landing"
    landing.mkdir()
    (landing / "first.json").write_text("\n".join([*lines, '{"page_id": 9, "bo']))

    def ingest():
        return jobs.ingest_insight_pages(spark, "unused", output_dir, str(landing))

    with stopping_at("insight_records"):
        ingest()
    assert ingest().count() == 2
    (landing / "second.json").write_text(
        json.dumps(page(record("c"), page_id=7, **envelope))
    )
    assert sorted(values(ingest(), "page_id", "position", "date_start")) == [
        (0, 0, "a"),
        (0, 1, "b"),
        (7, 0, "c"),
    ]
    quarantined = collect_by_key(
        Warehouse(spark, output_dir).table("quarantined_pages").read(), "body"
    )
    assert {body: row.reason for body, row in quarantined.items()} == {
        bodies[1]: "not_a_complete_json_object",
        bodies[2]: "error_reply",
        None: "empty_body",
        '{"page_id": 9, "bo': "not_a_complete_json_object",
    }


def test_unquoted_json_values_are_preserved_verbatim(spark, tables):
    literals = [
        "12.50",
        "1e2",
        "12345678.5",
        "-0.0",
        "7",
        "1E+400",
        "true",
        '{"a":[1.50]}',
    ]
    records = ", ".join(
        f'{{"spend": {text}, "ad_name": "say \\"1.50\\", 2.0]"}}' for text in literals
    )
    responses = [
        {
            "ad_id": text,
            "status": 200,
            "body": f'{{"creative": {{"image_url": {text}}}}}',
        }
        for text in literals
    ]
    data = tables(
        insight_pages=[{"body": f'{{"data": [{records}]}}'}], creatives=responses
    )
    ingested_df = jobs.ingest_insight_pages(spark, data)
    urls_df = jobs.creative_urls(spark, data)
    assert_rows(
        ingested_df, "spend ad_name", *((text, 'say "1.50", 2.0]') for text in literals)
    )
    assert_rows(urls_df, "ad_id creative_thumbnail_url", *zip(literals, literals))


def test_action_list_must_be_array_of_objects(spark, tables):
    purchases = entries("purchase=3")
    payloads = [
        json.dumps(purchases),
        purchases[0],
        [*purchases, 1],
        [],
        [{"value": 1.5}],
        purchases,
    ]
    data = tables(insight_pages=[page(*({"actions": actions} for actions in payloads))])
    actual = values(
        jobs.ingest_insight_pages(spark, data).orderBy("position"), "actions"
    )
    assert actual == [None, None, None, [], [(None, "1.5")], [("purchase", "3")]]


def test_undated_records_from_different_fetches_are_loaded_in_order(
    spark, tables, output_dir
):
    pages = [
        page(
            record("", str(n)),
            record("", "99"),
            fetch_day=f"2025-11-2{n}",
            page_id=2**62 + n,
        )
        for n in (3, 1, 2)
    ]
    data = tables(insight_pages=pages, ad_accounts=[{}])
    loaded_df = jobs.load_insight_pages(spark, data, output_dir=output_dir)
    assert_rows(loaded_df, "day amount_spent", (None, 1), (None, 2), (None, 3))
    stored_df = Warehouse(spark, output_dir).read("raw_extract")
    assert_rows(
        stored_df, "load_seq amount_spent", *((n, f"{n}.000000") for n in (1, 2, 3))
    )


def test_fetch_is_complete_when_all_expected_pages_are_present_and_valid(spark, tables):
    def make_cursor_page(account_id, page_no, cursor, ad_id="1"):
        body = {"data": [{"ad_id": ad_id}], "paging": {"cursors": {"after": cursor}}}
        return {"account_id": account_id, "page_no": page_no, "body": json.dumps(body)}

    pages = [
        *(
            make_cursor_page("whole", 1, "next"),
            make_cursor_page("whole", 2, 5, ad_id="2"),
            {"account_id": "whole"},
        ),
        *(
            make_cursor_page("cut", 1, "next"),
            make_cursor_page("cut", 1, "", ad_id=""),
            make_cursor_page("cut", 3, "next"),
        ),
        {"account_id": "lost", "page_no": 2, "body": '{"error": {}}'},
    ]
    assert_rows(
        jobs.page_fetch_completeness(spark, tables(insight_pages=pages)).drop(
            "fetch_day"
        ),
        "*",
        ("whole", 3, 1, 2, 0, None, 2, True),
        ("cut", 3, 0, 4, 2, 2, 1, False),
        ("lost", 1, 1, 2, 2, 1, 0, False),
    )
