"""Synthetic edge-case tables with nulls, ties, duplicates, boundary values and malformed text.

Values are sampled from short lists so that keys collide and edge cases occur in combination.
"""

from __future__ import annotations

import json
from datetime import date, datetime, timedelta
from random import Random

from adwinnow.sources import schemas
from tests.tables import ad_day

EVERGREEN_AD_NAME = (
    "B001 - Ever - NN - NA - Calm - V - Kim - NA - H - WK1 - Aware - THS"
)
AD_NAMES = [
    *(
        None,
        "",
        " ",
        "None",
        "plain",
        "b101 - welcome promotion",
        "9_IT_jkk_cppn",
        "x" * 1500,
    ),
    *(
        "B1234 - it - wk5",
        "B200 - WK 0",
        "B201 - WK416000",
        "B202 - WK99999999999999999999",
    ),
    *(
        "77_img_x_Night_y_Pain_Kim_z_Ann_S1_M2_SS3_HT4_Diet",
        "78__x___Calm________",
        "a IT\n",
    ),
    *("Été\U0001f600", "Été～", "été～", "ſhtſ İT"),
    *("Twin", "twin - Copy", " TWIN\t- copy 2 - Copy ", "twin - copy x", "aDDo\vIT"),
    *(
        f"B{100 + n} - H{n % 2} - IT - B{99 + n} - A{n % 3} - V - Lo - NA - B - WK{9 * n} - Up"
        for n in range(1, 11)
    ),
    *("B300 - a - IT - B301", "B301 - a - IT - B300", "B302 - a - IT - B301"),
    *("B303 - a - IT - B303", "B105 - other - IT - B001", "B106"),
]
ACCOUNTS = ["007", "7", "a/b=c", "off", "stranger"]
DAYS = [
    *(None, date(2024, 9, 30), date(2024, 12, 31), date(2025, 1, 1), date(2025, 1, 5)),
    *(date(2025, 11, 29) + timedelta(days=n) for n in range(0, 35, 2)),
]
MONEY_AMOUNTS = [
    None,
    0,
    "0.01",
    "-250",
    "99.99",
    100,
    500,
    500,
    1000,
    "1000.70",
    4000,
    15000,
]
COUNTS = [None, 0, 0, -3, 1, 20, 50, 1000]
CREATED_TIMES = [
    *(
        None,
        None,
        "2025-03-01",
        "2025-03-01T23:30:00-08:00",
        "2024-02-29 10:00:00.123456+0530",
    ),
    *("2025-12-27T00:00:00", "2025-12-31T23:59:59Z", "2026-01-01T03:00:00+05:30"),
]
NOT_LAUNCHED_CREATED_TIMES = [
    *(
        "",
        "2025",
        "2025-02-30",
        "2025-3-1",
        "2025-03-01T10:00",
        " 2025-03-01",
        "2025-03-01\n",
    ),
    *("2025-12-31T16:00:00-0800", "2026-01-01", "2025-03-01T25:00:00"),
]
URLS = [
    *(None, "", " \t", " https://social.example/2 ", "https://www.social.example/1"),
    *(
        "https://social.example.test/3",
        "HTTPS://social.example/4",
        "https://shop.example/5",
    ),
]
NUMBERS = [
    *(
        "0",
        "2",
        "7",
        "12.0",
        " 12.5 ",
        "-3.10",
        ".5",
        "5.",
        "1e2",
        "1e-05",
        "+4",
        "2.675",
        "0.125",
    ),
    *(
        "0.0000005",
        "99999999999",
        "1e11",
        "",
        "nan",
        "inf",
        "12d",
        "1,204.50",
        "3\n",
        "٣",
    ),
]
DATE_STRINGS = [
    *(
        None,
        "",
        "2025",
        "20251205",
        "2025-11-31",
        "2025-11-30",
        "2025-12-1",
        "2025-12-1T10:00",
    ),
    *("2025-12-02T23:00:00-0800", "2025-12-03", "2025-12-31"),
]
ACTION_TYPES = [
    *(
        None,
        "purchase",
        "purchase",
        "omni_purchase",
        "Purchase",
        "add_to_cart",
        "omni_add_to_cart",
    ),
    *("video_view", "video_p100_watched", "initiations", "omni_initiated_checkout"),
    "offsite_conversion.fb_pixel_initiate_checkout",
]
LABELS = [
    None,
    "",
    "level 1",
    *(f"Level {n}{suffix}" for n in (1, 2, 3) for suffix in ("", " Winner")),
]
MALFORMED_BODIES = [
    *(
        None,
        "",
        "null",
        "<html>try later</html>",
        '{"error": {"code": 17}}',
        "{'data': []}",
    ),
    *(
        '{"data": [{"ad_id": "1"}, {"ad',
        '{"data": [{"ad_id": "1"}], "paging": {',
        '{"data": {}}',
    ),
    *(
        '{"data": [{"ad_id": "1"}]} x',
        '{"data": [{"ad_id": "1"}]},{}',
        '[{"data": [{}]}]',
    ),
    *(
        '{"data": [{}, null]}',
        '{"data": [{}, 1]}',
        '{"data": [{}, "{}"]}',
        '{"Data": [{}]}',
    ),
    *('{"creative": {"image_url": "cut"}', '{"creative": {"image_url": "then"}} more'),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = Random(seed)
    pick = rng.choice

    def generate_with_duplicates(count, make_row):
        rows = [make_row() for _ in range(count)]
        return rows + rng.sample(rows, count // 10)

    def random_id(upper_bound):
        return pick([None, "", "01", *map(str, range(1, upper_bound))])

    def random_timestamp():
        day = pick(
            [datetime(2025, 1, 2), datetime(2025, 11, 30), datetime(2025, 12, 1)]
        )
        recent_day = datetime(2025, 12, rng.randint(24, 31))
        return pick([day, day, recent_day]) + pick(
            [timedelta(0), timedelta(hours=23, minutes=59)]
        )

    def make_ad_daily_row():
        name = pick([EVERGREEN_AD_NAME, pick(AD_NAMES), pick(AD_NAMES)])
        spend = pick(MONEY_AMOUNTS)
        default_ad_id = (
            f"{AD_NAMES.index(name) + 20}" if name in AD_NAMES else random_id(8)
        )
        qualifying_revenue = round(float(spend or 1) * pick([1.6, 1.6, 3]), 2)
        count_columns = [
            column for column, dtype in schemas.AD_DAILY.items() if dtype == "bigint"
        ]
        return ad_day(
            name,
            pick(DAYS),
            spend,
            pick([pick(MONEY_AMOUNTS), qualifying_revenue, qualifying_revenue]),
            ad_id=default_ad_id if rng.random() < 0.95 else random_id(70),
            campaign_id=random_id(3),
            campaign_name=pick(
                [None, "", "\tN > Scale > Video ", "N-1>Scale", "C>>V", "a-b-c-d"]
            ),
            adset_id=random_id(8),
            adset_name=pick([None, "broad", "narrow"]),
            ad_created_time=pick(
                CREATED_TIMES if rng.random() < 0.9 else NOT_LAUNCHED_CREATED_TIMES
            ),
            creative_thumbnail_url=pick([*URLS[:3], f" t{rng.randrange(2000)}"]),
            ad_creative_link=pick(URLS),
            average_play_time=pick([None, 0.0, 2.5, float("nan"), float("inf")]),
            account_id=pick(ACCOUNTS),
            synced_at=random_timestamp(),
            **{column: pick(COUNTS) for column in count_columns},
        )

    def make_action_list():
        def make_action():
            return {
                "action_type": pick(ACTION_TYPES),
                "value": pick([None, "3", "3", *NUMBERS]),
            }

        actions = [
            make_action() if rng.random() < 0.97 else None
            for _ in range(pick([0, 2, 8, 8]))
        ]
        return actions if rng.random() < 0.9 else None

    def make_record():
        fields = {
            field: (
                make_action_list()
                if dtype == schemas.ACTION_LIST
                else pick([None, *NUMBERS])
            )
            for field, dtype in schemas.REPORT_FIELDS.items()
        }
        return fields | {
            "ad_id": random_id(6),
            "ad_name": pick(AD_NAMES),
            "date_start": pick(DATE_STRINGS),
        }

    def make_insight():
        refetch_day = pick([None, None, None, "2025-12-03", "2025-12-04", "2025-11-30"])
        row = make_record() | {"account_id": pick(ACCOUNTS), "refetch_day": refetch_day}
        return (
            row | {"date_start": refetch_day}
            if refetch_day and rng.random() < 0.6
            else row
        )

    def make_report_page():
        overrides = [
            {},
            {},
            {"impressions": 12, "other": [1]},
            {"actions": pick([{}, [1], 5, "x"])},
        ]
        body = json.dumps(
            {"data": [make_record() | pick(overrides) for _ in range(pick([0, 1, 5]))]}
        )
        fetch_day = pick(["2025-11-20", "2025-11-21"])
        return {"account_id": pick(ACCOUNTS[:2]), "fetch_day": fetch_day, "body": body}

    def make_creative_response():
        def make_link_data():
            return pick(
                [None, "text", [{"link": "listed"}], {"link": pick([5, *URLS])}]
            )

        creative = {
            "object_story_spec": pick(
                [[], {"link_data": make_link_data(), "video_data": make_link_data()}]
            ),
            "effective_object_story_id": pick([None, "", "1_2", 34]),
            pick(["thumbnail_url", "Thumbnail_URL"]): pick([True, *URLS]),
            "image_url": pick(URLS),
        }
        payload = pick([creative] * 5 + [json.dumps(creative), [creative]])
        body = pick(
            [json.dumps({"creative": payload}).replace("/", "\\/")] * 4
            + MALFORMED_BODIES[-2:]
        )
        return {
            "ad_id": random_id(60) or "",
            "status": pick([None, 500, *[200] * 8]),
            "body": body,
        }

    def make_raw_extract_row():
        return {
            **{column: pick(NUMBERS) for column in schemas.EXTRACT_METRICS},
            "account_id": pick(ACCOUNTS),
            "ad_id": random_id(8) or "",
            "ad_name": pick(AD_NAMES[::2]) or "",
            "amount_spent": pick(["100.01", "500", "500.02", "nan"]),
            "creative_facebook_url": pick(URLS) or "",
            "creative_thumbnail_url": pick(URLS) or "",
            "day": pick([*DAYS[:8], date(2025, 7, 7)]),
        }

    def make_snapshots(key, upper_bound, **factories):
        rows = [
            {
                key: str(n),
                "synced_at": ts,
                **{name: factory() for name, factory in factories.items()},
            }
            for n in range(1, upper_bound)
            for ts in sorted({random_timestamp() for _ in range(3)})
        ]
        return rows + rows[::3]

    def make_alert():
        return {
            "ad_name": pick([EVERGREEN_AD_NAME, *AD_NAMES[::3]]),
            "winner_type": pick(LABELS),
        }

    def make_queue_row():
        metrics = {
            "spend": pick(MONEY_AMOUNTS),
            "roas": pick([None, 1.6]),
            "bonus": pick([None, 25]),
        }
        return (
            make_alert()
            | metrics
            | {"ad_id": random_id(3), "achieved_date": pick(DAYS[:3])}
        )

    def make_receipt():
        return make_alert() | {
            "status": pick([None, 200, 429, 500]),
            "sent_at": random_timestamp(),
        }

    return {
        "ad_daily": generate_with_duplicates(700, make_ad_daily_row),
        "insights": generate_with_duplicates(250, make_insight),
        "insight_pages": generate_with_duplicates(30, make_report_page)
        + [{"body": body} for body in MALFORMED_BODIES],
        "creatives": generate_with_duplicates(120, make_creative_response),
        "raw_extract": generate_with_duplicates(200, make_raw_extract_row),
        "ad_accounts": [
            {"account_id": id, "enabled": id != "off"} for id in ACCOUNTS[:4]
        ],
        "campaigns": make_snapshots("campaign_id", 3, campaign=lambda: pick(AD_NAMES)),
        "adsets": make_snapshots(
            "adset_id",
            6,
            campaign_id=lambda: random_id(4),
            daily_budget=lambda: pick(MONEY_AMOUNTS),
        ),
        "ads": make_snapshots(
            "ad_id", 50, adset_id=lambda: random_id(8), ad_name=lambda: pick(AD_NAMES)
        ),
        "unreported_winners": generate_with_duplicates(150, make_queue_row),
        "reported_winners": generate_with_duplicates(
            30,
            lambda: make_queue_row()
            | {"reported_at": pick([None, random_timestamp()])},
        ),
        "alert_receipts": generate_with_duplicates(150, make_receipt),
    }
