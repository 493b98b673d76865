"""Parse report records from the ad platform's paginated JSON responses."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    exists,
    explode_outer,
    get,
    isnull,
    posexplode_outer,
    trim,
    when,
)

from adwinnow.functions import json_text
from adwinnow.functions.json_text import parse_json, parse_strict_object
from adwinnow.functions.sql_text import aggregate_exprs
from adwinnow.operators.ordering import first_per_key
from adwinnow.sources.schemas import ACTION_LIST, INSIGHT_PAGES, REPORT_FIELDS
from adwinnow.sources.workspace import materialize

RECORD_COLUMNS = (
    "page_id",
    "position",
    "account_id",
    "fetch_day",
    "page_no",
    *REPORT_FIELDS,
)

FETCH_KEY = ["account_id", "fetch_day"]
RECORD_KEY = (*FETCH_KEY, "ad_id", "day")
ARRIVAL_ORDER = ("page_id", "position")

_ACTION_LIST_FIELDS = [
    name for name, dtype in REPORT_FIELDS.items() if dtype == ACTION_LIST
]

# Read action lists as strings first, so a malformed list does not invalidate other fields.
_PAGE_BODY_SCHEMA = (
    f"data array<struct<{', '.join(f'{name}: string' for name in REPORT_FIELDS)}>>"
)


def parse_pages(pages: DataFrame) -> DataFrame:
    """Explode valid pages into records; emit one row with ``body`` and ``reason`` per invalid page.

    A page is valid if its body is one complete JSON object whose ``data`` is an array of objects.
    Parsing is expensive, so cache the result before passing it to both ``select_page_records``
    and ``bad_pages``.
    """
    body, data = col("body"), col("data")
    preprocessed_body = json_text.prefix_string_values(
        json_text.preserve_number_literals(body), _ACTION_LIST_FIELDS
    )
    is_invalid = ~_is_list_of_objects(data)
    reason = (
        when(body.isNull() | (trim(body) == ""), "empty_body")
        .when(
            parse_strict_object(body, "error string").isNull(),
            "not_a_complete_json_object",
        )
        .when(parse_json(body, "error string")["error"].isNotNull(), "error_reply")
        .otherwise("data_is_not_a_list_of_objects")
    )
    parsed = pages.withColumn(
        "data", parse_strict_object(preprocessed_body, _PAGE_BODY_SCHEMA)["data"]
    )
    validated = parsed.withColumns(
        {
            "reason": when(is_invalid, reason),
            "body": when(is_invalid, body),
            "data": when(~is_invalid, data),
        }
    )
    records = validated.select(
        *INSIGHT_PAGES, "reason", posexplode_outer(data).alias("position", "record")
    )
    flattened = records.selectExpr(
        *INSIGHT_PAGES, "reason", "bigint(position)", "record.*"
    )
    parsers = dict.fromkeys(REPORT_FIELDS, json_text.restored) | dict.fromkeys(
        _ACTION_LIST_FIELDS, _parse_action_list
    )
    return flattened.withColumns(
        {name: parse(col(name)) for name, parse in parsers.items()}
    )


def select_page_records(
    parsed_pages: DataFrame, columns: Sequence[str] = RECORD_COLUMNS
) -> DataFrame:
    return parsed_pages.filter(col("position").isNotNull()).select(*columns)


def deduplicate_page_records(records: DataFrame) -> DataFrame:
    """Deduplicate typed page records by fetch, ad and day, keeping the first to arrive."""
    return first_per_key(records, RECORD_KEY, ARRIVAL_ORDER)


def bad_pages(parsed_pages: DataFrame) -> DataFrame:
    return parsed_pages.filter(col("reason").isNotNull()).select(
        *INSIGHT_PAGES, "reason"
    )


def check_fetch_completeness(pages: DataFrame) -> DataFrame:
    """Count the landed pages of each fetch and the expected pages that have no valid response."""
    body = json_text.preserve_number_literals(col("body"))
    data = parse_strict_object(body, "data array<struct<ad_id: string>>")["data"]
    paging = parse_json(col("body"), "paging struct<cursors: struct<after: variant>>")[
        "paging"
    ]
    parsed = pages.withColumns({"data": data, "after": paging["cursors"]["after"]})
    validated = materialize(
        parsed.withColumn("is_good", _is_list_of_objects(col("data"))).selectExpr(
            *(*FETCH_KEY, "page_no", "is_good"),
            "is_good AND schema_of_variant(after) = 'STRING' AND string(after) <> '' AS announces",
            "if(is_good, data.ad_id, NULL) AS ad_ids",
        )
    )
    page_count_exprs = aggregate_exprs(
        landed_pages="count(*)",
        bad_pages="count_if(NOT is_good)",
        expected_pages="greatest(max(if(announces, page_no + 1, page_no)), 1)",
    )
    # The first missing page is either page 1 or immediately follows a valid page.
    page_numbers = validated.selectExpr(
        *FETCH_KEY,
        "stack(3, page_no, is_good, page_no + 1, false, 1L, false) AS (number, is_good)",
    )
    coverage = (
        page_numbers.filter("number >= 1")
        .groupBy(*FETCH_KEY, "number")
        .agg(bool_or("is_good").alias("is_covered"))
        .groupBy(*FETCH_KEY)
        .agg(
            *aggregate_exprs(
                covered="count_if(is_covered)", gap="min(if(is_covered, NULL, number))"
            )
        )
    )
    ads_by_fetch = validated.select(
        *FETCH_KEY, explode_outer("ad_ids").alias("ad_id")
    ).groupBy(*FETCH_KEY)
    return (
        validated.groupBy(*FETCH_KEY)
        .agg(*page_count_exprs)
        .join(coverage, FETCH_KEY)
        .join(
            ads_by_fetch.agg(
                *aggregate_exprs(ad_count="count(DISTINCT nullif(ad_id, ''))")
            ),
            FETCH_KEY,
        )
        .selectExpr(
            *(*FETCH_KEY, "landed_pages", "bad_pages", "expected_pages"),
            "expected_pages - covered AS missing_pages",
            "if(gap <= expected_pages, gap, NULL) AS first_missing_page",
            "ad_count",
            "covered = expected_pages AS complete",
        )
    )


def _is_list_of_objects(data: Column) -> Column:
    return data.isNotNull() & ~exists(data, isnull)


def _parse_action_list(text: Column) -> Column:
    """Parse a JSON array of objects, returning null for any other value."""
    parsed = array(parse_json(json_text.strip_number_markers(text), ACTION_LIST))
    valid_lists = F.filter(parsed, lambda entries: ~exists(entries, isnull))
    return when(text.startswith("["), get(valid_lists, 0))
