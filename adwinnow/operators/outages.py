"""Backfill account-days missed by the primary connector using records from the fallback source."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from adwinnow.functions.measures import MONEY_SUM_TYPE
from adwinnow.functions.sql_text import aggregate_exprs
from adwinnow.operators import pages
from adwinnow.operators.fetches import FetchRequest, backfill
from adwinnow.operators.insights import TYPED_COLUMNS, normalize_insights
from adwinnow.operators.joins import build_key_set
from adwinnow.operators.ordering import with_running_sums
from adwinnow.operators.raw_layer import ACCOUNT_DAY_KEY
from adwinnow.settings import ActionRules
from adwinnow.sources.workspace import materialize


def filter_unloaded_requests(requests: DataFrame, raw_extract: DataFrame) -> DataFrame:
    return requests.join(_get_loaded_days(raw_extract), ACCOUNT_DAY_KEY, "left_anti")


def match_records_to_requests(
    requests: DataFrame,
    insights: DataFrame,
    fetch_request: FetchRequest,
    landed_pages: DataFrame,
    rules: ActionRules,
) -> DataFrame:
    """Return typed records with a sequence number and their request's ``date`` and ``outcome``.

    Requests are filled from the range fetch ``fetch_request`` when it has any matching records.
    Pages are parsed only for the remaining requests.
    """
    request_keys = build_key_set(requests, ACCOUNT_DAY_KEY)
    columns = [*ACCOUNT_DAY_KEY, *TYPED_COLUMNS]
    from_insights = materialize(
        backfill(normalize_insights(insights, rules), fetch_request)
        .withColumn("date", coalesce("day", "refetch_day"))
        .join(request_keys, ACCOUNT_DAY_KEY, "left_semi")
        .selectExpr(
            *columns, "'from_insights' AS outcome", "array(ingest_seq) AS arrival"
        )
    )
    unmatched_keys = build_key_set(
        requests.join(from_insights, ACCOUNT_DAY_KEY, "left_anti"), ACCOUNT_DAY_KEY
    )
    fetch_keys = unmatched_keys.withColumnRenamed("date", "fetch_day")
    parsed_pages = pages.parse_pages(
        landed_pages.join(fetch_keys, fetch_keys.columns, "left_semi")
    )
    from_pages = (
        pages.deduplicate_page_records(
            normalize_insights(pages.select_page_records(parsed_pages), rules)
        )
        .filter("coalesce(day, fetch_day) = fetch_day")
        .withColumn("date", col("fetch_day"))
        .selectExpr(
            *columns, "'from_pages' AS outcome", "array(page_id, position) AS arrival"
        )
    )
    recovered = from_insights.unionByName(materialize(from_pages))
    return with_running_sums(
        recovered, [], ["outcome", "arrival"], {"ingest_seq": lit(1)}
    )


def summarize_request_outcomes(
    requests: DataFrame, recovered: DataFrame, raw_extract: DataFrame
) -> DataFrame:
    """Return each request's ``outcome`` and the totals of its recovered rows."""
    totals = {
        "loaded_rows": "count(*)",
        "rows_with_thumbnail": "count_if(creative_thumbnail_url <> '')",
        "spend": f"cast(sum(amount_spent) AS {MONEY_SUM_TYPE})",
        "revenue": f"cast(sum(purchases_conversion_value) AS {MONEY_SUM_TYPE})",
        "purchases": "sum(purchases)",
    }
    recovered_totals = recovered.groupBy(*ACCOUNT_DAY_KEY, "outcome").agg(
        *aggregate_exprs(**totals)
    )
    loaded_days = _get_loaded_days(raw_extract).withColumn(
        "before", lit("already_loaded")
    )
    return (
        requests.join(recovered_totals, ACCOUNT_DAY_KEY, "left")
        .join(loaded_days, ACCOUNT_DAY_KEY, "left")
        .selectExpr(
            *ACCOUNT_DAY_KEY,
            "coalesce(outcome, before, 'open') AS outcome",
            *(f"coalesce({name}, 0) AS {name}" for name in totals),
        )
    )


def _get_loaded_days(raw_extract: DataFrame) -> DataFrame:
    return raw_extract.selectExpr("account_id", "day AS date").distinct()
