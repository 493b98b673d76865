"""Data quality checks for the impact of lenient parsing, duplicates and naming violations."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    last,
    lead,
    length,
    lit,
    octet_length,
    size,
    when,
)

from adwinnow.functions import naming
from adwinnow.functions.actions import first_positive_amount
from adwinnow.functions.dates import is_late_arriving, month_start, utc_date
from adwinnow.functions.measures import exact, ratio, sum_where, sums, zero_if_null
from adwinnow.functions.parsing import is_integer, is_number, parse_date
from adwinnow.functions.sql_text import aggregate_exprs
from adwinnow.functions.text import is_non_empty
from adwinnow.operators.ad_days import (
    PRECEDENCE_COLUMNS,
    current_ad_days,
    has_ad_day_key,
)
from adwinnow.operators.fact import is_launched, rename_to_fact_columns
from adwinnow.operators.insights import with_action_counts, with_action_values
from adwinnow.operators.joins import build_key_set
from adwinnow.operators.ordering import first_per_key
from adwinnow.operators.raw_layer import ACCOUNT_DAY_KEY, conform_extract
from adwinnow.operators.winners import get_highest_levels
from adwinnow.settings import ActionRules, Amount, NamingRules, Settings, WinnerRules
from adwinnow.sources.schemas import ACTION_LIST, REPORT_FIELDS

REQUIRED_FIELDS = ("ad_id", "ad_name", "date_start", "spend")
NUMBER_FIELDS = ("spend", "clicks", "impressions", "inline_link_clicks")
COUNT_LISTS = ("actions", "video_play_actions", "video_p100_watched_actions")


def with_validation_errors(insights: DataFrame) -> DataFrame:
    """Add ``faults``, an array of ``(field, position, problem, raw_value)``; empty if valid."""
    field_checks = ", ".join(
        map(_field_check_sql, dict.fromkeys(REQUIRED_FIELDS + NUMBER_FIELDS))
    )
    entry_checks = [
        _entry_checks_sql(name)
        for name, dtype in REPORT_FIELDS.items()
        if dtype == ACTION_LIST
    ]
    checks = f"concat(array({field_checks}), {', '.join(entry_checks)})"
    errors = f"filter({checks}, checked -> checked.problem IS NOT NULL)"
    return insights.withColumn("faults", expr(errors))


def _check_struct_sql(field: str, position: str, problem: str, raw_value: str) -> str:
    return f"""struct('{field}' AS field, bigint({position}) AS position, {problem} AS problem,
                      {raw_value} AS raw_value)"""


def _field_check_sql(field: str) -> str:
    if_empty = "'missing'" if field in REQUIRED_FIELDS else "NULL"
    cases = [f"WHEN coalesce({field}, '') = '' THEN {if_empty}"]
    if field == "date_start":
        cases.append(f"WHEN {parse_date(field)} IS NULL THEN 'unreadable'")
    if field in NUMBER_FIELDS:
        cases.append(f"WHEN NOT {is_number(field)} THEN 'unreadable'")
        cases.append(f"WHEN try_cast({field} AS double) < 0 THEN 'negative'")
    return _check_struct_sql(field, "0", f"CASE {' '.join(cases)} END", field)


def _entry_checks_sql(field: str) -> str:
    is_valid = is_integer if field in COUNT_LISTS else is_number
    check = _check_struct_sql(
        field, "position", f"if({is_valid('text')}, NULL, 'bad_entry')", "text"
    )
    return f"transform(coalesce({field}.value, array()), (text, position) -> {check})"


def compute_import_quality(ad_daily: DataFrame, settings: Settings) -> DataFrame:
    """Count missing keys, duplicates, late rows and invalid values per account and month."""
    df = rename_to_fact_columns(ad_daily)
    checks = {
        "no_ad_id": ~is_non_empty("ad_id"),
        "no_ad_name": ~is_non_empty("ad_name"),
        "late_rows": is_late_arriving("synced_at", "date"),
        "negative_money": (col("spend") < 0) | (col("revenue") < 0),
        "clicks_over_impressions": col("clicks") > col("impressions"),
        "dropped_rows": ~is_launched(settings.today),
    }
    ad_day_key = ["account_id", "date", "ad_id"]
    distinct_rows = df.groupBy(*ad_day_key, *_row_hash_columns(df.columns)).agg(
        count("*").alias("row_count"),
        *(count_if(condition).alias(name) for name, condition in checks.items()),
    )
    ad_days = distinct_rows.groupBy(*ad_day_key).agg(
        *sums("row_count", *checks),
        F.sum(col("row_count") - 1).alias("exact_repeats"),
        when(has_ad_day_key(), F.sum("row_count") - 1)
        .otherwise(0)
        .alias("surplus_rows"),
    )
    return ad_days.groupBy("account_id", month_start("date").alias("month_start")).agg(
        *sums("row_count", "no_ad_id", "no_ad_name", "exact_repeats", "surplus_rows"),
        *sums("late_rows", "negative_money", "clicks_over_impressions", "dropped_rows"),
    )


def _row_hash_columns(columns: list[str]) -> list[Column]:
    """Build a 128-bit hash to shuffle instead of the full row, compared only within an ad-day."""
    # xxhash64 skips nulls, so include a bitmask of the null positions.
    null_mask = " + ".join(
        f"if({name} IS NULL, {2**bit}, 0)" for bit, name in enumerate(columns)
    )
    hash_inputs = ", ".join([null_mask, *columns])
    return [expr(f"xxhash64({seed}, {hash_inputs}) AS hash_{seed}") for seed in (1, 2)]


def reconcile(
    ad_daily: DataFrame, raw_extract: DataFrame, tolerance: Amount = Decimal("0.01")
) -> DataFrame:
    """Compare the primary and fallback sources per ad on the account-days present in both."""
    join_key = [*ACCOUNT_DAY_KEY, "ad_id"]
    primary = rename_to_fact_columns(ad_daily).filter(has_ad_day_key())
    fallback = rename_to_fact_columns(conform_extract(raw_extract)).filter(
        has_ad_day_key()
    )
    loaded = raw_extract.withColumnRenamed("day", "date").filter(has_ad_day_key())
    shared_days = build_key_set(
        primary.select(*ACCOUNT_DAY_KEY)
        .distinct()
        .join(loaded.select(*ACCOUNT_DAY_KEY).distinct(), ACCOUNT_DAY_KEY),
        ACCOUNT_DAY_KEY,
    )

    def select_metrics(df: DataFrame, source: str) -> DataFrame:
        amounts = [col(name).alias(f"{source}_{name}") for name in ("spend", "revenue")]
        return df.select(*join_key, *amounts, lit(True).alias(f"in_{source}"))

    def is_within_tolerance(metric: str) -> Column:
        difference = zero_if_null(f"primary_{metric}") - zero_if_null(
            f"fallback_{metric}"
        )
        return F.abs(difference) <= exact(tolerance)

    current = current_ad_days(
        primary.join(shared_days, ACCOUNT_DAY_KEY, "left_semi"),
        join_key,
        ["synced_at", "spend", "revenue"],
    )
    match_status = (
        when(col("in_fallback").isNull(), "primary_only")
        .when(col("in_primary").isNull(), "fallback_only")
        .when(is_within_tolerance("spend") & is_within_tolerance("revenue"), "match")
        .otherwise("differs")
    )
    return (
        select_metrics(current, "primary")
        .join(
            select_metrics(
                fallback.join(shared_days, ACCOUNT_DAY_KEY, "left_semi"), "fallback"
            ),
            join_key,
            "full",
        )
        .withColumn("verdict", match_status)
        .drop("in_primary", "in_fallback")
    )


def find_naming_violations(ad_daily: DataFrame, rules: NamingRules) -> DataFrame:
    """Return one row per ad name and naming convention violation, with the name's total spend."""
    name = col("ad_name")
    is_new = col("is_new")
    tokens = col("tokens")
    week = expr(naming.extract_name_field("week_tag", "tokens", "is_new", rules))
    checks = {
        "too_few_tokens": size(tokens)
        < when(is_new, rules.new.min_tokens).otherwise(rules.old.min_tokens),
        "empty_token": array_contains(tokens, ""),
        "padded": name.startswith(" ") | name.endswith(" "),
        "lower_case_brief": ~is_new & name.rlike(f"(?i){rules.new_name}"),
        "non_ascii": octet_length(name) > length(name),
        "bad_week": ~week.rlike(r"\AWK ?(?:0?[1-9]|[1-4][0-9]|5[0-3])\z"),
    }
    violations = array_compact(
        array(*(when(condition, label) for label, condition in checks.items()))
    )
    return (
        ad_daily.filter(name.isNotNull())
        .groupBy("ad_name")
        .agg(count("*").alias("row_count"), *sums("spend"))
        .withColumn("is_new", expr(naming.uses_new_convention("ad_name", rules)))
        .withColumn("tokens", expr(naming.name_tokens("ad_name", "is_new", rules)))
        .select("ad_name", explode(violations).alias("problem"), "row_count", "spend")
    )


def compute_cost_valued_revenue(records: DataFrame, rules: ActionRules) -> DataFrame:
    """Compute how much of each campaign's purchase revenue was imputed as count times cost."""
    reported = expr(first_positive_amount("action_values", rules.purchase.value_types))
    revenue = col("purchases_conversion_value")
    at_cost = col("at_cost")
    return (
        with_action_values(with_action_counts(records, rules), rules)
        .withColumn("at_cost", reported.isNull() & (revenue != 0))
        .groupBy("account_id", "campaign_id")
        .agg(
            count("*").alias("records"),
            count_if(at_cost).alias("records_at_cost"),
            F.sum(revenue).alias("revenue"),
            sum_where(at_cost, "purchases_conversion_value").alias("revenue_at_cost"),
        )
        .withColumn("share_at_cost", ratio("revenue_at_cost", "revenue"))
    )


def find_incomplete_days(ad_daily: DataFrame, ads: DataFrame) -> DataFrame:
    """Find loaded account-days that are missing ads with rows on both an earlier and a later day.

    An ad does not count as missing if its latest snapshot as of that day's end has a status other
    than 'ACTIVE'. Gaps are tracked by their boundaries, so cost is independent of gap length.
    """
    ad_window = Window.partitionBy("account_id", "ad_id")
    date_window = ad_window.orderBy("date")
    days_present = count_if("is_present")
    is_missing = (
        ~col("is_present")
        & days_present.over(date_window).between(1, days_present.over(ad_window) - 1)
        & coalesce(last("is_running", ignorenulls=True).over(date_window), lit(True))
    )
    gap_boundaries = "stack(2, date, is_present, missed, until, false, -missed) AS (date, is_present, step)"
    open_gaps = F.sum("step").over(Window.partitionBy("account_id").orderBy("date"))
    return (
        _get_boundary_days(ad_daily, ads)
        .withColumns(
            {"missed": is_missing.cast("int"), "until": lead("date").over(date_window)}
        )
        .selectExpr("account_id", gap_boundaries)
        .filter("date IS NOT NULL")
        .groupBy(*ACCOUNT_DAY_KEY)
        .agg(*aggregate_exprs(ads_present="count_if(is_present)", step="sum(step)"))
        .withColumn("ads_missing", open_gaps)
        .filter("ads_present > 0 AND ads_missing > 0")
        .withColumn(
            "missing_share", ratio("ads_missing", expr("ads_present + ads_missing"))
        )
        .drop("step")
    )


def _get_boundary_days(ad_daily: DataFrame, ads: DataFrame) -> DataFrame:
    """Return each ad's dates with data, the day after each of them, and its snapshot dates."""
    ad_key = ["account_id", "ad_id"]
    keyed_rows = ad_daily.filter(has_ad_day_key())
    snapshots = ads.withColumn("date", utc_date("synced_at"))
    statuses = (
        first_per_key(snapshots, ["ad_id", "date"], [desc("synced_at")])
        .selectExpr("ad_id", "date", "coalesce(status = 'ACTIVE', true) AS is_running")
        .join(keyed_rows.select(*ad_key).distinct(), "ad_id")
    )
    flag_exprs = aggregate_exprs(
        is_present="bool_or(is_present) IS TRUE", is_running="bool_or(is_running)"
    )
    return (
        keyed_rows.selectExpr(
            *ad_key, "stack(2, date, true, date + 1, false) AS (date, is_present)"
        )
        .unionByName(statuses, allowMissingColumns=True)
        .groupBy(*ad_key, "date")
        .agg(*flag_exprs)
    )


def find_duplicate_inflated_winners(fact: DataFrame, rules: WinnerRules) -> DataFrame:
    """Find creatives whose level or achieved date changes after deduplicating by ad-day.

    Rows without an ad ID or date cannot be restated, so both sides of the comparison include them.
    """
    current = current_ad_days(fact, precedence=[*PRECEDENCE_COLUMNS, "ad_name"])
    deduplicated = current.unionByName(fact.filter(~has_ad_day_key()))

    def compute_levels(df: DataFrame, prefix: str) -> DataFrame:
        return get_highest_levels(df, rules).select(
            "ad_name",
            col("level_num").alias(f"{prefix}_level"),
            col("achieved_date").alias(f"{prefix}_date"),
            col("bonus").alias(f"{prefix}_bonus"),
        )

    return (
        compute_levels(fact, "counted")
        .join(compute_levels(deduplicated, "deduplicated"), "ad_name", "full")
        .fillna(0)
        .filter(
            "counted_level <> deduplicated_level OR NOT counted_date <=> deduplicated_date"
        )
    )
