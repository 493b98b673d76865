"""Select and enrich the winners to insert into the alert queue."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    date_sub,
    explode,
    expr,
    get,
    greatest,
    isnull,
    lit,
    posexplode,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from adwinnow.functions.dates import utc_date, utc_midnight
from adwinnow.functions.levels import SHORT_LABEL, parse_level_label
from adwinnow.functions.text import empty_if_null
from adwinnow.operators.fact import build_fact_rows
from adwinnow.operators.joins import prefilter_by_keys
from adwinnow.operators.ordering import repartition_by_key
from adwinnow.operators.profiles import (
    aggregate_ad_versions,
    first_ad_exprs,
    resolve_creative_identifiers,
    platform_link,
)
from adwinnow.operators.taxonomy import with_name_attributes
from adwinnow.operators.winners import (
    CREATIVE_KEY,
    NEW_WINNER,
    compute_daily_totals,
    get_highest_levels,
)
from adwinnow.settings import Settings, WinnerRules
from adwinnow.sources.schemas import QUEUE
from adwinnow.sources.workspace import materialize

QUEUE_KEY = ("ad_id", "ad_name", "achieved_date", "winner_type")

# Every winner is queued as new; see ``winners.compute_progressions`` for actual level transitions.
_CONSTANT_COLUMNS = {
    "segment": "Default",
    "is_same_month_progression": False,
    "is_cross_month_progression": False,
    "previous_level": None,
    "previous_achievement_date": None,
    "months_since_last_level": None,
    "progression_path": NEW_WINNER,
}
_QUEUE_COLUMN_MAPPING = {
    "spend_at_level": "spend",
    "revenue_at_level": "revenue",
    "roas_at_level": "roas",
    "creativetype": "brief_type",
    "platform_url": "creative_facebook_url",
}


def enrich_winners(
    winners: DataFrame,
    fact: DataFrame,
    thumbnails: DataFrame,
    settings: Settings,
    keys: Sequence[str] = CREATIVE_KEY,
) -> DataFrame:
    """Add the queue columns to ``get_highest_levels`` output using the matching fact rows."""
    identifiers = resolve_creative_identifiers(
        fact, thumbnails, settings, ["campaign_name"], keys=keys
    )
    joined = winners.join(identifiers, list(keys))
    return (
        with_name_attributes(joined, settings, ["editor", "creativetype"])
        .withColumnsRenamed(_QUEUE_COLUMN_MAPPING)
        .withColumns(
            {
                name: lit(value).cast(QUEUE[name])
                for name, value in _CONSTANT_COLUMNS.items()
            }
        )
    )


def build_queue_rows(
    winners: DataFrame, fact: DataFrame, thumbnails: DataFrame, settings: Settings
) -> DataFrame:
    """Apply ``enrich_winners``, prefiltering the inputs by ad name when there are few winners.

    Filter the winners before calling this: on most days nearly all have already been reported.
    """
    winners = materialize(winners)
    fact, thumbnails = (
        prefilter_by_keys(df, winners, "ad_name") for df in (fact, thumbnails)
    )
    versions = aggregate_ad_versions(
        fact, "campaign_name", "creative_facebook_url_fixed"
    )
    return enrich_winners(winners, versions, thumbnails, settings)


def filter_unreported(
    candidates: DataFrame, history: DataFrame, rules: WinnerRules
) -> DataFrame:
    """Drop candidates reported with the same label, or a short label of an equal or higher level.

    A higher long label does not exclude a candidate; ``filter_above_known_level`` covers that case.
    """
    label = col("winner_type")
    reported = (
        history.filter(parse_level_label(label, rules) > 0)
        .select(
            col("ad_name").alias("reported_name"),
            label.alias("reported_label"),
            parse_level_label(label, rules, (SHORT_LABEL,)).alias("reported_level"),
        )
        .distinct()
    )
    is_reported = (col("reported_label") == label) | (
        col("reported_level") >= col("level_num")
    )
    same_name = col("ad_name") == col("reported_name")
    return candidates.join(reported, same_name & is_reported, "left_anti")


def filter_unqueued(
    candidates: DataFrame, queue: DataFrame, merge_key: Sequence[str] = QUEUE_KEY
) -> DataFrame:
    """Return the rows an insert-only merge would add. Keys containing a null never match."""
    queued_keys = queue.select(*merge_key).dropna().distinct()
    return candidates.join(queued_keys, list(merge_key), "left_anti")


def classify_merge_candidates(
    candidates: DataFrame, history: DataFrame, queue: DataFrame, rules: WinnerRules
) -> DataFrame:
    """Label each candidate with its merge ``outcome``: 'reported', 'queued' or 'new'."""
    candidates = materialize(candidates.select(*QUEUE, "level_num"))
    unreported = filter_unreported(candidates, history, rules)
    inserts = filter_unqueued(unreported, queue)
    return (
        candidates.join(
            inserts.select("ad_name", lit("new").alias("if_new")), "ad_name", "left"
        )
        .join(
            unreported.select("ad_name", lit("queued").alias("if_queued")),
            "ad_name",
            "left",
        )
        .select(
            *QUEUE, coalesce("if_new", "if_queued", lit("reported")).alias("outcome")
        )
    )


def get_known_levels(rules: WinnerRules, *tables: DataFrame) -> DataFrame:
    """Return each ad name's highest level in the queue or history, parsing both label formats."""
    labels = tables[0].select("ad_name", "winner_type")
    for table in tables[1:]:
        labels = labels.union(table.select("ad_name", "winner_type"))
    level = parse_level_label(col("winner_type"), rules)
    return labels.groupBy("ad_name").agg(F.max(level).alias("known_level"))


def with_known_level(df: DataFrame, known_levels: DataFrame) -> DataFrame:
    return df.join(known_levels, "ad_name", "left").fillna(0, ["known_level"])


def filter_above_known_level(winners: DataFrame, known_levels: DataFrame) -> DataFrame:
    """Keep winners whose level exceeds their ``known_level``, regardless of IDs and dates."""
    return with_known_level(winners, known_levels).filter(
        col("level_num") > col("known_level")
    )


def identity_digest(fact: DataFrame, settings: Settings, *keys: str) -> DataFrame:
    """Pre-aggregate fact rows for ``build_queue_rows`` to at most two per ad name and ``keys``.

    Digests from multiple batches can be unioned and used in place of all their fact rows.
    """
    link = col("creative_facebook_url_fixed")
    normalized_link = when(
        link.isNotNull(), empty_if_null(platform_link(link, settings))
    )
    return (
        fact.groupBy("ad_name", *keys, link.isNull().alias("lacks_link"))
        .agg(
            *first_ad_exprs(["campaign_name"]),
            F.max(normalized_link).alias("creative_facebook_url_fixed"),
        )
        .withColumnRenamed("first_date", "date")
        .drop("lacks_link")
    )


def get_visible_rows(ad_daily: DataFrame, first_run: date, last_run: date) -> DataFrame:
    """Build fact rows with ``visible_from``, the first run by which each was synced and created."""
    synced = ad_daily.filter(
        col("synced_at") < utc_midnight(last_run + timedelta(days=1))
    )
    visible_from = greatest(
        lit(first_run), utc_date("synced_at"), utc_date("ad_created_time")
    )
    return build_fact_rows(synced, last_run).withColumn("visible_from", visible_from)


def compute_winners_by_run(
    visible_rows: DataFrame, rules: WinnerRules, last_run: date
) -> DataFrame:
    """Compute the highest levels across runs; each row is valid from ``first_run`` to ``last_run``.

    Instead of scanning the import once per run, each ad name is evaluated once for every day on
    which its visible rows change. Most names never change.
    """
    change_days = collect_set("visible_from").over(Window.partitionBy("ad_name"))
    next_change = get("changes", col("change") + 1)
    daily_totals = compute_daily_totals(visible_rows, ["ad_name", "visible_from"])
    per_period = (
        repartition_by_key(
            daily_totals, "ad_name", _estimate_rows_to_evaluate(visible_rows)
        )
        .withColumn("changes", sort_array(change_days))
        .select("*", posexplode("changes").alias("change", "first_run"))
        .filter(col("visible_from") <= col("first_run"))
        .withColumn("last_run", coalesce(date_sub(next_change, 1), lit(last_run)))
    )
    return get_highest_levels(per_period, rules, ["ad_name", "first_run", "last_run"])


def _estimate_rows_to_evaluate(visible_rows: DataFrame) -> int:
    """Return an upper bound: row count times number of change dates, summed over ad names."""
    changes = visible_rows.groupBy(
        xxhash64("ad_name").alias("name"), "visible_from"
    ).count()
    estimates = changes.groupBy("name").agg(expr("sum(count) * count(*) AS judged"))
    return estimates.agg(F.sum("judged")).first()[0] or 0


def compute_inserts_by_run(
    winners: DataFrame,
    visible_rows: DataFrame,
    thumbnails: DataFrame,
    queue: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Compute queue inserts per ``run_date`` from unreported ``compute_winners_by_run`` rows.

    A key is inserted by the first run that produces it, or by every such run if it contains a null.
    """
    period_key = ["ad_name", "first_run"]
    winners = materialize(winners)
    period_digests = (
        identity_digest(
            prefilter_by_keys(visible_rows, winners, "ad_name"),
            settings,
            "visible_from",
        )
        .join(winners.select(*period_key), "ad_name")
        .filter(col("visible_from") <= col("first_run"))
    )
    is_first_run = col("run_date") == F.min("run_date").over(
        Window.partitionBy(*QUEUE_KEY)
    )
    return (
        filter_unqueued(
            enrich_winners(winners, period_digests, thumbnails, settings, period_key),
            queue,
        )
        .withColumn("run_date", explode(sequence("first_run", "last_run")))
        .withColumn(
            "is_inserted", is_first_run | isnull("ad_id") | isnull("achieved_date")
        )
        .filter("is_inserted")
        .select("run_date", *QUEUE)
    )
