"""Measure when each winner level became detectable in synced data, and the latency of its alert.

Re-evaluating a creative at every sync would cost O(days * syncs). Instead each day starts from its
final running totals, and only rows that arrived after that day was first seen are subtracted, in
reverse sync order. Rows that arrive in order cause no extra work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    datediff,
    desc,
    explode,
    expr,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from adwinnow.functions.dates import utc_date
from adwinnow.functions.levels import parse_level_label, qualifying_level
from adwinnow.functions.measures import MONEY_SUM_TYPE, money_sums, sums
from adwinnow.functions.sql_text import aggregate_exprs
from adwinnow.operators.alerts import is_successful_delivery
from adwinnow.operators.ordering import repartition_by_key
from adwinnow.settings import WinnerRules

_MEASURES = {
    "spend": MONEY_SUM_TYPE,
    "revenue": MONEY_SUM_TYPE,
    "revenue_values": "bigint",
}


def compute_alert_latency(
    fact: DataFrame, receipts: DataFrame, rules: WinnerRules
) -> DataFrame:
    """Return the detection and alert delivery times of every level a creative ever reached."""
    level = parse_level_label(col("winner_type"), rules).alias("level_num")
    deliveries = receipts.filter(is_successful_delivery()).groupBy("ad_name", level)
    first_deliveries = deliveries.agg(F.min("sent_at").alias("delivered_at"))
    detected_on = utc_date("detectable_at")
    return (
        _find_first_detections(_build_qualifying_intervals(fact, rules), rules)
        .join(first_deliveries, ["ad_name", "level_num"], "left")
        .select(
            *("ad_name", "level_num", "achieved_date", "detectable_at", "delivered_at"),
            datediff(detected_on, "achieved_date").cast("long").alias("data_lag_days"),
            datediff(utc_date("delivered_at"), detected_on)
            .cast("long")
            .alias("alert_lag_days"),
            "still_earned",
        )
    )


def _build_qualifying_intervals(fact: DataFrame, rules: WinnerRules) -> DataFrame:
    """Return the intervals in which each creative-day qualified for a level, as of each sync."""
    named_ads = fact.filter("ad_name IS NOT NULL").selectExpr(
        *("ad_name", "date", "synced_at"),
        "coalesce(spend, 0) AS spend",
        "coalesce(revenue, 0) AS revenue",
        "int(revenue IS NOT NULL) AS revenue_values",
    )
    deltas = repartition_by_key(
        _aggregate_by_day_and_sync(named_ads), "ad_name", named_ads.count()
    )
    date_window = Window.partitionBy("ad_name").orderBy("date")
    final_totals = [
        F.sum(name).over(date_window).cast(dtype).alias(name)
        for name, dtype in _MEASURES.items()
    ]
    first_seen = (
        F.min("synced_at").over(date_window.rangeBetween(0, 0)).alias("first_seen")
    )
    affected_days = """filter(days, day -> day.date <=> date
        OR (day.date > date OR date IS NULL) AND day.first_seen < synced_at)"""
    changes = _aggregate_by_day_and_sync(
        deltas.withColumn("own_day", struct("date", first_seen, *final_totals))
        .withColumn("days", collect_set("own_day").over(Window.partitionBy("ad_name")))
        .select(
            "ad_name",
            explode(expr(affected_days)).alias("date"),
            "synced_at",
            *_MEASURES,
        )
    )

    latest_first = Window.partitionBy("ad_name", "date").orderBy(desc("synced_at"))
    later_syncs = latest_first.rowsBetween(Window.unboundedPreceding, -1)
    spend, revenue, revenue_count = (
        col(f"date.{name}")
        - coalesce(F.sum(name).over(later_syncs), lit(0)).cast(dtype)
        for name, dtype in _MEASURES.items()
    )
    level = col("level_num")
    return (
        changes.withColumn(
            "level_num",
            qualifying_level(spend, when(revenue_count > 0, revenue), rules),
        )
        .withColumn("is_change", ~level.eqNullSafe(lead(level).over(latest_first)))
        .filter("is_change")
        .withColumn("until", lag("synced_at").over(latest_first))
        .filter(level.isNotNull())
        .selectExpr(
            "ad_name",
            "struct(date.date, level_num, synced_at AS since, until) AS spell",
        )
    )


def _find_first_detections(intervals: DataFrame, rules: WinnerRules) -> DataFrame:
    """Find when each level first became a creative's highest with an open qualifying interval."""
    events = intervals.selectExpr(
        "*", "stack(2, spell.since, 1, spell.until, -1) AS (moment, step)"
    ).filter("moment IS NOT NULL")
    window = Window.partitionBy("ad_name").orderBy("moment")
    open_counts = {
        level: F.sum(when(col("spell.level_num") == level, col("step"))).over(window)
        for level in reversed(rules.levels)
    }
    active_levels = [when(count > 0, level) for level, count in open_counts.items()]
    detections = ", ".join(
        f"struct({n}L AS level_num, min(moment) FILTER (WHERE held = {n}) AS detectable_at)"
        for n in rules.levels
    )
    agg_exprs = aggregate_exprs(
        sightings=f"array({detections})",
        spells="collect_set(spell)",
        last="max_by(held, moment)",
    )
    open_at_detection = """s.level_num = level_num AND s.since <= detectable_at
        AND coalesce(s.until > detectable_at, true)"""
    return (
        events.withColumn("held", coalesce(*active_levels, lit(0)))
        .groupBy("ad_name")
        .agg(*agg_exprs)
        .select("*", inline("sightings"))
        .filter("detectable_at IS NOT NULL")
        .selectExpr(
            *("ad_name", "level_num", "detectable_at"),
            f"array_min(filter(spells, s -> {open_at_detection})).date AS achieved_date",
            "last >= level_num AS still_earned",
        )
    )


def _aggregate_by_day_and_sync(df: DataFrame) -> DataFrame:
    totals = [*money_sums("spend", "revenue"), *sums("revenue_values")]
    return df.groupBy("ad_name", "date", "synced_at").agg(*totals)
