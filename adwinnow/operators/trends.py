"""Time-series metrics. Rows are pre-aggregated by period to bound the size of every window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    explode,
    floor,
    get,
    shiftright,
    size,
    sort_array,
    unix_date,
    when,
)

from adwinnow.functions.measures import MONEY_SUM_TYPE, exact, money_sums, ratio, sums
from adwinnow.operators.ad_days import has_ad_day_key
from adwinnow.operators.joins import join_lookup
from adwinnow.operators.taxonomy import with_name_attributes
from adwinnow.settings import Amount, Settings
from adwinnow.sources.workspace import materialize


def compute_rolling_kpis(df: DataFrame) -> DataFrame:
    """Compute each creative's KPIs over the trailing seven calendar days and the prior seven."""
    week_window = _calendar_day_window("ad_name", -6, 0)
    prior_week_window = _calendar_day_window("ad_name", -13, -7)

    def sum_over(name: str, window: WindowSpec) -> Column:
        return F.sum(name).over(window)

    daily_df = (
        df.dropna(subset=["ad_name", "date"])
        .groupBy("ad_name", "date")
        .agg(*sums("spend", "revenue", "clicks", "impressions"))
        .withColumn("day_number", unix_date("date"))
    )
    rolling_df = daily_df.withColumns(
        {
            "active_days_7d": count("*").over(week_window),
            "spend_7d": sum_over("spend", week_window).cast(MONEY_SUM_TYPE),
            "revenue_7d": sum_over("revenue", week_window).cast(MONEY_SUM_TYPE),
            "ctr_7d": ratio(
                sum_over("clicks", week_window), sum_over("impressions", week_window)
            ),
            "prior_spend_7d": sum_over("spend", prior_week_window).cast(MONEY_SUM_TYPE),
            "prior_revenue_7d": sum_over("revenue", prior_week_window),
        }
    )
    return rolling_df.select(
        "ad_name",
        "date",
        "active_days_7d",
        "spend_7d",
        "revenue_7d",
        ratio("revenue_7d", "spend_7d").alias("roas_7d"),
        "ctr_7d",
        "prior_spend_7d",
        ratio("prior_revenue_7d", "prior_spend_7d").alias("prior_roas_7d"),
    )


def compute_fatigue_curve(df: DataFrame, settings: Settings) -> DataFrame:
    """Compute CTR and ROAS per angle, by whole weeks since each ad's first day."""
    measures = [*money_sums("spend", "revenue"), *sums("clicks", "impressions")]
    df = df.filter(has_ad_day_key())
    first_days_df = materialize(
        df.groupBy("ad_id").agg(F.min("date").alias("first_day"))
    )
    weekly_df = (
        join_lookup(df, first_days_df, ["ad_id"], spread_by=["ad_name", "date"])
        .withColumn("age_week", floor(datediff("date", "first_day") / 7))
        .groupBy("ad_id", "ad_name", "age_week")
        .agg(*measures)
    )
    curve_df = (
        with_name_attributes(weekly_df, settings, ["angle"])
        .groupBy("angle", "age_week")
        .agg(count_distinct("ad_id").alias("ad_count"), *measures)
        .withColumns(
            {"ctr": ratio("clicks", "impressions"), "roas": ratio("revenue", "spend")}
        )
    )
    angle_window = Window.partitionBy("angle")
    baseline_ctr = F.max(when(col("age_week") == 0, col("ctr"))).over(angle_window)
    return curve_df.withColumn("ctr_index", ratio("ctr", baseline_ctr))


def detect_spend_anomalies(
    df: DataFrame, history_days: int = 28, min_history: int = 7, factor: Amount = 5
) -> DataFrame:
    """Return campaign-days with spend at least ``factor`` times above or below the trailing median."""
    daily_df = (
        df.dropna(subset=["campaign_id", "date", "spend"])
        .groupBy("campaign_id", "date")
        .agg(*sums("spend"))
        .withColumn("day_number", unix_date("date"))
    )
    spend_history = collect_list("spend").over(
        _calendar_day_window("campaign_id", -history_days, -1)
    )
    history_size = size("history")
    median_low, median_high = (
        get("history", shiftright(history_size - offset, 1)) for offset in (1, 0)
    )
    with_median_df = (
        daily_df.withColumn("history", spend_history)
        .filter(history_size >= min_history)
        .withColumn("history", sort_array("history"))
        .withColumn("median", (median_low + median_high) * exact(0.5))
    )
    spend, median = col("spend"), col("median")
    anomaly_type = when(spend >= median * exact(factor), "spike").when(
        spend * exact(factor) <= median, "drop"
    )
    return with_median_df.select(
        "campaign_id",
        "date",
        spend,
        history_size.cast("long").alias("history_days"),
        median.cast("double").alias("median_spend"),
        ratio(spend, median).alias("ratio"),
        # Use explode instead of a filter: predicate pushdown would re-sort the history for every reference.
        explode(array_compact(array(when(median > 0, anomaly_type)))).alias("kind"),
    )


def _calendar_day_window(partition_key: str, start: int, end: int) -> WindowSpec:
    return (
        Window.partitionBy(partition_key).orderBy("day_number").rangeBetween(start, end)
    )
