"""Approximate distinct counts and percentiles using bounded-size sketches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    when,
)

from adwinnow.functions.dates import month_start
from adwinnow.functions.measures import ratio, sums_or_zero, zero_if_null
from adwinnow.functions.text import null_if_empty

# 2^14 registers take at most 16 kB and give a standard error below 1%.
SKETCH_BITS = 14
QUANTILES = {"p25": 0.25, "p50": 0.5, "p90": 0.9, "p99": 0.99}

SCOPES = {
    "account_month": ["account_id", "month_start"],
    "account": ["account_id"],
    "month": ["month_start"],
    "all": [],
}


def activity_sketches(df: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of ad IDs and names with positive spend, per account and month."""
    return (
        df.filter(col("date").isNotNull() & (col("spend") > 0))
        .groupBy("account_id", month_start("date").alias("month_start"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(null_if_empty("ad_id"), SKETCH_BITS).alias("ads"),
            hll_sketch_agg(null_if_empty("ad_name"), SKETCH_BITS).alias("names"),
        )
    )


def estimate_active_counts(sketches_df: DataFrame) -> DataFrame:
    """Estimate distinct ad IDs and names for each of the ``SCOPES`` by merging the sketches."""

    def estimate_distinct(name: str) -> Column:
        return zero_if_null(hll_sketch_estimate(hll_union_agg(name))).alias(
            f"active_{name}"
        )

    aggs = [
        *sums_or_zero("row_count"),
        estimate_distinct("ads"),
        estimate_distinct("names"),
    ]
    result_df, *rollup_dfs = (
        sketches_df.groupBy(*keys).agg(*aggs).select(lit(scope).alias("scope"), "*")
        for scope, keys in SCOPES.items()
    )
    for rollup_df in rollup_dfs:
        result_df = result_df.unionByName(rollup_df, allowMissingColumns=True)
    return result_df


def compute_kpi_percentiles(df: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate ad-day KPI percentiles per account and month, within ``1 / accuracy`` rank error."""

    def safe_ratio(numerator: str, denominator: str) -> Column:
        return when(col(denominator) > 0, ratio(numerator, denominator))

    metrics = {
        "spend": col("spend").cast("double"),
        "ctr": safe_ratio("clicks", "impressions"),
        "cpc": safe_ratio("spend", "clicks"),
        "roas": safe_ratio("revenue", "spend"),
    }
    summaries = [
        struct(
            lit(name).alias("metric"),
            count(name).alias("observations"),
            percentile_approx(name, list(QUANTILES.values()), accuracy).alias("values"),
        )
        for name in metrics
    ]
    group_keys = ["account_id", "month_start"]
    percentiles = [
        col("values")[index].alias(name) for index, name in enumerate(QUANTILES)
    ]
    return (
        df.filter(col("date").isNotNull())
        .withColumns({"month_start": month_start("date"), **metrics})
        .groupBy(*group_keys)
        .agg(array(*summaries).alias("summaries"))
        .select(*group_keys, inline("summaries"))
        .filter(col("observations") > 0)
        .select(*group_keys, "metric", "observations", *percentiles)
    )
