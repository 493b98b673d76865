"""Compute the probability that each variant of a brief has the highest conversion rate.

A variant's rate has the posterior Beta(1 + purchases, 1 + clicks - purchases). The CDF of a brief's
maximum rate is the product of its variants' CDFs, so summing log-CDFs on a shared grid replaces
pairwise comparisons. The probability that the maximum falls in a grid cell is allocated to the
variants in proportion to their contribution to the increase of that sum. The computation is
deterministic, and a brief's probabilities sum to 1.

Rates are represented as log-odds, where every Beta density is smooth and unimodal.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    ceil,
    col,
    collect_list,
    count,
    inline,
    log,
    pandas_udf,
    pmod,
    posexplode,
    sort_array,
    sqrt,
    struct,
    xxhash64,
)

from adwinnow.functions.measures import sums_or_zero
from adwinnow.operators.joins import join_lookup
from adwinnow.operators.taxonomy import with_name_attributes
from adwinnow.settings import Settings
from adwinnow.sources.workspace import materialize

GRID_POINTS = 320
GRID_RADIUS_STDDEVS = 13


def compute_win_probabilities(
    df: DataFrame, settings: Settings, chunk_size: int = 256
) -> DataFrame:
    """Compute ``p_best`` for each eligible ad name in briefs with at least two eligible variants.

    Variants are passed to the UDFs in chunks of about ``chunk_size`` to parallelize large briefs.
    """
    clicks = col("clicks")
    purchases = col("purchases")
    eligible = (
        df.where(col("ad_name").isNotNull())
        .groupBy("ad_name")
        .agg(*sums_or_zero("clicks", "purchases"))
        .where((clicks > 0) & purchases.between(0, clicks))
    )
    variants = materialize(with_name_attributes(eligible, settings, ["brief_number"]))
    chunk_id = pmod(xxhash64("ad_name"), ceil(col("variants") / chunk_size))
    chunks = (
        join_lookup(variants, _brief_grids(variants), ["brief_number"], ["ad_name"])
        .where(col("variants") > 1)
        .groupBy(
            "brief_number", "variants", "low", "high", "finest", chunk_id.alias("chunk")
        )
        .agg(
            sort_array(collect_list(struct("ad_name", clicks, purchases))).alias(
                "members"
            )
        )
    )

    log_cdf_udf, win_probability_udf = _make_integration_udfs(
        GRID_POINTS, GRID_RADIUS_STDDEVS
    )
    count_cols = [col("members")[name].alias(name) for name in ("clicks", "purchases")]
    udf_inputs = [*count_cols, "low", "high", "finest"]
    partial_log_cdfs = posexplode(log_cdf_udf(struct(*udf_inputs))).alias(
        "point", "part"
    )
    multi_chunk_log_cdfs = (
        chunks.where(col("variants") > chunk_size)
        .select("brief_number", partial_log_cdfs)
        .groupBy("brief_number", "point")
        .agg(F.sum("part").alias("total"))
        .groupBy("brief_number")
        .agg(
            sort_array(collect_list(struct("point", "total")))["total"].alias("log_cdf")
        )
    )
    return (
        join_lookup(
            chunks,
            multi_chunk_log_cdfs,
            ["brief_number"],
            ["chunk"],
            count_from=variants,
        )
        .withColumn("share", win_probability_udf(struct(*udf_inputs, "log_cdf")))
        .select("brief_number", "variants", inline(arrays_zip("members", "share")))
        .select(
            "members.ad_name",
            "brief_number",
            "variants",
            "members.clicks",
            "members.purchases",
            F.round("share", 12).alias("p_best"),
        )
    )


def _brief_grids(variants: DataFrame) -> DataFrame:
    """Return the bounds of each brief's maximum rate and its smallest variant standard deviation."""
    alpha = col("purchases") + 1.0
    beta = col("clicks") - col("purchases") + 1.0
    mode = log(alpha / beta)
    stddev = sqrt(1 / alpha + 1 / beta)
    return variants.groupBy("brief_number").agg(
        count("*").alias("variants"),
        F.max(mode - GRID_RADIUS_STDDEVS * stddev).alias("low"),
        F.max(mode + GRID_RADIUS_STDDEVS * stddev).alias("high"),
        F.min(stddev).alias("finest"),
    )


def _make_integration_udfs(
    num_points: int, radius: float
) -> tuple[Callable[..., Column], Callable[..., Column]]:
    """Build pandas UDFs for a chunk's summed log-CDF and its variants' win probabilities.

    They are closures so that Spark serializes them by value; executors need only NumPy and pandas.
    """

    def compute_log_cdfs(chunk) -> np.ndarray:
        """Evaluate the log-CDFs on the brief's grid, one row per variant."""
        # Competitive low-variance variants lie just above ``low``, so the grid is densest there.
        log_span = np.log1p((chunk.high - chunk.low) / chunk.finest)
        grid = chunk.low + chunk.finest * np.expm1(np.linspace(0, log_span, num_points))
        alpha = 1.0 + np.asarray(chunk.purchases)[:, None]
        beta = 2.0 + np.asarray(chunk.clicks)[:, None] - alpha
        offsets = np.sqrt(1 / alpha + 1 / beta) * np.linspace(
            -radius, radius, num_points
        )
        variant_grids = np.log(alpha / beta) + offsets
        midpoints = (variant_grids[:, 1:] + variant_grids[:, :-1]) / 2
        log_density = alpha * midpoints - (alpha + beta) * np.log1p(np.exp(midpoints))
        mass = np.exp(log_density - log_density.max(axis=1, keepdims=True)) + 1e-200
        lower_tail = mass.cumsum(axis=1)[:, :-1]
        upper_tail = mass[:, ::-1].cumsum(axis=1)[:, -2::-1]
        # Log-odds are nearly linear in both tails, which keeps interpolation accurate there.
        log_odds = [
            np.interp(grid, *xy)
            for xy in zip(variant_grids[:, 1:-1], np.log(upper_tail / lower_tail))
        ]
        return -np.log1p(np.exp(log_odds))

    def compute_p_best(chunk) -> np.ndarray:
        log_cdfs = compute_log_cdfs(chunk)
        brief_log_cdf = (
            log_cdfs.sum(axis=0) if chunk.log_cdf is None else np.asarray(chunk.log_cdf)
        )
        delta = np.diff(brief_log_cdf)
        weights = np.divide(
            np.diff(np.exp(brief_log_cdf)),
            delta,
            out=np.zeros_like(delta),
            where=delta > 0,
        )
        return np.clip(np.diff(log_cdfs) @ weights, 0, 1)

    def make_udf(func) -> Callable[..., Column]:
        def apply(chunks: pd.DataFrame) -> pd.Series:
            return pd.Series(
                [func(chunk) for chunk in chunks.itertuples()], dtype=object
            )

        return pandas_udf(apply, "array<double>")

    return make_udf(lambda chunk: compute_log_cdfs(chunk).sum(axis=0)), make_udf(
        compute_p_best
    )
