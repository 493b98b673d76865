"""Campaign revenue models: a short-term forecast and spend response curves."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    datediff,
    explode,
    floor,
    greatest,
    lit,
    log,
    pmod,
    regr_intercept,
    regr_slope,
)

from adwinnow.functions.measures import (
    MONEY_SUM_TYPE,
    exact,
    money_sums,
    ratio,
    sum_where,
    sums,
)

# Forecast features: a period's total revenue and its trailing 7-, 3- and 1-day revenue.
TRAILING_DAYS = (7, 3, 1)
FEATURES = ("recent_revenue", *(f"last_{days}_days" for days in TRAILING_DAYS))


def aggregate_campaign_days(df: DataFrame) -> DataFrame:
    group_keys = ["campaign_id", "date"]
    return (
        df.dropna(subset=group_keys).groupBy(*group_keys).agg(*sums("spend", "revenue"))
    )


def build_revenue_periods(df: DataFrame, origin: date, period_days: int) -> DataFrame:
    """Compute ``FEATURES`` and next-period revenue for each campaign and period in which it ran.

    Period 0 covers the ``period_days`` days ending on ``origin``, period 1 precedes it, and so on.
    Only period 0's ``actual_revenue`` depends on data after the forecast origin.
    """
    age_days = datediff(lit(origin), "date")
    row_period = floor(age_days / period_days)
    in_period = col("period") == row_period
    trailing_sums = [
        sum_where(in_period & (pmod(age_days, period_days) < days), "revenue").alias(
            f"last_{days}_days"
        )
        for days in TRAILING_DAYS
    ]
    return (
        aggregate_campaign_days(df)
        .withColumn("period", explode(array(row_period, row_period + 1)))
        .filter(col("period") >= 0)
        .groupBy("campaign_id", "period")
        .agg(
            bool_or(in_period).alias("ran"),
            sum_where(in_period, "revenue")
            .cast(MONEY_SUM_TYPE)
            .alias("recent_revenue"),
            sum_where(~in_period, "revenue")
            .cast(MONEY_SUM_TYPE)
            .alias("actual_revenue"),
            *trailing_sums,
        )
        .filter("ran")
    )


def fit_forecast(
    examples: DataFrame,
    period_days: int,
    iterations: int = 3,
    prior_strength: float = 1.0,
) -> list[float]:
    """Fit ``FEATURES`` weights, shared by all campaigns, to approximately minimize absolute error.

    Uses iteratively reweighted least squares so that a few very large campaigns do not dominate
    the fit. The weights are shrunk towards a prior that extrapolates the trailing three-day run
    rate and has the influence of ``prior_strength`` average examples.
    """
    prior = weights = np.array(
        [period_days / 3 if name == "last_3_days" else 0.0 for name in FEATURES]
    )
    count, scale = examples.agg(
        F.count("*"), avg(F.abs("actual_revenue")).cast("double")
    ).first()
    terms = [col(name).cast("double") for name in (*FEATURES, "actual_revenue")]
    for _ in range(iterations if count else 0):
        sample_weight = 1 / (
            F.abs(terms[-1] - predict_revenue(weights.tolist())) + (scale or 1.0) / 10
        )
        products = [
            F.sum(sample_weight * left * right)
            for left in terms[:-1]
            for right in terms
        ]
        moments = np.array(examples.agg(*products).first()).reshape(len(FEATURES), -1)
        gram, target = moments[:, :-1], moments[:, -1]
        penalty = np.diag(gram.diagonal() * prior_strength / count)
        weights = prior + np.linalg.lstsq(gram + penalty, target - gram @ prior)[0]
    return weights.tolist()


def predict_revenue(weights: Sequence[float]) -> Column:
    """Predict next-period revenue from a ``build_revenue_periods`` row, floored at zero."""
    prediction = sum(
        col(name).cast("double") * weight for name, weight in zip(FEATURES, weights)
    )
    return greatest(prediction, lit(0.0))


def evaluate_forecast(forecasts: DataFrame) -> DataFrame:
    """Compare the forecast's total absolute error with a naive baseline that repeats recent revenue."""

    def sum_absolute_error(column: str) -> Column:
        return F.sum(F.abs(col(column) - col("actual_revenue"))).cast("double")

    return forecasts.agg(
        F.count("*").alias("campaigns"),
        sum_absolute_error("forecast_revenue").alias("forecast_error"),
        sum_absolute_error("recent_revenue").alias("naive_error"),
    ).withColumn("error_ratio", ratio("forecast_error", "naive_error"))


def fit_response_curves(
    df: DataFrame, min_days: int = 10, min_spend_ratio: float = 1.1
) -> DataFrame:
    """Regress log daily revenue on log daily spend per campaign and compute its marginal ROAS.

    A campaign needs at least ``min_days`` days with positive spend and revenue, and a max-to-min
    spend ratio of at least ``min_spend_ratio`` over those days.
    """
    spend, revenue = col("spend"), col("revenue")
    return (
        aggregate_campaign_days(df)
        .filter((spend > 0) & (revenue > 0))
        .groupBy("campaign_id")
        .agg(
            F.count("*").alias("day_count"),
            *money_sums("spend", "revenue"),
            regr_slope(log(revenue), log(spend)).alias("elasticity"),
            regr_intercept(log(revenue), log(spend)).alias("intercept"),
            (F.max(spend) >= F.min(spend) * exact(min_spend_ratio)).alias("varied"),
        )
        .filter((col("day_count") >= min_days) & col("varied"))
        .drop("varied")
        .withColumn("marginal_roas", col("elasticity") * ratio(revenue, spend))
    )
