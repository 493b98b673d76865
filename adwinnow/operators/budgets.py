"""Budget reallocation within each account."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    greatest,
    inline,
    least,
    lit,
    max_by,
    struct,
    when,
)

from adwinnow.functions.measures import exact, ratio, sums_or_zero
from adwinnow.operators.joins import join_lookup
from adwinnow.operators.ordering import with_running_sums
from adwinnow.settings import Amount


def reallocate(
    df: DataFrame, floor: Amount = Decimal("0.5"), cap: Amount = 2
) -> DataFrame:
    """Reallocate each account's spend across its ad sets in proportion to their revenue.

    An ad set's budget is ``rate`` times its revenue, clamped between ``floor`` and ``cap`` times
    its spend. The rate is chosen so that the account's budgets sum to its spend. If no such rate
    exists, every ad set with positive revenue gets its cap.
    """
    if not 0 <= floor <= 1 <= cap:
        raise ValueError(
            "the floor must lie between 0 and 1, and the cap must be at least 1"
        )
    adsets = (
        df.filter(col("adset_id").isNotNull())
        .groupBy("account_id", "adset_id")
        .agg(*sums_or_zero("spend", "revenue"))
        .filter(col("spend") > 0)
    )
    min_budget = col("spend") * exact(floor)
    max_budget = col("spend") * exact(cap)
    rates = _solve_balancing_rates(adsets, min_budget, max_budget)
    budget = least(greatest(col("rate") * col("revenue"), min_budget), max_budget)
    return join_lookup(adsets, rates, ["account_id"], ["adset_id"]).select(
        *adsets.columns, budget.alias("new_budget")
    )


def _solve_balancing_rates(
    adsets: DataFrame, min_budget: Column, max_budget: Column
) -> DataFrame:
    """Solve for each account's rate exactly, in a single pass.

    Overspend is a non-decreasing, piecewise linear function of the rate, with breakpoints where an
    ad set leaves its floor or reaches its cap. Running sums over the breakpoints give each
    segment's intercept and slope. The solution is on the last segment that starts without overspend.
    """
    spend, revenue = col("spend"), col("revenue")

    def make_breakpoint(rate: Column, intercept: Column, slope: Column) -> Column:
        return struct(
            rate.alias("start"),
            intercept.cast("decimal(36,10)").alias("intercept_step"),
            slope.cast("decimal(36,10)").alias("slope_step"),
        )

    initial_point = make_breakpoint(lit(0.0), min_budget - spend, lit(0))
    floor_point = make_breakpoint(ratio(min_budget, revenue), -min_budget, revenue)
    cap_point = make_breakpoint(ratio(max_budget, revenue), max_budget, -revenue)
    adset_breakpoints = when(revenue > 0, array(initial_point, floor_point, cap_point))
    breakpoints = (
        adsets.select(
            "account_id", inline(adset_breakpoints.otherwise(array(initial_point)))
        )
        .groupBy("account_id", "start")
        .agg(*sums_or_zero("intercept_step", "slope_step"))
    )
    increments = {"intercept": col("intercept_step"), "slope": col("slope_step")}
    start = col("start")
    intercept = col("intercept")
    slope = col("slope")
    return (
        with_running_sums(breakpoints, ["account_id"], ["start"], increments)
        .filter(intercept + slope * start <= 0)
        .groupBy("account_id")
        .agg(max_by(coalesce(ratio(-intercept, slope), start), start).alias("rate"))
    )
