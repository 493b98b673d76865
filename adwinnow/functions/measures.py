"""Money types, sums and ratios.

Monetary values are summed and compared as decimals to avoid floating-point error: with floats,
1601.12 / 1000.70 is slightly less than 1.6. Ratios are converted to doubles only for display.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, try_divide, when

from adwinnow.settings import Amount

MONEY_TYPE = "decimal(18,6)"
MONEY_SUM_TYPE = "decimal(28,6)"

KPI_MEASURES = ("spend", "revenue", "purchases", "clicks", "impressions")


def exact(amount: Amount | float) -> Column:
    """Build an exact decimal literal from the amount's string representation."""
    return lit(Decimal(str(amount)))


def zero_if_null(value: Column | str) -> Column:
    return coalesce(value, lit(0))


def sums(*col_names: str) -> list[Column]:
    """Sum each column, keeping its name. The sum is null if all values are null."""
    return [expr(f"sum({name}) AS {name}") for name in col_names]


def money_sums(*col_names: str) -> list[Column]:
    """Like ``sums``, but cast to ``MONEY_SUM_TYPE`` so re-aggregation does not widen the type."""
    return [
        expr(f"cast(sum({name}) AS {MONEY_SUM_TYPE}) AS {name}") for name in col_names
    ]


def sums_or_zero(*col_names: str) -> list[Column]:
    return [expr(f"coalesce(sum({name}), 0) AS {name}") for name in col_names]


def sum_where(condition: Column, col_name: str) -> Column:
    """Sum a column over rows matching the condition, returning 0 if there are no values."""
    return zero_if_null(F.sum(when(condition, col(col_name))))


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null for a null operand or a zero denominator."""
    return try_divide(_as_double(numerator), _as_double(denominator))


def compare_ratio(numerator: str, denominator: str, threshold: Amount) -> Column:
    """Return a decimal with the exact sign of ``numerator / denominator - threshold``.

    The result is null if the ratio is undefined.
    """
    divisor = col(denominator)
    difference = col(numerator) - divisor * exact(threshold)
    return when(divisor > 0, difference).when(divisor < 0, -difference)


def standard_ratios() -> dict[str, Column]:
    """Return the five standard ratios derived from the ``KPI_MEASURES`` columns."""
    return {
        "ctr": ratio("clicks", "impressions"),
        "cpc": ratio("spend", "clicks"),
        "cpa": ratio("spend", "purchases"),
        "roas": ratio("revenue", "spend"),
        "conversion_rate": ratio("purchases", "clicks"),
    }


def _as_double(value: Column | str) -> Column:
    return expr(f"double({value})") if isinstance(value, str) else value.cast("double")
