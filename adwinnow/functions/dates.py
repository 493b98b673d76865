"""Date expressions that are independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, date, datetime, time

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    datediff,
    expr,
    lit,
    month,
    sequence,
    substring_index,
    trunc,
    year,
)

_SECONDS_PER_DAY = 86_400


def utc_midnight(day: date) -> datetime:
    """Return the start of the day in UTC, for timestamp filters that push down to Parquet."""
    return datetime.combine(day, time.min, UTC)


def utc_date(ts_col: str) -> Column:
    return expr(
        f"date_from_unix_date(int(floor(unix_seconds({ts_col}) / {_SECONDS_PER_DAY})))"
    )


def week_start(day: str) -> Column:
    """Return the Sunday on or before the given date."""
    return expr(f"date_sub({day}, dayofweek({day}) - 1)")


def month_start(day: str) -> Column:
    return trunc(day, "month")


def month_label(day: str) -> Column:
    """Format the date as 'YYYY-MM'."""
    return substring_index(month_start(day).cast("string"), "-", 2)


def calendar_months_between(end: Column, start: Column) -> Column:
    """Count the month boundaries between two dates, e.g. 1 for 31 December to 1 January."""
    return ((year(end) - year(start)) * 12 + month(end) - month(start)).cast("long")


def date_range(start_date: date, end_date: date) -> Column:
    """Return an array of all dates in the inclusive range, empty if the range is reversed."""
    if start_date > end_date:
        return array().cast("array<date>")
    return sequence(lit(start_date), lit(end_date))


def is_late_arriving(synced_at: str, report_date: str) -> Column:
    """Check whether a row was synced more than one calendar day after its report date."""
    return datediff(utc_date(synced_at), report_date) > 1
