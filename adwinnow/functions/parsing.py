"""Strict parsers for number and date strings. Invalid input returns null and never raises.

Spark's casts are too permissive ('NaN', '12d', '2025' as a date), so each parser validates the
format before casting.
"""

from __future__ import annotations

from datetime import date, timedelta

from adwinnow.functions.measures import MONEY_TYPE
from adwinnow.functions.sql_text import quoted

_PLAIN_NUMBER = quoted(r"\A-?[0-9]{1,11}(?:\.[0-9]*)?\z")
_NUMBER = quoted(r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z")
_INTEGER = quoted(r"\A *([+-]?[0-9]{1,11}) *\z")
_DATE = quoted(r"\A(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z")
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9](?:\.[0-9]{1,6})?"
_ZONE = r"Z|[+-](?:(?:0[0-9]|1[0-7]):?[0-5][0-9]|18:?00)"
_TIMESTAMP = quoted(
    rf"\A(?!0000)[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}(?:[T ]{_TIME}(?:{_ZONE})?)?\z"
)


def is_number(text: str) -> str:
    """Check whether the string is an ASCII decimal number with magnitude below 10^11."""
    return f"({text} RLIKE {_PLAIN_NUMBER} OR {_is_number_below(text, 1e11)})"


def is_integer(text: str) -> str:
    """Check whether the string is 1 to 11 digits with an optional sign; '3.0' is rejected."""
    return f"({text} RLIKE {_INTEGER})"


def parse_number(text: str) -> str:
    return f"CASE WHEN {is_number(text)} THEN try_cast({text} AS double) END"


def parse_money(text: str) -> str:
    """Parse a decimal, rounding half up to six places without an intermediate float."""
    # Rescaling a tiny value like '1e-999999999' as a decimal would take minutes.
    return f"""try_cast(CASE WHEN {text} RLIKE {_PLAIN_NUMBER} THEN {text}
                             WHEN {_is_number_below(text, 1e-7)} THEN '0'
                             WHEN {_is_number_below(text, 1e11)} THEN {text} END AS {MONEY_TYPE})"""


def parse_integer(text: str) -> str:
    return f"try_cast(regexp_extract({text}, {_INTEGER}, 1) AS bigint)"


def parse_date(text: str) -> str:
    """Parse the first ten characters as year-month-day, ignoring any trailing time or zone."""
    date_part = f"substring({text}, 1, 10)"
    return f"CASE WHEN {date_part} RLIKE {_DATE} THEN try_cast({date_part} AS date) END"


def parse_timestamp(text: str) -> str:
    """Parse an ISO date with an optional time and zone offset.

    Values without an offset are treated as UTC, regardless of the session time zone.
    """
    return f"CASE WHEN {text} RLIKE {_TIMESTAMP} THEN {_cast_validated_timestamp(text)} END"


def is_on_or_before(text: str, cutoff_date: date) -> str:
    """Check whether a timestamp string is on or before a UTC date, returning null if invalid.

    A zone offset shifts the date by at most one day, so earlier dates skip the costly full parse.
    """
    next_day = cutoff_date + timedelta(days=1)
    return f"""CASE WHEN {text} RLIKE {_TIMESTAMP} THEN
                   try_cast(substring({text}, 1, 10) AS date) < DATE '{cutoff_date}'
                   OR {_cast_validated_timestamp(text)} < TIMESTAMP '{next_day} 00:00:00Z' END"""


def _is_number_below(text: str, magnitude: float) -> str:
    return (
        f"({text} RLIKE {_NUMBER} AND abs(try_cast({text} AS double)) < {magnitude:e})"
    )


def _cast_validated_timestamp(text: str) -> str:
    utc_suffix = f"""CASE WHEN octet_length({text}) = 10 THEN 'T00:00:00Z'
                    WHEN substring({text}, 20) RLIKE '[Z+-]' THEN '' ELSE 'Z' END"""
    return f"try_cast({text} || {utc_suffix} AS timestamp)"
