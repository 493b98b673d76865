"""String expressions."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import btrim, coalesce, expr, lit, nullif

# The characters with Unicode's White_Space property. Spark's trim only removes plain spaces.
WHITESPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace."""
    return btrim(text, lit(WHITESPACE))


def null_if_empty(text: Column | str) -> Column:
    return nullif(text, lit(""))


def empty_if_null(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def is_non_empty(col_name: str) -> Column:
    """Check whether a column is neither null nor ''. The result is never null."""
    return expr(f"{col_name} IS NOT NULL AND {col_name} <> ''")


def starts_with_any(text: Column, prefixes: Sequence[str]) -> Column:
    return reduce(
        operator.or_, (text.startswith(prefix) for prefix in prefixes), lit(False)
    )
