"""Convert Python values to Spark SQL literals, and SQL strings to columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr


def quoted(value: str) -> str:
    """Escape and quote a string as a Spark SQL literal."""
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def quoted_list(values: Iterable[str]) -> str:
    return f"({', '.join(map(quoted, values)) or 'NULL'})"


def columns(expressions: Mapping[str, str]) -> dict[str, Column]:
    """Convert named SQL expressions to a column mapping for ``withColumns``."""
    return {name: expr(sql) for name, sql in expressions.items()}


def aggregate_exprs(**expressions: str) -> list[Column]:
    """Convert named SQL expressions to aliased columns for ``agg``."""
    return [expr(f"{sql} AS {name}") for name, sql in expressions.items()]
