"""Helpers to build small tables and to compare results."""

from __future__ import annotations

import json
import math
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from operator import itemgetter
from pathlib import Path
from unittest.mock import patch

import duckdb
import pytest
from pyspark.errors import StreamingQueryException

from adwinnow.operators import joins
from adwinnow.plans.catalog import expected_sql, jobs
from adwinnow.sources.files import HadoopDirectory
from adwinnow.sources.schemas import TABLES
from adwinnow.sources.stored import MANIFEST_FILE


def connect_duckdb(data_dir) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {name} AS FROM '{files}'")
    return connection


def assert_matches_sql(spark, name: str, data_dir, **options) -> None:
    """Run a job and its expected SQL over the same tables, and compare columns and rows."""
    result = jobs()[name](spark, str(data_dir), **options)
    with connect_duckdb(data_dir) as connection:
        expected = connection.sql(expected_sql()[name])
        assert result.columns == expected.columns
        assert_same_rows(result.collect(), expected.fetchall())


def assert_same_rows(actual, expected) -> None:
    """Equal as multisets: floats up to rounding error, everything else exactly."""
    actual, expected = (
        sorted(map(_normalize_value, rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for got, wanted in zip(actual, expected):
        assert _values_match(got, wanted), f"\n     got {got}\nexpected {wanted}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_rows(rows, columns: str, *expected: tuple) -> None:
    """Compare the named columns with literal rows, in which days and times are text."""

    def literal(value):
        if isinstance(value, date):
            return str(value).removesuffix(" 00:00:00")
        is_number = isinstance(value, (int, float, Decimal)) and not isinstance(
            value, bool
        )
        return round(float(value), 9) + 0.0 if is_number else value

    found = rows.select(*columns.split()).collect()
    got, wanted = (
        [tuple(map(literal, row)) for row in side] for side in (found, expected)
    )
    assert sorted(got, key=repr) == sorted(wanted, key=repr)


def run_cases_concurrently(request, check) -> dict[str, Future]:
    """Run ``check(name)`` for all selected cases of a test class, several at a time.

    Jobs on small tables mostly wait for their own scheduling, so this saves most of the time.
    """
    cases = [item for item in request.session.items if item.cls is request.cls]
    names = [case.callspec.params["name"] for case in cases]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(check, name) for name in names}


def collect_by_key(rows, *key: str) -> dict:
    """A DataFrame's rows by a key that must be unique."""
    collected = rows.collect()
    by_key = {itemgetter(*key)(row): row for row in collected}
    assert len(by_key) == len(collected)
    return by_key


def values(rows, *columns: str) -> list:
    """A DataFrame's values in its order: plain for one column, tuples for several."""
    return [
        row[0] if len(columns) == 1 else tuple(row)
        for row in rows.select(*columns).collect()
    ]


class SimulatedClusterFailure(Exception):
    """Stands for a lost cluster."""


@contextmanager
def stopping_at(table: str, write: int = 1):
    """Expect a job to be stopped when it has written, but not finished, a table's nth write."""
    replace_text = HadoopDirectory.replace_text

    def stop_or_replace(folder, name, text):
        is_table = str(folder._child(name)).endswith(f"/{table}/{MANIFEST_FILE}")
        if is_table and json.loads(text)["version"] == write:
            raise SimulatedClusterFailure("stopped on purpose")
        replace_text(folder, name, text)

    with patch.object(HadoopDirectory, "replace_text", stop_or_replace):
        with pytest.raises(
            (SimulatedClusterFailure, StreamingQueryException),
            match="stopped on purpose",
        ):
            yield


@contextmanager
def session_options(spark, options: dict[str, str]):
    before = {name: spark.conf.get(name, None) for name in options}
    try:
        for name, value in options.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in before.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def large_scale_plans(spark):
    """Make small tables take the paths of large ones: no broadcasts, salted keys, many ranges."""
    options = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "3",
    }
    with session_options(spark, options):
        with patch.multiple(joins, ROWS_PER_SLICE=3, MAX_BROADCAST_BYTES=0):
            yield


def _normalize_value(value):
    if isinstance(value, dict):
        value = list(value.values())
    if isinstance(value, (list, tuple)):
        return tuple(map(_normalize_value, value))
    return value


def _sort_key(row: tuple) -> tuple:
    exact = [
        repr(float(value) + 0.0 if isinstance(value, (int, Decimal)) else value)
        for value in row
        if not isinstance(value, float)
    ]
    return exact, [
        value for value in row if isinstance(value, float) and not math.isnan(value)
    ]


def _values_match(got, wanted) -> bool:
    if isinstance(got, tuple) and isinstance(wanted, tuple):
        return len(got) == len(wanted) and all(map(_values_match, got, wanted))
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
