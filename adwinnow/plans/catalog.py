"""Job registry and the reference SQL that defines each job's expected output."""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from functools import cache
from importlib import resources

from pyspark.sql import DataFrame

from adwinnow import plans

_USES_PATTERN = re.compile(r"^-- uses: (.+)$", re.MULTILINE)
_INLINE_PATTERN = re.compile(r"\{([a-z_]+)\}")


def list_subpackages() -> list[str]:
    return [
        module.name for module in pkgutil.iter_modules(plans.__path__) if module.ispkg
    ]


@cache
def jobs() -> dict[str, Callable[..., DataFrame]]:
    """Discover the public functions in the ``jobs`` modules that take ``(spark, data_dir, ...)``."""
    modules = [
        importlib.import_module(f"{plans.__name__}.{name}.jobs")
        for name in list_subpackages()
    ]
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "data_dir"]
    }


def expected_sql() -> dict[str, str]:
    """Return the equivalent DuckDB query over the input tables for each job that has one.

    Queries are stored next to the jobs as ``<name>.sql`` and assume the default settings. They
    favour readability over speed, and the tests compare job output against them. A
    ``-- uses: a, b`` line includes other files as CTEs. An ``{a}`` placeholder inlines that file's
    full query as a subquery, which reads any tables that the enclosing query has redefined.
    """
    return {
        name: _build_standalone_query(name)
        for name in jobs()
        if name in _load_sql_files()
    }


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for subpackage in list_subpackages()
        for file in resources.files(f"{plans.__name__}.{subpackage}").iterdir()
        if file.name.endswith(".sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    direct_deps = [
        dep
        for line in _USES_PATTERN.findall(_load_sql_files()[name])
        for dep in line.split(", ")
    ]
    return list(
        dict.fromkeys(
            cte_name
            for dep in direct_deps
            for cte_name in (*_resolve_dependencies(dep), dep)
        )
    )


def _build_standalone_query(name: str) -> str:
    ctes = [
        f"{cte_name} AS (\n{_load_sql_files()[cte_name]})"
        for cte_name in (*_resolve_dependencies(name), name)
    ]
    query = "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
    return _INLINE_PATTERN.sub(
        lambda match: f"({_build_standalone_query(match[1])})", query
    )
