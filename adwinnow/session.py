"""SparkSession setup for the CLI. The jobs themselves can run in any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_OPTIONS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Capturing the Python call site of every column operation triples plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streams and graph iterations reuse more generated classes than the default cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
}


def get_or_create_session(
    master: str | None = None, options: Mapping[str, str] | None = None
) -> SparkSession:
    """Return the active session or create one. Resource sizing is left to the cluster config."""
    builder = SparkSession.builder.appName("adwinnow").config(
        map={**_OPTIONS, **(options or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()
