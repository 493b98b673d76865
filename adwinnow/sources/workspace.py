"""Temporary directories and intermediate results on storage shared by all executors."""

from __future__ import annotations

import io
import re
import tempfile
import uuid
import zipfile
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from adwinnow.sources.files import HadoopDirectory

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
NO_SUCCESS_FILE = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. Only local mode falls back to a temporary directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {_CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="adwinnow-"))
    return sc.getCheckpointDir()


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to executors, unless it was already added or submitted as a zip."""
    package_dir = Path(__file__).parents[1]
    sc = spark.sparkContext
    prefix = f"{package_dir.name}-code-"
    if not package_dir.is_dir() or any(prefix in file for file in sc.listFiles):
        return
    with zipfile.ZipFile(buffer := io.BytesIO(), "w") as archive:
        for file in package_dir.rglob("*.py"):
            archive.writestr(
                file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
            )
    archive_dir = new_temp_path(spark, "code")
    archive_name = f"{prefix}{uuid.uuid4().hex}.zip"
    HadoopDirectory(spark, archive_dir).create(archive_name, buffer.getvalue())
    sc.addPyFile(f"{archive_dir}/{archive_name}")


def estimate_size_in_bytes(rows: DataFrame) -> int:
    """Return the size estimate the optimizer uses to decide whether to broadcast a DataFrame."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def parse_byte_size(spark: SparkSession, size: str) -> int:
    """Convert a Spark size string, such as '64m', to bytes."""
    return spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(size)


@contextmanager
def splits_of_at_most(spark: SparkSession, size_in_bytes: int) -> Iterator[None]:
    """Temporarily cap the input split size, for tasks that hold their whole input in memory."""
    original_size = spark.conf.get(_MAX_PARTITION_BYTES_KEY)
    if exceeds_limit := parse_byte_size(spark, original_size) > size_in_bytes:
        spark.conf.set(_MAX_PARTITION_BYTES_KEY, size_in_bytes)
    try:
        yield
    finally:
        if exceeds_limit:
            spark.conf.set(_MAX_PARTITION_BYTES_KEY, original_size)


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to the checkpoint directory as Parquet and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics for choosing a join strategy.
    """
    spark = rows.sparkSession
    path = new_temp_path(spark, "step")
    rows.write.options(**NO_SUCCESS_FILE).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_sum(rows: DataFrame, expr: Column) -> tuple[DataFrame, int]:
    """Materialize a DataFrame and sum an integer or boolean expression in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        rows.observe(observation, F.sum(expr.cast("long")).alias("total"))
    )
    return materialized_df, observation.get["total"] or 0


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for multiple writes. Lineage is kept to recompute lost partitions."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently to improve cluster utilization.

    Returns their results. An exception is raised only after all steps have finished.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
