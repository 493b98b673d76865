"""Shared lifecycle and source helpers for streaming queries."""

from __future__ import annotations

import math
import time
import uuid
from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from adwinnow.sources.files import HadoopDirectory
from adwinnow.sources.tables import (
    DataDir,
    cast_to_schema,
    load_with_schema,
    read_table,
    resolve_table_source,
)
from adwinnow.sources.warehouse import Warehouse

_SOURCE_FILE_COLUMN = "replayed_from"


class TableStream(ABC):
    """A streaming query that reads ``columns`` from an input ``table`` and updates stored tables.

    Its checkpoint is stored in the warehouse, with the tables whose labels refer to its batch IDs.
    """

    name: str
    table: str
    columns: Sequence[str]

    def __init__(self, warehouse: Warehouse) -> None:
        self.warehouse = warehouse
        self.checkpoint = f"{warehouse.path}/_checkpoints/{self.name}"

    @abstractmethod
    def transform(self, df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    @abstractmethod
    def apply(self, batch_df: DataFrame, label: str) -> None:
        """Write a transformed micro-batch. A replayed batch has the same label."""

    def start(self, df: DataFrame, every: str) -> StreamingQuery:
        """Start the query with a processing-time trigger, such as '5 minutes'."""
        self.apply_silence()
        return self._start(df, processingTime=every)

    def catch_up(self, df: DataFrame) -> None:
        """Process all available data, or an empty batch if there is none, then stop."""
        query = self._start(df, availableNow=True)
        query.awaitTermination()
        if not any(progress.numInputRows for progress in query.recentProgress):
            self.apply_silence()

    def apply_silence(self) -> None:
        """Apply an empty batch to create the output tables and refresh time-dependent results."""
        empty_df = self.transform(
            cast_to_schema(self.warehouse.spark.range(0), self.table)
        )
        self.apply(empty_df, f"{self.name}-silence/{uuid.uuid4().hex}")

    def _start(self, df: DataFrame, **trigger: object) -> StreamingQuery:
        return (
            self.transform(df)
            .writeStream.foreachBatch(
                lambda batch_df, batch_id: self.apply(
                    batch_df, f"{self.name}/{batch_id}"
                )
            )
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )


def read_stream(
    spark: SparkSession, path: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the Parquet files that land in a directory, using the named table's schema."""
    # By default Spark skips files over a week older than the newest, but late data must be kept.
    reader = spark.readStream.option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return load_with_schema(reader, path, table)


def replay(stream: TableStream, data_dir: DataDir, max_batches: int) -> DataFrame:
    """Stream the unprocessed rows of a stream's input table in up to ``max_batches`` batches.

    A directory is streamed in place. Spark cannot stream a single file or a static DataFrame, so
    their rows are staged as files in a directory; later runs copy only rows not yet staged.
    """
    spark = stream.warehouse.spark
    source = resolve_table_source(data_dir, stream.table)
    df = read_table(spark, data_dir, stream.table)
    staging_dir = f"{stream.warehouse.path}/replayed/{stream.name}"
    is_directory = (
        not isinstance(source, DataFrame) and HadoopDirectory(spark, source).exists()
    )
    if is_directory and not HadoopDirectory(spark, staging_dir).exists():
        source_id = source
        num_files = len(df.inputFiles())
    else:
        source_id = "copied rows"
        source = f"{staging_dir}/rows-*"
        num_files = _copy_new_rows(df.select(*stream.columns), staging_dir, max_batches)

    checkpoint = HadoopDirectory(spark, stream.checkpoint)
    if not checkpoint.has(_SOURCE_FILE_COLUMN):
        checkpoint.create_text(_SOURCE_FILE_COLUMN, source_id)
    if (previous_source_id := checkpoint.read_text(_SOURCE_FILE_COLUMN)) != source_id:
        raise ValueError(
            f"{stream.name} follows {previous_source_id}; another source needs a new output_dir"
        )
    return read_stream(spark, source, stream.table, math.ceil(num_files / max_batches))


def _copy_new_rows(df: DataFrame, path: str, target_num_files: int) -> int:
    """Write rows not yet staged to a new subdirectory, in order, and return its file count."""
    spark, copy_id = df.sparkSession, uuid.uuid4().hex
    staging_dir = HadoopDirectory(spark, path)
    if staging_dir.names("rows-*"):
        df = df.exceptAll(spark.read.schema(df.schema).parquet(f"{path}/rows-*"))
    writer = df.write.option(
        "maxRecordsPerFile", math.ceil(df.count() / target_num_files)
    )
    writer.parquet(f"{path}/draft-{copy_id}")
    files = sorted(staging_dir.names(f"draft-{copy_id}/*.parquet"))
    # The file source processes files by modification time, oldest first.
    for mtime, file in enumerate(files, start=int(time.time()) - len(files)):
        staging_dir.set_modified(f"draft-{copy_id}/{file}", mtime)
    staging_dir.rename(f"draft-{copy_id}", f"rows-{copy_id}")
    return len(files)
