"""Output tables with atomic commits.

Spark's save modes are not atomic on plain Parquet: an overwrite deletes the old files first, and
an interrupted append leaves partial output. Here each write goes to a new directory and is
committed by swapping a small manifest that lists the directories to read::

    <table>/write=1/month=2025-11/part-....parquet
    <table>/write=2/month=2025-12/part-....parquet
    <table>/_current.json

No data is deleted, so a job can overwrite a table that it is reading.
"""

from __future__ import annotations

import json
from collections.abc import Collection, Iterable
from dataclasses import asdict, dataclass, field
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    isnotnull,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructType

from adwinnow.sources.files import HadoopDirectory
from adwinnow.sources.workspace import NO_SUCCESS_FILE, materialize

WRITE_COLUMN = "write"
MANIFEST_FILE = "_current.json"
SOURCE_FILE_COLUMN = "_source_file"

MIN_ROWS_PER_FILE = 20_000

_HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"

# Concurrent writers avoid a sort by keeping one file open per partition; each buffers a row group.
_OPEN_FILES_SETTING = "spark.sql.maxConcurrentOutputFileWriters"
_MAX_OPEN_FILES = 32
_SMALL_ROW_GROUP_OPTIONS = {"parquet.block.size": 16 * 2**20}


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the table first. This write was not committed; rerun the job."""


@dataclass(frozen=True)
class _Manifest:
    version: int = 0
    schema: dict | None = None
    folders: list[str] = field(default_factory=list)
    labels: dict[str, int] = field(default_factory=dict)


class StoredTable:
    """A Parquet table that supports appends, full overwrites and partition overwrites.

    A write with a ``label`` is idempotent, so an interrupted job is safe to rerun. Among labels
    with the same prefix, such as ``stream/7`` and ``stream/8``, only the latest is retained.
    ``options`` are passed to the writer.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: str | None = None,
        **options: object,
    ) -> None:
        self.spark = spark
        self.path = path
        self.partition_by = partition_by
        self._write_options = NO_SUCCESS_FILE | options
        self._folder = HadoopDirectory(spark, path)

    def exists(self) -> bool:
        return self._folder.has(MANIFEST_FILE)

    def number_of(self, label: str | None) -> int | None:
        """Return the ID of the write committed with this label, if any."""
        return self._contents().labels.get(label)

    def last_label(self) -> str | None:
        return next(reversed(self._contents().labels), None)

    def partitions(self) -> set[str]:
        return set(map(_parse_partition_value, self._contents().folders))

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the table. If ``partitions`` is given, the rest are pruned before file listing."""
        return self.read_numbered(partitions).drop(WRITE_COLUMN)

    def read_numbered(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Like ``read``, but include each row's write ID in the ``write`` column."""
        manifest = self._contents()
        requested = set(partitions or ())
        selected = (
            folder
            for folder in manifest.folders
            if _parse_partition_value(folder) in requested
        )
        return self._scan(
            manifest, manifest.folders if partitions is None else selected
        )

    def read_write(self, write_id: int) -> DataFrame:
        """Read the rows added by a single write."""
        return self._scan(self._contents(), [f"{WRITE_COLUMN}={write_id}"]).drop(
            WRITE_COLUMN
        )

    def replace(self, df: DataFrame, label: str | None = None) -> int:
        """Overwrite the whole table and return the write ID."""
        return self._publish(self.clustered(df), label, None)

    def append(
        self,
        df: DataFrame,
        label: str | None = None,
        replacing: Collection[str] = (),
        is_clustered: bool = False,
    ) -> int:
        """Append rows, overwriting the ``replacing`` partitions in the same commit."""
        return self._publish(
            df if is_clustered else self.clustered(df), label, set(replacing)
        )

    def clustered(self, df: DataFrame) -> DataFrame:
        """Rebalance rows so that each partition's task and file count matches its size.

        Rows tagged by ``with_source_file`` skip the shuffle if the task that reads them holds at
        least ``MIN_ROWS_PER_FILE`` rows of their partition. Only the remaining rows are shuffled.
        """
        if not self.partition_by:
            return df.drop(SOURCE_FILE_COLUMN)
        if SOURCE_FILE_COLUMN not in df.columns:
            return df.hint("rebalance", self.partition_by)
        large_file_df, small_file_df = _split_small_file_rows(df, self.partition_by)
        return large_file_df.unionByName(self.clustered(small_file_df))

    def superseded_folders(self) -> list[str]:
        """List directories the manifest no longer references, for external cleanup between runs."""
        manifest = self._contents()
        referenced = {folder.partition("/")[0] for folder in manifest.folders}
        referenced.update(
            f"{WRITE_COLUMN}={write_id}" for write_id in manifest.labels.values()
        )
        unreferenced = set(self._folder.names(f"{WRITE_COLUMN}=*")) - referenced
        return sorted(f"{self.path}/{name}" for name in unreferenced)

    def _contents(self) -> _Manifest:
        return _Manifest(
            **json.loads(self._folder.read_text(MANIFEST_FILE)) if self.exists() else {}
        )

    def _scan(self, manifest: _Manifest, folders: Iterable[str]) -> DataFrame:
        if not manifest.schema:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        schema = StructType.fromJson(manifest.schema).add(WRITE_COLUMN, "long")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        df = reader.parquet(*(f"{self.path}/{folder}" for folder in folders))
        return df.selectExpr(*(f"`{name}`" for name in schema.names))

    def _publish(
        self, df: DataFrame, label: str | None, replacing: set[str] | None
    ) -> int:
        manifest = self._contents()
        if label in manifest.labels:
            return manifest.labels[label]
        write_id = manifest.version + 1
        while self._folder.has(write_dir := f"{WRITE_COLUMN}={write_id}"):
            write_id += 1
        folders = self._write(df, write_dir)

        if replacing is not None:
            folders += [
                folder
                for folder in manifest.folders
                if _parse_partition_value(folder) not in replacing
            ]
        labels = manifest.labels
        if label:
            other_labels = {
                k: v
                for k, v in labels.items()
                if _get_label_prefix(k) != _get_label_prefix(label)
            }
            labels = {**other_labels, label: write_id}
        new_manifest = _Manifest(
            manifest.version + 1, df.schema.jsonValue(), folders, labels
        )
        if self._contents().version != manifest.version:
            raise ConcurrentWriteError(
                f"{self.path} was published by another job during this write"
            )
        self._folder.replace_text(MANIFEST_FILE, json.dumps(asdict(new_manifest)))
        return write_id

    def _write(self, df: DataFrame, write_dir: str) -> list[str]:
        """Write the rows to a new directory and return the non-empty data directories."""
        path = f"{self.path}/{write_dir}"
        if self.partition_by:
            if df.sparkSession.conf.get(_OPEN_FILES_SETTING, None) is None:
                df.sparkSession.conf.set(_OPEN_FILES_SETTING, _MAX_OPEN_FILES)
            options = _SMALL_ROW_GROUP_OPTIONS | self._write_options
            df.write.options(**options).parquet(path, partitionBy=self.partition_by)
            partition_dirs = self._folder.names(f"{write_dir}/{self.partition_by}=*")
            return [f"{write_dir}/{partition_dir}" for partition_dir in partition_dirs]
        observed_df = df.observe(observation := Observation(), count("*").alias("rows"))
        observed_df.write.options(**self._write_options).parquet(path)
        return [write_dir] if observation.get["rows"] else []


def with_source_file(df: DataFrame) -> DataFrame:
    """Add a hash of each row's source file path. ``df`` must come directly from a file scan."""
    return df.withColumn(
        SOURCE_FILE_COLUMN, xxhash64(df.metadataColumn("_metadata")["file_path"])
    )


def _split_small_file_rows(
    df: DataFrame, partition_by: str
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those that fill an output file without a shuffle and the remainder.

    Rows are counted per task but split by source file, which is stable across different scan splits.
    """
    file_partition_key = xxhash64(SOURCE_FILE_COLUMN, partition_by)
    file_backed_df = df.filter(isnotnull(SOURCE_FILE_COLUMN))
    large_keys_df = materialize(
        file_backed_df.select(partition_by, file_partition_key.alias("_piece"))
        .withColumn("task", spark_partition_id())
        .groupBy("task", partition_by, "_piece")
        .count()
        .withColumn(
            "in_task", F.sum("count").over(Window.partitionBy("task", partition_by))
        )
        .filter(col("in_task") >= MIN_ROWS_PER_FILE)
        .select("_piece")
    )
    join_condition = file_partition_key == col("_piece")
    large_file_df = file_backed_df.join(
        broadcast(large_keys_df), join_condition, "left_semi"
    )
    small_file_df = df.join(broadcast(large_keys_df), join_condition, "left_anti")
    return large_file_df.drop(SOURCE_FILE_COLUMN), small_file_df.drop(
        SOURCE_FILE_COLUMN
    )


def _parse_partition_value(folder: str) -> str:
    return unquote(folder.partition("/")[2].partition("=")[2]).replace(
        _HIVE_DEFAULT_PARTITION, ""
    )


def _get_label_prefix(label: str) -> str:
    return label.partition("/")[0]
