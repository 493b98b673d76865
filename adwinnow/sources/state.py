"""State tables for streams and incremental jobs. A batch rewrites only the affected partitions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set, expr

from adwinnow.sources.files import HadoopDirectory
from adwinnow.sources.stored import StoredTable

CELL_COLUMN = "cell"
BUCKETS_SETTING = "spark.adwinnow.stateBuckets"

_BUCKETS_FILE = "_buckets"


class StateTable:
    """A stored table partitioned by a hash of ``key`` and, if ``by_month``, the month of ``date``.

    Each partition is called a cell. The number of hash buckets is fixed at table creation by
    ``BUCKETS_SETTING`` and defaults to one per four cluster cores. Batches are read twice, so cache
    or materialize them first.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, by_month: bool = False
    ) -> None:
        self.table = StoredTable(spark, path, partition_by=CELL_COLUMN)
        self.key = key
        self.by_month = by_month

    def with_cell(self, df: DataFrame) -> DataFrame:
        month_expr = "year(date) * 100 + month(date)" if self.by_month else "NULL"
        bucket_expr = f"pmod(xxhash64({self.key}), {self._buckets})"
        return df.withColumn(
            CELL_COLUMN, expr(f"concat_ws('_', {bucket_expr}, {month_expr})")
        )

    def cells_of(self, df: DataFrame) -> list[str]:
        return collect_partition_values(self.with_cell(df), CELL_COLUMN)

    def cells_since(self, partitions: Collection[str]) -> list[str]:
        """List stored partitions in the same buckets, from each bucket's earliest given month on.

        Partitions with a null date sort first.
        """
        min_month_by_bucket = dict(
            sorted(map(_parse_bucket_and_month, partitions), reverse=True)
        )
        stored_partitions = {
            partition: _parse_bucket_and_month(partition)
            for partition in self.table.partitions()
        }
        return [
            partition
            for partition, (bucket, month) in stored_partitions.items()
            if bucket in min_month_by_bucket and month >= min_month_by_bucket[bucket]
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        return self.table.read(partitions).drop(CELL_COLUMN)

    def stored(self, partitions: Collection[str], template_df: DataFrame) -> DataFrame:
        """Read the given partitions.

        Returns an empty DataFrame with the schema of ``template_df`` if the table does not exist.
        """
        return self.read(partitions) if self.table.exists() else template_df.limit(0)

    def rewrite(self, partitions: Collection[str], df: DataFrame, label: str) -> None:
        """Overwrite ``partitions`` with ``df``, appending to any others. Idempotent per label."""
        self.table.append(self.with_cell(df), label, replacing=partitions)

    def merge(
        self, batch_df: DataFrame, combine: Callable[[DataFrame], DataFrame], label: str
    ) -> list[str]:
        """Merge the batch with existing rows using ``combine``; return the affected partitions."""
        partitions = self.cells_of(batch_df)
        self.rewrite(
            partitions,
            combine(batch_df.unionByName(self.stored(partitions, batch_df))),
            label,
        )
        return partitions

    def upsert(
        self, batch_df: DataFrame, keys: Sequence[str], label: str, keep: str = "true"
    ) -> None:
        """Upsert on ``keys``. Batch rows that fail ``keep`` are deletes; null keys never match."""
        partitions = self.cells_of(batch_df)
        unmatched_df = self.stored(partitions, batch_df).join(
            batch_df.select(*keys), list(keys), "left_anti"
        )
        self.rewrite(partitions, batch_df.filter(keep).unionByName(unmatched_df), label)

    @cached_property
    def _buckets(self) -> int:
        spark = self.table.spark
        table_dir = HadoopDirectory(spark, self.table.path)
        if not table_dir.has(_BUCKETS_FILE):
            default_num_buckets = max(spark.sparkContext.defaultParallelism // 4, 1)
            table_dir.create_text(
                _BUCKETS_FILE, spark.conf.get(BUCKETS_SETTING, str(default_num_buckets))
            )
        return int(table_dir.read_text(_BUCKETS_FILE))


def collect_partition_values(df: DataFrame, column: str) -> list[str]:
    """Collect the distinct values of a partition column as sorted strings.

    The result size is bounded by the date range and bucket count.
    """
    return sorted(df.agg(collect_set(col(column).cast("string"))).first()[0])


def _parse_bucket_and_month(cell: str) -> tuple[int, list[int]]:
    bucket, *month = map(int, cell.split("_"))
    return bucket, month
