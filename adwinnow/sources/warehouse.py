"""Tables stored in an output directory and shared by all jobs that use that directory."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from adwinnow.functions.dates import month_label
from adwinnow.sources.state import CELL_COLUMN, StateTable, collect_partition_values
from adwinnow.sources.stored import SOURCE_FILE_COLUMN, StoredTable
from adwinnow.sources.tables import DataDir, read_table
from adwinnow.sources.workspace import new_temp_path

MONTH = "month"
# Label of the write that initializes a working copy.
COPY = "copy"


class Warehouse:
    """An output directory of tables. Defaults to a new path under the checkpoint directory."""

    def __init__(self, spark: SparkSession, output_dir: str | None = None) -> None:
        self.spark = spark
        self.path = str(output_dir) if output_dir else new_temp_path(spark, "output")

    def table(
        self, name: str, partition_by: str | None = None, **options: object
    ) -> StoredTable:
        return StoredTable(self.spark, f"{self.path}/{name}", partition_by, **options)

    def state(self, name: str, key: str, by_month: bool = False) -> StateTable:
        return StateTable(self.spark, f"{self.path}/{name}", key, by_month)

    def read(self, name: str) -> DataFrame:
        """Read a stored table without its internal partition columns."""
        return self.table(name).read().drop(CELL_COLUMN, MONTH)

    def publish(
        self, name: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Overwrite a table and return the stored result."""
        table = self.table(name, partition_by)
        table.replace(df)
        return table.read()

    def publish_by_month(
        self,
        name: str,
        df: DataFrame,
        ignored_columns: Collection[str] = (),
        is_clustered: bool = False,
    ) -> DataFrame:
        """Publish daily rows, partitioned by the month of their ``date``.

        If the table exists, only changed months are rewritten. Changes are detected by row count
        and a checksum of all columns except ``ignored_columns``.
        """
        table = self.table(name, MONTH)
        df = _with_month_column(df)
        incoming_df = df.drop(SOURCE_FILE_COLUMN)
        months = table.partitions()
        if months and table.read().dtypes == incoming_df.dtypes:
            months = _find_changed_months(
                table.read().drop(*ignored_columns), incoming_df.drop(*ignored_columns)
            )
            df = df.filter(col(MONTH).isin(months))
        table.append(df, replacing=months, is_clustered=is_clustered)
        return self.read(name)

    def copy_of(
        self, data_dir: DataDir, name: str, missing_ok: bool = False
    ) -> StoredTable:
        """Return the working copy of an input table, creating it on first use."""
        table = self.table(name)
        if not table.exists():
            table.replace(read_table(self.spark, data_dir, name, missing_ok), COPY)
        return table

    def current(
        self, data_dir: DataDir, name: str, missing_ok: bool = False
    ) -> DataFrame:
        """Read the working copy of an input table, falling back to the source table."""
        if (table := self.table(name)).exists():
            return table.read()
        return read_table(self.spark, data_dir, name, missing_ok)


def _with_month_column(df: DataFrame) -> DataFrame:
    return df.withColumn(MONTH, coalesce(month_label("date"), lit("undated")))


def _find_changed_months(existing_df: DataFrame, incoming_df: DataFrame) -> list[str]:
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_args = ", ".join(f"`{name}`, `{name}` IS NULL" for name in incoming_df.columns)

    def compute_signed_checksums(df: DataFrame, sign: int) -> DataFrame:
        checksum = f"{sign} * cast(xxhash64({hash_args}) AS decimal(20, 0)) AS checksum"
        return df.selectExpr(MONTH, f"{sign} AS sign", checksum)

    grouped = (
        compute_signed_checksums(existing_df, -1)
        .union(compute_signed_checksums(incoming_df, 1))
        .groupBy(MONTH)
    )
    diff_df = grouped.agg(expr("sum(sign) <> 0 OR sum(checksum) <> 0 AS differs"))
    return collect_partition_values(diff_df.filter("differs"), MONTH)
