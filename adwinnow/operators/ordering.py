"""Top-N and running-sum operators that scale to large or skewed groups."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    first,
    isnull,
    lit,
    row_number,
    spark_partition_id,
)

from adwinnow.sources.workspace import materialize

SortOrder = Sequence[Column | str]

ROWS_PER_TASK = 100_000


def repartition_by_key(df: DataFrame, key: str, row_count: int) -> DataFrame:
    """Hash-partition by ``key``, using ``row_count`` to target ``ROWS_PER_TASK`` rows per task.

    Spark sizes tasks by compressed input, but chained windows hold uncompressed rows once per
    sort. Scaling the partition count with the row count adds tasks instead of enlarging them.
    """
    min_partitions = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(
        max(math.ceil(row_count / ROWS_PER_TASK), min_partitions), key
    )


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int, place: str
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in the column ``place``.

    Spark also applies the row-number limit before the shuffle, so even a skewed key with a third
    of all rows shuffles only ``n`` rows from each input partition.
    """
    window = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn(place, row_number().over(window)).filter(col(place) <= n)


def first_per_key(df: DataFrame, keys: Sequence[str], order: SortOrder) -> DataFrame:
    """Return the first row per key, treating null as a regular key value."""
    return top_n_per_key(df, keys, order, 1, "_place").drop("_place")


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order: SortOrder,
    value_exprs: Mapping[str, Column],
    totals: bool = False,
) -> DataFrame:
    """Add a running sum per key, including the current row, for each non-null expression.

    A plain window would sort each key in a single task. Instead, rows are range-partitioned and
    each partition starts with an offset row holding the sums of the preceding partitions. Only a
    key's per-partition subtotals need to be processed in a single task.

    A running sum of 1 gives a rank. ``order`` must have no ties within a key. If ``keys`` is empty,
    the sums are global. With ``totals``, each sum's last value is added as ``final_<name>``.
    """
    if not keys:
        with_constant_key = df.withColumn("_key", lit(0))
        return with_running_sums(
            with_constant_key, ["_key"], order, value_exprs, totals
        ).drop("_key")

    # Range boundaries are sampled, so materialize the rows to keep them stable across reuse.
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn("_range", spark_partition_id())
    )
    total_columns = {f"final_{name}": name for name in value_exprs} if totals else {}
    key_window = Window.partitionBy(*keys)
    preceding_window = key_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets = (
        partitioned.groupBy(*keys, "_range")
        .agg(*(F.sum(expr).alias(name) for name, expr in value_exprs.items()))
        .select(
            *keys,
            "_range",
            lit(True).alias("_is_carry"),
            *(F.sum(name).over(preceding_window).alias(name) for name in value_exprs),
            *(
                F.sum(name).over(key_window).alias(total)
                for total, name in total_columns.items()
            ),
        )
    )
    running_window = (
        Window.partitionBy("_range", *keys)
        .orderBy(desc("_is_carry"), *order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sums = {name: F.sum(name).over(running_window) for name in value_exprs}
    return (
        partitioned.withColumns(dict(value_exprs))
        .unionByName(offsets, allowMissingColumns=True)
        .repartitionById(
            int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), "_range"
        )
        .withColumns(
            {
                **sums,
                **{total: first(total).over(running_window) for total in total_columns},
            }
        )
        .filter(isnull("_is_carry"))
        .drop("_range", "_is_carry")
    )
