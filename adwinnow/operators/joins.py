"""Skew-resistant joins for data in which one key holds a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Iterable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    concat_ws,
    count,
    desc,
    element_at,
    explode,
    expr,
    least,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from adwinnow.sources.workspace import (
    parse_byte_size,
    estimate_size_in_bytes,
    materialize,
    materialize_with_sum,
)

MAX_BROADCAST_BYTES = 32 * 2**20
BYTES_PER_ENTRY = 64

ROWS_PER_SLICE = 10_000
MAX_SALT_BUCKETS = 65_536
MAX_HOT_KEYS = 1_000

FILTER_WORDS = 2**20

_TASK_SIZE_SETTING = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
_BYTES_PER_ROW = 200
_MIN_ROWS_PER_TASK = 1_000


def build_key_set(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the distinct non-null keys, for use as the right side of a semi or anti join.

    The keys are materialized and sized before the large side is read, and broadcast if they fit in
    ``MAX_BROADCAST_BYTES``. Otherwise adaptive query execution splits the join's skewed
    partitions, which it cannot do while one side is still an aggregate.
    """
    distinct_keys = df.select(*keys).dropna().distinct()
    return materialize_lookup(distinct_keys, octet_length(concat_ws("", *keys)))


def materialize_lookup(df: DataFrame, row_bytes: Column | int) -> DataFrame:
    """Materialize the small side of a join, and add a broadcast hint if it is small enough."""
    materialized, size_in_bytes = materialize_with_sum(
        df, lit(BYTES_PER_ENTRY) + row_bytes
    )
    return broadcast_if_small(materialized, size_in_bytes)


def broadcast_if_small(df: DataFrame, size_in_bytes: int) -> DataFrame:
    return broadcast(df) if size_in_bytes <= MAX_BROADCAST_BYTES else df


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Drop all or most rows whose key is not in ``keys_df``, without shuffling ``df``.

    This saves work ahead of an aggregation whose result is joined with ``keys_df`` anyway.
    """
    keys = keys_df.select(key)
    if _will_be_broadcast(keys):
        return df.join(keys, key, "left_semi")
    return split_by_bloom_filter(df, keys, key)[0]


def split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into possible matches and definite non-matches of ``keys_df`` (null-safe).

    Uses a broadcast Bloom filter in which each key sets four bits of one 64-bit word. It is capped
    at ``FILTER_WORDS`` words for any number of keys. The false positive rate is about 5% at ten
    million keys, and keeps rising beyond that.
    """
    word_index = pmod(xxhash64(key), lit(FILTER_WORDS))
    mask = expr(
        " | ".join(f"(1L << int(xxhash64({key}) >>> {n}))" for n in (40, 46, 52, 58))
    )
    keys = keys_df.select(col(key).cast(df.schema[key].dataType))
    bloom = broadcast(
        keys.groupBy(word_index.alias("_word")).agg(bit_or(mask).alias("_bits"))
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return df.join(bloom, might_contain, "left_semi"), df.join(
        bloom, might_contain, "left_anti"
    )


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    *,
    match_nulls: bool = False,
    count_from: DataFrame | None = None,
    rows_each: Column | int = 1,
) -> DataFrame:
    """Left join with a lookup that has at most one row per key.

    Spark broadcasts a lookup within the session's broadcast threshold automatically. Above that
    threshold the join is salted: the rows of each hot key are spread over salt buckets, and only
    the lookup rows of those keys are replicated. The salt hashes ``spread_by`` and, to spread exact
    duplicates too, the input partition id. It does not depend on row order, so a retried task
    sends its rows to the same buckets.

    ``count_from`` is a cheaper DataFrame for hot key detection with about the same keys as ``df``,
    such as its unfiltered source, or an aggregate whose rows are weighted by ``rows_each``.
    ``match_nulls`` makes the join null-safe.
    """
    if any(
        df.schema[key].simpleString() != lookup.schema[key].simpleString()
        for key in keys
    ):
        raise TypeError(
            f"{keys} must have the same types on both sides, to be hashed alike"
        )
    aliases = {key: f"_lookup_{key}" for key in keys}
    equals = Column.eqNullSafe if match_nulls else Column.__eq__
    condition = [equals(col(key), col(aliases[key])) for key in keys]
    if not _will_be_broadcast(lookup):
        hot_keys = broadcast(
            _find_hot_keys(df if count_from is None else count_from, keys, rows_each)
        )
        num_buckets = coalesce("_slices", lit(1))
        salt = xxhash64(*spread_by, spark_partition_id())
        df = _with_salt(df, hot_keys, keys, "_slice", pmod(salt, num_buckets))
        all_buckets = explode(sequence(lit(0), num_buckets - 1))
        lookup = _with_salt(lookup, hot_keys, keys, "_lookup_slice", all_buckets)
        condition.append(col("_slice") == col("_lookup_slice"))
    joined = df.join(lookup.withColumnsRenamed(aliases), condition, "left")
    return joined.drop(*aliases.values(), "_slice", "_lookup_slice")


def join_lookup_by_group(
    df: DataFrame, lookup: DataFrame, key: str, group: Column, spread_by: Sequence[str]
) -> DataFrame:
    """Like a null-safe ``join_lookup``, in one shuffle that leaves one ``group`` per partition.

    The result can be written by group without repartitioning. A group is a non-null,
    low-cardinality int, such as a month, and gets partitions in proportion to its size. A lookup
    row is replicated to each partition that has its key. Rows are sorted before the shuffle so
    that values repeated within a key compress well.
    """
    keys, df = [key, "_group"], df.withColumn("_group", group)
    key_counts = df.groupBy(*keys).agg(count("*").alias("_rows"))
    keys_match = col(key).eqNullSafe(col("_key"))
    lookup = materialize(
        key_counts.join(lookup.withColumnRenamed(key, "_key"), keys_match, "left")
    )

    hot_keys = broadcast(_find_hot_keys(lookup, keys, col("_rows")))
    partition_id, num_partitions = _assign_group_partitions(
        lookup, xxhash64(key, "_slice")
    )
    num_buckets = coalesce("_slices", lit(1))
    # The optimizer drops a sort below a join unless an expression, here the salt, is task-dependent.
    salt = xxhash64(*spread_by, spark_partition_id())
    df = df.sortWithinPartitions(key, *spread_by).withColumn("_salt", salt)
    df = _with_salt(df, hot_keys, keys, "_slice", pmod("_salt", num_buckets)).drop(
        "_salt"
    )
    lookup = _with_salt(
        lookup, hot_keys, keys, "_slice", explode(sequence(lit(0), num_buckets - 1))
    )
    df, lookup = (
        side.withColumn("_task", partition_id).repartitionById(num_partitions, "_task")
        for side in (df, lookup.drop("_key", "_rows"))
    )

    partition_cols = ["_task", "_group", "_slice"]
    aliases = {name: f"_lookup{name}" for name in partition_cols}
    lookup = lookup.withColumnsRenamed({key: "_key", **aliases}).hint("shuffle_hash")
    condition = [
        keys_match,
        *(col(name) == col(aliases[name]) for name in partition_cols),
    ]
    return df.join(lookup, condition, "left").drop(
        "_key", *partition_cols, *aliases.values()
    )


def _assign_group_partitions(
    key_counts: DataFrame, key_hash: Column
) -> tuple[Column, int]:
    """Return a partition id, chosen by ``key_hash`` within each group, and the partition total."""
    spark = key_counts.sparkSession
    partition_bytes = parse_byte_size(spark, spark.conf.get(_TASK_SIZE_SETTING))
    rows_per_partition = max(partition_bytes // _BYTES_PER_ROW, _MIN_ROWS_PER_TASK)
    group_sizes = dict(key_counts.groupBy("_group").sum("_rows").collect())
    partition_counts = [
        math.ceil(size / rows_per_partition) for size in group_sizes.values()
    ]

    def get_for_group(values: Iterable[int]) -> Column:
        arrays = (
            lit(list(items)).cast("array<int>") for items in (group_sizes, values)
        )
        return element_at(map_from_arrays(*arrays), col("_group"))

    partition_id = (
        get_for_group(accumulate(partition_counts))
        - 1
        - pmod(key_hash, get_for_group(partition_counts))
    )
    return partition_id.cast("int"), max(sum(partition_counts), 1)


def _will_be_broadcast(lookup: DataFrame) -> bool:
    session_state = lookup.sparkSession._jsparkSession.sessionState()
    return (
        estimate_size_in_bytes(lookup)
        <= session_state.conf().autoBroadcastJoinThreshold()
    )


def _find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_each: Column | int
) -> DataFrame:
    """Return just the hash and salt bucket count of each of the most frequent keys.

    A key that is not listed holds at most a thousandth of the rows and is joined unsalted.
    """
    return (
        df.groupBy(xxhash64(*keys).alias("_hot_key"))
        .agg(F.sum(lit(rows_each)).alias("count"))
        .filter(col("count") > ROWS_PER_SLICE)
        .orderBy(desc("count"), "_hot_key")
        .limit(MAX_HOT_KEYS)
        .select(
            "_hot_key",
            least(ceil(col("count") / ROWS_PER_SLICE), lit(MAX_SALT_BUCKETS)).alias(
                "_slices"
            ),
        )
    )


def _with_salt(
    df: DataFrame, hot: DataFrame, keys: Sequence[str], salt_col: str, value: Column
) -> DataFrame:
    joined = df.join(hot, xxhash64(*keys) == col("_hot_key"), "left")
    return joined.withColumn(salt_col, value).drop("_hot_key", "_slices")
