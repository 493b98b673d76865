"""Exact deduplication that avoids shuffle skew from large duplicate groups.

Each task builds a Misra-Gries sketch of its digests, and the merged sketch identifies heavy-hitter
candidates. These are counted exactly and the IDs to keep are broadcast, so their duplicates are
resolved map-side. Only the remaining, infrequent digests are shuffled.

Texts are duplicates if they are identical after ASCII lowercasing; null is treated as an empty
string. Each duplicate group keeps its largest ``doc_id``, with null IDs ranked last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    desc_nulls_last,
    explode,
    expr,
    sha2,
    spark_partition_id,
    struct,
)

from adwinnow.llm.texts import lower_ascii, row_hash, text_or_empty
from adwinnow.operators.joins import split_by_bloom_filter
from adwinnow.operators.ordering import first_per_key
from adwinnow.sources.workspace import materialize

DEFAULT_COUNTERS = 10_000

_DIGEST = "text_sha256"
_MERGE_GROUPS = 64


def find_duplicates(docs: DataFrame, num_counters: int = DEFAULT_COUNTERS) -> DataFrame:
    """Return ``(doc_id, keep_id, group_size, kept, text_sha256)`` for every input row.

    Identical rows are each counted and reported, with the same ``kept`` flag.
    """
    digests = _materialize_digests(docs)
    groups = _with_group_stats(digests, find_heavy_hitters(digests, num_counters))
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return groups.select("doc_id", "keep_id", "group_size", is_kept, _DIGEST)


def drop_exact_duplicates(
    docs: DataFrame, num_counters: int = DEFAULT_COUNTERS
) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ``doc_id`` and all its columns.

    Identical rows are reduced to one. A Bloom filter lets unique texts bypass the shuffle.
    """
    digests = _materialize_digests(docs)
    heavy_hitters = find_heavy_hitters(digests, num_counters)
    duplicate_ids = materialize(
        _with_group_stats(digests, heavy_hitters)
        .filter("group_size > 1")
        .select("doc_id")
    )
    row_struct = struct("*").alias("row")
    hashed_docs = docs.select(
        row_struct, "doc_id", _digest(), row_hash().alias("content")
    )
    possible_duplicates, unique_docs = split_by_bloom_filter(
        hashed_docs, duplicate_ids, "doc_id"
    )
    candidates = possible_duplicates.join(heavy_hitters, _DIGEST, "left").filter(
        "group_size IS NULL OR doc_id <=> keep_id"
    )
    deduplicated = first_per_key(
        candidates, [_DIGEST], [desc_nulls_last("doc_id"), "content"]
    )
    return unique_docs.select("row.*").union(deduplicated.select("row.*"))


def find_heavy_hitters(digests: DataFrame, num_counters: int) -> DataFrame:
    """Return the exact ``keep_id`` and ``group_size`` for up to ``num_counters`` frequent digests.

    Spark's ``approx_top_k`` is the mergeable Misra-Gries sketch from Anderson et al., "A
    High-Performance Algorithm for Identifying Frequent Items in Data Streams" (2017). It reports
    every digest that accounts for more than ``6 / num_counters`` of the rows. Per-task sketches are
    merged in two levels so that no single task reads them all. The result is marked for broadcast.
    """
    sketch = expr(f"approx_top_k_accumulate({_DIGEST}, {num_counters}) AS summary")
    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(summary, {num_counters}), {num_counters})"
    )
    groups = digests.withColumn("group", spark_partition_id() % _MERGE_GROUPS).groupBy(
        "group"
    )
    # Spark fails if a task has no sketch to combine, so add an empty one and use one partition.
    sketches = groups.agg(sketch).select("summary").union(digests.limit(0).agg(sketch))
    candidates = sketches.repartition(1).select(explode(top_k["item"]).alias(_DIGEST))
    heavy_hitters = (
        digests.join(broadcast(candidates), _DIGEST, "left_semi")
        .groupBy(_DIGEST)
        .agg(F.max("doc_id").alias("keep_id"), count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    return broadcast(materialize(heavy_hitters))


def _with_group_stats(digests: DataFrame, heavy_hitters: DataFrame) -> DataFrame:
    window = Window.partitionBy(_DIGEST)
    infrequent_stats = digests.join(heavy_hitters, _DIGEST, "left_anti").withColumns(
        {"keep_id": F.max("doc_id").over(window), "group_size": count("*").over(window)}
    )
    return digests.join(heavy_hitters, _DIGEST).unionByName(infrequent_stats)


def _digest() -> Column:
    return sha2(lower_ascii(text_or_empty()), 256).alias(_DIGEST)


def _materialize_digests(docs: DataFrame) -> DataFrame:
    return materialize(docs.select("doc_id", _digest()))
