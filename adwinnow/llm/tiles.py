"""Candidate generation for near-duplicate detection: group texts into tiles of bounded size.

A member is a text's ``node`` in a ``bucket``. Its ``load`` is the block capacity that it uses.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    transform,
    when,
    xxhash64,
)

from adwinnow.llm import arrays, setsketch, shingles
from adwinnow.llm.similarity import SimilarityConfig
from adwinnow.operators.joins import materialize_lookup
from adwinnow.operators.ordering import first_per_key
from adwinnow.sources.workspace import materialize

# A tile combines at most two blocks, each holding roughly this many shingles or texts.
SHINGLES_PER_BLOCK = 500_000
BLOCK_TEXTS = 500

# With at least this many blocks of unmatched texts, prefix filtering is cheaper than all-pairs tiles.
CROWDED_BLOCKS = 8


def assign_lsh_buckets(nodes: DataFrame, width: int) -> DataFrame:
    """Return the members of LSH buckets with more than one text, and each bucket's ``leader``."""
    band = explode(sequence(lit(0), lit(setsketch.NUM_REGISTERS // width - 1))).alias(
        "band"
    )
    bucket = xxhash64("band", substring("registers", col("band") * width + 1, width))
    members = nodes.select("node", _text_weight(), "registers", band).select(
        "node", "load", "band", bucket.alias("bucket")
    )
    buckets = members.groupBy("bucket").agg(
        F.min("node").alias("leader"), count("*").alias("n")
    )
    shared_buckets = materialize_lookup(buckets.filter("n > 1").drop("n"), 0)
    return materialize(members.join(shared_buckets, "bucket"))


def build_leader_tiles(texts: DataFrame) -> DataFrame:
    """Partition each ``leader`` and its group into tiles.

    Each text is hashed to up to two tiles, so that the overlap connects a group's tiles.
    """
    leader_ids = texts.select(col("leader").alias("node")).distinct()
    leaders = texts.filter("node <> leader").join(leader_ids, "node", "left_semi")
    members = texts.select("node", "load", "leader").union(
        leaders.select("node", "load", "node")
    )
    group_sizes = members.groupBy("leader").agg(
        _block_count(F.sum("load")).alias("blocks")
    )
    oversized_groups = materialize_lookup(group_sizes.filter("blocks > 1"), 0)
    n_blocks = coalesce("blocks", lit(1))
    tiles = [
        xxhash64("leader", pmod(xxhash64("node", lit(seed)), n_blocks))
        for seed in range(2)
    ]
    return members.join(oversized_groups, "leader", "left").select(
        explode(array_distinct(array(*tiles))).alias("tile"),
        "node",
        col("node").alias("component"),
        lit(0).alias("band"),
    )


def build_remaining_tiles(
    members: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build tiles covering every pair of members in a bucket that could merge two components.

    Texts that only share a long passage cause bucket skew. They are rebucketed by their rarest
    shingles (prefix filtering), which separates them without losing any matches.
    """
    with_blocks = _with_blocks(members)
    is_skewed = col("outer") >= CROWDED_BLOCKS
    tiles = _block_pairs(with_blocks.filter(~is_skewed))
    skewed = with_blocks.filter(is_skewed)
    if skewed.isEmpty():
        return tiles
    skewed = texts.join(skewed.select("node", "component").distinct(), "node")
    return tiles.union(
        _block_pairs(_with_blocks(_prefix_filter_buckets(skewed, similarity)))
    )


def _with_blocks(members: DataFrame) -> DataFrame:
    """Add block counts per bucket: ``inner`` for its ``largest`` component, ``outer`` for the rest.

    Buckets with a single component, or with the same texts as an earlier bucket, are dropped.
    """
    component_stats = members.groupBy("bucket", "band", "component").agg(
        F.sum("load").alias("load"), bit_xor(xxhash64("node")).alias("roster")
    )
    buckets = component_stats.groupBy("bucket", "band").agg(
        F.max(struct("load", "component"))["component"].alias("largest"),
        _block_count(F.max("load")).alias("inner"),
        _block_count(F.sum("load") - F.max("load")).alias("outer"),
        bit_xor("roster").alias("roster"),
    )
    multi_component_buckets = buckets.filter(col("outer") > 0)
    distinct_buckets = first_per_key(
        multi_component_buckets, ["largest", "roster"], ["band", "bucket"]
    )
    return members.join(
        materialize_lookup(distinct_buckets.drop("band", "roster"), 16), "bucket"
    )


def _block_pairs(members: DataFrame) -> DataFrame:
    """Assign members to tiles that pair each outer block with every other block in its bucket."""
    n_inner = col("inner")
    n_outer = col("outer")
    node_hash = xxhash64("node")
    is_inner = col("component") == col("largest")
    block = when(is_inner, n_outer + pmod(node_hash, n_inner)).otherwise(
        pmod(node_hash, n_outer)
    )
    last_paired_block = when(is_inner, n_outer).otherwise(n_outer + n_inner) - 1
    tiles = transform(
        array_remove(sequence(lit(0).cast("long"), last_paired_block), block),
        lambda paired_block: xxhash64(
            "bucket", least(block, paired_block), greatest(block, paired_block)
        ),
    )
    return members.select(explode(tiles).alias("tile"), "node", "component", "band")


def _prefix_filter_buckets(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Bucket texts by prefix filtering (Bayardo et al., "Scaling Up All Pairs Similarity Search").

    Each text's shingles are ranked by descending document frequency. Matching texts share at least
    ``percent`` percent of each text's shingles, so in both texts the rank of the rarest shared
    shingle is at least that percentage of the shingle count.
    """

    def hash_shingles(values: pa.Array) -> pa.Array:
        hashes, offsets = shingles.hash_shingle_sets(values, similarity.words)
        return pa.ListArray.from_arrays(offsets, hashes.view("int64"))

    shingle_sets = texts.withColumn(
        "set", arrays.map_texts(hash_shingles, col("text"), "array<long>")
    )
    occurrences = shingle_sets.select(
        "node", "component", "n_shingles", explode("set").alias("bucket")
    )
    doc_freqs = occurrences.groupBy("bucket").agg(
        count("*").alias("texts"),
        (F.min("component") < F.max("component")).alias("crosses"),
    )
    rank = row_number().over(
        Window.partitionBy("node").orderBy(desc("texts"), "bucket")
    )
    return materialize(
        occurrences.join(materialize_lookup(doc_freqs.filter("crosses"), 0), "bucket")
        .withColumn("rank", rank.cast("long"))
        .filter(100 * col("rank") >= similarity.percent * col("n_shingles"))
        .select("node", "component", _text_weight(), lit(0).alias("band"), "bucket")
    )


def _text_weight() -> Column:
    return greatest("n_shingles", lit(SHINGLES_PER_BLOCK // BLOCK_TEXTS)).alias("load")


def _block_count(load: Column) -> Column:
    return ceil(load / SHINGLES_PER_BLOCK)
