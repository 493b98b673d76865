"""Near-duplicate detection with SetSketch registers.

Each distinct text is sketched, and texts that match on a band of registers share an LSH bucket.
Texts are compared in tiles of bounded size: a likelihood test on the sketches selects those that
may have a match in the tile, and only these are fetched and verified on their full shingle sets.
Each tile returns a spanning forest instead of its full edge list.

The first pass groups texts by bucket leader, which connects a cluster of near-duplicates of any
size in linear time. The second pass is exhaustive: in every bucket, each text outside the largest
component is compared with all candidate matches.
"""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnull, lit, struct

from adwinnow.llm import arrays, setsketch, shingles
from adwinnow.llm.similarity import SimilarityConfig, screen, verify
from adwinnow.llm.texts import (
    distinct_texts,
    document_key,
    select_kept_rows,
    join_texts,
    text_or_empty,
)
from adwinnow.llm.tiles import (
    assign_lsh_buckets,
    build_leader_tiles,
    build_remaining_tiles,
)
from adwinnow.operators.graphs import connected_components
from adwinnow.operators.joins import join_lookup
from adwinnow.sources.workspace import materialize, materialize_with_sum


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every row.

    ``component_id`` is the smallest ID in the connected component, with nulls sorted last, and the
    document with that ID is marked ``kept``. Null texts and texts without words never match.
    Duplicate rows are all returned, with identical values.
    """
    return _with_representatives(docs, similarity).selectExpr(
        "key.doc_id",
        "n_shingles",
        "keeper.doc_id AS component_id",
        "key.doc_id <=> keeper.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest ID in each connected component, preserving all columns."""
    keep_flags_df = _with_representatives(docs, similarity).selectExpr(
        "key", "key = keeper AS kept"
    )
    return select_kept_rows(docs, keep_flags_df)


def _with_representatives(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    sketch = arrays.map_texts(
        partial(_compute_sketches, width=similarity.words),
        text_or_empty(),
        "n_shingles long, registers binary",
    )
    keyed_df = docs.select(document_key(), sketch.alias("sketch"))
    sketches_df = materialize(keyed_df.select("key", "sketch.*"))
    nodes_df = distinct_texts(sketches_df.filter("n_shingles > 0"))

    components_df = _find_components(docs, nodes_df, similarity)
    membership_df = components_df.union(
        components_df.select("component", "component").distinct()
    )
    duplicates_df = nodes_df.join(membership_df, "node", "left").filter(
        "copies > 1 OR component IS NOT NULL"
    )
    duplicates_df = materialize(
        duplicates_df.selectExpr("key", "coalesce(component, node) AS component")
    )
    min_key = F.min(struct(isnull("key.doc_id"), "key"))["key"]
    representatives_df = duplicates_df.groupBy("component").agg(min_key.alias("keeper"))
    lookup_df = join_lookup(
        duplicates_df, representatives_df, ["component"], spread_by=["key"]
    )
    return join_lookup(
        sketches_df.select("key", "key.digest", "n_shingles"),
        materialize(lookup_df.select("key.digest", "keeper")),
        ["digest"],
        spread_by=["key"],
    ).withColumn("keeper", coalesce("keeper", "key"))


def _find_components(
    docs: DataFrame, nodes_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    buckets_df = assign_lsh_buckets(nodes_df, similarity.band_width)
    node_leaders_df = buckets_df.groupBy("node", "load").agg(
        F.min("leader").alias("leader")
    )
    candidates_df = materialize(
        join_texts(docs, nodes_df.join(node_leaders_df, "node"))
    )
    components_df = connected_components(
        _verify_candidates(build_leader_tiles(candidates_df), candidates_df, similarity)
    )

    labelled_df = buckets_df.join(components_df, "node", "left")
    labelled_df = materialize(
        labelled_df.withColumn("component", coalesce("component", "node"))
    )
    tiles_df = build_remaining_tiles(labelled_df, candidates_df, similarity)
    edges_df, edge_count = materialize_with_sum(
        _verify_candidates(tiles_df, candidates_df, similarity), lit(1)
    )
    return (
        connected_components(edges_df.union(components_df))
        if edge_count
        else components_df
    )


def _verify_candidates(
    tiles_df: DataFrame, candidates_df: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    def join_and_partition(df: DataFrame, *columns: str) -> DataFrame:
        joined_df = df.join(candidates_df.select("node", *columns), "node")
        return joined_df.repartition("tile").sortWithinPartitions(
            "tile", "component", "node"
        )

    screened_df = join_and_partition(tiles_df, "n_shingles", "registers").mapInArrow(
        partial(screen, similarity=similarity), "tile long, node long, component long"
    )
    return join_and_partition(screened_df, "text").mapInArrow(
        partial(verify, similarity=similarity), "high long, low long"
    )


def _compute_sketches(texts: pa.Array, width: int) -> pa.Array:
    hashes, offsets = shingles.hash_shingle_sets(texts, width)
    registers = arrays.rows_as_binary(setsketch.sketch(hashes, offsets))
    return pa.StructArray.from_arrays(
        [np.diff(offsets), registers], ["n_shingles", "registers"]
    )
