"""Exact substring deduplication using suffix arrays over shards of the corpus.

Texts are split into overlapping segments by anchor, so identical byte windows go to the same shard.
A segment with a unique anchor cannot contain a duplicate and is never shuffled. Within a shard,
identical windows are adjacent in the suffix array. Hashes are used only for partitioning; matches
are determined by comparing bytes.

A skewed anchor, with too many segments for one shard, is salted across several. Each of these finds
its local duplicates and forwards one copy of each window to the next pass, where wider anchors
partition them further. Every pass reduces the skew, and the search ends when none remains.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    isnotnull,
    length,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from adwinnow.llm import arrays
from adwinnow.llm.anchors import MIN_WIDTH, AnchorSelector
from adwinnow.llm.suffix_array import common_prefix_lengths, sort_suffixes
from adwinnow.llm.texts import (
    distinct_texts,
    document_key,
    let,
    assign_node_ids,
    join_texts,
    text_or_empty,
)
from adwinnow.operators.joins import materialize_lookup
from adwinnow.sources.workspace import materialize_with_sum

SEGMENTS_PER_GROUP = 512

_SHARD_BYTES = 2**19
_DIGEST_BYTES = 48
_SPAN_BYTES = 32


def remove_repeated_substrings(docs: DataFrame, min_bytes: int = 400) -> DataFrame:
    """Return ``(doc_id, n_bytes, removed, remaining)`` for every row, treating texts as UTF-8 bytes.

    A byte is removed if it lies in a window of ``min_bytes`` bytes that also occurs at any other
    position, in the same text or another, overlapping or not. All occurrences are removed, so a
    duplicate row of at least that length becomes empty. Shorter texts are unchanged.
    ``removed`` lists the maximal spans by ``start`` and exclusive ``end``.
    ``remaining`` is binary because a span may end inside a multi-byte character.
    """
    spans = find_repeated_spans(docs, min_bytes)
    lookup = materialize_lookup(spans, _DIGEST_BYTES + _SPAN_BYTES * F.size("removed"))
    keyed_docs = docs.select(document_key(), text_or_empty().alias("text")).select(
        "key.*", "text"
    )
    removed = coalesce("removed", array())
    return keyed_docs.join(lookup, "digest", "left").select(
        "doc_id",
        octet_length("text").cast("long").alias("n_bytes"),
        removed.alias("removed"),
        let(col("text").cast("binary"), partial(_remove_spans, spans=removed)).alias(
            "remaining"
        ),
    )


def find_repeated_spans(docs: DataFrame, min_bytes: int) -> DataFrame:
    """Return the ``removed`` spans for each distinct text that has any, keyed by ``digest``."""
    if min_bytes < MIN_WIDTH:
        raise ValueError(f"repeats must be at least {MIN_WIDTH} bytes long")
    selectors = _anchor_selectors(min_bytes)
    anchoring = next(selectors)
    texts = distinct_texts(
        docs.select(document_key(), _extract_anchors(text_or_empty(), anchoring))
    )
    duplicates = texts.filter((col("copies") > 1) & (col("anchored.size") >= min_bytes))
    spans = duplicates.selectExpr("key.digest", "0L AS start", "anchored.size AS end")
    fragments = join_texts(docs, _with_shared_anchors(texts)).selectExpr(
        "key.digest", "0L AS start", "binary(text) AS data", "shared"
    )
    while True:
        results, n_forwarded = materialize_with_sum(
            _search_repeats(fragments, anchoring), isnotnull("data")
        )
        spans = spans.unionByName(results.filter("data IS NULL").drop("data"))
        if not n_forwarded:
            return _merge_spans(spans)
        anchoring = next(selectors)
        forwarded = results.filter("data IS NOT NULL").drop("end")
        anchored = forwarded.select("*", _extract_anchors(col("data"), anchoring))
        fragments = _with_shared_anchors(assign_node_ids(anchored))


def _anchor_selectors(window: int) -> Iterator[AnchorSelector]:
    """Yield an anchor selector for each pass, from narrowest to widest.

    Narrow anchors give long runs with little overlap; the widest group only identical windows.
    """
    yield AnchorSelector(window, max(window // 4, MIN_WIDTH))
    yield AnchorSelector(window, window - window // 16)
    yield from (AnchorSelector(window, window, seed) for seed in count())


def _extract_anchors(text: Column, anchoring: AnchorSelector) -> Column:
    list_anchors = partial(_list_anchors, anchoring=anchoring)
    return arrays.map_texts(list_anchors, text, "size long, anchors array<long>").alias(
        "anchored"
    )


def _with_shared_anchors(fragments: DataFrame) -> DataFrame:
    """Keep fragments with repeated anchors, listing each anchor and its group count in ``shared``."""
    occurrences = fragments.select("node", explode("anchored.anchors").alias("anchor"))
    n_groups = ceil(col("count") / SEGMENTS_PER_GROUP).alias("groups")
    shared_anchors = (
        occurrences.groupBy("anchor")
        .count()
        .filter("count > 1")
        .select("anchor", n_groups)
    )
    by_fragment = occurrences.join(
        materialize_lookup(shared_anchors, 0), "anchor"
    ).groupBy("node")
    fragment_anchors = by_fragment.agg(
        collect_list(struct("anchor", "groups")).alias("shared")
    )
    return fragments.drop("anchored").join(fragment_anchors, "node")


def _search_repeats(fragments: DataFrame, anchoring: AnchorSelector) -> DataFrame:
    """Return repeated spans (null ``data``) and spans forwarded by skewed anchors (with ``data``)."""
    segments = fragments.select("digest", "start", "data", "shared").mapInArrow(
        partial(_cut_segments, anchoring=anchoring),
        "digest binary, start long, data binary, anchor long, groups long",
    )
    salt = xxhash64("digest", "start", lit(anchoring.width + anchoring.seed))
    group = xxhash64("anchor", pmod(salt, "groups")).alias("group")
    return (
        segments.select(
            "digest", "start", "data", group, expr("groups > 1 AS is_crowded")
        )
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(
            partial(_search_shards, window=anchoring.window),
            "digest binary, start long, end long, data binary",
        )
    )


def _merge_spans(spans: DataFrame) -> DataFrame:
    window_spec = Window.partitionBy("digest").orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    starts_new_run = when(col("start") <= prev_max_end, 0).otherwise(1)
    return (
        spans.withColumn("opens", starts_new_run)
        .withColumn("run", F.sum("opens").over(window_spec))
        .groupBy("digest", "run")
        .agg(
            struct(F.min("start").alias("start"), F.max("end").alias("end")).alias(
                "span"
            )
        )
        .groupBy("digest")
        .agg(sort_array(collect_list("span")).alias("removed"))
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    starts = array_prepend(spans["end"], lit(0).cast("long"))
    ends = array_append(spans["start"], length(data).cast("long"))
    parts = zip_with(
        starts,
        ends,
        lambda start, end: substring(data, start + 1, end - start).cast("string"),
    )
    return array_join(parts, "").cast("binary")


def _list_anchors(texts: pa.Array, anchoring: AnchorSelector) -> pa.Array:
    """Return each text's size and anchors: one per run, or two if the run may repeat internally."""
    runs = anchoring.runs(texts)
    text_ids, anchors = (
        np.repeat(values, 1 + runs.recurs) for values in (runs.text, runs.anchor)
    )
    offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
    columns = [
        pc.binary_length(texts).cast(pa.int64()),
        pa.ListArray.from_arrays(offsets, anchors),
    ]
    return pa.StructArray.from_arrays(columns, ["size", "anchors"])


def _cut_segments(
    batches: Iterable[pa.RecordBatch], anchoring: AnchorSelector
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in arrays.slice_by_size(
            pc.binary_length(batch["data"]).to_numpy(), arrays.SLICE_BYTES
        ):
            fragments = batch[rows]
            runs = anchoring.runs(fragments["data"])
            shared = fragments["shared"].flatten()
            group_counts = shared.field("groups").take(
                pc.index_in(runs.anchor, shared.field("anchor"))
            )
            shared_runs = np.flatnonzero(group_counts.is_valid())
            sizes = runs.windows[shared_runs] + anchoring.window - 1
            for chunk in arrays.slice_by_size(sizes, arrays.SLICE_BYTES):
                run_ids = shared_runs[chunk]
                columns = _build_spans_with_data(
                    fragments, runs.text[run_ids], runs.start[run_ids], sizes[chunk]
                )
                del columns["end"]
                columns |= {
                    "anchor": runs.anchor[run_ids],
                    "groups": group_counts.take(run_ids),
                }
                yield pa.record_batch(columns)


def _search_shards(
    batches: Iterable[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    for batch, group_offsets in arrays.rebatch_by_group(batches, "group"):
        sizes = np.diff(arrays.flat_bytes(batch["data"])[1][group_offsets])
        for shard in arrays.slice_by_size(sizes, _SHARD_BYTES):
            yield from _search_shard(
                batch[group_offsets[shard.start] : group_offsets[shard.stop]], window
            )


def _search_shard(segments: pa.RecordBatch, window: int) -> Iterator[pa.RecordBatch]:
    """Find repeats by sorting the windows of the distinct segments, weighted by segment frequency."""
    encoded = segments["data"].dictionary_encode()
    codes, (data, offsets) = encoded.indices.to_numpy(), arrays.flat_bytes(
        encoded.dictionary
    )
    window_counts = np.diff(offsets) - window + 1
    weights = np.zeros(len(data), np.int32)
    weights[arrays.concat_ranges(offsets[:-1], window_counts)] = np.repeat(
        np.bincount(codes), window_counts
    )

    order = sort_suffixes(data, weights > 0, window)
    group_starts = np.flatnonzero(
        np.append(True, common_prefix_lengths(data, order, window) < window)
    )
    is_repeated, is_first = np.zeros((2, len(data)), bool)
    has_duplicates = np.add.reduceat(weights[order], group_starts) > 1
    is_repeated[order] = np.repeat(
        has_duplicates, np.diff(group_starts, append=len(order))
    )
    is_first[np.minimum.reduceat(order, group_starts)] = True

    def mask_to_spans(mask: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the row, start and size of each run of marked windows in the given segments."""
        starts, ends = np.flatnonzero(np.diff(mask, prepend=False)).reshape(-1, 2).T
        span_offsets = np.searchsorted(starts, offsets)
        counts = np.diff(span_offsets)[codes[rows]]
        span_ids = arrays.concat_ranges(span_offsets[codes[rows]], counts)
        span_rows = np.repeat(rows, counts)
        return (
            span_rows,
            starts[span_ids] - offsets[codes[span_rows]],
            (ends - starts)[span_ids] + window - 1,
        )

    repeated_spans = _build_spans(
        segments, *mask_to_spans(is_repeated, np.arange(len(segments)))
    )
    yield pa.record_batch(
        repeated_spans | {"data": pa.nulls(len(repeated_spans["end"]), pa.binary())}
    )
    distinct_rows = np.unique(codes, return_index=True)[1]
    skewed_rows = distinct_rows[
        segments["is_crowded"].to_numpy(zero_copy_only=False)[distinct_rows]
    ]
    if len(skewed_rows):
        yield pa.record_batch(
            _build_spans_with_data(segments, *mask_to_spans(is_first, skewed_rows))
        )


def _build_spans(
    fragments: pa.RecordBatch, rows: np.ndarray, start: np.ndarray, size: np.ndarray
) -> dict:
    absolute_start = fragments["start"].to_numpy()[rows] + start
    return {
        "digest": fragments["digest"].take(rows),
        "start": absolute_start,
        "end": absolute_start + size,
    }


def _build_spans_with_data(
    fragments: pa.RecordBatch, rows: np.ndarray, start: np.ndarray, size: np.ndarray
) -> dict:
    data, offsets = arrays.flat_bytes(fragments["data"])
    span_bytes = data[arrays.concat_ranges(offsets[rows] + start, size)]
    substrings = arrays.as_binary(span_bytes, arrays.sizes_to_offsets(size))
    return _build_spans(fragments, rows, start, size) | {"data": substrings}
