"""Best-fit sequence packing planned on a histogram of piece lengths.

There are at most ``capacity`` distinct lengths, regardless of corpus size. Best-fit-decreasing runs
on the count per length and fills whole ranges of identical sequences at once, as in Krell et al.,
"Efficient Sequence Packing without Cross-contamination" (2021). Each piece is then assigned to its
planned slot by its rank among pieces of the same length.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    sort_array,
    struct,
    when,
)

from adwinnow.llm.texts import row_hash
from adwinnow.operators.ordering import with_running_sums
from adwinnow.sources.workspace import materialize


class SlotAllocation(NamedTuple):
    """An even allocation of equal-length, consecutively ranked pieces to consecutive sequences."""

    length: int
    first_rank: int
    first_sequence: int
    sequences: int
    per_sequence: int
    first_offset: int


def pack_pieces(pieces_df: DataFrame, capacity: int) -> DataFrame:
    """Pack pieces into sequences, adding ``sequence_id`` and ``offset`` columns.

    Sequences are numbered from 0 and filled without gaps. Existing columns with these names are
    overwritten. Equal-length pieces are ordered by row hash to keep the result deterministic, and
    each duplicate row gets its own slot. Raises ``ValueError`` unless every ``length`` is between
    1 and ``capacity``.
    """
    row_struct = struct("*").alias("row")
    hashed_df = materialize(
        pieces_df.select(row_struct, "length", row_hash().alias("draw"))
    )
    length = col("length")
    length_counts = dict(
        hashed_df.groupBy(when(length.between(1, capacity), length)).count().collect()
    )
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}"
        )

    plan_rows = [
        allocation._asdict() for allocation in plan_slots(length_counts, capacity)
    ]
    schema = pa.schema(dict.fromkeys(SlotAllocation._fields, pa.int64()))
    plan_df = pieces_df.sparkSession.createDataFrame(
        pa.Table.from_pylist(plan_rows, schema)
    )
    ranked_df = with_running_sums(hashed_df, ["length"], ["draw"], {"rank": lit(1)})
    slot_index = "(rank - first_rank)"
    packed_row = (
        col("row")
        .withField(
            "sequence_id", expr(f"first_sequence + {slot_index} DIV per_sequence")
        )
        .withField(
            "offset", expr(f"first_offset + {slot_index} % per_sequence * length")
        )
    )
    return (
        ranked_df.join(broadcast(plan_df), "length")
        .filter(f"{slot_index} >= 0 AND {slot_index} < sequences * per_sequence")
        .select(packed_row.alias("row"))
        .select("row.*")
    )


def plan_slots(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[SlotAllocation]:
    """Yield slot allocations by running best-fit-decreasing on a histogram of lengths.

    Each length splits at most one range of sequences into three, and a range holds fewer than
    ``sqrt(2 * capacity)`` distinct lengths, so the capacity alone bounds the size of the plan.
    """
    open_ranges = [(capacity, 0, sum(length_counts.values()))]
    for length, count in sorted(length_counts.items(), reverse=True):
        num_placed = 0
        while num_placed < count:
            free_space, first_sequence, num_available = open_ranges.pop(
                bisect_left(open_ranges, (length,))
            )
            per_sequence = min(free_space // length, count - num_placed)
            num_used = min(num_available, (count - num_placed) // per_sequence)
            yield SlotAllocation(
                length,
                num_placed + 1,
                first_sequence,
                num_used,
                per_sequence,
                capacity - free_space,
            )
            num_placed += num_used * per_sequence
            insort(
                open_ranges,
                (free_space - per_sequence * length, first_sequence, num_used),
            )
            if num_used < num_available:
                insort(
                    open_ranges,
                    (free_space, first_sequence + num_used, num_available - num_used),
                )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its ``ids`` and its pieces' ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(pieces)
        .withColumn("ids", ids)
        .selectExpr(
            "sequence_id", "ids", "pieces.doc_id AS doc_ids", "pieces.offset AS offsets"
        )
    )
