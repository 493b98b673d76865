"""NumPy and Arrow helpers for processing data inside Spark tasks.

Nested lists are stored flattened: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from adwinnow.sources.workspace import ship_library

SLICE_BYTES = 2**20

_BYTES_PER_ROW = 512
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


class EncodedWords(NamedTuple):
    """Dictionary-encoded words for a batch of texts; ``codes`` index into ``vocabulary``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> np.ndarray:
        unique_words = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, unique_words), np.uint64)[
            self.codes
        ]


def map_texts(
    func: Callable[[pa.Array], pa.Array], text: Column, result_type: str
) -> Column:
    """Apply ``func`` to a non-null text column as an Arrow UDF, returning one result per text.

    Each call to ``func`` receives about ``SLICE_BYTES`` of text.
    """
    prepare_workers(SparkSession.active())

    def apply_in_slices(texts: pa.Array) -> pa.Array:
        pa.default_memory_pool().release_unused()
        sizes = pc.binary_length(texts).to_numpy() + _BYTES_PER_ROW
        return pa.concat_arrays(
            [func(texts[rows]) for rows in slice_by_size(sizes, SLICE_BYTES)]
        )

    # Mark as nondeterministic so the optimizer does not copy the UDF into filters and run it twice.
    return arrow_udf(apply_in_slices, result_type).asNondeterministic()(text)


def prepare_workers(spark: SparkSession) -> None:
    """Ship this package to Python workers and cap Arrow batches at 4 MB unless already set."""
    ship_library(spark)
    spark.conf.set(
        _BATCH_BYTES_CONFIG_KEY, spark.conf.get(_BATCH_BYTES_CONFIG_KEY, "4m")
    )


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split items into slices that exceed ``limit`` by at most the size of their last item."""
    bounds = run_offsets(sizes_to_offsets(sizes)[:-1] // limit)
    return [slice(start, stop) for start, stop in pairwise(bounds.tolist())]


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Rebatch input sorted by ``key`` so no group spans batches; yield (batch, group offsets)."""
    pending = None
    for batch in batches:
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        offsets = run_offsets(batch[key].to_numpy())[:-1]
        pending = batch[offsets[-1] :]
        if len(offsets) > 1:
            yield batch[: offsets[-1]], offsets
    if pending is not None:
        yield pending, np.array([0, len(pending)])
    pa.default_memory_pool().release_unused()


def split_words(texts: pa.Array) -> EncodedWords:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    tokens = pc.ascii_split_whitespace(texts)
    is_word = pc.binary_length(tokens.values).to_numpy() > 0
    encoded = tokens.values.filter(is_word).dictionary_encode()
    offsets = sizes_to_offsets(is_word)[tokens.offsets.to_numpy()]
    return EncodedWords(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer and offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def as_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each list of numbers into a single binary value."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def rows_as_binary(matrix: np.ndarray) -> pa.Array:
    return as_binary(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the list that contains each flattened value."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each (start, size) pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers using the SplitMix64 finalizer."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values
