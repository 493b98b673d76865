"""Word shingle sets for a batch of texts.

Only ASCII letters are lowercased. A text shorter than the shingle width produces a single shingle
containing all its words, and a text with no words produces none.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from adwinnow.llm.arrays import (
    sizes_to_offsets,
    parent_indices,
    concat_ranges,
    mix64,
    split_words,
)

_MATRIX_CELLS = 2**21


def hash_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hashes of each text's distinct shingles, and the per-text offsets."""
    words = split_words(pc.ascii_lower(texts))
    offsets, columns = _shingle_words(words.hashes(), words.offsets, width)
    hashes = np.zeros(offsets[-1], np.uint64)
    for column in columns:
        hashes = mix64(hashes + column)
    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first = np.ones(len(hashes) + 1, bool)
    is_first[1:-1] = hashes[1:] != hashes[:-1]
    is_first[offsets] = True
    return hashes[is_first[:-1]], sizes_to_offsets(is_first[:-1])[offsets]


def intersection_sizes(texts: pa.Array, width: int) -> np.ndarray:
    """Count the shingles shared by each pair of texts exactly, comparing words rather than hashes."""
    words = split_words(pc.ascii_lower(texts))
    offsets, columns = _shingle_words(
        words.codes.astype(np.int64) + 1, words.offsets, width
    )
    shingles = next(columns)
    for column in columns:
        shingles = _dictionary_encode(shingles * (len(words.vocabulary) + 1) + column)

    n_texts = len(texts)
    shingles, text_ids = np.divmod(
        pc.unique(shingles * n_texts + parent_indices(offsets)).to_numpy(), n_texts
    )
    sizes = np.bincount(text_ids, minlength=n_texts)
    is_shared = np.bincount(shingles)[shingles] > 1
    shingles = _dictionary_encode(shingles[is_shared])
    text_ids = text_ids[is_shared]

    intersections = np.zeros((n_texts, n_texts), np.int64)
    n_shared = shingles.max(initial=-1) + 1
    for start in range(0, n_shared, chunk_size := _MATRIX_CELLS // n_texts):
        in_chunk = (shingles >= start) & (shingles < start + chunk_size)
        incidence = np.zeros((n_texts, min(chunk_size, n_shared - start)), np.float32)
        incidence[text_ids[in_chunk], shingles[in_chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    np.fill_diagonal(intersections, sizes)
    return intersections


def _shingle_words(
    words: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, Iterator[np.ndarray]]:
    """Return per-text shingle offsets and one array of words per shingle position, padded with 0."""
    word_counts = np.diff(offsets)
    starts = offsets[:-1] + np.arange(len(word_counts)) * width
    padded = np.zeros(len(words) + len(word_counts) * width, words.dtype)
    padded[concat_ranges(starts, word_counts)] = words
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingle_starts = concat_ranges(starts, shingle_counts)
    return sizes_to_offsets(shingle_counts), (
        padded[position:][shingle_starts] for position in range(width)
    )


def _dictionary_encode(values: np.ndarray) -> np.ndarray:
    return pa.array(values).dictionary_encode().indices.to_numpy().astype(np.int64)
