"""Suffix array construction by two-stage sorting.

Based on Itoh and Tanaka, "An Efficient Method for in Memory Construction of Suffix Arrays" (1999),
with the suffix types of Ko and Aluru (2003). Only S-type suffixes (those smaller than their
successor) are sorted by comparison. The L-type order is induced by a left-to-right bucket scan.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

from adwinnow.llm.arrays import sizes_to_offsets, concat_ranges, run_offsets


def sort_suffixes(data: np.ndarray, is_selected: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of the selected suffixes, sorted by their first ``depth`` bytes."""
    is_s_type = _is_smaller_than_successor(data)
    is_required = _include_inducing_suffixes(is_selected, is_s_type)
    bucket_offsets = sizes_to_offsets(np.bincount(data[is_required], minlength=256))
    alphabet = np.flatnonzero(np.diff(bucket_offsets))
    order = np.empty(bucket_offsets[-1], np.int64)

    prefixes = _prefixes(data, depth)
    s_type_starts, counts = _sort_by_first_byte(
        data, np.flatnonzero(is_required & is_s_type)
    )
    for byte, starts in zip(
        alphabet, np.split(s_type_starts, np.cumsum(counts[alphabet]))
    ):
        end = bucket_offsets[byte + 1]
        order[end - len(starts) : end] = starts[_argsort_rows(prefixes[starts])]

    is_induced = is_required & ~is_s_type
    heads = bucket_offsets[:-1].copy()

    def induce(suffixes: np.ndarray) -> None:
        predecessors = suffixes[suffixes > 0] - 1
        starts, n_added = _sort_by_first_byte(
            data, predecessors[is_induced[predecessors]]
        )
        order[concat_ranges(heads, n_added)] = starts
        heads[:] += n_added

    induce(np.array([len(data)]))
    for byte in alphabet:
        cursor = bucket_offsets[byte]
        while cursor < heads[byte]:
            induce(order[cursor : (cursor := heads[byte])])
        induce(order[cursor : bucket_offsets[byte + 1]])
    return order[is_selected[order]]


def common_prefix_lengths(
    data: np.ndarray, order: np.ndarray, depth: int
) -> np.ndarray:
    """Return the longest common prefix (LCP) lengths of adjacent suffixes, capped at ``depth``."""
    prefixes = _prefixes(data, depth)
    lengths = np.full(max(len(order) - 1, 0), depth)
    tied, low = np.arange(len(lengths)), 0
    while low < depth:
        high = 8 * max(low, 1)
        mismatches = (
            prefixes[order[tied], low:high] != prefixes[order[tied + 1], low:high]
        )
        first_mismatch = mismatches.argmax(axis=1)
        has_mismatch = mismatches[np.arange(len(tied)), first_mismatch]
        lengths[tied[has_mismatch]] = low + first_mismatch[has_mismatch]
        tied, low = tied[~has_mismatch], high
    return np.minimum(lengths, len(data) - np.maximum(order[:-1], order[1:]))


def _is_smaller_than_successor(data: np.ndarray) -> np.ndarray:
    offsets = run_offsets(data)
    is_ascending = np.diff(data[offsets[:-1]].astype(np.int16), append=-1) > 0
    return np.repeat(is_ascending, np.diff(offsets))


def _include_inducing_suffixes(
    is_selected: np.ndarray, is_s_type: np.ndarray
) -> np.ndarray:
    """Extend the mask with the successors each L-type suffix depends on, up to the next S-type."""
    run_ends = np.flatnonzero(is_selected[:-1] & ~is_selected[1:])
    stops = np.append(np.flatnonzero(is_s_type), len(is_selected) - 1)
    is_required = is_selected.copy()
    is_required[
        concat_ranges(run_ends + 1, stops[np.searchsorted(stops, run_ends)] - run_ends)
    ] = True
    return is_required


def _prefixes(data: np.ndarray, depth: int) -> np.ndarray:
    return sliding_window_view(np.pad(data, (0, depth)), depth)


def _sort_by_first_byte(
    data: np.ndarray, starts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    first_bytes = data[starts]
    return starts[np.argsort(first_bytes, kind="stable")], np.bincount(
        first_bytes, minlength=256
    )


def _argsort_rows(rows: np.ndarray) -> np.ndarray:
    strings = pa.Array.from_buffers(
        pa.binary(rows.shape[1]), len(rows), [None, pa.py_buffer(rows)]
    )
    return pc.array_sort_indices(strings).to_numpy()
