"""Content-defined anchors for matching identical windows across texts.

A window's anchor is the minimum hash of its shorter, fixed-width substrings, as in
Schleimer et al., "Winnowing" (2003). Identical windows have the same anchor, and adjacent windows
usually share one, so each text can be split into a small number of runs of windows.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from adwinnow.llm.arrays import flat_bytes, concat_ranges

MIN_WIDTH = 8
MAX_RUN_WINDOWS = 512

_BLOCK_BYTES = 2**14
# The Fibonacci hashing multiplier: 2^64 divided by the golden ratio.
_MULTIPLIER = 0x9E3779B97F4A7C15


class AnchorRuns(NamedTuple):
    """Runs of consecutive windows that share an anchor.

    A run can contain duplicate windows only if its anchor repeats, as flagged by ``recurs``.
    """

    text: np.ndarray
    start: np.ndarray
    windows: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


@dataclass(frozen=True)
class AnchorSelector:
    """Select an anchor of ``width`` bytes for each sliding window of ``window`` bytes."""

    window: int
    width: int
    seed: int = 0

    def runs(self, texts: pa.Array) -> AnchorRuns:
        data, offsets = flat_bytes(texts)
        start_limits = np.maximum(offsets[1:] - self.window + 1, offsets[:-1])
        is_start, is_min_at_start = np.zeros((2, len(data) + 1), bool)
        is_start[offsets] = is_start[start_limits] = True

        padded = np.pad(data, (0, self.window))
        anchors = []
        prev_min = 0
        for block_start in range(0, len(is_start), _BLOCK_BYTES):
            hashes = self._hashes(
                padded[block_start : block_start + _BLOCK_BYTES + self.window - 1]
            )
            minima = self._minima(hashes)
            block_end = block_start + len(minima)
            is_start[block_start] |= minima[0] != prev_min
            is_start[block_start + 1 : block_end] |= minima[1:] != minima[:-1]
            is_min_at_start[block_start:block_end] = hashes[: len(minima)] == minima
            anchors.append(minima[is_start[block_start:block_end]])
            prev_min = minima[-1]

        bounds = np.flatnonzero(is_start)
        text_idx = np.searchsorted(offsets, bounds[:-1], side="right") - 1
        recurs = np.zeros(len(text_idx), bool)
        repeat_positions = np.flatnonzero(is_min_at_start[:-1] & ~is_start[1:])
        recurs[np.searchsorted(bounds, repeat_positions, side="right") - 1] = True

        chunk_counts = -(-np.diff(bounds) // MAX_RUN_WINDOWS) * (
            bounds[:-1] < start_limits[text_idx]
        )
        run = np.repeat(np.arange(len(text_idx)), chunk_counts)
        start = bounds[run] + concat_ranges(0, chunk_counts) * MAX_RUN_WINDOWS
        windows = np.minimum(bounds[run + 1] - start, MAX_RUN_WINDOWS)
        anchor = np.concatenate(anchors).view(np.int64)[run]
        return AnchorRuns(
            text_idx[run], start - offsets[text_idx[run]], windows, anchor, recurs[run]
        )

    def _hashes(self, data: np.ndarray) -> np.ndarray:
        """Hash the substring at every byte offset, doubling the covered width in each step."""
        byte_ngrams = np.ndarray(
            len(data) - MIN_WIDTH + 1, np.uint64, data, strides=(1,)
        )
        hashes = (byte_ngrams + self.seed) * _MULTIPLIER
        covered = MIN_WIDTH
        while step := min(covered, self.width - covered):
            hashes = (hashes[:-step] ^ (hashes[:-step] >> 29)) * _MULTIPLIER + hashes[
                step:
            ]
            covered += step
        return hashes

    def _minima(self, hashes: np.ndarray) -> np.ndarray:
        covered = 1
        while step := min(covered, self.window - self.width + 1 - covered):
            hashes = np.minimum(hashes[:-step], hashes[step:])
            covered += step
        return hashes
