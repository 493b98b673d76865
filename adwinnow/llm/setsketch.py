"""SetSketch, based on Ertl, "SetSketch: Filling the Gap between MinHash and HyperLogLog" (2021).

Each element draws an exponentially distributed value for each register. A register stores the
minimum, quantized to a power of ``BASE``, in one byte. The sketch of a union is the element-wise
maximum of the sketches, and two sets' registers match with probability at least their Jaccard
similarity.
"""

from __future__ import annotations

import numpy as np

from adwinnow.llm.arrays import parent_indices, mix64

NUM_REGISTERS = 400
BASE = 1.1
RATE = 20.0

_SEARCH_STEPS = 14
_EPSILON = 1e-12


def sketch(elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute one row of registers for each list of 64-bit hashes. An empty list gives zeros.

    Each element generates values in ascending order, as a Poisson process whose points are assigned
    to random registers, and stops once it can no longer update any register. A large set therefore
    costs one draw per element.
    """
    minima = np.full((len(offsets) - 1, NUM_REGISTERS), np.inf)
    set_ids = parent_indices(offsets)
    last_points = np.zeros(len(elements))
    n_draws = 0
    while len(elements):
        draw_indices = np.arange(
            n_draws, n_draws := n_draws + 1 + n_draws // 3, dtype=np.uint64
        )
        bits = mix64(mix64(draw_indices + 1)[:, None] + elements)
        uniform = ((bits >> 24).view(np.int64) + 0.5) * 2.0**-40
        points = last_points - np.cumsum(np.log(uniform), axis=0)
        registers = ((bits & 0xFFFFFF) * NUM_REGISTERS >> 24).view(np.int64)
        np.minimum.at(
            minima.ravel(),
            (set_ids * NUM_REGISTERS + registers).ravel(),
            points.ravel(),
        )
        is_active = points[-1] < minima.max(axis=1)[set_ids]
        elements = elements[is_active]
        set_ids = set_ids[is_active]
        last_points = points[-1][is_active]
    exponents = np.log(minima / (RATE * NUM_REGISTERS)) / np.log(BASE)
    return np.clip(np.floor(1 - exponents), 0, 255).astype(np.uint8)


def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sketches into the sketch of the union of their sets."""
    return np.maximum(left, right)


def band_width(similarity: float, max_miss: float) -> int:
    """Return the widest LSH band with a miss rate within ``max_miss`` at ``similarity``, or else 1."""
    collision_prob = np.log1p(similarity * (BASE - 1)) / np.log(BASE)
    widths = range(1, NUM_REGISTERS + 1)
    valid_widths = [
        width
        for width in widths
        if (1 - collision_prob**width) ** (NUM_REGISTERS // width) <= max_miss
    ]
    return max(valid_widths, default=1)


class JointLikelihood:
    """Likelihood of the Jaccard similarity for pairs of sketches with known set cardinalities.

    It depends on how many registers of the left sketch are greater than, less than and equal to
    those of the right sketch.
    """

    def __init__(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> None:
        self._unequal = np.stack(
            [(left > right).sum(axis=1), (left < right).sum(axis=1)]
        )
        self._equal = NUM_REGISTERS - self._unequal.sum(axis=0)
        self._shares = np.stack([left_sizes, right_sizes]) / (left_sizes + right_sizes)

    def log_at(self, similarity: np.ndarray | float) -> np.ndarray:
        p_unequal, p_equal = self._probabilities(similarity)
        return (self._unequal * np.log(p_unequal)).sum(axis=0) + self._equal * np.log(
            p_equal
        )

    def estimate(self) -> np.ndarray:
        """Find the maximum-likelihood similarity by bisection on the concave log-likelihood's slope."""
        low = 0.0
        width = self._shares.min(axis=0) / self._shares.max(axis=0)
        for _ in range(_SEARCH_STEPS):
            width = width / 2
            p_unequal, p_equal = self._probabilities(low + width)
            weights = self._shares[::-1] / self._remainders(low + width)
            slope = (weights * (self._equal / p_equal - self._unequal / p_unequal)).sum(
                axis=0
            )
            low = low + width * (slope > 0)
        return low + width / 2

    def _remainders(self, similarity: np.ndarray | float) -> np.ndarray:
        return 1 - (self._shares - self._shares[::-1] * similarity) * (BASE - 1) / BASE

    def _probabilities(
        self, similarity: np.ndarray | float
    ) -> tuple[np.ndarray, np.ndarray]:
        p_unequal = np.maximum(
            -np.log(self._remainders(similarity)) / np.log(BASE), _EPSILON
        )
        return p_unequal, np.maximum(1 - p_unequal.sum(axis=0), _EPSILON)
