"""Near-duplicate criteria and pairwise comparison of the texts within a tile.

Both ``screen`` and ``verify`` expect batches sorted by ``tile`` and then by ``component``.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa

from adwinnow.llm import arrays, setsketch, shingles

_PAIRS_PER_BATCH = 2**14


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for near-duplicate matching.

    Two texts match if the Jaccard similarity of their ``words``-word shingle sets is at least
    ``percent`` percent. ``max_miss`` bounds the probability that the sketches miss a match right at
    the threshold. It drops sharply for more similar texts, and there are no false positives.
    """

    words: int = 5
    percent: int = 80
    max_miss: float = 1e-6

    @property
    def band_width(self) -> int:
        return setsketch.band_width(self.percent / 100, 0.99 * self.max_miss)

    @property
    def max_log_odds(self) -> float:
        return -np.log(0.01 * self.max_miss)


def screen(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Keep the members whose sketch indicates a possible match with another component in the tile.

    Pairs that also collide in an earlier band are skipped, since that band's tile handles them.
    """
    threshold = similarity.percent / 100
    width = similarity.band_width
    for batch, offsets in arrays.rebatch_by_group(batches, "tile"):
        columns = batch.select(["n_shingles", "component", "band"]).columns
        size, component, band = map(np.asarray, columns)
        registers = arrays.flat_bytes(batch["registers"])[0].reshape(len(batch), -1)
        band_hashes = _band_hashes(registers, width)
        is_candidate = np.zeros(len(batch), bool)
        for left, right in _pairs_within_groups(offsets):
            needs_check = (component[left] != component[right]) & ~(
                is_candidate[left] & is_candidate[right]
            )
            smaller = np.minimum(size[left], size[right])
            larger = np.maximum(size[left], size[right])
            needs_check &= 100 * smaller >= similarity.percent * larger
            left = left[needs_check]
            right = right[needs_check]
            is_first_collision = (band_hashes[left] == band_hashes[right]).argmax(
                axis=1
            ) >= band[left]
            left = left[is_first_collision]
            right = right[is_first_collision]

            likelihood = setsketch.JointLikelihood(
                registers[left], registers[right], size[left], size[right]
            )
            log_odds = likelihood.log_at(
                np.minimum(likelihood.estimate(), threshold)
            ) - likelihood.log_at(threshold)
            may_match = log_odds <= similarity.max_log_odds
            is_candidate[left[may_match]] = is_candidate[right[may_match]] = True
        yield batch.select(["tile", "node", "component"]).filter(is_candidate)


def verify(
    batches: Iterable[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Verify candidates by exact Jaccard similarity and emit edges between components.

    Each edge connects a text's component to the lowest component ID reachable within the tile.
    """
    for batch, offsets in arrays.rebatch_by_group(batches, "tile"):
        components = batch["component"].to_numpy()
        texts = batch["text"]
        min_components = components.copy()
        for start, stop in pairwise(offsets.tolist()):
            intersection = shingles.intersection_sizes(
                texts[start:stop], similarity.words
            )
            union = (
                np.add.outer(intersection.diagonal(), intersection.diagonal())
                - intersection
            )
            is_match = 100 * intersection >= similarity.percent * union
            min_components[start:stop] = components[start + _label_components(is_match)]
        yield pa.record_batch({"high": components, "low": min_components}).filter(
            components != min_components
        )


def _band_hashes(registers: np.ndarray, width: int) -> np.ndarray:
    n_used = setsketch.NUM_REGISTERS // width * width
    hashes = np.zeros((len(registers), n_used // width), np.uint64)
    for position in range(width):
        hashes = hashes * 257 + registers[:, position:n_used:width]
    return hashes


def _pairs_within_groups(
    offsets: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    rows = np.arange(offsets[-1])
    pair_counts = offsets[arrays.parent_indices(offsets) + 1] - rows - 1
    for chunk in arrays.slice_by_size(pair_counts, _PAIRS_PER_BATCH):
        yield np.repeat(rows[chunk], pair_counts[chunk]), arrays.concat_ranges(
            rows[chunk] + 1, pair_counts[chunk]
        )


def _label_components(adjacency: np.ndarray) -> np.ndarray:
    labels = np.arange(len(adjacency))
    while True:
        new_labels = np.where(adjacency, labels, len(labels)).min(axis=1)
        if np.array_equal(new_labels, labels):
            return labels
        labels = new_labels[new_labels]
