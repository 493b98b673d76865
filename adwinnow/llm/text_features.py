"""Document-level features for the quality classifier. All values range from 0 to about 1."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa

from adwinnow.llm.arrays import flat_bytes, run_offsets, mix64, split_words

WORD_BUCKETS = 256
NUM_SHAPE_FEATURES = 5
NUM_FEATURES = NUM_SHAPE_FEATURES + 256 + WORD_BUCKETS


def text_features(texts: pa.Array) -> np.ndarray:
    """Compute a feature vector for each text.

    It contains length and repetition statistics, followed by the square roots of the relative
    frequencies of bytes and hashed words.
    """
    (data, offsets), words = flat_bytes(texts), split_words(texts)
    hashes = words.hashes()
    buckets = (hashes % WORD_BUCKETS).astype(np.int64)
    bigrams = mix64(hashes[:-1]) + hashes[1:]

    features = np.zeros((len(texts), NUM_FEATURES), np.float32)
    shape_features, byte_counts, word_counts = np.split(
        features, [NUM_SHAPE_FEATURES, -WORD_BUCKETS], axis=1
    )
    for row, (start, stop) in enumerate(pairwise(words.offsets.tolist())):
        byte_counts[row] = np.bincount(
            data[offsets[row] : offsets[row + 1]], minlength=256
        )
        if n_words := stop - start:
            word_counts[row] = np.bincount(buckets[start:stop], minlength=WORD_BUCKETS)
            term_freqs = np.diff(run_offsets(np.sort(hashes[start:stop])))
            n_distinct_bigrams = (
                len(run_offsets(np.sort(bigrams[start : stop - 1]))) - 1
            )
            shape_features[row] = (
                np.log(n_words) / 10,
                np.log((offsets[row + 1] - offsets[row]) / n_words) / 4,
                1 - len(term_freqs) / n_words,
                (term_freqs.max() - 1) / n_words,
                (n_words - 1 - n_distinct_bigrams) / n_words,
            )
    for counts in (byte_counts, word_counts):
        np.sqrt(counts / np.maximum(counts.sum(axis=1, keepdims=True), 1), out=counts)
    return features
