"""A text quality classifier trained without negative examples.

It is trained on trusted documents and the raw corpus, which has an unknown proportion of
high-quality documents. A ranking model is fitted first, and its margin distribution over all
distinct texts is used to estimate that class prior. The final model then uses the prior to minimise
the positive-unlabelled risk. A document's score depends only on its full text.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64

from adwinnow.llm import arrays
from adwinnow.llm.pu_learning import (
    BLOCK_ROWS,
    LinearModel,
    UnlabelledDataset,
    estimate_prior,
    fit_non_negative_pu,
    fit_ranker,
)
from adwinnow.llm.text_features import NUM_FEATURES, text_features
from adwinnow.llm.texts import text_digest, text_or_empty
from adwinnow.operators.joins import build_key_set
from adwinnow.sources.workspace import materialize

MAX_EXAMPLES = 20_000

_THRESHOLD_QUANTILES = np.linspace(0, 0.95, 96)


@dataclass(frozen=True)
class QualityClassifier:
    """A fitted model and the estimated fraction of high-quality documents in its corpus."""

    model: LinearModel
    prior: float

    def score(self) -> Column:
        """Score the quality of the ``text`` column from 0 to 1, treating null as an empty string."""
        return _map_features(self.model.scores, "double")


def fit_quality_classifier(
    docs: DataFrame, trusted_ids_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> QualityClassifier:
    """Fit on all raw texts and at most ``max_examples`` trusted texts, sampled by text hash.

    Texts are deduplicated for both the risk and the prior. Null, duplicate and unmatched trusted
    IDs are ignored. With fewer than two trusted texts, training is skipped and every text scores
    0.5.
    """
    trusted_df = docs.select("doc_id", text_digest()).join(
        trusted_ids_df, "doc_id", "left_semi"
    )
    features_df = _materialize_features(docs)
    positives = _collect_features(
        features_df, trusted_df.select("digest").distinct(), max_examples
    )
    if len(positives) < 2:
        return QualityClassifier(
            LinearModel(np.zeros(NUM_FEATURES, np.float32), 0.0), 1.0
        )
    sample = _collect_features(features_df, features_df.select("digest"), max_examples)
    unlabelled = UnlabelledDataset(
        sample, features_df.count(), partial(_sum_over_blocks, features_df)
    )

    train_positives, holdout_positives = np.array_split(positives, 2)
    ranker = fit_ranker(train_positives, unlabelled)
    prior = _estimate_corpus_prior(
        unlabelled, ranker, ranker.margins(holdout_positives)
    )
    return QualityClassifier(
        fit_non_negative_pu(positives, unlabelled, prior, ranker), prior
    )


def _materialize_features(docs: DataFrame) -> DataFrame:
    """Materialize each distinct text's ``digest`` and packed ``features`` without shuffling text."""
    packed_features = arrays.map_texts(
        lambda texts: arrays.rows_as_binary(text_features(texts).astype(np.float16)),
        text_or_empty(),
        "binary",
    )
    return materialize(
        docs.select(text_digest(), packed_features.alias("features")).distinct()
    )


def _unpack_features(packed_features: pa.Array) -> np.ndarray:
    return (
        arrays.flat_bytes(packed_features)[0]
        .view(np.float16)
        .reshape(-1, NUM_FEATURES)
        .astype(np.float32)
    )


def _collect_features(
    features_df: DataFrame, digests_df: DataFrame, limit: int
) -> np.ndarray:
    """Collect features for at most ``limit`` digests, in an order that depends only on the texts."""
    sampled_digests_df = build_key_set(
        digests_df.orderBy("digest").limit(limit), ["digest"]
    )
    sample_df = features_df.join(sampled_digests_df, "digest", "left_semi")
    sorted_table = (
        sample_df.select("features", xxhash64("features").alias("at"))
        .toArrow()
        .sort_by("at")
    )
    return _unpack_features(sorted_table["features"].combine_chunks())


def _sum_over_blocks(
    texts: DataFrame, compute: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Apply ``compute`` to each feature block and sum the resulting vectors of ``size`` integers."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK_ROWS):
                block_sums = compute(
                    _unpack_features(batch["features"][start : start + BLOCK_ROWS])
                )
                indices = np.flatnonzero(block_sums)
                yield pa.record_batch({"place": indices, "term": block_sums[indices]})

    partial_sums_df = texts.select("features").mapInArrow(
        compute_partial_sums, "place long, term long"
    )
    totals_df = partial_sums_df.groupBy("place").agg(
        F.sum(col("term").cast("decimal(20,0)"))
    )
    totals = dict(totals_df.coalesce(1).collect())
    return np.array([totals.get(index, 0) for index in range(size)], np.float64)


def _estimate_corpus_prior(
    unlabelled: UnlabelledDataset, ranker: LinearModel, holdout_margins: np.ndarray
) -> float:
    thresholds = np.quantile(holdout_margins, _THRESHOLD_QUANTILES, method="lower")
    positive_fractions = (holdout_margins >= thresholds[:, None]).mean(axis=1)
    unlabelled_fractions = unlabelled.shares_reaching(ranker, thresholds)
    return estimate_prior(
        positive_fractions, unlabelled_fractions, len(holdout_margins), unlabelled.count
    )


def _map_features(
    compute: Callable[[np.ndarray], np.ndarray], result_type: str
) -> Column:
    return arrays.map_texts(
        lambda texts: pa.array(compute(text_features(texts))),
        text_or_empty(),
        result_type,
    )
