from hashlib import sha256

import numpy as np
import pytest

from adwinnow.llm.pu_learning import estimate_prior
from adwinnow.llm.quality_classifier import fit_quality_classifier
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df,
    junk,
    random_text,
    with_conflicting_columns,
)

HIGH_QUALITY_DOCS = [(i, random_text(40 + i % 200, i)) for i in range(1400)]
LOW_QUALITY_DOCS = [(i, junk(40 + i % 200, i)) for i in range(1400, 2000)]
TRUSTED_DOC_IDS = [(doc_id,) for doc_id in [*range(600), 5, 5, None, 10**9]]


def fit(spark, rows, trusted_ids=TRUSTED_DOC_IDS, **options):
    docs_df = with_conflicting_columns(create_df(spark, rows))
    return fit_quality_classifier(
        docs_df, create_df(spark, trusted_ids, "doc_id long"), **options
    )


def scores(spark, classifier, texts):
    docs_df = create_df(spark, list(enumerate(texts)))
    return [score for (score,) in docs_df.select(classifier.score()).collect()]


@pytest.fixture(scope="module")
def classifier(spark):
    return fit(spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS + EDGE_CASE_ROWS)


def test_classifies_unseen_texts_without_negative_labels(spark, classifier):
    assert classifier.prior == pytest.approx(0.7, abs=0.04)
    unseen_seeds = range(5000, 5200)
    assert (
        np.quantile(
            scores(
                spark, classifier, [random_text(100, seed) for seed in unseen_seeds]
            ),
            0.02,
        )
        > 0.5
    )
    assert (
        np.quantile(
            scores(spark, classifier, [junk(100, seed) for seed in unseen_seeds]), 0.98
        )
        < 0.3
    )


def test_scores_edge_cases_and_does_not_truncate_long_texts(spark, classifier):
    corrupted_text = f"{random_text(2000, 1)} {junk(200_000, 1)}"
    null_score, empty_score, corrupted_score, *other_scores = scores(
        spark, classifier, [None, "", corrupted_text, " ", "\0"]
    )
    assert null_score == empty_score and corrupted_score < 0.3
    assert all(0 <= score <= 1 for score in (empty_score, *other_scores))


def test_fit_ignores_row_order_and_estimates_prior_from_all_rows(spark):
    forward_fit, reversed_fit = (
        fit(spark, rows, max_examples=400)
        for rows in (
            HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS,
            (HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS)[::-1],
        )
    )
    assert np.array_equal(forward_fit.model.weights, reversed_fit.model.weights)
    null_id_rows = [(None, junk(40 + i % 200, i)) for i in range(2000, 3800)]
    noisy_fit = fit(
        spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS + null_id_rows, max_examples=400
    )
    assert noisy_fit.prior == pytest.approx(1400 / 3800, abs=0.04)


@pytest.mark.parametrize(
    "copied",
    [HIGH_QUALITY_DOCS[7], HIGH_QUALITY_DOCS[900], LOW_QUALITY_DOCS[7]],
    ids=["trusted", "good", "junk"],
)
def test_heavily_duplicated_text_does_not_change_scores(spark, classifier, copied):
    duplicate_rows = [(10_000 + i, copied[1]) for i in range(1006)]
    skewed_fit = fit(
        spark, HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS + EDGE_CASE_ROWS + duplicate_rows
    )
    assert skewed_fit.prior == classifier.prior
    texts = [text for _, text in HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS]
    assert scores(spark, skewed_fit, texts) == scores(spark, classifier, texts)


def test_learns_rare_corruption_missing_from_training_sample(spark):
    # Synthetic corruption: replace one syllable with digits in otherwise clean text.
    corrupted_texts = [
        random_text(150, seed).replace("ka", "0123") for seed in range(3000, 3600)
    ]
    sorted_by_hash = sorted(
        corrupted_texts, key=lambda text: sha256(text.encode()).digest()
    )
    fitted_classifier = fit(
        spark,
        HIGH_QUALITY_DOCS
        + LOW_QUALITY_DOCS
        + [(None, text) for text in sorted_by_hash[-60:]],
        max_examples=400,
    )
    assert (
        np.quantile(scores(spark, fitted_classifier, sorted_by_hash[:200]), 0.98) < 0.3
    )
    assert (
        np.quantile(
            scores(spark, fitted_classifier, [text for _, text in HIGH_QUALITY_DOCS]),
            0.02,
        )
        > 0.5
    )


def test_texts_beyond_max_examples_affect_model_weights(spark):
    max_hash_row = sorted(
        LOW_QUALITY_DOCS, key=lambda row: sha256(row[1].encode()).digest()
    )[-1]
    other_rows = [
        row for row in HIGH_QUALITY_DOCS + LOW_QUALITY_DOCS if row != max_hash_row
    ]
    variants = (f"{max_hash_row[1]} {'$' * count}" for count in range(1, 20))
    modified_text = max(variants, key=lambda text: sha256(text.encode()).digest())
    baseline_fit, modified_fit = (
        fit(spark, [*other_rows, row], max_examples=100)
        for row in (max_hash_row, (None, modified_text))
    )
    assert baseline_fit.prior == modified_fit.prior
    assert not np.array_equal(baseline_fit.model.weights, modified_fit.model.weights)


@pytest.mark.parametrize(
    ("rows", "trusted"), [([], TRUSTED_DOC_IDS), (HIGH_QUALITY_DOCS[:9], [])]
)
def test_scores_are_neutral_without_trusted_documents(spark, rows, trusted):
    assert scores(spark, fit(spark, rows, trusted), ["any text", None]) == [0.5, 0.5]


def test_prior_is_estimated_at_threshold_that_excludes_negatives():
    positive_rates = np.array([1, 0.9, 0.5, 0.1])
    negative_rates = np.array([0.8, 0, 0, 0])
    unlabeled_rates = 0.6 * positive_rates + 0.4 * negative_rates
    assert estimate_prior(
        positive_rates, unlabeled_rates, 10_000, 10_000
    ) == pytest.approx(0.6)
