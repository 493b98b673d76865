"""Rule-based quality filtering using native Spark expressions.

Two base rules reject texts that are too short or too repetitive. The rest are scored by how much
more likely their unigrams and bigrams are in trusted texts than in the raw corpus. Both corpora are
modelled as multinomials over hash buckets, as in Xie et al., "Data Selection for Language Models
via Importance Resampling" (2023), so model size is independent of corpus size. One fifth of the
trusted texts is held out to calibrate the score threshold.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    greatest,
    inline,
    length,
    lit,
    pmod,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from adwinnow.llm.texts import (
    WORD_PATTERN,
    let,
    text_digest,
    text_or_empty,
    extract_words,
)
from adwinnow.operators.joins import split_by_bloom_filter
from adwinnow.sources.workspace import materialize

SYMBOL_PATTERN = "[#*$%&|<>]"
COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

# Log ratios are stored as fixed-point integers so that their sums are exact.
_UNITS_PER_NAT = 10_000
_POSITION_BITS = 31
_FOLDS = 5


@dataclass(frozen=True)
class QualityRules:
    """Thresholds and smoothing parameters for the quality filter.

    A text may score up to ``max_deviations`` standard deviations below the held-out trusted mean.
    Trusted counts are smoothed with ``prior_per_bucket`` pseudo-counts per bucket, distributed like
    the raw corpus. The standard deviation is smoothed with one pseudo-observation that is
    ``prior_deviation`` nats per n-gram from the mean. As a result, the score rejects few texts when
    the trusted corpus is small, and none when it is empty.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_deviations: float = 3.5
    buckets: int = 2**15
    prior_per_bucket: float = 4.0
    prior_deviation: float = 0.1


@dataclass(frozen=True)
class FittedQualityRules:
    """Quality rules with fitted per-bucket log ratios and the minimum passing mean log ratio."""

    rules: QualityRules
    ratios: Sequence[float]
    threshold: float

    def verdict(self) -> Column:
        """Return a struct with the statistics and filter result for the ``text`` column.

        Its fields are ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
        ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words
        in trigrams that occur more than once), ``base_failed``, ``kept`` and ``log_ratio``.
        All statistics are zero for null or empty text. Values equal to a threshold pass.
        """
        return let(let(extract_words(text_or_empty()), self._measured), self._judged)

    def _measured(self, words: Column) -> Column:
        counts = (
            size(words),
            length(concat_ws("", words)),
            regexp_count(text_or_empty(), lit(SYMBOL_PATTERN)),
            _count_duplicate_lines(text_or_empty()),
            _count_repeated_words(words),
        )
        return struct(
            *(
                count.cast("long").alias(name)
                for name, count in zip(COUNT_COLUMNS, counts, strict=True)
            ),
            _mean_log_ratio(_ngram_buckets(words, self.rules), self.ratios).alias(
                "log_ratio"
            ),
        )

    def _judged(self, stats: Column) -> Column:
        n_words, rules = stats["n_words"], self.rules
        is_repetitive = (
            100 * stats["n_repeat_words"] > rules.max_repeat_percent * n_words
        )
        failed = (n_words < rules.min_words) | is_repetitive
        return struct(
            *(stats[name].alias(name) for name in COUNT_COLUMNS),
            failed.alias("base_failed"),
            (~failed & (stats["log_ratio"] >= self.threshold)).alias("kept"),
            stats["log_ratio"].alias("log_ratio"),
        )


def fit_rules(
    docs: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()
) -> FittedQualityRules:
    """Fit the rules on the n-gram counts of each deduplicated corpus. Only ``text`` is required."""
    docs = _deduplicate_texts(docs)
    trusted = _deduplicate_texts(trusted)
    is_holdout = pmod(xxhash64(text_or_empty()), _FOLDS) == 0
    trusted_counts = _bucket_counts(trusted.filter(~is_holdout), rules)
    ratios = log_ratios(trusted_counts, _bucket_counts(docs, rules), rules)
    return FittedQualityRules(
        rules, ratios, _compute_threshold(trusted.filter(is_holdout), ratios, rules)
    )


def evaluate_documents(
    docs: DataFrame, trusted: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return ``doc_id`` and the ``FittedQualityRules.verdict`` fields for every row."""
    return docs.select(
        "doc_id", inline(array(fit_rules(docs, trusted, rules).verdict()))
    )


def log_ratios(
    trusted_counts: Sequence[int], raw_counts: Sequence[int], rules: QualityRules
) -> list[float]:
    """Return the log ratio of trusted to raw corpus probability for each bucket."""
    prior = rules.prior_per_bucket * rules.buckets
    trusted_total = sum(trusted_counts) + prior
    raw_total = sum(raw_counts) + rules.buckets
    raw_probs = [(count + 1) / raw_total for count in raw_counts]
    return [
        math.log((count + prior * raw_prob) / trusted_total / raw_prob)
        for count, raw_prob in zip(trusted_counts, raw_probs, strict=True)
    ]


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return the distinct texts, using a Bloom filter to avoid shuffling unique ones."""
    texts = docs.select(text_digest(), "text")
    duplicate_digests = materialize(texts.groupBy("digest").count().filter("count > 1"))
    candidates, unique_texts = split_by_bloom_filter(texts, duplicate_digests, "digest")
    return unique_texts.unionByName(candidates.dropDuplicates(["digest"])).select(
        "text"
    )


def _compute_threshold(
    holdout: DataFrame, ratios: Sequence[float], rules: QualityRules
) -> float:
    """Return the minimum passing log ratio. Decimal sums keep the result deterministic."""
    words = col("words")
    ratio = _mean_log_ratio(_ngram_buckets(words, rules), ratios).cast("decimal(9,6)")
    count, total, sum_squares = (
        holdout.select(extract_words(text_or_empty()).alias("words"))
        .select(
            explode(when(size(words) >= rules.min_words, array(ratio))).alias("ratio")
        )
        .selectExpr("count(*)", "double(sum(ratio))", "double(sum(ratio * ratio))")
        .first()
    )
    if not count:
        return -math.inf
    variance = (
        max(sum_squares - total**2 / count, 0) + rules.prior_deviation**2
    ) / count
    return total / count - rules.max_deviations * math.sqrt(variance)


def _ngram_buckets(words: Column, rules: QualityRules) -> Column:
    unigrams = transform(words, lambda word: pmod(xxhash64(word), rules.buckets))
    bigrams = transform(
        F.slice(words, 2, size(words)),
        lambda word, prev_idx: pmod(xxhash64(words[prev_idx], word), rules.buckets),
    )
    return concat(unigrams, bigrams)


def _bucket_counts(docs: DataFrame, rules: QualityRules) -> list[int]:
    words = docs.select(extract_words(text_or_empty()).alias("words"))
    ngrams = words.select(explode(_ngram_buckets(col("words"), rules)).alias("bucket"))
    counts = dict(ngrams.groupBy("bucket").count().collect())
    return [counts.get(bucket, 0) for bucket in range(rules.buckets)]


def _mean_log_ratio(buckets: Column, ratios: Sequence[float]) -> Column:
    # Catalyst constant-folds this into one array literal; a list would need an expression per bucket.
    ratios_csv = ",".join(str(round(ratio * _UNITS_PER_NAT)) for ratio in ratios)
    lookup = split(lit(ratios_csv), ",").cast("array<long>")

    def mean(ngrams: Column) -> Column:
        zero = lit(0).cast("long")
        total = aggregate(ngrams, zero, lambda acc, bucket: acc + lookup[bucket])
        return total / greatest(size(ngrams), lit(1)) / _UNITS_PER_NAT

    return let(buckets, mean)


def _count_duplicate_lines(text: Column) -> Column:
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return let(lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Trigrams are sorted as packed integers, with a hash in the high bits and the position in the low
    bits. The words themselves are compared only when hashes match.
    """

    def get_trigram(position: Column) -> list[Column]:
        return [words[position], words[position + 1], words[position + 2]]

    def unpack_trigram(packed: Column) -> Column:
        position = packed.bitwiseAND(2**_POSITION_BITS - 1)
        return struct(
            concat_ws(" ", *get_trigram(position)).alias("words"),
            position.alias("place"),
        )

    packed_trigrams = transform(
        F.slice(words, 3, size(words)),
        lambda _, position: shiftleft(xxhash64(*get_trigram(position)), _POSITION_BITS)
        + position,
    )
    candidates = _entries_with_duplicate_keys(
        packed_trigrams, lambda packed: shiftright(packed, _POSITION_BITS)
    )
    repeats = _entries_with_duplicate_keys(
        transform(candidates, unpack_trigram), lambda entry: entry["words"]
    )
    covered_positions = transform(
        repeats, lambda entry: sequence(entry["place"], entry["place"] + 2)
    )
    return size(array_distinct(flatten(covered_positions)))


def _entries_with_duplicate_keys(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the entries whose key occurs more than once. Entries must sort by that key first."""
    return let(
        sort_array(entries),
        lambda sorted_entries: F.filter(
            sorted_entries,
            lambda entry, i: (key(entry) == key(get(sorted_entries, i - 1)))
            | (key(entry) == key(get(sorted_entries, i + 1))),
        ),
    )
