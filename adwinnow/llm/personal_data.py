"""Detect personal data (PII) with regular expressions and bootstrapped context patterns.

Fixed rules find email addresses, IP addresses, card numbers and phone numbers. These seeds induce
context patterns, such as ``call me _``, which link them in a graph to the other identifier-like
tokens in the corpus. Scoring then alternates as in Agichtein and Gravano, "Snowball" (2000): a
pattern's confidence measures how well its instances agree on one PII kind, and an instance takes
the confidence of its best pattern. Accepted instances support further patterns in the next pass,
until convergence, and are reported wherever they occur. Only built-in Spark expressions are used.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_position,
    array_sort,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    explode,
    forall,
    greatest,
    inline,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    reverse,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
)

from adwinnow.llm.texts import document_key, let, text_or_empty
from adwinnow.operators.joins import join_lookup
from adwinnow.sources.workspace import materialize, materialize_with_sum

# Seed regexes, in output order. Lookbehinds and possessive quantifiers do not affect the matches;
# they keep matching linear in time and constant in stack depth on long runs of letters or digits.
PII_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
# Matches a token with a digit or an at sign. Digit groups may be separated, as in "(030) 555 0199".
IDENTIFIER_PATTERN = (
    r"(?:\((?=[0-9]++\)))?(?<![\w.@+-])(?=[\w.+-]*?[0-9@])"
    r"\w++(?:[.@+-]\w++|(?<=[0-9])\)?\x20?[0-9]\w*+)*+"
)
IDENTIFIER_LENGTH_RANGE = (6, 128)
# Minimum format an identifier must match to be classified as each PII kind.
LOOSE_PII_PATTERNS = {
    "email": r"@|[A-Za-z][._]",
    "ip": r"[0-9][.-][0-9]++[.-][0-9]",
    "card": r"\A[0-9Xx][0-9Xx\x20.-]{11,}\z",
    "phone": r"\A(?:[^0-9A-Za-z]*+[0-9]){6,15}\z",
}

_CONTEXT_CHARS = 64
_GAP = r"[^\p{L}\p{N}]{0,4}"
_CONFIDENCE_TYPE = "decimal(7,6)"


@dataclass(frozen=True)
class BootstrapConfig:
    """Pattern bootstrapping settings.

    A pattern's confidence is the support for its top kind divided by its total evidence. Each
    distinct instance adds 1 to the evidence, or ``unknown_weight`` if it is unlabelled. ``doubt``
    is a smoothing term added to the evidence so that a few chance co-occurrences cannot make a
    pattern reliable. The number of ``passes`` is unlimited by default.
    """

    passes: int | None = None
    min_confidence: float = 0.7
    unknown_weight: float = 0.25
    doubt: float = 2.0


def find_personal_data(
    docs: DataFrame, config: BootstrapConfig = BootstrapConfig()
) -> DataFrame:
    """Return ``(doc_id, text, spans)`` for every row, including duplicates.

    A span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and ``is_seed``.
    Spans are sorted by kind in ``PII_PATTERNS`` order, then by start. Seeds of different kinds may
    overlap, but discovered spans never overlap another span. Null and empty texts have an empty list.
    """
    keyed_df = docs.select(document_key(), "doc_id", "text")
    mentions_df = materialize(_extract_mentions(keyed_df))
    seeds_df = mentions_df.filter("kind IS NOT NULL")
    candidates_df = mentions_df.filter("kind IS NULL").drop("kind")
    instances_df = discover_instances(mentions_df, config).select("value", "kind")
    discovered_df = join_lookup(
        candidates_df, instances_df, ["value"], spread_by=["key"]
    ).dropna(subset="kind")

    def build_ranked_spans(df: DataFrame, is_seed: bool) -> DataFrame:
        rank = array_position(lit(list(PII_PATTERNS)), col("kind")).alias("rank")
        span = struct("kind", "start", "end", lit(is_seed).alias("is_seed")).alias(
            "span"
        )
        return df.select("key", struct(rank, span).alias("entry"))

    entries_df = build_ranked_spans(seeds_df, True).unionByName(
        build_ranked_spans(discovered_df, False)
    )
    spans_df = entries_df.groupBy("key").agg(
        sort_array(collect_list("entry"))["span"].alias("spans")
    )
    spans = coalesce("spans", array()).alias("spans")
    return keyed_df.join(materialize(spans_df), "key", "left").select(
        "doc_id", "text", spans
    )


def redact_spans(text: Column, spans: Column) -> Column:
    """Replace each span with its kind, such as ``<email>``. Overlapping spans are merged."""
    sorted_spans = array_sort(
        spans, lambda left, right: (left["start"] - right["start"]).cast("int")
    )

    def redact_span(acc: Column, span: Column) -> Column:
        preceding_text = substring(text, acc["end"] + 1, span["start"] - acc["end"])
        redacted_text = concat(
            acc["text"], preceding_text, lit("<"), span["kind"], lit(">")
        )
        updated_text = when(span["start"] < acc["end"], acc["text"]).otherwise(
            redacted_text
        )
        return struct(
            updated_text.alias("text"), greatest(acc["end"], span["end"]).alias("end")
        )

    def append_remaining_text(acc: Column) -> Column:
        return concat(acc["text"], substr(text, acc["end"] + 1))

    initial_state = struct(lit("").alias("text"), lit(0).cast("long").alias("end"))
    return aggregate(sorted_spans, initial_state, redact_span, append_remaining_text)


def discover_instances(mentions_df: DataFrame, config: BootstrapConfig) -> DataFrame:
    """Return ``(value, kind, confidence)`` for identifiers matched by reliable patterns.

    Iterates until a pass repeats an earlier result, detected by checksum. The checksum includes
    confidences, because an increase in confidence alone can make another pattern reliable. Results
    may oscillate between identifiers of competing kinds; in that case, every identifier accepted
    during the cycle is returned.
    """
    edges_df = materialize(
        mentions_df.select("value", "kind", explode("patterns").alias("pattern"))
        .groupBy("pattern", "value")
        .agg(F.min("kind").alias("kind"))
    )
    seed_confidence = lit(1).cast(_CONFIDENCE_TYPE)
    seed_edges_df = edges_df.filter("kind IS NOT NULL").withColumn(
        "confidence", seed_confidence
    )
    unlabelled_edges_df = edges_df.filter("kind IS NULL").drop("kind")

    def propagate_labels(candidate_edges_df: DataFrame) -> tuple[DataFrame, int]:
        votes_df = seed_edges_df.unionByName(
            candidate_edges_df, allowMissingColumns=True
        )
        patterns_df = materialize(_select_reliable_patterns(votes_df, config))
        matches_df = join_lookup(
            unlabelled_edges_df, patterns_df, ["pattern"], spread_by=["value"]
        )
        valid_df = matches_df.filter(_matches_loose_pattern(col("kind"), col("value")))
        best_df = _best_per_value(valid_df)
        return materialize_with_sum(best_df, F.hash(*best_df.columns))

    instances_df, checksum = propagate_labels(unlabelled_edges_df)
    # The first pass started from an empty result, whose checksum is 0.
    results, checksums = [instances_df.limit(0)], [0]
    while checksum not in checksums:
        if config.passes is not None and len(results) >= config.passes:
            return instances_df
        results.append(instances_df)
        checksums.append(checksum)
        scored_edges_df = join_lookup(
            unlabelled_edges_df, instances_df, ["value"], spread_by=["pattern"]
        )
        instances_df, checksum = propagate_labels(scored_edges_df)
    cycle = results[checksums.index(checksum) :]
    if len(cycle) == 1:
        return instances_df
    return materialize(_best_per_value(reduce(DataFrame.union, cycle)))


def _best_per_value(instances_df: DataFrame) -> DataFrame:
    best_df = instances_df.groupBy("value").agg(
        F.max(struct("confidence", "kind")).alias("best")
    )
    return best_df.select("value", "best.*")


def _select_reliable_patterns(
    votes_df: DataFrame, config: BootstrapConfig
) -> DataFrame:
    support_exprs = [
        struct(
            F.sum(when(col("kind") == kind, col("confidence"))).alias("support"),
            lit(kind).alias("kind"),
        )
        for kind in PII_PATTERNS
    ]
    unknown_count = count_if(isnull("kind"))
    evidence = count("kind") + config.unknown_weight * unknown_count + config.doubt
    confidence = (col("best.support") / col("evidence")).cast(_CONFIDENCE_TYPE)
    return (
        votes_df.groupBy("pattern")
        .agg(greatest(*support_exprs).alias("best"), evidence.alias("evidence"))
        .select("pattern", "best.kind", confidence.alias("confidence"))
        .filter(col("confidence") >= config.min_confidence)
    )


def _extract_mentions(keyed_df: DataFrame) -> DataFrame:
    """Extract valid seeds, plus identifiers that overlap no seed, which get a null ``kind``."""
    match_arrays = [
        _matches_with_context(kind, regex)
        for kind, regex in {**PII_PATTERNS, None: IDENTIFIER_PATTERN}.items()
    ]
    match_window = Window.partitionBy("key", "kind").orderBy("turn")
    matches_df = (
        keyed_df.filter(col("text").rlike("[0-9@]"))
        .select("key", concat(*match_arrays).alias("matches"))
        .dropDuplicates(["key"])
        .select("key", inline("matches"))
        .withColumn("end", F.sum("advance").over(match_window))
        .withColumn("start", col("end") - length("value"))
        .filter(_is_valid(col("kind"), col("value")))
    )
    is_seed = isnotnull("kind")
    doc_window = Window.partitionBy("key")
    max_seed_end = F.max(when(is_seed, col("end"))).over(doc_window.orderBy("start"))
    next_seed_start = F.min(when(is_seed, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlaps_seed = (max_seed_end > col("start")) | (next_seed_start < col("end"))
    return (
        matches_df.withColumn("overlaps", overlaps_seed.eqNullSafe(True))
        .filter(is_seed | ~col("overlaps"))
        .select(
            "key",
            "kind",
            "start",
            "end",
            "value",
            _context_patterns().alias("patterns"),
        )
    )


def _matches_with_context(kind: str | None, regex: str) -> Column:
    """Return the regex matches with their surrounding text.

    ``advance`` is the distance from the end of the previous match to the end of this one.
    """

    def build_matches(gaps: Column) -> Column:
        return transform(
            regexp_extract_all(text_or_empty(), lit(regex), 0),
            lambda value, index: struct(
                lit(kind).cast("string").alias("kind"),
                index.alias("turn"),
                value.alias("value"),
                (length(gaps[index]) + length(value)).alias("advance"),
                F.right(gaps[index], lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[index + 1], lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    return let(split(text_or_empty(), regex), build_matches)


def _is_valid(kind: Column, value: Column) -> Column:
    digits = regexp_replace(value, "[^0-9]", "")
    has_valid_octets = forall(
        split(value, r"\."), lambda octet: octet.try_cast("int") <= 255
    )
    return (
        when(kind == "email", True)
        .when(kind == "ip", has_valid_octets)
        .when(
            kind == "card", when(length(digits).between(13, 19), _passes_luhn(digits))
        )
        .when(kind == "phone", length(digits).between(9, 15))
        .otherwise(length(value).between(*IDENTIFIER_LENGTH_RANGE))
    )


def _matches_loose_pattern(kind: Column, value: Column) -> Column:
    return coalesce(
        *(
            when(kind == name, value.rlike(regex))
            for name, regex in LOOSE_PII_PATTERNS.items()
        )
    )


def _passes_luhn(digits: Column) -> Column:
    reversed_digits = regexp_extract_all(reverse(digits), lit("[0-9]"), 0)
    terms = transform(
        reversed_digits, lambda digit, index: digit.cast("int") * (index % 2 + 1)
    )
    checksum = aggregate(
        terms, lit(0), lambda acc, term: acc + when(term > 9, term - 9).otherwise(term)
    )
    return checksum % 10 == 0


def _context_patterns() -> Column:
    """Build up to four patterns from the two words on each side, with ``_`` for the instance."""

    def extract_word(context_col: str, regex: str) -> Column:
        return nullif(lower(regexp_extract(context_col, regex, 1)), lit(""))

    far_left = extract_word(
        "before", rf"(?<!\p{{L}})(\p{{L}}++){_GAP}\p{{L}}++{_GAP}\z"
    )
    left = extract_word("before", rf"(?<!\p{{L}})(\p{{L}}++){_GAP}\z")
    right = extract_word("after", rf"\A{_GAP}(\p{{L}}++)")
    far_right = extract_word("after", rf"\A{_GAP}\p{{L}}++{_GAP}(\p{{L}}++)")
    return array_compact(
        array(
            concat(left, lit(" _")),
            concat(far_left, lit(" "), left, lit(" _")),
            concat(left, lit(" _ "), right),
            concat(lit("_ "), right, lit(" "), far_right),
        )
    )
