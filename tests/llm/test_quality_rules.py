import math
import random
from collections import Counter

import pytest

from adwinnow.llm.quality_rules import (
    QualityRules,
    fit_rules,
    evaluate_documents,
    log_ratios,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_df,
    junk,
    get_physical_plan,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_by_key, values


def compute_expected_stats(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def distinct_words(num_words, prefix="w"):
    return " ".join(f"{prefix}{i}" for i in range(num_words))


def test_statistics_and_base_rules_match_brute_force(spark):
    rng = random.Random(1)
    repeated_passage = distinct_words(15, "r")
    texts = [
        *(
            "".join(rng.choices("ab#é  \n\r", k=rng.randint(0, 400)))
            for _ in range(100)
        ),
        *("a a a", "a a a a", "ab c d a bc d", "x\n \n \nx\nx\r\nx"),
        *(random_text(100_000, 1), "go " * 10**5),
        *(distinct_words(num_words) for num_words in (49, 50)),
        *(
            f"{repeated_passage} {distinct_words(num_words)} {repeated_passage}"
            for num_words in (29, 30)
        ),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result_df = evaluate_documents(
        with_conflicting_columns(create_df(spark, rows)), create_df(spark, [])
    )
    result_rows = result_df.collect()
    assert to_multiset(row[:7] for row in result_rows) == to_multiset(
        compute_expected_stats(*row) for row in rows
    )
    assert all(
        row.kept != row.base_failed and row.log_ratio == 0 for row in result_rows
    )
    assert "EvalPython" not in get_physical_plan(result_df)


def test_rejects_low_quality_text_passing_base_rules_and_keeps_unlabeled_prose(spark):
    good_rows = [(i, random_text(300, i)) for i in range(900)]
    bad_rows = [(i, junk(300, i)) for i in range(900, 1100)]
    results_by_id = collect_by_key(
        evaluate_documents(
            create_df(spark, good_rows + bad_rows), create_df(spark, good_rows[:400])
        ),
        "doc_id",
    )
    assert not any(row.base_failed for row in results_by_id.values())
    assert {doc_id for doc_id, row in results_by_id.items() if row.kept} == set(
        range(900)
    )


@pytest.mark.parametrize("fold", [0, 1], ids=["spared", "counted"])
def test_heavily_duplicated_trusted_text_does_not_change_results(spark, fold):
    good_rows = [(i, random_text(300, i)) for i in range(900)]
    bad_rows = [(i, junk(300, i)) for i in range(900, 1100)]
    docs_df = create_df(spark, good_rows + bad_rows)
    trusted_df = create_df(spark, good_rows[:400])
    text = trusted_df.filter(f"pmod(xxhash64(text), 5) = {fold}").first().text
    duplicate_rows = [(2000 + i, text) for i in range(550)]
    skewed_fit = fit_rules(
        create_df(spark, good_rows + bad_rows + duplicate_rows),
        create_df(spark, good_rows[:400] + duplicate_rows[:200]),
    )
    accepted_ids = values(docs_df.filter(skewed_fit.verdict()["kept"]), "doc_id")
    assert sorted(accepted_ids) == list(range(900))
    assert skewed_fit == fit_rules(docs_df, trusted_df)


@pytest.mark.parametrize("trusted", [3, 30])
def test_small_trusted_set_does_not_reject_high_quality_texts(spark, trusted):
    good_rows = [(i, random_text(50 + i, i)) for i in range(300)]
    result_df = evaluate_documents(
        create_df(spark, good_rows), create_df(spark, good_rows[:trusted])
    )
    assert all(row.kept for row in result_df.collect())


def test_quality_filter_splits_long_text_only_once(spark):
    docs_df = with_conflicting_columns(
        create_df(spark, [(1, random_text(100_000, 1)), (2, "too short")])
    )
    filtered_df = docs_df.filter(fit_rules(docs_df, docs_df).verdict()["kept"])
    assert filtered_df.dtypes == docs_df.dtypes and values(filtered_df, "doc_id") == [1]


def test_log_ratio_is_length_normalized(spark):
    rows = [(1, "good " * 100), (2, "good " * 10_000), (3, "bad " * 10_000)]
    results_by_id = collect_by_key(
        evaluate_documents(create_df(spark, rows), create_df(spark, rows[:2])), "doc_id"
    )
    assert results_by_id[1].log_ratio == pytest.approx(
        results_by_id[2].log_ratio, rel=0.01
    )
    assert results_by_id[1].log_ratio > 0 > results_by_id[3].log_ratio


def test_trusted_counts_are_smoothed_towards_raw_corpus():
    ratios = log_ratios([8, 0], [4, 4], QualityRules(buckets=2, prior_per_bucket=1))
    assert ratios == pytest.approx([math.log(0.9 / 0.5), math.log(0.1 / 0.5)])


def test_handles_empty_input(spark):
    assert (
        evaluate_documents(create_df(spark, []), create_df(spark, [])).collect() == []
    )
