import random
from functools import cache
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adwinnow.llm import transducers
from adwinnow.llm.jobs import COUNTING_TOKENIZER, PACKING_TOKENIZER
from adwinnow.llm.token_counts import TokenCounter, count_tokens
from adwinnow.llm.tokenizer_files import tokenizer_path
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_df,
    random_text,
    with_conflicting_columns,
)

TOKENIZER_PATH = tokenizer_path(COUNTING_TOKENIZER)
FRAGMENTS = [
    *"'strevmldSx1.-\n\t é中² ́\x1c\x85",
    "  ",
    "<|endoftext|>",
    "<|end",
    "ing",
]


@cache
def library():
    return Tokenizer.from_file(str(TOKENIZER_PATH))


@cache
def counter():
    return TokenCounter(TOKENIZER_PATH.read_text(encoding="utf-8"))


def count_reference_tokens(text):
    return len(library().encode(text or "", add_special_tokens=False))


def assert_same_counts(texts):
    counts = counter().count(pa.array([text.encode() for text in texts]))
    assert counts.to_pylist() == [count_reference_tokens(text) for text in texts]


@settings(deadline=None, max_examples=400)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_counts_match_reference_for_arbitrary_text(texts):
    assert_same_counts(texts)


def test_counts_match_reference_for_concatenated_vocabulary_entries():
    rng = random.Random(1)
    texts = [library().decode(rng.choices(range(50_000), k=30)) for _ in range(400)]
    assert_same_counts([*texts, *(text.replace(" ", "") for text in texts)])


def test_counts_match_reference_for_words_spanning_multiple_chunks():
    patterns = (
        "a",
        "ab",
        "abc",
        "-",
        "=",
        ".",
        "0",
        " ",
        "\n",
        "é",
        "ÃÂ",
        "\U0001f600",
    )
    runs = [
        pattern * repeats
        for pattern in patterns
        for repeats in (31, 32, 33, 64, 65, 1000)
    ]
    assert_same_counts([*runs, *(f" {run}x" for run in runs)])


def test_state_cache_eviction_does_not_change_counts():
    with patch.multiple(transducers, MAX_STATES=10):
        for seed in range(3):
            assert_same_counts([random_text(200, seed)])


def test_counts_tokens_for_every_row_without_truncation(spark):
    texts = [random_text(200_000, 1), "a<|endoftext|> <|endoftext|>", "x" * 10**5]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    counts_df = count_tokens(
        with_conflicting_columns(create_df(spark, rows)), TOKENIZER_PATH
    )
    expected = [
        (doc_id, len((text or "").encode()), count_reference_tokens(text))
        for doc_id, text in rows
    ]
    assert to_multiset(counts_df.collect()) == to_multiset(expected)


def test_handles_empty_input(spark):
    assert count_tokens(create_df(spark, []), TOKENIZER_PATH).collect() == []


def test_rejects_unsupported_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level BPE"):
        count_tokens(create_df(spark, []), tokenizer_path(PACKING_TOKENIZER))
