import random
import re
from collections import Counter
from itertools import pairwise
from os.path import commonprefix
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from adwinnow.llm import substring_dedup
from adwinnow.llm.anchors import AnchorSelector
from adwinnow.llm.substring_dedup import remove_repeated_substrings
from adwinnow.llm.suffix_array import common_prefix_lengths, sort_suffixes
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import large_scale_plans


def brute_force_substring_dedup(rows, window):
    encoded_texts = [(text or "").encode() for _, text in rows]
    windows_by_doc = [
        [data[i : i + window] for i in range(len(data) - window + 1)]
        for data in encoded_texts
    ]
    counts = Counter(
        substring for doc_windows in windows_by_doc for substring in doc_windows
    )
    for (doc_id, _), data, doc_windows in zip(rows, encoded_texts, windows_by_doc):
        duplicate_mask = bytearray(len(data))
        for i, substring in enumerate(doc_windows):
            if counts[substring] > 1:
                duplicate_mask[i : i + window] = b"x" * window
        deduped_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(data), [
            match.span() for match in re.finditer(b"x+", duplicate_mask)
        ], deduped_bytes


def result(spark, rows, window):
    result_rows = remove_repeated_substrings(
        with_conflicting_columns(create_df(spark, rows)), window
    ).collect()
    return to_multiset(
        (row[0], row[1], list(map(tuple, row[2])), bytes(row[3])) for row in result_rows
    )


def test_repeats_of_400_bytes_match_brute_force(spark):
    at_threshold, below_threshold, fragment = (
        "".join(random.Random(n).choices("abcdef", k=n)) for n in (400, 399, 250)
    )
    texts = [
        *(
            f"<{at_threshold}>",
            f"[{at_threshold}]",
            f"<{below_threshold}>",
            f"[{below_threshold}]",
        ),
        *(f"é{random_text(90, 1)}é", f"©{random_text(90, 1)}è"),
        f"{random_text(90, 2)} within one text {random_text(90, 2)}",
        *(fragment, fragment[::-1], fragment + fragment[::-1], fragment),
        *("y" * 400, "z" * 401, "ab" * 3000, random_text(100, 3), random_text(100, 3)),
        f"{random_text(40_000, 4)} {random_text(90, 1)}",
    ]
    rows = [
        *enumerate(texts),
        *[(77, random_text(100, 5))] * 2,
        (None, f"({at_threshold})"),
        *EDGE_CASE_ROWS,
    ]
    assert result(spark, rows, 400) == to_multiset(
        brute_force_substring_dedup(rows, 400)
    )


def test_finds_all_repeats_with_skewed_anchors(spark):
    rng = random.Random(1)

    def generate_noise():
        return "".join(rng.choices("abc", k=rng.randint(0, 40)))

    passages = [random_text(20, 1)[:size] for size in (20, 45, 47, 48, 90)]
    rows = [
        (doc_id, generate_noise() + rng.choice(passages) + generate_noise())
        for doc_id in range(400)
    ]
    with large_scale_plans(spark), patch.multiple(
        substring_dedup, SEGMENTS_PER_GROUP=4
    ):
        assert result(spark, rows, 48) == to_multiset(
            brute_force_substring_dedup(rows, 48)
        )


def test_handles_empty_input(spark):
    assert result(spark, [], 400) == []


def test_rejects_window_shorter_than_anchor(spark):
    with pytest.raises(ValueError, match="at least 8"):
        remove_repeated_substrings(create_df(spark, []), 7)


@given(
    st.lists(st.tuples(st.sampled_from(b"\0ab\xff"), st.booleans()), min_size=1),
    st.integers(1, 70),
)
def test_suffix_and_lcp_arrays_match_reference(flagged_bytes, depth):
    text = bytes(byte for byte, _ in flagged_bytes)
    is_selected = np.array([flag for _, flag in flagged_bytes])
    data = np.frombuffer(text, np.uint8)
    suffix_array = sort_suffixes(data, is_selected, depth)
    assert sorted(suffix_array) == np.flatnonzero(is_selected).tolist()
    prefixes = [text[start : start + depth] for start in suffix_array]
    assert prefixes == sorted(prefixes, key=lambda prefix: prefix.ljust(depth, b"\0"))
    expected = [len(commonprefix(pair)) for pair in pairwise(prefixes)]
    assert common_prefix_lengths(data, suffix_array, depth).tolist() == expected


@given(st.lists(st.text("ab", max_size=60), min_size=1, max_size=4), st.integers(8, 12))
def test_runs_cover_each_window_once_and_equal_windows_share_an_anchor(texts, width):
    covered_positions, anchor_by_window = [], {}
    for text_index, start, count, anchor, may_repeat in zip(
        *AnchorSelector(12, width).runs(pa.array(texts))
    ):
        windows = [
            texts[text_index][offset : offset + 12]
            for offset in range(start, start + count)
        ]
        assert all(
            anchor_by_window.setdefault(window, anchor) == anchor for window in windows
        )
        assert may_repeat or len(set(windows)) == len(windows)
        covered_positions += [
            (text_index, offset) for offset in range(start, start + count)
        ]
    assert covered_positions == [
        (i, offset) for i, text in enumerate(texts) for offset in range(len(text) - 11)
    ]
