import random
from itertools import combinations
from unittest.mock import patch

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from adwinnow.llm import setsketch, shingles, tiles
from adwinnow.llm.arrays import sizes_to_offsets
from adwinnow.llm.near_dedup import drop_near_duplicates, find_near_duplicates
from adwinnow.llm.similarity import SimilarityConfig
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_df,
    lower_ascii,
    random_text,
    random_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import large_scale_plans, values


def shingle_set(text, width):
    words = split_words(lower_ascii(text))
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_near_dedup(rows, similarity):
    sets = [shingle_set(text, similarity.words) for _, text in rows]
    labels = list(range(len(rows)))
    for one, other in combinations(range(len(rows)), 2):
        common = len(sets[one] & sets[other])
        union = len(sets[one]) + len(sets[other]) - common
        if common and 100 * common >= similarity.percent * union:
            labels = [
                labels[one] if label == labels[other] else label for label in labels
            ]
    for (doc_id, _), own, own_label in zip(rows, sets, labels):
        ids = [row[0] for row, label in zip(rows, labels) if label == own_label]
        smallest = min((doc_id for doc_id in ids if doc_id is not None), default=None)
        yield doc_id, len(own), smallest, doc_id == smallest


def replace_random_words(words, edits, seed):
    places = random.Random(seed).sample(range(len(words)), edits)
    return " ".join(
        f"x{seed}" if place in places else word for place, word in enumerate(words)
    )


def build_corpus():
    """A chain whose ends differ, a crowd around the threshold, a shared passage, and odd rows."""
    chain = random_words(400, 1)
    crowd = random_words(150, 2)
    long = random_words(60_000, 3)
    counted = [f"w{number}" for number in range(22)]
    texts = [
        *(" ".join(chain[start : start + 200]) for start in range(0, 200, 14)),
        *(replace_random_words(crowd, 1 + seed % 5, seed) for seed in range(90)),
        *(f"{random_text(12, seed)} {random_text(80, 4)}" for seed in range(100, 130)),
        *(" ".join(counted), " ".join(counted[:19]), " ".join(counted[4:])),
        *(
            " ".join(long),
            replace_random_words(long, 500, 5),
            replace_random_words(long, 9000, 6),
        ),
        *(
            "Two words",
            "two\n\tWORDS ",
            "two words more",
            "Ärger",
            "ärger",
            "no id at all",
        ),
        *[random_text(30, 7)] * 20,
    ]
    random.Random(0).shuffle(texts)
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def compute_sketches(*sets):
    elements = np.random.default_rng(0).integers(2**64, size=40_000, dtype=np.uint64)
    chosen = np.concatenate([np.array(members, int) for members in sets])
    return setsketch.sketch(
        elements[chosen], sizes_to_offsets([len(members) for members in sets])
    )


@pytest.mark.parametrize(
    ("block", "crowded"), [(25, 2), (4, 1000)], ids=["shingles", "blocks"]
)
def test_components_match_brute_force_when_buckets_span_many_tiles(
    spark, block, crowded
):
    similarity = SimilarityConfig(words=3, percent=85)
    with large_scale_plans(spark), patch.multiple(
        tiles, BLOCK_TEXTS=block, CROWDED_BLOCKS=crowded
    ):
        report = find_near_duplicates(
            with_conflicting_columns(create_df(spark, build_corpus())), similarity
        )
        assert to_multiset(report.collect()) == to_multiset(
            brute_force_near_dedup(build_corpus(), similarity)
        )


def test_one_whole_row_of_each_component_stays(spark):
    rows = build_corpus()
    docs = with_conflicting_columns(create_df(spark, rows))
    kept = drop_near_duplicates(docs)
    assert kept.dtypes == docs.dtypes
    expected = {
        row
        for row, verdict in zip(rows, brute_force_near_dedup(rows, SimilarityConfig()))
        if verdict[3]
    }
    assert to_multiset(kept.select("doc_id", "text").collect()) == to_multiset(expected)


def test_texts_that_only_share_a_passage_do_not_meet(spark):
    passage = random_text(300, 1)
    rows = [(node, f"{passage} {random_text(100, node)}", 396) for node in range(200)]
    rows.append((200, rows[7][1] + "!", 396))
    texts = create_df(spark, rows, "node long, text string, n_shingles long")
    members = texts.selectExpr("node", "node AS component", "1L AS bucket", "0 AS band")
    crowd = members.withColumn("load", lit(tiles.SHINGLES_PER_BLOCK // 10))
    assert set(
        values(tiles.build_remaining_tiles(crowd, texts, SimilarityConfig()), "node")
    ) == {7, 200}


def test_no_documents(spark):
    assert find_near_duplicates(create_df(spark, [])).collect() == []


@given(
    st.lists(st.text("aAb \n", max_size=30), min_size=1, max_size=5), st.integers(1, 4)
)
def test_shingle_sets_and_their_intersections(texts, width):
    sets = [shingle_set(text, width) for text in texts]
    assert np.diff(
        shingles.hash_shingle_sets(pa.array(texts), width)[1]
    ).tolist() == list(map(len, sets))
    common = shingles.intersection_sizes(pa.array(texts), width)
    assert common.tolist() == [[len(one & other) for other in sets] for one in sets]


def test_merged_sketches_equal_the_sketch_of_the_union():
    one, other, single, empty, union = compute_sketches(
        range(50), range(30, 999), [999], [], range(1000)
    )
    assert np.array_equal(setsketch.merge(setsketch.merge(one, other), single), union)
    assert single.all() and not empty.any()


@pytest.mark.parametrize("size", [20, 200, 20_000])
@pytest.mark.parametrize("shift", [0, 0.1, 0.5, 1])
def test_the_joint_estimate_is_near_the_true_similarity(size, shift):
    moved = round(size * shift)
    pair = compute_sketches(range(size), range(moved, size + moved))
    joint = setsketch.JointLikelihood(
        pair[:1], pair[1:], np.array([size]), np.array([size])
    )
    assert joint.estimate()[0] == pytest.approx(
        (size - moved) / (size + moved), abs=0.07
    )
    assert (
        joint.log_at(joint.estimate())
        >= max(map(joint.log_at, np.linspace(0, 1, 41))) - 0.05
    )
