from collections import defaultdict
from hashlib import sha256

import pytest

from adwinnow.llm.exact_dedup import (
    drop_exact_duplicates,
    find_duplicates,
    find_heavy_hitters,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_df,
    lower_ascii,
    get_physical_plan,
    with_conflicting_columns,
)
from tests.support import large_scale_plans

LONG_TEXT = "Long text " * 200_000
ROWS = [
    *((i, "Hot Text" if i % 2 else "hOT tEXT") for i in range(300)),
    *((300 + i, f"text {i // 2}") for i in range(600)),
    *(
        (1000, "École"),
        (1001, "école"),
        (1002, "ÉCOLE"),
        (1003, "hot text "),
        (None, "HOT TEXT"),
    ),
    *((1004, LONG_TEXT), (1005, LONG_TEXT.upper()), (1006, LONG_TEXT + ".")),
    *EDGE_CASE_ROWS,
]


def expected_report():
    ids_by_text = defaultdict(list)
    for doc_id, text in ROWS:
        ids_by_text[lower_ascii(text)].append(doc_id)
    for text, ids in ids_by_text.items():
        keep_id = max((doc_id for doc_id in ids if doc_id is not None), default=None)
        for doc_id in ids:
            yield doc_id, keep_id, len(ids), doc_id == keep_id, sha256(
                text.encode()
            ).hexdigest()


@pytest.mark.parametrize("counters", [20, 10_000])
def test_duplicate_groups_are_independent_of_heavy_hitter_selection(spark, counters):
    report_df = find_duplicates(
        with_conflicting_columns(create_df(spark, ROWS)), counters
    )
    assert to_multiset(report_df.collect()) == to_multiset(expected_report())
    assert "Python" not in get_physical_plan(report_df)


def test_small_sketch_finds_heavy_hitter_with_exact_count(spark):
    rows = [(i, f"rare {i}" if i % 3 else "hot") for i in range(3000)]
    digests_df = create_df(spark, rows, "doc_id long, text_sha256 string")
    assert find_heavy_hitters(digests_df, 20).collect() == [("hot", 2997, 1000)]


def test_keeps_one_full_row_per_duplicate_group(spark):
    docs_df = with_conflicting_columns(create_df(spark, ROWS))
    with large_scale_plans(spark):
        deduped_df = drop_exact_duplicates(docs_df, 20)
    assert deduped_df.dtypes == docs_df.dtypes
    expected_by_digest = {
        digest: (keep_id, "my row") for _, keep_id, _, _, digest in expected_report()
    }
    assert to_multiset(deduped_df.select("doc_id", "row").collect()) == to_multiset(
        expected_by_digest.values()
    )


def test_handles_empty_input(spark):
    assert (
        find_duplicates(create_df(spark, [])).collect()
        == drop_exact_duplicates(create_df(spark, [])).collect()
        == []
    )
