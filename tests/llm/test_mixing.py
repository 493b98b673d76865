import pytest

from adwinnow.llm.mixing import (
    MixConfig,
    assign_schedules,
    mix_documents,
    plan_mix,
    allocate_source_budgets,
)
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_df,
    random_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import large_scale_plans

SCHEMA = "doc_id long, text string, source string"
SOURCES = ["hot", "hot", "hot", "Zebra", "äpfel", None]
ROWS = [
    *((i, random_text(5 + i % 40, i), SOURCES[i % 6]) for i in range(600)),
    *((doc_id, text, "odd") for doc_id, text in EDGE_CASE_ROWS),
    (700, random_text(50_000, 1), "hot"),
    (701, "never asked for", "unscheduled"),
    (702, "", "wordless"),
]
SCHEDULES = {
    "hot": [9, 1],
    "Zebra": [0, 0, 1],
    "äpfel": [3],
    None: [0.1],
    "odd": [1],
    "wordless": [1],
}
MIX = MixConfig(SCHEDULES, budget=1.5, max_epochs=2)


def test_redistributes_excess_budget_from_capped_sources():
    config = MixConfig(
        {"a": [4, 6], "b": [2], "c": [1], None: [5]}, budget=1.5, max_epochs=2
    )
    targets = allocate_source_budgets({"a": 100, "b": 250, "c": 650, None: 0}, config)
    assert targets == pytest.approx({"a": 200, "b": 500, "c": 800, None: 0})


def test_assigns_schedules_round_robin_in_code_point_order_nulls_last(spark):
    schedules = assign_schedules(create_df(spark, ROWS[:6], SCHEMA), [[5], [2], [1]])
    assert schedules == {"Zebra": [5], "hot": [2], "äpfel": [1], None: [5]}


def test_sampled_source_sizes_are_within_half_a_document_of_target(spark):
    plan = plan_mix(
        with_conflicting_columns(create_df(spark, ROWS, SCHEMA)), MIX
    ).collect()
    expected_sizes = [
        (doc_id, source, len(split_words(text))) for doc_id, text, source in ROWS
    ]
    assert to_multiset(row[:3] for row in plan) == to_multiset(expected_sizes)
    targets = {row.source: row.target for row in plan}
    assert sum(targets.values()) == pytest.approx(1.5 * sum(row.size for row in plan))
    assert targets["unscheduled"] == targets["wordless"] == 0
    for source, target in targets.items():
        source_rows = [row for row in plan if row.source == source]
        sampled_size = sum(row.size * len(row.positions) for row in source_rows)
        assert abs(sampled_size - target) <= max(row.size for row in source_rows) / 2
        assert {row.source_size for row in source_rows} == {
            sum(row.size for row in source_rows)
        }
    assert max(len(row.positions) for row in plan) == 2


def test_positions_follow_inverse_cdf_of_schedule(spark):
    rows = [
        (i, "one two", source)
        for source in ("rising", "late", "flat")
        for i in range(50)
    ]
    config = MixConfig({"rising": [0, 2], "late": [0, 0, 4], "flat": [1]})
    plan = plan_mix(create_df(spark, rows, SCHEMA), config).collect()
    inverse_cdfs = {
        "rising": lambda x: x**0.5,
        "late": lambda x: (1 + x**0.5) / 2,
        "flat": lambda x: x,
    }
    for source, inverse_cdf in inverse_cdfs.items():
        positions = sorted(row.positions[0] for row in plan if row.source == source)
        assert positions == pytest.approx(
            [inverse_cdf((i + 0.5) / 50) for i in range(50)]
        )


def test_output_matches_plan_regardless_of_input_partitioning(spark):
    docs_df = with_conflicting_columns(create_df(spark, ROWS, SCHEMA))
    expected_by_step = {
        step: (position, row.doc_id)
        for row in plan_mix(docs_df, MIX).collect()
        for step, position in zip(row.steps, row.positions, strict=True)
    }
    with large_scale_plans(spark):
        mixed_df = mix_documents(docs_df.repartition(5), MIX, position="turn")
        assert mixed_df.dtypes == [*docs_df.dtypes, ("turn", "double")]
        rows = mixed_df.collect()
    assert {
        step: (row.turn, row.doc_id) for step, row in enumerate(rows, start=1)
    } == expected_by_step
    assert [row.turn for row in rows] == sorted(row.turn for row in rows)
    assert {row.position for row in rows} == {"my position"}


def test_handles_empty_input(spark):
    assert mix_documents(create_df(spark, [], SCHEMA), MIX).collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="below zero"):
        MixConfig({"a": [1, -1]})
