from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from adwinnow.llm.jobs import COUNTING_TOKENIZER, PACKING_TOKENIZER
from adwinnow.llm.packing import assemble_sequences, pack_pieces, plan_slots
from adwinnow.llm.tokenizer_files import tokenizer_path
from adwinnow.llm.tokenizing import Encoder, tokenize_documents
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    to_multiset,
    create_df,
    random_text,
    with_conflicting_columns,
)
from tests.support import large_scale_plans

TOKENIZER_PATH = tokenizer_path(PACKING_TOKENIZER)
FRAGMENTS = [*"aB'sΣİ1.\n\t\x0b é \x1c\0", "<|endoftext|>", "<|ENDOFTEXT|>", "word"]


def best_fit_loads(lengths, capacity):
    loads = []
    for length in sorted(lengths, reverse=True):
        feasible_loads = [load for load in loads if load + length <= capacity]
        if feasible_loads:
            loads.remove(max(feasible_loads))
        loads.append(max(feasible_loads, default=0) + length)
    return sorted(loads)


def get_contiguous_bin_loads(placements):
    loads = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == loads[sequence_id]
        loads[sequence_id] += length
    assert list(loads) == list(range(len(loads)))
    return sorted(loads.values())


@given(st.lists(st.integers(1, 20), max_size=200))
def test_histogram_plan_matches_best_fit_decreasing(lengths):
    placements, ranks = [], Counter()
    for slots in plan_slots(Counter(lengths), 20):
        assert slots.first_rank == ranks[slots.length] + 1
        for slot_index in range(slots.sequences * slots.per_sequence):
            sequence_index, index_in_sequence = divmod(slot_index, slots.per_sequence)
            offset = slots.first_offset + index_in_sequence * slots.length
            placements.append(
                (slots.first_sequence + sequence_index, offset, slots.length)
            )
            ranks[slots.length] += 1
    assert ranks == Counter(lengths)
    assert get_contiguous_bin_loads(placements) == best_fit_loads(lengths, 20)


def test_plan_stays_small_for_trillions_of_pieces():
    counts = {length: 10**12 // length + length for length in range(1, 4097)}
    assert len(list(plan_slots(counts, 4096))) < 50_000


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, COUNTING_TOKENIZER])
def test_token_ids_match_reference_tokenizer(name):
    tokenizer_json = tokenizer_path(name).read_text(encoding="utf-8")
    encoder = Encoder(tokenizer_json)
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)

    @settings(deadline=None, max_examples=200)
    @given(
        st.lists(
            st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1
        )
    )
    def assert_same_token_ids(texts):
        token_ids, offsets = encoder.encode(pa.array(texts))
        expected = [
            reference_tokenizer.encode(text, add_special_tokens=False).ids
            for text in texts
        ]
        assert [
            doc_tokens.tolist() for doc_tokens in np.split(token_ids, offsets[1:-1])
        ] == expected

    assert_same_token_ids()


def test_packed_sequences_preserve_all_document_tokens(spark):
    rows = [(i, random_text(i % 30, i)) for i in range(200)]
    rows += [
        (300, "a " * 63),
        (301, "a " * 64),
        (302, random_text(30_000, 1)),
        *EDGE_CASE_ROWS,
    ]
    reference_tokenizer = Tokenizer.from_file(str(TOKENIZER_PATH))
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            "<u4",
        )
        for piece_index, start in enumerate(range(0, len(token_ids), 64)):
            piece_tokens = token_ids[start : start + 64]
            expected.append(
                (doc_id, piece_index, start, len(piece_tokens), piece_tokens.tobytes())
            )

    with large_scale_plans(spark):
        pieces_df = tokenize_documents(
            with_conflicting_columns(create_df(spark, rows)),
            TOKENIZER_PATH,
            64,
            end_id=1,
        )
        packed_df = pack_pieces(pieces_df, 64)
        packed_rows = packed_df.collect()
        sequences = assemble_sequences(packed_df).collect()
    assert to_multiset(row[:5] for row in packed_rows) == to_multiset(expected)
    loads = get_contiguous_bin_loads(
        (row.sequence_id, row.offset, row.length) for row in packed_rows
    )
    assert loads == best_fit_loads([row[3] for row in expected], 64)
    tokens_by_sequence = {row.sequence_id: row.ids for row in sequences}
    assert all(
        tokens_by_sequence[row.sequence_id].startswith(row.ids, 4 * row.offset)
        for row in packed_rows
    )


def test_packing_is_deterministic_and_preserves_extra_columns(spark):
    rows = [(1 + i % 3, f"r{i // 2}", "x", -1) for i in range(90)]
    pieces_df = create_df(
        spark, rows, "length int, rank string, row string, offset int"
    )
    packed_df = pack_pieces(pieces_df, 7)
    assert packed_df.columns == [*pieces_df.columns, "sequence_id"]
    assert to_multiset(row[:3] for row in packed_df.collect()) == to_multiset(
        row[:3] for row in rows
    )
    assert to_multiset(packed_df.collect()) == to_multiset(
        pack_pieces(pieces_df.repartition(5), 7).collect()
    )


def test_handles_empty_input(spark):
    assert (
        pack_pieces(
            tokenize_documents(create_df(spark, []), TOKENIZER_PATH, 64, 1), 64
        ).collect()
        == []
    )


def test_rejects_invalid_piece_lengths(spark):
    with pytest.raises(ValueError, match="3 pieces"):
        pack_pieces(create_df(spark, [(0,), (None,), (8,), (7,)], "length long"), 7)
