"""A byte-level BPE tokenizer compiled into two deterministic transducers that only count.

``Splitter`` cuts characters into words, as the tokenizer's split pattern does. ``MergeCounter``
reads the bytes of a word, and each of its transitions carries the number of tokens that become
final with it. Neither walks a text from end to end: they work out what each chunk does to a state,
and compose these state maps in a parallel prefix scan.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from enum import IntEnum
from itertools import pairwise

import numpy as np
from tokenizers.pre_tokenizers import ByteLevel

from adwinnow.llm.arrays import sizes_to_offsets, concat_ranges

# A byte that never occurs in valid UTF-8. It separates texts and counts as a single-token word.
BOUNDARY_BYTE = b"\xff"
CHUNK_BYTES = 32
MAX_STATES = 750_000

_Kind = IntEnum(
    "_Kind", "LETTER NUMBER MARK BLANK SPACE QUOTE STMD RV E L EDGE", start=0
)
_State = IntEnum(
    "_State", "START LETTERS NUMBERS MARKS BLANK SPACE QUOTE QUOTE_RV QUOTE_L", start=0
)
# Characters in the contractions 's 't 'm 'd 're 've and 'll, which are split as separate words.
_SPECIAL_CHAR_KINDS = {
    " ": "SPACE",
    "'": "QUOTE",
    "stmd": "STMD",
    "rv": "RV",
    "e": "E",
    "l": "L",
}
_BOUNDARY_CODE_POINT = ord(BOUNDARY_BYTE.decode(errors="surrogateescape"))
_UNKNOWN = 255
_CUT_HERE, _CUT_BEFORE_LAST = 1, 2

_WORD_END = 256
_SYMBOL_BITS = 9
_COUNT_BITS = 20
_HASH_TABLE_SIZE = 2**21 - 9


def _split_transition(state: _State, kind: _Kind) -> tuple[_State, int]:
    """Return the next state and flags marking a word start at the current or previous character."""
    new_word_state = {
        _Kind.NUMBER: _State.NUMBERS,
        _Kind.MARK: _State.MARKS,
        _Kind.BLANK: _State.BLANK,
        _Kind.SPACE: _State.SPACE,
        _Kind.QUOTE: _State.QUOTE,
        _Kind.EDGE: _State.START,
    }.get(kind, _State.LETTERS)
    in_word_state = _State.MARKS if new_word_state == _State.QUOTE else new_word_state
    contraction_transitions = {
        (_State.QUOTE, _Kind.STMD): _State.START,
        (_State.QUOTE, _Kind.RV): _State.QUOTE_RV,
        (_State.QUOTE, _Kind.L): _State.QUOTE_L,
        (_State.QUOTE_RV, _Kind.E): _State.START,
        (_State.QUOTE_L, _Kind.L): _State.START,
    }
    if (state, kind) in contraction_transitions:
        return contraction_transitions[state, kind], 0
    if state == _State.QUOTE:
        return _split_transition(_State.MARKS, kind)
    if state in (_State.QUOTE_RV, _State.QUOTE_L):
        next_state, split_flags = _split_transition(_State.LETTERS, kind)
        return next_state, split_flags | _CUT_BEFORE_LAST
    if kind == _Kind.EDGE:
        return new_word_state, _CUT_HERE
    if state in (_State.SPACE, _State.BLANK):
        if kind in (_Kind.SPACE, _Kind.BLANK):
            return new_word_state, 0
        if state == _State.SPACE:
            return in_word_state, _CUT_BEFORE_LAST
        return new_word_state, _CUT_BEFORE_LAST | _CUT_HERE
    return (state, 0) if in_word_state == state else (new_word_state, _CUT_HERE)


class WordSplitter:
    """Finds the same word boundaries as the ``ByteLevel`` pre-tokenizer.

    There are few possible state maps, so each gets an id and they are composed by table lookup.
    """

    def __init__(self) -> None:
        transitions = np.array(
            [[_split_transition(state, kind) for state in _State] for kind in _Kind]
        )
        char_maps = [tuple(row) for row in transitions[:, :, 0].tolist()]
        state_maps = list(char_maps)
        for first in state_maps:
            state_maps.extend(
                sorted(
                    {_compose(first, char_map) for char_map in char_maps}
                    - set(state_maps)
                )
            )
        map_ids = {state_map: map_id for map_id, state_map in enumerate(state_maps)}
        composed = [
            [map_ids[_compose(first, second)] for second in state_maps]
            for first in state_maps
        ]
        self._composed = np.array(composed, np.uint8)
        self._applied = np.array(state_maps, np.uint8)
        self._cuts = transitions[:, :, 1].astype(np.uint8)

        self._kinds = np.full(0x110000, _UNKNOWN, np.uint8)
        self._kinds[_BOUNDARY_CODE_POINT] = _Kind.EDGE
        for characters, kind in _SPECIAL_CHAR_KINDS.items():
            self._kinds[list(characters.encode())] = _Kind[kind]

    def word_offsets(self, data: bytes) -> np.ndarray:
        """Return the byte offsets of the words in UTF-8 text that ends with ``BOUNDARY_BYTE``."""
        utf32 = data.decode(errors="surrogateescape").encode(
            "utf-32-le", "surrogatepass"
        )
        kinds = self._kinds_of(np.frombuffer(utf32, "<u4"))
        split_flags = _look_up(self._cuts, kinds, self._entry_states(kinds))
        is_start = (split_flags & _CUT_HERE).astype(bool)
        is_start[:-1] |= split_flags[1:] >= _CUT_BEFORE_LAST
        char_offsets = np.flatnonzero(np.frombuffer(data, np.uint8) & 0xC0 != 0x80)
        return np.append(char_offsets[is_start], len(data))

    def _entry_states(self, map_ids: np.ndarray) -> np.ndarray:
        """Compute the entry state of each chunk with a prefix scan.

        Composes adjacent pairs, scans them recursively, then fills in the odd positions.
        """
        states = np.full(len(map_ids), _State.START, np.uint8)
        if len(map_ids) > 1:
            left_ids = map_ids[:-1:2]
            right_ids = map_ids[1::2]
            pair_ids = _look_up(self._composed, left_ids, right_ids)
            states[::2] = self._entry_states(
                np.append(pair_ids, map_ids[2 * len(pair_ids) :])
            )
            states[1::2] = _look_up(self._applied, left_ids, states[:-1:2])
        return states

    def _kinds_of(self, code_points: np.ndarray) -> np.ndarray:
        kinds = self._kinds.take(code_points)
        unclassified = np.flatnonzero(kinds == _UNKNOWN)
        for code_point in np.unique(code_points[unclassified]):
            self._kinds[code_point] = _classify_character(chr(code_point))
        kinds[unclassified] = self._kinds[code_points[unclassified]]
        return kinds


def _classify_character(character: str) -> _Kind:
    """Classify a character using ``tokenizers``, so the result matches its Unicode version."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    samples = {"a": _Kind.LETTER, "1": _Kind.NUMBER, "!": _Kind.MARK}
    matches = (
        kind
        for sample, kind in samples.items()
        if len(pre_tokenize(sample + character)) == 1
    )
    return next(matches, _Kind.BLANK)


def _compose(first: tuple[int, ...], second: tuple[int, ...]) -> tuple[int, ...]:
    return tuple(second[state] for state in first)


def _look_up(table: np.ndarray, rows: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return table.take(rows.astype(np.uint16) * table.shape[1] + columns)


class BpeTokenCounter:
    """Counts the BPE tokens of words.

    A state is the suffix of the bytes read so far whose tokenization could still change. The full
    transducer has far more states than any corpus visits, so transitions are compiled lazily and
    the cache is cleared once it exceeds ``MAX_STATES``. Neither affects the counts.
    """

    def __init__(self, merges: Iterable[tuple[bytes, bytes]]) -> None:
        self._ranks: Mapping[tuple[bytes, bytes], int] = {
            pair: rank for rank, pair in enumerate(merges)
        }
        tokens = [left + right for left, right in self._ranks]
        self._unfinished = {
            token[:end] for token in tokens for end in range(len(token))
        }
        self._forget()

    def count(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the token count of each word. Words must be non-empty.

        Each chunk's state map is computed for the start state and for every possible exit state of
        the previous chunk. The maps of each word are then composed by pointer doubling.
        """
        if len(self._pending) > MAX_STATES:
            self._forget()
        chunks_per_word = -(-np.diff(offsets) // CHUNK_BYTES)
        starts = (
            np.repeat(offsets[:-1], chunks_per_word)
            + concat_ranges(0, chunks_per_word) * CHUNK_BYTES
        )
        bytes_left = np.repeat(offsets[1:], chunks_per_word) - starts

        chunks = np.arange(len(starts))
        states = np.zeros(len(starts), np.int64)
        entry_ids: dict[tuple[int, int], int] = {}
        counts, successors = [], []
        while len(chunks):
            states, emitted = self._run(
                data, starts[chunks], bytes_left[chunks], states
            )
            successor = np.full(len(chunks), -1)
            new_entries = []
            for row in np.flatnonzero(bytes_left[chunks] > CHUNK_BYTES).tolist():
                if (entry := (chunks[row] + 1, states[row])) not in entry_ids:
                    entry_ids[entry] = len(starts) + len(entry_ids)
                    new_entries.append(entry)
                successor[row] = entry_ids[entry]
            counts.append(emitted)
            successors.append(successor)
            chunks, states = np.array(new_entries, np.int64).reshape(-1, 2).T

        totals = np.concatenate([*counts, [0]])
        next_ids = np.concatenate([*successors, [-1]])
        while next_ids.max() >= 0:
            totals = totals + totals[next_ids]
            next_ids = next_ids[next_ids]
        return totals[sizes_to_offsets(chunks_per_word)[:-1]]

    def _run(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        bytes_left: np.ndarray,
        states: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run the transducer on all chunks in lockstep; return their exit states and token counts."""
        states, emitted, rows = (
            states.copy(),
            np.zeros_like(states),
            np.arange(len(states)),
        )

        def advance(rows: np.ndarray, symbols: np.ndarray | int) -> None:
            outcomes = self._outcomes(states[rows] << _SYMBOL_BITS | symbols)
            states[rows] = outcomes >> _COUNT_BITS
            emitted[rows] += outcomes & (2**_COUNT_BITS - 1)

        for pos in range(min(CHUNK_BYTES, bytes_left.max())):
            rows = rows[bytes_left[rows] > pos]
            advance(rows, data[starts[rows] + pos])
        advance(np.flatnonzero(bytes_left <= CHUNK_BYTES), _WORD_END)
        return states, emitted

    def _outcomes(self, transitions: np.ndarray) -> np.ndarray:
        cached_keys, outcomes = self._table.take(
            transitions % _HASH_TABLE_SIZE, axis=0
        ).T
        misses = np.flatnonzero(cached_keys != transitions)
        if len(misses):
            new_keys, inverse = np.unique(transitions[misses], return_inverse=True)
            compiled = np.fromiter(map(self._compile, new_keys.tolist()), np.int64)
            self._table[new_keys % _HASH_TABLE_SIZE] = np.column_stack(
                [new_keys, compiled]
            )
            outcomes[misses] = compiled[inverse]
        return outcomes

    def _compile(self, transition: int) -> int:
        """Return a transition's next state and finalized token count, packed into one integer.

        A token is final if it is the same for every possible start of an incomplete trailing token.
        """
        pending = self._pending[transition >> _SYMBOL_BITS]
        symbol = transition % 2**_SYMBOL_BITS
        if symbol == _WORD_END:
            return self._token_ends(pending).bit_count()
        pending += symbol.to_bytes()
        final_mask = -1
        for start in range(len(pending) + 1):
            if final_mask and pending[start:] in self._unfinished:
                final_mask &= self._token_ends(pending[:start])
        return (
            self._state_of(pending[final_mask.bit_length() :]) << _COUNT_BITS
            | final_mask.bit_count()
        )

    def _state_of(self, pending: bytes) -> int:
        if (state := self._states.setdefault(pending, len(self._pending))) == len(
            self._pending
        ):
            self._pending.append(pending)
            self._ends.append(None)
        return state

    def _token_ends(self, word: bytes) -> int:
        """Apply merges by rank and return a bitmask with bit ``i`` set if a token ends at byte ``i``."""
        state = self._state_of(word)
        if self._ends[state] is None:
            tokens = [byte.to_bytes() for byte in word]
            no_merge_rank = len(self._ranks)
            get_rank = self._ranks.get
            ranks = [get_rank(pair, no_merge_rank) for pair in pairwise(tokens)]
            while ranks and (min_rank := min(ranks)) < no_merge_rank:
                pos = ranks.index(min_rank)
                tokens[pos] += tokens.pop(pos + 1)
                del ranks[pos]
                if pos:
                    ranks[pos - 1] = get_rank(
                        (tokens[pos - 1], tokens[pos]), no_merge_rank
                    )
                if pos < len(ranks):
                    ranks[pos] = get_rank((tokens[pos], tokens[pos + 1]), no_merge_rank)
            end_mask = 0
            for token in reversed(tokens):
                end_mask = (2 * end_mask + 1) << len(token) - 1
            self._ends[state] = end_mask
        return self._ends[state]

    def _forget(self) -> None:
        self._pending, self._ends, self._states = [b""], [0], {b"": 0}
        self._table = np.full((_HASH_TABLE_SIZE, 2), -1)
