"""Tokenize documents and split their token ids into pieces that fit a training sequence."""

from __future__ import annotations

import re
import struct
from functools import lru_cache
from pathlib import Path
from string import whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, make_valid_utf8, posexplode
from tokenizers import Tokenizer

from adwinnow.llm import arrays
from adwinnow.llm.texts import text_or_empty
from adwinnow.llm.tokenizer_files import BYTE_TO_CODE_POINT, broadcast_tokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")
MAX_CACHED_WORDS = 340_000

_MAX_CACHED_WORD_LENGTH = 32
_PUNCTUATION = ".,;:!?"
# Latin-1 letters with optional trailing punctuation.
_PLAIN_WORD = re.compile(f"([A-Za-zÀ-ÖØ-öø-ÿ]+)([{_PUNCTUATION}]*)")


def tokenize_documents(
    docs: DataFrame, tokenizer_file: str | Path, max_length: int, end_id: int
) -> DataFrame:
    """Tokenize every row, including duplicates, into ``(doc_id, piece, start, length, ids)`` rows.

    Each document is encoded using a ``tokenizers`` file, without added tokens, and terminated with
    ``end_id``; a null or empty text yields only that id. Only documents longer than ``max_length``
    are split, into pieces of that length plus a remainder. ``ids`` holds little-endian uint32 values.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)

    def encode_and_split(texts: pa.Array) -> pa.Array:
        ids, offsets = _get_encoder(definition.value).encode(texts)
        ids = np.insert(ids, offsets[1:], end_id)
        offsets = offsets + np.arange(len(offsets))
        piece_counts = -(-np.diff(offsets) // max_length)
        starts = (
            np.repeat(offsets[:-1], piece_counts)
            + arrays.concat_ranges(0, piece_counts) * max_length
        )
        pieces = arrays.as_binary(ids, np.append(starts, len(ids)))
        return pa.ListArray.from_arrays(arrays.sizes_to_offsets(piece_counts), pieces)

    pieces = arrays.map_texts(
        encode_and_split, make_valid_utf8(text_or_empty()), "array<binary>"
    )
    tokenized_docs = docs.select("doc_id", pieces.alias("pieces"))
    return tokenized_docs.select(
        "doc_id", posexplode("pieces").alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * max_length).alias("start"),
        (length("ids") / TOKEN_ID_DTYPE.itemsize).cast("long").alias("length"),
        "ids",
    )


class Encoder:
    """Encodes batches of texts.

    If the tokenizer ignores whitespace and case, a text can be encoded word by word. Each distinct
    word is then encoded once, which is many times faster than encoding every occurrence.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_ids = _WordIdCache(self._tokenizer)
        self._goes_by_words = self._word_ids.agree_with_tokenizer()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        if not self._goes_by_words:
            return _flatten_ids(
                [_encode_text(self._tokenizer, text) for text in texts.to_pylist()]
            )
        words = arrays.split_words(texts)
        distinct_words = words.vocabulary.to_numpy(zero_copy_only=False)
        ids, offsets = _flatten_ids(
            list(map(self._word_ids.__getitem__, distinct_words))
        )
        lengths = np.diff(offsets)[words.codes]
        ordered_ids = ids[arrays.concat_ranges(offsets[words.codes], lengths)]
        return ordered_ids, arrays.sizes_to_offsets(lengths)[words.offsets]


class _WordIdCache(dict[str, bytes]):
    """A bounded cache of token ids by word that encodes words on a cache miss.

    Normalization and pre-tokenization dominate a tokenizer's run time. A plain word needs neither,
    so its lowercased letters are passed directly to the tokenizer's model.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._model = tokenizer.model

    def __missing__(self, word: str) -> bytes:
        if not (plain_match := _PLAIN_WORD.fullmatch(word)):
            ids = _encode_text(self._tokenizer, word)
        elif (letters := plain_match[1].lower()) != word:
            return self[letters] + self[plain_match[2]]
        else:
            byte_level_word = (
                word.encode().decode("latin-1").translate(BYTE_TO_CODE_POINT)
            )
            ids = _pack_ids(
                [token.id for token in self._model.tokenize(byte_level_word)]
            )
        if len(self) < MAX_CACHED_WORDS and len(word) <= _MAX_CACHED_WORD_LENGTH:
            self[word] = ids
        return ids

    def agree_with_tokenizer(self) -> bool:
        """Return whether word-by-word encoding matches the tokenizer's own output.

        Checks every plain letter, punctuation mark and whitespace character.
        """
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        if any(
            len(token.split()) > 1 or _PLAIN_WORD.fullmatch(f"a{token}")
            for token in added_tokens
        ):
            return False
        letters = filter(_PLAIN_WORD.fullmatch, map(chr, range(256)))
        words = [
            *"11!!",
            *(f"a{character * 2}" for character in (*letters, *_PUNCTUATION)),
        ]
        cached_ids = b"".join(self[word] for word in words)
        return all(
            _encode_text(self._tokenizer, sep.join(words)) == cached_ids
            for sep in whitespace
        )


def _encode_text(tokenizer: Tokenizer, text: str) -> bytes:
    return _pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _flatten_ids(encoded: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = arrays.flat_bytes(pa.array(encoded, pa.large_binary()))
    return data.view(TOKEN_ID_DTYPE), offsets // TOKEN_ID_DTYPE.itemsize


@lru_cache(maxsize=1)
def _get_encoder(definition: str) -> Encoder:
    """Return an encoder cached per worker process, so tasks reuse its word cache."""
    return Encoder(definition)
