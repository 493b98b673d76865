"""Count the tokens of a byte-level BPE tokenizer with transducers, without producing any."""

from __future__ import annotations

import json
import re
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8, octet_length

from adwinnow.llm import arrays
from adwinnow.llm.texts import text_or_empty
from adwinnow.llm.tokenizer_files import BYTE_TO_CODE_POINT, broadcast_tokenizer
from adwinnow.llm.transducers import BOUNDARY_BYTE, BpeTokenCounter, WordSplitter


def count_tokens(docs: DataFrame, tokenizer_file: str | Path) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for every row, including duplicates.

    Counts match the ``tokenizers`` library without added tokens, truncation or padding. A special
    token that appears literally in a text counts as one token. Null and empty texts have no tokens,
    and invalid UTF-8 bytes are tokenized as replacement characters.
    """
    definition = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    _check_supported(json.loads(definition.value))
    token_count = arrays.map_texts(
        lambda texts: _get_token_counter(definition.value).count(texts),
        make_valid_utf8(text_or_empty()).cast("binary"),
        "long",
    )
    byte_count = octet_length(text_or_empty()).cast("long")
    return docs.select(
        "doc_id", byte_count.alias("n_bytes"), token_count.alias("n_tokens")
    )


class TokenCounter:
    """Counts tokens using the word-splitting and BPE transducers for a JSON tokenizer definition."""

    def __init__(self, definition: str) -> None:
        spec = json.loads(definition)
        code_point_to_byte = {
            code: byte for byte, code in enumerate(BYTE_TO_CODE_POINT)
        }
        merges = spec["model"]["merges"]
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in merges)
        self._merges = BpeTokenCounter(
            tuple(part.translate(code_point_to_byte).encode("latin-1") for part in pair)
            for pair in pairs
        )
        self._splitter = WordSplitter()
        added_tokens = sorted(
            (token["content"].encode() for token in spec["added_tokens"]), key=len
        )
        self._special = re.compile(
            b"|".join(map(re.escape, reversed(added_tokens))) or BOUNDARY_BYTE
        )

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text.

        Special tokens and the end of each text are marked with ``BOUNDARY_BYTE``, which counts as
        one token. The end marker is subtracted from the result.
        """
        delimited = [
            self._special.sub(BOUNDARY_BYTE, text) + BOUNDARY_BYTE
            for text in texts.to_pylist()
        ]
        data = b"".join(delimited)
        offsets = self._splitter.word_offsets(data)
        words = arrays.as_binary(
            np.frombuffer(data, np.uint8), offsets
        ).dictionary_encode()
        counts = self._merges.count(*arrays.flat_bytes(words.dictionary))
        text_starts = np.searchsorted(
            offsets, arrays.sizes_to_offsets([len(text) for text in delimited])[:-1]
        )
        return pa.array(
            np.add.reduceat(counts[words.indices.to_numpy()], text_starts) - 1
        )


@lru_cache(maxsize=1)
def _get_token_counter(definition: str) -> TokenCounter:
    """Return a counter cached per worker process, so tasks reuse its compiled transitions."""
    return TokenCounter(definition)


def _check_supported(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("single_word", "lstrip", "rstrip")
    if (
        spec["normalizer"]
        or (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or any(model.get(option) for option in unsupported_options)
        or any(
            token[flag] for token in spec["added_tokens"] for flag in unsupported_flags
        )
    ):
        raise ValueError("only plain byte-level BPE tokenizers can be compiled")
