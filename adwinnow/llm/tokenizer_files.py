"""Read tokenizer files once on the driver and broadcast them to the executors."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark import Broadcast
from pyspark.sql import SparkSession

# A byte-level vocabulary maps these bytes to themselves and the rest to code points from 256 up.
_PRINTABLE = (*range(33, 127), *range(161, 173), *range(174, 256))
_NON_PRINTABLE = [byte for byte in range(256) if byte not in _PRINTABLE]
BYTE_TO_CODE_POINT = [
    byte if byte in _PRINTABLE else 256 + _NON_PRINTABLE.index(byte)
    for byte in range(256)
]


def tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


def broadcast_tokenizer(spark: SparkSession, path: str | Path) -> Broadcast[str]:
    """Broadcast the JSON of a ``tokenizers`` file. Its size is independent of the corpus."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))
