"""Read and write standard WARC files, for import into an archive and export to other tools."""

from __future__ import annotations

import gzip
import io
import re
from collections.abc import Iterable, Iterator
from hashlib import sha256
from itertools import batched
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, concat, lit

from adwinnow.llm.arrays import prepare_workers
from adwinnow.llm.warc import BLANK_LINE

_GZIP_MAGIC = b"\x1f\x8b"
_SHA256 = re.compile(rb"sha256:([0-9a-f]{64})")
_RECORDS_PER_BATCH = 256
_RECORD_SCHEMA = pa.schema(
    {"head": pa.binary(), "payload": pa.binary(), "digest": pa.string()}
)


def write_warc_files(
    records: DataFrame, path: str, records_per_file: int = 10_000
) -> None:
    """Write records to a new directory as gzipped WARC files."""
    content = concat("head", coalesce("payload", lit(b""))).cast("string")
    writer = records.select(content).write.option("maxRecordsPerFile", records_per_file)
    writer.text(path, compression="gzip", lineSep=BLANK_LINE.decode())


def read_warc_files(spark: SparkSession, path: str) -> DataFrame:
    """Read records from uncompressed or gzipped WARC files.

    Each task holds the raw bytes of one file in memory at a time. A revisit record's digest is null
    unless its header declares a hex SHA-256. A corrupt file fails the job.
    """
    prepare_workers(spark)
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(_parse_files, "head binary, payload binary, digest string")


def _parse_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(
            batch["path"].to_pylist(), batch["content"].to_pylist()
        ):
            stream = io.BytesIO(content)
            records = _parse_records(
                gzip.open(stream) if content.startswith(_GZIP_MAGIC) else stream, path
            )
            for rows in batched(records, _RECORDS_PER_BATCH):
                yield pa.record_batch(list(zip(*rows)), schema=_RECORD_SCHEMA)


def _parse_records(
    stream: BinaryIO, path: str
) -> Iterator[tuple[bytes, bytes | None, str | None]]:
    while header := stream.readline():
        while not header.endswith(BLANK_LINE) and (line := stream.readline()):
            header += line
        fields = dict(re.findall(rb"\r\n([^:\r\n]+):[ \t]*([^\r\n]*)", header.lower()))
        block = stream.read(int(fields.get(b"content-length", 0)))
        if (
            not header.startswith(b"WARC/")
            or stream.read(len(BLANK_LINE)) != BLANK_LINE
        ):
            raise ValueError(f"{path} has a damaged record before byte {stream.tell()}")

        if fields.get(b"warc-type") == b"revisit":
            digest_match = _SHA256.fullmatch(fields.get(b"warc-payload-digest", b""))
            yield header + block, None, digest_match and digest_match[1].decode()
        else:
            if fields.get(b"content-type", b"").startswith(b"application/http"):
                http_header, separator, block = block.partition(BLANK_LINE)
                header += http_header + separator
            yield header, block, sha256(block).hexdigest()
