"""Build WARC records and store them in an archive with deduplicated payloads.

A record is a row of ``head`` (its exact WARC and HTTP header bytes), ``payload`` (null for revisit
records) and ``digest`` (the SHA-256 of the payload it contains or references).
An archive consists of two Parquet tables::

    <archive>/headers     head, digest, is_revisit     one row per record
    <archive>/payloads    digest, payload              one row per distinct payload

Joining them reconstructs every record byte for byte.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    format_string,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    raise_error,
    regexp_extract_all,
    regexp_replace,
    sha1,
    sha2,
    split,
    struct,
    substring_index,
    transform,
    when,
)

from adwinnow.operators.joins import join_lookup, build_key_set
from adwinnow.sources.workspace import materialize

MIN_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_FIELD = "WARC-Page-ID"
REFERRED_PAGE_FIELD = "WARC-Refers-To-Page-ID"
BLANK_LINE = b"\r\n\r\n"

_HEADERS_SCHEMA = "head binary, digest string, is_revisit boolean"
_PAYLOADS_SCHEMA = "digest string, payload binary"


def build_page_records(
    pages: DataFrame, captured_at: datetime, min_revisit_bytes: int = MIN_REVISIT_BYTES
) -> DataFrame:
    """Build one record per ``(page_id, url, html)`` row, with the UTF-8 HTML as its payload.

    Among identical payloads of at least ``min_revisit_bytes``, the smallest ``page_id`` (nulls last)
    becomes the response record and the others become revisit records. Null HTML is treated as empty,
    a null URL becomes ``about:blank``, and duplicate rows produce duplicate records.
    """
    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.select(
        "page_id",
        _escaped_uri().alias("uri"),
        payload.alias("payload"),
        _sha256(payload).alias("digest"),
    )
    sort_key = struct(isnull("page_id").alias("is_unnamed"), "page_id", "uri")
    originals = materialize(
        captures.filter(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.min(sort_key).alias("original"), count("*").alias("captures"))
        .filter("captures > 1")
        .drop("captures")
    )
    is_revisit = expr("original IS NOT NULL AND NOT page_id <=> original.page_id")
    return join_lookup(captures, originals, ["digest"], spread_by=["page_id"]).select(
        _build_record_headers(is_revisit, captured_at).cast("binary").alias("head"),
        when(~is_revisit, col("payload")).alias("payload"),
        "digest",
    )


def write_archive(records: DataFrame, path: str) -> None:
    """Write records to a new archive. Fails if different payloads share a digest."""
    headers = records.select("head", "digest", isnull("payload").alias("is_revisit"))
    headers.write.parquet(f"{path}/headers", compression="zstd")

    headers_by_digest = (
        _read_headers(records.sparkSession, path)
        .filter("NOT is_revisit")
        .groupBy("digest")
    )
    duplicate_digests = build_key_set(
        headers_by_digest.count().filter("count > 1"), ["digest"]
    )
    payloads = records.filter("payload IS NOT NULL").select("digest", "payload")
    payloads_match = F.min("payload") == F.max("payload")
    deduplicated = (
        payloads.join(duplicate_digests, "digest", "left_semi")
        .groupBy("digest")
        .agg(
            _value_or_raise(
                F.min("payload"), payloads_match, "different payloads share"
            ).alias("payload")
        )
    )
    distinct_payloads = payloads.join(
        duplicate_digests, "digest", "left_anti"
    ).unionByName(deduplicated)
    distinct_payloads.write.parquet(f"{path}/payloads", compression="zstd")


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Read an archive's records, adding the payload each contains or references as ``content``.

    Fails if a non-revisit record's payload is missing or any payload does not match its digest.
    ``content`` is null if a revisit record references a payload outside the archive.
    """
    stored_payloads = spark.read.schema(_PAYLOADS_SCHEMA).parquet(f"{path}/payloads")
    digest_matches = _sha256(col("payload")) == col("digest")
    content = _value_or_raise(
        col("payload"), digest_matches, "the stored payload does not match"
    )
    payloads = stored_payloads.select("digest", content.alias("content"))
    required_payload = _value_or_raise(
        col("content"), isnotnull("content"), "no payload is stored for"
    )
    return join_lookup(
        _read_headers(spark, path), payloads, ["digest"], spread_by=["head"]
    ).select(
        "head",
        when(~col("is_revisit"), required_payload).alias("payload"),
        "digest",
        "content",
    )


def serialize_record() -> Column:
    """Serialize a record in the WARC file format."""
    return concat("head", coalesce("payload", lit(b"")), lit(BLANK_LINE))


def extract_warc_header(record: Column) -> Column:
    """Extract the WARC header from a record's bytes as text, for use with ``field``."""
    return substring_index(record.cast("string"), BLANK_LINE.decode(), 1)


def field(header: Column, name: str) -> Column:
    """Return the value of the named header field, or null if it is absent."""
    return get(regexp_extract_all(header, lit(rf"(?i)\r\n{name}:[ \t]*([^\r\n]*)")), 0)


def _read_headers(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_HEADERS_SCHEMA).parquet(f"{path}/headers")


def _sha256(payload: Column) -> Column:
    return sha2(payload, 256)


def _value_or_raise(value: Column, condition: Column, error_prefix: str) -> Column:
    message = concat(lit(f"{error_prefix} the digest "), "digest")
    return when(condition, value).otherwise(raise_error(message))


def _escaped_uri() -> Column:
    """Percent-encode spaces and control characters in the URL so it cannot corrupt the header."""
    unsafe = r"[\x00-\x20\x7F]"
    parts = transform(
        split(coalesce("url", lit("about:blank")), rf"(?={unsafe})|(?<={unsafe})"),
        lambda part: when(
            part.rlike(unsafe), format_string("%%%02X", F.ascii(part))
        ).otherwise(part),
    )
    return array_join(parts, "")


def _record_id(page_id_col: str, uri_col: str) -> Column:
    """Build a name-based UUID, so a revisit record can derive the id of the record it references."""
    name_hash = sha1(concat_ws(" ", col(page_id_col).cast("string"), uri_col, "digest"))
    uuid_pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12}).*"
    return regexp_replace(name_hash, uuid_pattern, "<urn:uuid:$1-$2-5$3-8$4-$5>")


def _build_record_headers(is_revisit: Column, captured_at: datetime) -> Column:
    date = lit(f"{captured_at.astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}")
    payload_size = length("payload")
    http_fields = {
        "Content-Type": lit("text/html; charset=utf-8"),
        "Content-Length": payload_size,
    }
    http_header = _format_header("HTTP/1.1 200 OK", http_fields)
    revisit_fields = {
        "WARC-Profile": lit(REVISIT_PROFILE),
        "WARC-Refers-To": _record_id("original.page_id", "original.uri"),
        "WARC-Refers-To-Target-URI": col("original.uri"),
        "WARC-Refers-To-Date": date,
        REFERRED_PAGE_FIELD: col("original.page_id"),
    }
    warc_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": _record_id("page_id", "uri"),
        "WARC-Date": date,
        "WARC-Target-URI": col("uri"),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        PAGE_FIELD: col("page_id"),
        **{name: when(is_revisit, value) for name, value in revisit_fields.items()},
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_header)
        + when(is_revisit, 0).otherwise(payload_size),
    }
    return concat(_format_header("WARC/1.1", warc_fields), http_header)


def _format_header(first_line: str, fields: dict[str, Column]) -> Column:
    """Format a header block terminated by a blank line, omitting null fields."""
    lines = [
        concat(lit(f"{name}: "), value.cast("string")) for name, value in fields.items()
    ]
    return concat(concat_ws("\r\n", lit(first_line), *lines), lit(BLANK_LINE.decode()))
