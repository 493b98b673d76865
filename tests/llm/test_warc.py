import gzip
from datetime import UTC, datetime
from hashlib import sha256

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col, lit

from adwinnow.llm import jobs, warc
from adwinnow.llm.warc_files import read_warc_files, write_warc_files
from tests.llm.corpus import to_multiset, create_df, with_conflicting_columns
from tests.support import large_scale_plans

SCHEMA = "page_id long, url string, html string"
CAPTURED_AT = datetime(2025, 3, 1, 12, tzinfo=UTC)
LARGE = "é" * 50
SMALL = "x" * 99
TRICKY = "\r\n\r\nWARC/1.1\r\nWARC-Type: revisit\r\n\r\n"
PAGES = [
    *(
        (page_id, f"http://a.example/{page_id}", LARGE)
        for page_id in (7, 3, 3, 9, None)
    ),
    *((page_id, "http://b.example/", SMALL) for page_id in (10, 11)),
    (12, None, None),
    (13, "", ""),
    (14, "http://c.example/ä b\r\nWARC-Page-ID: 0", TRICKY),
    (15, "http://d.example/", "<p>long</p>" * 300_000),
]


def build_warc_records(spark, pages=PAGES):
    return warc.build_page_records(create_df(spark, pages, SCHEMA), CAPTURED_AT)


def test_large_payloads_are_deduplicated_to_lowest_page_id(spark, tmp_path):
    with_conflicting_columns(create_df(spark, PAGES, SCHEMA)).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    expected = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        type_and_ref = (
            ("revisit", 3) if html == LARGE and page_id != 3 else ("response", None)
        )
        expected.append(
            (page_id, len(payload), sha256(payload).hexdigest(), *type_and_ref)
        )
    with large_scale_plans(spark):
        actual = jobs.archived_pages(
            spark, str(tmp_path), f"{tmp_path}/archive"
        ).collect()
    assert to_multiset(actual) == to_multiset(expected)
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 5


def test_records_round_trip_through_archive_and_warc_files(spark, tmp_path):
    records = build_warc_records(spark)
    warc.write_archive(records, f"{tmp_path}/archive")
    write_warc_files(
        warc.read_archive(spark, f"{tmp_path}/archive"), f"{tmp_path}/files"
    )
    assert to_multiset(
        read_warc_files(spark, f"{tmp_path}/files").collect()
    ) == to_multiset(records.collect())


def test_revisit_references_response_record_id(spark):
    header = warc.extract_warc_header(col("head"))
    fields = ("WARC-Type", "WARC-Record-ID", "WARC-Refers-To", "WARC-Date")
    df = build_warc_records(spark, PAGES[:2]).select(
        *(warc.field(header, name) for name in fields)
    )
    response, revisit = sorted(df.collect())
    assert revisit[2] == response[1] != revisit[1]
    assert response[2:] == (None, "2025-03-01T12:00:00Z")


def test_external_records_preserve_exact_headers(spark, tmp_path):
    header = (
        b"WARC/1.0\r\nwarc-type:  resource\r\nX-Note: %d\r\ncontent-length: 3\r\n\r\n"
    )
    originals = [header % i + b"\xff\0\xfe\r\n\r\n" for i in range(3)]
    (tmp_path / "in.warc.gz").write_bytes(b"".join(map(gzip.compress, originals)))
    warc.write_archive(
        read_warc_files(spark, f"{tmp_path}/in.warc.gz"), f"{tmp_path}/archive"
    )
    restored = warc.read_archive(spark, f"{tmp_path}/archive").select(
        warc.serialize_record()
    )
    assert sorted(row[0] for row in restored.collect()) == originals
    assert spark.read.parquet(f"{tmp_path}/archive/payloads").count() == 1


def test_digests_are_verified(spark, tmp_path):
    # Deliberately corrupted for the test: the digest matches neither payload.
    corrupted = build_warc_records(spark, [(1, "", "one"), (2, "", "two")]).withColumn(
        "digest", lit("00")
    )
    with pytest.raises(
        PySparkException, match="different payloads share the digest 00"
    ):
        warc.write_archive(corrupted, f"{tmp_path}/clash")
    warc.write_archive(
        corrupted.filter(col("payload") == b"one"), f"{tmp_path}/damaged"
    )
    with pytest.raises(PySparkException, match="does not match the digest 00"):
        warc.read_archive(spark, f"{tmp_path}/damaged").collect()


def test_truncated_file_is_rejected(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(b"WARC/1.1\r\nContent-Length: 9\r\n\r\nshort")
    with pytest.raises(PySparkException, match="damaged record"):
        read_warc_files(spark, str(tmp_path)).collect()


def test_empty_input_produces_empty_archive(spark, tmp_path):
    warc.write_archive(build_warc_records(spark, []), f"{tmp_path}/archive")
    assert warc.read_archive(spark, f"{tmp_path}/archive").collect() == []
