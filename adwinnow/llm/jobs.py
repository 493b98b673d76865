"""Jobs that run the corpus operators on full tables with production settings.

Each job takes a SparkSession and a directory containing ``documents.parquet`` (doc_id, text,
source), ``labels.parquet`` (doc_id, quality) and ``pages.parquet`` (page_id, url, html).
"""

from __future__ import annotations

from datetime import UTC, datetime
from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    length,
    sha2,
    size,
    transform,
)

from adwinnow.llm import warc
from adwinnow.llm.exact_dedup import find_duplicates
from adwinnow.llm.mixing import MixConfig, assign_schedules, plan_mix
from adwinnow.llm.near_dedup import find_near_duplicates
from adwinnow.llm.packing import pack_pieces
from adwinnow.llm.personal_data import PII_PATTERNS, find_personal_data
from adwinnow.llm.quality_classifier import fit_quality_classifier
from adwinnow.llm.quality_rules import evaluate_documents
from adwinnow.llm.similarity import SimilarityConfig
from adwinnow.llm.substring_dedup import remove_repeated_substrings
from adwinnow.llm.token_counts import count_tokens
from adwinnow.llm.tokenizer_files import tokenizer_path
from adwinnow.llm.tokenizing import tokenize_documents
from adwinnow.operators.joins import build_key_set
from adwinnow.sources.workspace import new_temp_path

MIN_QUALITY_SCORE = 0.3

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024

PACKING_TOKENIZER = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT_ID = 1

# Weight schedules averaging 5, 2 and 1. The mix starts more balanced and shifts toward the
# highest-weighted sources by the end of training.
CURRICULUM = ((4.0, 6.0), (2.5, 1.5), (1.5, 0.5))

# WARC records require a capture time, but the pages table has none.
UNKNOWN_CAPTURE_TIME = datetime(1970, 1, 1, tzinfo=UTC)


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_reference_sql(job: str) -> str:
    """Load the job's equivalent DuckDB query from ``<job>.sql`` in this package."""
    return (
        resources.files(__package__).joinpath(f"{job}.sql").read_text(encoding="utf-8")
    )


def is_held_out() -> Column:
    """Flag documents in the 20% holdout set, whose labels must not be used for training."""
    return (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)


def read_trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the IDs of documents labelled high quality, excluding the holdout set."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter((col("quality") == 1) & ~is_held_out()).select("doc_id")


def build_training_mix(docs: DataFrame) -> MixConfig:
    """Configure a ``CURRICULUM`` mix of 1.5x the corpus size, capped at two epochs per source."""
    return MixConfig(assign_schedules(docs, CURRICULUM), budget=1.5, max_epochs=2)


def build_sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece's position in the packed sequences and its token ID checksum."""
    tokenizer = tokenizer_path(PACKING_TOKENIZER, tokenizer_dir)
    pieces = tokenize_documents(docs, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID)
    return pack_pieces(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of documents sharing 85 percent of their three-word shingles."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir), SimilarityConfig(words=3, percent=85)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document statistics for removing repeated substrings of at least 400 bytes."""
    removed_bytes = col("n_bytes") - length("remaining")
    return remove_repeated_substrings(
        read_corpus_table(spark, data_dir), min_bytes=400
    ).select(
        "doc_id",
        "n_bytes",
        removed_bytes.alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("remaining", 256).alias("kept_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words the training mix samples from each document, and at which steps."""
    docs = read_corpus_table(spark, data_dir)
    sampled_words = (col("size") * size("steps")).alias("taken")
    plan = plan_mix(docs, build_training_mix(docs))
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        sampled_words,
        "source",
        "positions",
        "steps",
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed ``TOKEN_LIMIT``."""
    tokenizer = tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    counts = count_tokens(read_corpus_table(spark, data_dir), tokenizer)
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents with a classifier trained on high-quality examples and the raw corpus."""
    docs = read_corpus_table(spark, data_dir)
    score = fit_quality_classifier(docs, read_trusted_ids(spark, data_dir)).score()
    scored = docs.select(
        "doc_id", is_held_out().alias("held_out"), score.alias("score")
    )
    return scored.withColumn(
        "predicted", (col("score") >= MIN_QUALITY_SCORE).cast("int")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's exact-duplicate group, marking the largest ID as the one to keep."""
    return find_duplicates(read_corpus_table(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and check them against high-quality examples."""
    docs = read_corpus_table(spark, data_dir)
    trusted_ids = build_key_set(read_trusted_ids(spark, data_dir), ["doc_id"])
    return evaluate_documents(docs, docs.join(trusted_ids, "doc_id", "left_semi"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's PII spans as comma-separated ``kind:start:end`` entries.

    The counts and ``base_sha256`` cover only the seed spans detected by the fixed rules.
    """

    def format_spans(spans: Column) -> Column:
        keys = ("kind", "start", "end")
        formatted = transform(
            spans, lambda span: concat_ws(":", *(span[key] for key in keys))
        )
        return array_join(formatted, ",")

    def count_seed_spans(kind: str) -> Column:
        return size(F.filter(seed_spans, lambda span: span["kind"] == kind)).cast(
            "long"
        )

    seed_spans = F.filter("spans", lambda span: span["is_seed"])
    return find_personal_data(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(count_seed_spans(kind).alias(f"n_{kind}") for kind in PII_PATTERNS),
        sha2(format_spans(seed_spans), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def archived_pages(
    spark: SparkSession,
    data_dir: str,
    archive_dir: str | None = None,
    captured_at: datetime = UNKNOWN_CAPTURE_TIME,
) -> DataFrame:
    """Write the pages to a WARC archive, then read it back and list its records."""
    archive_dir = archive_dir or new_temp_path(spark, "archive")
    pages = read_corpus_table(spark, data_dir, "pages")
    warc.write_archive(warc.build_page_records(pages, captured_at), archive_dir)

    records = warc.read_archive(spark, archive_dir)
    header = col("header")
    return records.withColumn(
        "header", warc.extract_warc_header(warc.serialize_record())
    ).select(
        warc.field(header, warc.PAGE_FIELD).cast("long").alias("page_id"),
        length("content").cast("long").alias("payload_bytes"),
        sha2("content", 256).alias("payload_digest"),
        warc.field(header, "WARC-Type").alias("record_type"),
        warc.field(header, warc.REFERRED_PAGE_FIELD).cast("long").alias("refers_to"),
    )


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of ``SEQUENCE_TOKENS`` tokens using best-fit bin packing."""
    return build_sequence_layout(read_corpus_table(spark, data_dir), tokenizer_dir)


JOBS = (
    near_duplicates,
    repeated_passages,
    source_mix,
    token_counts,
    quality_scores,
    exact_duplicates,
    quality_verdicts,
    personal_data_spans,
    archived_pages,
    packed_sequences,
)
