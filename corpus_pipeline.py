"""Pipeline that transforms raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the previous stage's full output. All but
the last preserve their input columns, whatever their names. Null text is treated as empty, each
stage defines its own tie-breaking, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from adwinnow.cli import run_job_cli
from adwinnow.llm import jobs
from adwinnow.llm.exact_dedup import drop_exact_duplicates
from adwinnow.llm.mixing import mix_documents
from adwinnow.llm.near_dedup import drop_near_duplicates
from adwinnow.llm.quality_classifier import fit_quality_classifier
from adwinnow.llm.similarity import SimilarityConfig
from adwinnow.sources.workspace import materialize


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a quality classifier on ``docs`` with labels from ``sf_dir``; drop low-scoring rows."""
    classifier = fit_quality_classifier(docs, jobs.read_trusted_ids(spark, sf_dir))
    return docs.filter(classifier.score() >= jobs.MIN_QUALITY_SCORE)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case, and keep one row with the largest ID per group."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row with the smallest ID per connected component (80% 5-word shingle similarity)."""
    return drop_near_duplicates(docs, SimilarityConfig(words=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return documents in training order, each sampled zero to two times by the mixture weights."""
    return mix_documents(docs, jobs.build_training_mix(docs))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. A row sampled twice is packed twice."""
    return jobs.build_sequence_layout(docs)


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = jobs.read_corpus_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    run_job_cli({"run": run}, "corpus_pipeline")
