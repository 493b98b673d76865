import runpy
import zlib
from collections import Counter
from hashlib import sha256

import duckdb
import pytest

import corpus_pipeline
from adwinnow.llm import jobs
from adwinnow.sources.workspace import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_df,
    junk,
    random_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, collect_by_key, values

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


def write_corpus(spark, corpus_dir, rows, labels=()):
    docs_df = with_conflicting_columns(create_df(spark, rows, DOCUMENT_SCHEMA))
    docs_df.write.parquet(f"{corpus_dir}/documents.parquet")
    create_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


@pytest.mark.parametrize(
    "job", ["near_duplicates", "exact_duplicates", "archived_pages"]
)
def test_jobs_match_reference_sql(spark, sample_dir, job):
    result_df = getattr(jobs, job)(spark, sample_dir)
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'"
            )
        expected = connection.sql(jobs.load_reference_sql(job))
        assert result_df.columns == expected.columns
        assert_same_rows(result_df.collect(), expected.fetchall())


def test_quality_scores_are_accurate_on_held_out_documents(spark, sample_dir):
    labels_df = jobs.read_corpus_table(spark, sample_dir, "labels")
    held_out_df = (
        jobs.quality_scores(spark, sample_dir)
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    confusion = Counter(values(held_out_df, "quality", "predicted"))
    assert (
        confusion[1, 1] >= 30 * confusion[1, 0]
        and confusion[0, 0] > 8 * confusion[0, 1]
    )


def test_trusted_ids_exclude_held_out_labels(spark, tmp_path):
    labels = [*((doc_id, 1) for doc_id in range(100)), (100, 0), (101, None)]
    trusted_df = jobs.read_trusted_ids(spark, write_corpus(spark, tmp_path, [], labels))
    assert sorted(values(trusted_df, "doc_id")) == [
        i for i in range(100) if zlib.crc32(b"%d" % i) % 5
    ]


def test_reports_summarise_operator_outputs(spark, tmp_path):
    # The address is synthetic test data.
    rows = [
        (1, "é 10.0.0.1 a@b.example", None),
        (2, f"<{'ab' * 300}>", "s"),
        (3, " a" * 1025, "s"),
    ]
    corpus_dir = write_corpus(spark, tmp_path, rows)
    expected_spans = "email:11:22,ip:2:10"
    pii_by_id = collect_by_key(jobs.personal_data_spans(spark, corpus_dir), "doc_id")
    assert pii_by_id[1][1:] == (
        1,
        1,
        0,
        0,
        sha256(expected_spans.encode()).hexdigest(),
        expected_spans,
    )
    passages_by_id = collect_by_key(jobs.repeated_passages(spark, corpus_dir), "doc_id")
    assert passages_by_id[2][1:] == (602, 600, 1, sha256(b"<>").hexdigest())
    assert collect_by_key(jobs.token_counts(spark, corpus_dir), "doc_id")[3][1:] == (
        2050,
        1025,
        True,
    )


def test_job_runs_from_command_line(spark, tmp_path, monkeypatch):
    corpus_dir = write_corpus(spark, tmp_path, [(1, "A", "s"), (2, "a", "s")])
    monkeypatch.setattr(
        "sys.argv",
        ["", "exact_duplicates", corpus_dir, "--result", f"{corpus_dir}/out"],
    )
    runpy.run_module("adwinnow.llm")
    assert values(spark.read.parquet(f"{corpus_dir}/out"), "keep_id") == [2, 2]


def test_each_pipeline_stage_processes_previous_stage_output(spark, tmp_path):
    rows = [
        *((i, random_text(100 + i % 100, i), "abc"[i % 3]) for i in range(900)),
        *((i, junk(150, i), "a") for i in range(1000, 1200)),
        (2000, random_text(100, 0).replace("k", "K", 1), "a"),
        (2001, f"{random_text(101, 1)} kalo", None),
        *((doc_id, text, None) for doc_id, text in EDGE_CASE_ROWS),
    ]
    corpus_dir = write_corpus(spark, tmp_path, rows, [(i, 1) for i in range(700)])
    docs_df = input_df = jobs.read_corpus_table(spark, corpus_dir)
    ids_by_stage = {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        ids_by_stage[name] = Counter(values(docs_df.filter("doc_id < 9000"), "doc_id"))

    assert ids_by_stage["quality_classifier"] == Counter([*range(900), 2000, 2001])
    assert ids_by_stage["exact_dedup"] == ids_by_stage["quality_classifier"] - Counter(
        [0]
    )
    assert ids_by_stage["near_dedup"] == ids_by_stage["exact_dedup"] - Counter([2001])
    assert {ids_by_stage["source_mixing"][doc_id] for doc_id in range(3, 900, 3)} == {2}
    assert {ids_by_stage["source_mixing"][doc_id] for doc_id in range(2, 900, 3)} == {
        0,
        1,
    }
    assert ids_by_stage["best_fit_packing"] == ids_by_stage["source_mixing"]


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [])).collect() == []
