"""Tests for stored tables and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest

from adwinnow.sources.state import BUCKETS_SETTING, StateTable
from adwinnow.sources.stored import MANIFEST_FILE, ConcurrentWriteError, StoredTable
from adwinnow.sources.workspace import materialize, get_checkpoint_dir
from tests.support import session_options, stopping_at, values


def create_key_value_df(spark, values_sql):
    return spark.sql(f"SELECT string(k), int(v) FROM VALUES {values_sql} AS t(k, v)")


def test_interrupted_write_is_not_visible_to_readers(spark, output_dir):
    table = StoredTable(spark, f"{output_dir}/t")
    with stopping_at("t"):
        table.replace(spark.range(5))
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace(spark.range(2))
    with stopping_at("t", write=2):
        table.append(spark.range(7))
    assert StoredTable(spark, table.path).read().count() == 2


def test_table_can_be_overwritten_from_its_own_snapshot(spark, output_dir):
    table = StoredTable(spark, output_dir)
    table.replace(spark.range(3))
    snapshot_df = table.read()
    table.replace(snapshot_df.filter("id > 1"))
    assert (snapshot_df.count(), table.read().count()) == (3, 1)
    assert table.superseded_folders() == [f"{output_dir}/write=1"]


def test_labelled_write_is_idempotent(spark, output_dir):
    for label in ("monday", "monday", "tuesday"):
        StoredTable(spark, output_dir).append(spark.range(1), label)
    assert StoredTable(spark, output_dir).read().count() == 2


def test_partitions_support_overwrite_truncate_and_append(spark, output_dir):
    table = StoredTable(spark, output_dir, partition_by="k")
    table.replace(
        create_key_value_df(spark, "('01', 1), ('1', 2), ('a/b', 3), ('kept', 4)")
    )
    table.append(
        create_key_value_df(spark, "('01', 5), ('1', 6)"), replacing=["01", "a/b"]
    )
    assert sorted(table.read().collect()) == [
        ("01", 5),
        ("1", 2),
        ("1", 6),
        ("kept", 4),
    ]
    table.replace(table.read().filter("false"))
    assert table.read().dtypes == [("k", "string"), ("v", "int")]
    assert table.read().isEmpty()


def test_write_is_rejected_after_concurrent_commit(spark, output_dir):
    table = StoredTable(spark, output_dir)
    concurrent_writer = StoredTable(spark, output_dir)
    original_write = table._write

    def write_with_conflict(df, name):
        written_dirs = original_write(df, name)
        concurrent_writer.append(spark.range(2))
        return written_dirs

    with patch.object(table, "_write", write_with_conflict), pytest.raises(
        ConcurrentWriteError
    ):
        table.replace(spark.range(5))
    assert table.read().count() == 2


def test_manifest_size_and_file_count_stay_constant_across_overwrites(
    spark, output_dir
):
    table = StoredTable(spark, output_dir, partition_by="k")
    manifest_sizes = set()
    for batch_id in range(5):
        table.append(
            create_key_value_df(spark, f"('a', {batch_id})"),
            f"stream/{batch_id}",
            replacing=["a"],
        )
        manifest_sizes.add(Path(output_dir, MANIFEST_FILE).stat().st_size)
    assert len(manifest_sizes) == len(table.read().inputFiles()) == 1


def test_upsert_updates_and_deletes_keys_without_rewriting_other_partitions(
    spark, output_dir
):
    state = StateTable(spark, output_dir, "k")
    batches = ["('a', 1), ('b', 1), ('c', 1)", "('a', 2), ('b', -1)"]
    with session_options(spark, {BUCKETS_SETTING: "1000"}):
        for batch in [*batches, batches[0]]:
            state.upsert(
                create_key_value_df(spark, batch), ["k"], label=batch, keep="v > 0"
            )
    stored_rows = values(state.table.read_numbered(), "k", "v", "write")
    assert sorted(stored_rows) == [("a", 2, 2), ("c", 1, 1)]


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_dir = get_checkpoint_dir(spark).removeprefix("file:")
    assert all(
        checkpoint_dir in file for file in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "k8s://host", "local-cluster[2,1,1024]"])
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    session = SimpleNamespace(sparkContext=context, conf={})
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(session)
    session.conf["spark.checkpoint.dir"] = "hdfs:///shared"
    assert get_checkpoint_dir(session) == "hdfs:///shared"
