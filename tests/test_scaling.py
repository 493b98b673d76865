"""Tests for query plan scalability: scan pruning, partial aggregation and skew handling."""

import re
from itertools import accumulate
from pathlib import Path
from random import Random

import pytest
from pyspark.sql.functions import col, desc, expr, lit

from adwinnow.operators import joins
from adwinnow.operators.joins import (
    join_lookup_by_group,
    join_lookup,
    build_key_set,
    prefilter_by_keys,
    split_by_bloom_filter,
)
from adwinnow.operators.ordering import with_running_sums
from adwinnow.plans.catalog import jobs
from tests.support import assert_same_rows, large_scale_plans, session_options, values


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def sixteen_tasks(spark):
    with large_scale_plans(spark), session_options(
        spark, {"spark.sql.shuffle.partitions": "16"}
    ):
        yield


def get_max_partition_fraction(df) -> float:
    partition_sizes = df.rdd.glom().map(len).collect()
    return max(partition_sizes) / sum(partition_sizes)


def test_winner_plan_reads_six_columns_and_aggregates_before_first_shuffle(
    spark, sample_dir, plan_of
):
    plan = plan_of(jobs()["highest_winner_level"](spark, sample_dir))
    (read_schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert read_schema.count(":") == 6
    operators = re.findall(
        r"^\(\d+\) (Exchange|HashAggregate|Window)", plan, re.MULTILINE
    )
    assert operators == [
        "HashAggregate",
        "Exchange",
        "HashAggregate",
        "Exchange",
        "Window",
    ]


def test_account_filter_is_pushed_down_to_scan(spark, sample_dir, plan_of):
    plan = plan_of(jobs()["backfill_missing_days"](spark, sample_dir))
    assert all(
        "In(account_id" in filters
        for filters in re.findall(r"PushedFilters: (.*)", plan)
    )
    assert "action_values" not in plan
    assert plan.count("ReadSchema") == 2


def test_ad_profile_aggregates_daily_rows_before_sorting(spark, sample_dir, plan_of):
    plan = plan_of(jobs()["ad_profile"](spark, sample_dir))
    operators = re.findall(
        r"^\(\d+\) (Exchange|\w*Aggregate|Sort)$", plan, re.MULTILINE
    )
    assert operators[:4] == ["HashAggregate", "Exchange", "HashAggregate", "Sort"]


@pytest.mark.parametrize(
    "name", ["build_ad_fact", "build_performance_daily", "failover_raw_layer"]
)
def test_file_count_depends_on_month_partition_size_not_task_count(
    spark, sample_dir, name
):
    def get_avg_files_per_month(target_size):
        options = {
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": target_size,
        }
        with session_options(spark, options):
            files = jobs()[name](spark, sample_dir).inputFiles()
        return len(files) / len({Path(file).parent for file in files})

    assert get_avg_files_per_month("64m") == 1 < get_avg_files_per_month("8k")


@pytest.mark.parametrize(
    "name",
    [
        "conform_raw_extract",
        "creative_urls",
        "ad_rename_history",
        "top_ads_per_campaign",
    ],
)
def test_window_group_limit_runs_before_shuffle_without_python_udfs(
    spark, sample_dir, plan_of, name
):
    plan = plan_of(jobs()[name](spark, sample_dir))
    assert re.search(r"row_number\(\), \d+, Partial", plan)
    assert not re.search("Python|CartesianProduct|NestedLoop", plan)


@pytest.mark.usefixtures("sixteen_tasks")
@pytest.mark.parametrize("hot_key", ["'hot'", "NULL"])
@pytest.mark.parametrize(
    "hot_value", ["id", "0"], ids=["distinct rows", "exact copies"]
)
def test_lookup_join_distributes_hot_key_across_partitions(spark, hot_key, hot_value):
    skewed_df = spark.range(6000, numPartitions=64).selectExpr(
        f"if(id % 2 = 0, {hot_key}, string(id)) AS key",
        f"if(id % 2 = 0, {hot_value}, id) AS value",
    )
    lookup_df = spark.sql(
        "SELECT * FROM VALUES ('hot', 1), (NULL, 2), ('7', 3) AS t(key, found)"
    )
    joined_df = join_lookup(skewed_df, lookup_df, ["key"], ["value"], match_nulls=True)
    lookup_map = dict(lookup_df.collect())
    assert_same_rows(
        joined_df.collect(),
        [(*row, lookup_map.get(row.key)) for row in skewed_df.collect()],
    )
    assert get_max_partition_fraction(joined_df) < 0.15


@pytest.mark.usefixtures("sixteen_tasks")
@pytest.mark.parametrize("hot_key", ["'hot'", "NULL"])
def test_grouped_join_distributes_hot_key_with_one_group_per_partition(spark, hot_key):
    skewed_df = spark.range(12_000, numPartitions=4).selectExpr(
        f"if(id % 2 = 0, {hot_key}, string(id)) AS key", "id AS value"
    )
    lookup_df = spark.sql(
        "SELECT * FROM VALUES ('hot', 1), (NULL, 2), ('7', 3) AS t(key, found)"
    )
    with session_options(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "200k"}
    ):
        joined_df = join_lookup_by_group(
            skewed_df, lookup_df, "key", expr("int(value % 3)"), ["value"]
        )
    lookup_map = dict(lookup_df.collect())
    partitions = joined_df.rdd.glom().collect()
    assert_same_rows(
        sum(partitions, []),
        [(*row, lookup_map.get(row.key)) for row in skewed_df.collect()],
    )
    assert all(
        len({row.value % 3 for row in partition}) == 1 and len(partition) < 1500
        for partition in partitions
    )


def test_keys_are_broadcast_only_within_size_limit(spark, plan_of, monkeypatch):
    df = spark.range(100)
    with session_options(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert "Broadcast" in plan_of(
            df.join(build_key_set(df, ["id"]), "id", "left_anti")
        )
        monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 1000)
        assert "Broadcast" not in plan_of(
            df.join(build_key_set(df, ["id"]), "id", "left_anti")
        )
        assert prefilter_by_keys(df, spark.range(3), "id").count() == 3
    assert prefilter_by_keys(df, spark.range(3), "id").count() == 3


@pytest.mark.parametrize(
    ("words", "most_let_through"), [(1, 10_000), (100, 1_700), (10**6, 1_000)]
)
def test_bloom_filter_has_no_false_negatives_or_lost_rows(
    spark, monkeypatch, words, most_let_through
):
    monkeypatch.setattr(joins, "FILTER_WORDS", words)
    df = spark.range(10_000).selectExpr("nullif(id, 0) AS id")
    keys_df = df.filter("coalesce(id, 0) % 10 = 0").selectExpr("int(id)")
    candidate_ids, unmatched_ids = (
        values(split_df, "id") for split_df in split_by_bloom_filter(df, keys_df, "id")
    )
    assert (
        set(values(keys_df, "id")) <= set(candidate_ids)
        and len(candidate_ids) <= most_let_through
    )
    assert (
        len(candidate_ids + unmatched_ids)
        == len({*candidate_ids, *unmatched_ids})
        == 10_000
    )


@pytest.mark.usefixtures("sixteen_tasks")
def test_global_ranking_with_many_ties_is_balanced_across_partitions(spark):
    rng = Random(0)
    scores = [(number, rng.choice([0, 0, 0, -5, 7])) for number in range(3000)]
    df = spark.createDataFrame(scores, "number int, score int")
    sum_exprs = {"rank": lit(1), "so_far": col("score")}
    ranked_df = with_running_sums(
        df, [], [desc("score"), "number"], sum_exprs, totals=True
    )

    numbers, sorted_scores = zip(*sorted(scores, key=lambda row: -row[1]))
    expected = zip(
        numbers, range(1, 3001), accumulate(sorted_scores), [sum(sorted_scores)] * 3000
    )
    assert_same_rows(
        values(ranked_df, "number", "rank", "so_far", "final_so_far"), expected
    )
    assert get_max_partition_fraction(ranked_df) < 0.1
