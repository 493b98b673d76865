"""Tests for estimates and models against exact results, brute force or held-out outcomes."""

import math
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql.functions import col, datediff, expr, when

from adwinnow import DEFAULTS
from adwinnow.models import effects, segments, variants
from adwinnow.plans.inputs import read_import
from adwinnow.plans.planning import jobs
from adwinnow.plans.reports.jobs import approx_active_ads, approx_kpi_percentiles
from adwinnow.sources.tables import read_table
from adwinnow.sources.warehouse import Warehouse
from tests.support import connect_duckdb, collect_by_key, large_scale_plans, values
from tests.tables import ad_day


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def with_revenue_tripled(spark, data_dir, condition, tmp_dir):
    """Copy ad_daily with revenue tripled on matching rows, to test a model for data leakage."""
    column = "action_values_omni_purchase"
    revenue = (
        when(condition, col(column) * 3).otherwise(col(column)).cast("decimal(18,6)")
    )
    read_table(spark, data_dir, "ad_daily").withColumn(column, revenue).write.parquet(
        f"{tmp_dir}/x"
    )
    return {"ad_daily": f"{tmp_dir}/x"}


def area_under_roc(scores, labels):
    scores = np.array(scores, float)
    labels = np.array(labels)
    return (np.sign(scores[labels][:, None] - scores[~labels]).mean() + 1) / 2


def test_approx_active_counts_are_within_tolerance(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """SELECT account_id, date_trunc('month', date)::DATE AS month, count(*),
                  count(DISTINCT nullif(ad_id, '')), count(DISTINCT nullif(ad_name, ''))
           FROM ad_daily WHERE date IS NOT NULL AND spend > 0 GROUP BY CUBE (account_id, month)"""
    )
    estimates = collect_by_key(
        approx_active_ads(spark, data_dir), "account_id", "month_start"
    )
    for account_id, month, row_count, *distinct_counts in exact.fetchall():
        row = estimates.pop((account_id, month))
        assert row.row_count == row_count
        assert [row.active_ads, row.active_names] == pytest.approx(
            distinct_counts, rel=0.05, abs=2
        )
    assert not estimates


def test_approx_percentiles_are_within_rank_tolerance(spark, data_dir):
    exact = connect_duckdb(data_dir).sql(
        """SELECT account_id, month, metric, list(value ORDER BY value)
           FROM (SELECT account_id, date_trunc('month', date)::DATE AS month,
                        spend::DOUBLE AS spend,
                        if(impressions > 0, clicks / impressions, NULL) AS ctr,
                        if(clicks > 0, spend / clicks, NULL) AS cpc,
                        if(spend > 0, action_values_omni_purchase / spend, NULL) AS roas
                 FROM ad_daily WHERE date IS NOT NULL)
           UNPIVOT (value FOR metric IN (spend, ctr, cpc, roas)) GROUP BY ALL"""
    )
    percentiles_df = approx_kpi_percentiles(spark, data_dir)
    estimates = collect_by_key(percentiles_df, "account_id", "month_start", "metric")
    for *key, sorted_values in exact.fetchall():
        row = estimates.pop(tuple(key))
        n = len(sorted_values)
        assert row.observations == n
        for quantile, estimate in zip((0.25, 0.5, 0.9, 0.99), row[4:]):
            lower_bound = sorted_values[max(math.floor((quantile - 0.005) * n), 1) - 1]
            upper_bound = sorted_values[
                min(math.ceil((quantile + 0.005) * n) + 1, n) - 1
            ]
            assert lower_bound - 1e-9 <= estimate <= upper_bound + 1e-9
    assert not estimates


def assert_near_sampled_probabilities(rows, draws, tolerance):
    rng = np.random.default_rng(0)
    briefs = defaultdict(list)
    for row in rows:
        briefs[row.brief_number].append(
            (row.variants, row.clicks, row.purchases, row.p_best)
        )
    assert briefs
    for variant_stats in briefs.values():
        variant_counts, clicks, purchases, p_best = np.array(variant_stats).T
        rates = rng.beta(
            1 + purchases, 1 + clicks - purchases, (draws, len(variant_stats))
        )
        sampled_p_best = (
            np.bincount(rates.argmax(axis=1), minlength=len(variant_stats)) / draws
        )
        assert set(variant_counts) == {len(variant_stats)} and len(variant_stats) > 1
        assert p_best == pytest.approx(sampled_p_best, abs=tolerance)
        assert p_best.sum() == pytest.approx(1, abs=1e-3)


def test_win_probabilities_match_monte_carlo_estimates(spark, sample_dir):
    rows = jobs.variant_win_probability(spark, sample_dir).collect()
    assert_near_sampled_probabilities(rows, draws=60_000, tolerance=0.01)


def test_win_probabilities_handle_extreme_counts_and_chunked_briefs(spark, tables):
    briefs = {
        "wide and narrow": [(1, 0), (10**9, 3 * 10**8), (10**9, 3 * 10**8 + 15_000)],
        "all buy": [(1, 1), (5, 5), (2000, 2000), (3000, 2999)],
        "none buys": [(10**7, 0), (3 * 10**7, 0), (10**8, 2)],
        "crowd": [(40, 0)] * 150 + [(10**5, 12_500), (30, 3)],
        "alone": [(10, 1), (0, 0), (5, 6), (5, -1)],
    }
    rows = [
        ad_day(f"{brief}_{index}", None, clicks=clicks, purchases=purchases)
        for brief, variant_stats in briefs.items()
        for index, (clicks, purchases) in enumerate(variant_stats)
    ]
    import_df = read_import(spark, tables(ad_daily=rows))
    with large_scale_plans(spark):
        actual = variants.compute_win_probabilities(
            import_df, DEFAULTS, chunk_size=3
        ).collect()
    assert {row.brief_number for row in actual} == set(briefs) - {"alone"}
    assert_near_sampled_probabilities(actual, draws=150_000, tolerance=0.005)


def test_winner_prediction_meets_baselines_without_leakage(
    spark, sample_dir, output_dir, tmp_path
):
    scored = collect_by_key(
        jobs.predict_winners(spark, sample_dir, output_dir=output_dir), "ad_name"
    )
    assert min(row.launch_date for row in scored.values()) >= date(2025, 9, 1)
    assert all(
        row.evaluated == (row.launch_date <= date(2025, 10, 31))
        for row in scored.values()
    )
    held_out = [row for row in scored.values() if row.evaluated]
    labels = [row.won for row in held_out]
    auc = area_under_roc([row.win_probability for row in held_out], labels)
    assert auc >= area_under_roc([row.early_revenue for row in held_out], labels) - 0.03

    evaluation_table = Warehouse(spark, output_dir).table("winner_model_evaluation")
    metrics = collect_by_key(evaluation_table.read(), "predictor")
    mse = np.mean([(row.win_probability - row.won) ** 2 for row in held_out])
    assert metrics["model"].area_under_roc == pytest.approx(auc)
    assert metrics["model"].mean_squared_error == pytest.approx(mse)
    assert mse < metrics["training_win_rate"].mean_squared_error
    assert PipelineModel.load(metrics["model"].model).stages

    launch_date = expr("min(date) OVER (PARTITION BY ad_name)")
    is_unseen = (launch_date >= date(2025, 7, 1)) & (
        datediff("date", launch_date) >= 30
    )
    rescored_df = jobs.predict_winners(
        spark, with_revenue_tripled(spark, sample_dir, is_unseen, tmp_path)
    )
    assert dict(values(rescored_df, "ad_name", "win_probability")) == pytest.approx(
        {name: row.win_probability for name, row in scored.items()}
    )


def test_winner_prediction_without_history(spark, tables):
    rows = [
        ad_day("quick", "2025-09-01", 600, 900),
        ad_day("quick", "2025-09-03", 1, None),
        ad_day("quick", "2025-09-04", 399, 700),
        ad_day("slow", "2025-11-01", None, None),
        ad_day("slow", "2025-12-31", 1000, 1600),
        ad_day("undated", None, 1000, 1600),
        ad_day("undated", "2025-10-31", 1, 2),
    ]
    scored_df = jobs.predict_winners(spark, tables(ad_daily=rows)).drop("launch_date")
    assert sorted(scored_df.collect()) == [
        ("quick", 601, 900, True, True, 0.5),
        ("slow", 0, 0, False, False, 0.5),
        ("undated", 1, 2, False, True, 0.5),
    ]


def test_forecast_beats_naive_baseline_without_leakage(
    spark, sample_dir, output_dir, tmp_path
):
    forecasts_df = jobs.forecast_campaign_revenue(
        spark, sample_dir, output_dir=output_dir
    )
    period_totals = connect_duckdb(sample_dir).sql(
        """SELECT campaign_id,
                  coalesce(sum(action_values_omni_purchase) FILTER (date <= '2025-12-17'), 0),
                  coalesce(sum(action_values_omni_purchase) FILTER (date > '2025-12-17'), 0)
           FROM ad_daily
           WHERE campaign_id IS NOT NULL AND date BETWEEN '2025-12-04' AND '2025-12-31'
           GROUP BY campaign_id HAVING min(date) <= '2025-12-17' ORDER BY campaign_id"""
    )
    rows = sorted(forecasts_df.collect())
    assert [row[:3] for row in rows] == period_totals.fetchall()
    baseline, actual, forecast = np.array([row[1:] for row in rows], float).T
    error_ratio = abs(forecast - actual).sum() / abs(baseline - actual).sum()
    assert forecast.min() >= 0 and error_ratio < 0.95
    errors_df = Warehouse(spark, output_dir).table("revenue_forecast_errors").read()
    assert errors_df.first().error_ratio == pytest.approx(error_ratio)

    is_after_cutoff = col("date") > date(2025, 12, 17)
    perturbed_sources = with_revenue_tripled(
        spark, sample_dir, is_after_cutoff, tmp_path
    )
    rerun_rows = sorted(
        jobs.forecast_campaign_revenue(spark, perturbed_sources).collect()
    )
    assert [row.forecast_revenue for row in rerun_rows] == pytest.approx(forecast)


def test_forecast_with_single_day_of_history(spark, tables):
    rows = [
        ad_day("a", "2025-12-17", 1, revenue, campaign_id=str(revenue))
        for revenue in (30, -5)
    ]
    forecasts_df = jobs.forecast_campaign_revenue(spark, tables(ad_daily=rows))
    assert sorted(values(forecasts_df, "forecast_revenue")) == pytest.approx([0, 140])


def test_segment_quality_is_close_to_reference_kmeans(spark, sample_dir, output_dir):
    assigned_df = jobs.creative_segments(spark, sample_dir, output_dir)
    matrix = np.array(values(assigned_df, *segments.FEATURES, "segment"))
    points, labels = matrix[:, :4], matrix[:, 4].astype(int)
    points = (points - points.mean(axis=0)) / points.std(axis=0)

    def compute_squared_distances(centroids):
        return ((points[:, None] - centroids) ** 2).sum(axis=2)

    def compute_centroids(assignments):
        return np.array(
            [
                points[assignments == label].mean(axis=0)
                for label in np.unique(assignments)
            ]
        )

    def compute_kmeans_inertia(seed):
        centroids = np.random.default_rng(seed).choice(points, 5, replace=False)
        for _ in range(100):
            centroids = compute_centroids(
                compute_squared_distances(centroids).argmin(axis=1)
            )
        return compute_squared_distances(centroids).min(axis=1).sum()

    assert set(labels) == set(range(5))
    assert (
        compute_squared_distances(compute_centroids(labels)).argmin(axis=1) == labels
    ).mean() >= 0.97
    assert ((points - compute_centroids(labels)[labels]) ** 2).sum() <= 1.2 * min(
        map(compute_kmeans_inertia, range(10))
    )

    model_df = Warehouse(spark, output_dir).table("creative_segmentation").read()
    reassigned_df = segments.SegmentationModel.from_row(model_df).assign(
        assigned_df.drop("segment")
    )
    assert sorted(reassigned_df.collect()) == sorted(assigned_df.collect())


def test_identical_creatives_share_a_segment(spark, tables):
    rows = [ad_day(name, None, 100, 70, impressions=1000) for name in "abc"]
    assert values(jobs.creative_segments(spark, tables(ad_daily=rows)), "segment") == [
        0,
        0,
        0,
    ]


def test_attribute_effects_match_closed_form_ridge_solution(spark, data_dir):
    creatives = connect_duckdb(data_dir).sql(
        """SELECT regexp_matches(ad_name, '^B[0-9]{3}') AS is_new,
                  string_split(ad_name, if(is_new, ' - ', '_')) AS t,
                  if(is_new, [t[5], t[2], t[11]], [t[6], NULL, NULL]),
                  coalesce(sum(action_values_omni_purchase), 0) / sum(spend)
           FROM ad_daily WHERE ad_name IS NOT NULL GROUP BY ad_name HAVING sum(spend) >= 100"""
    )
    _, _, attributes, roas = zip(*creatives.fetchall())
    feature_sets = [set(zip(effects.DIMENSIONS, row)) for row in attributes]
    counts = Counter(
        feature
        for features in feature_sets
        for feature in features
        if feature[1] is not None
    )
    frequent_features = [feature for feature, count in counts.items() if count >= 5]
    design = np.array(
        [
            [1.0, *(feature in features for feature in frequent_features)]
            for features in feature_sets
        ]
    )
    penalty = np.diag([0] + [10] * len(frequent_features))
    intercept, *coefficients = np.linalg.solve(
        design.T @ design + penalty, design.T @ np.array(roas)
    )

    actual = collect_by_key(
        jobs.attribute_effects(spark, data_dir), "dimension", "value"
    )
    assert frequent_features and set(actual) == set(frequent_features)
    for feature, effect in zip(frequent_features, coefficients):
        assert actual[feature][2:] == pytest.approx(
            (counts[feature], effect, intercept), abs=1e-6
        )
