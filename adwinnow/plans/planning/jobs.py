"""Jobs that support budget planning decisions."""

from __future__ import annotations

import uuid
from datetime import date, timedelta

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from adwinnow.models import campaigns, effects, segments, variants, winner_prediction
from adwinnow.operators import budgets
from adwinnow.plans.inputs import read_fact, read_import
from adwinnow.settings import DEFAULTS, Settings
from adwinnow.sources.tables import DataDir
from adwinnow.sources.warehouse import Warehouse
from adwinnow.sources.workspace import materialize


def reallocate_budgets(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reallocate each account's recent spend by ad set revenue, within 0.5-2x each ad set's spend."""
    is_recent = col("date").between(settings.recent_start, settings.today)
    return budgets.reallocate(read_import(spark, data_dir).filter(is_recent))


def variant_win_probability(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate each variant's probability of the best conversion rate in a multi-variant brief."""
    return variants.compute_win_probabilities(read_import(spark, data_dir), settings)


def predict_winners(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    train_before: date | None = None,
    score_from: date | None = None,
    horizon_days: int = 60,
) -> DataFrame:
    """Predict each new creative's win probability within the horizon from its first three days.

    The model is trained on launches before ``train_before``, saved, and reloaded to score launches
    from ``score_from`` onwards. Launches whose horizon has elapsed are flagged ``evaluated``, and
    the metrics are written to ``winner_model_evaluation``. By default the evaluation window spans
    one horizon, and training ends one horizon before it, so that no training outcome overlaps a
    scored launch.
    """
    horizon = timedelta(days=horizon_days)
    evaluate_until = settings.today - horizon - timedelta(days=1)
    score_from = score_from or evaluate_until - horizon
    train_before = train_before or (score_from - horizon).replace(day=1)
    launch_date = col("launch_date")
    fact_df = read_fact(spark, data_dir, settings)
    launches = winner_prediction.build_labelled_launches(
        fact_df, settings, horizon_days=horizon_days
    )
    launches = materialize(winner_prediction.with_features(launches, settings))

    warehouse = Warehouse(spark, output_dir)
    model_path = f"{warehouse.path}/winner_models/{settings.today}-{uuid.uuid4().hex}"
    model, win_rate = winner_prediction.train(
        launches.filter(launch_date < train_before)
    )
    model.save(model_path)
    scoring_df = launches.filter(launch_date >= score_from).withColumn(
        "evaluated", launch_date <= evaluate_until
    )
    predictions = PipelineModel.load(model_path).transform(scoring_df)
    metrics = winner_prediction.evaluate(predictions.filter("evaluated"), win_rate)
    warehouse.publish(
        "winner_model_evaluation", metrics.withColumn("model", lit(model_path))
    )
    return predictions.select(
        *("ad_name", "launch_date", "early_spend", "early_revenue"),
        *("won", "evaluated", "win_probability"),
    )


def forecast_campaign_revenue(
    spark: SparkSession,
    data_dir: DataDir,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    origin: date | None = None,
) -> DataFrame:
    """Forecast each active campaign's revenue for the ``recent_days`` days after ``origin``.

    Training uses only rows dated up to the origin, which defaults to one period ago so that the
    forecast can be compared with actuals. Error metrics and fitted weights are written to
    ``revenue_forecast_errors``.
    """
    period_days = settings.recent_days
    origin = origin or settings.today - timedelta(days=period_days)
    periods = materialize(
        campaigns.build_revenue_periods(
            read_import(spark, data_dir), origin, period_days
        )
    )
    weights = campaigns.fit_forecast(periods.filter(col("period") > 0), period_days)
    forecasts = periods.filter(col("period") == 0).select(
        "campaign_id",
        "recent_revenue",
        "actual_revenue",
        campaigns.predict_revenue(weights).alias("forecast_revenue"),
    )
    weight_cols = {
        f"weight_of_{name}": lit(weight)
        for name, weight in zip(campaigns.FEATURES, weights)
    }
    error_metrics = campaigns.evaluate_forecast(forecasts).withColumns(weight_cols)
    Warehouse(spark, output_dir).publish("revenue_forecast_errors", error_metrics)
    return forecasts


def spend_response_curves(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Fit each campaign's diminishing-returns curve and estimate its marginal return on spend."""
    return campaigns.fit_response_curves(read_import(spark, data_dir))


def creative_segments(
    spark: SparkSession, data_dir: DataDir, output_dir: str | None = None
) -> DataFrame:
    """Cluster creatives into five segments by CTR, CPM, hook rate and ROAS.

    Scaling parameters and centroids are saved to ``creative_segmentation`` so that new creatives
    can be assigned later.
    """
    profiles = materialize(
        segments.build_performance_profiles(read_import(spark, data_dir))
    )
    segmentation = segments.fit_segments(profiles)
    Warehouse(spark, output_dir).publish(
        "creative_segmentation", segmentation.to_row(spark)
    )
    return segmentation.assign(profiles)


def attribute_effects(
    spark: SparkSession, data_dir: DataDir, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate the ROAS effect of each angle, hook and awareness stage, controlling for the rest."""
    return effects.fit_attribute_effects(
        effects.observations(read_import(spark, data_dir), settings)
    )
