"""Predict whether a creative will become a winner from its name and early performance."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import FeatureHasher, SQLTransformer, VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_min, col, count, count_if, datediff, lit, when

from adwinnow.functions.measures import MONEY_SUM_TYPE, ratio, sum_where
from adwinnow.functions.sql_text import columns
from adwinnow.operators import winners
from adwinnow.operators.ordering import with_running_sums
from adwinnow.operators.taxonomy import with_name_attributes
from adwinnow.settings import Settings

NAME_FEATURES = ("angle", "hook", "awareness")
EARLY_FEATURES = {
    "log_spend": "log1p(greatest(early_spend, 0))",
    "log_revenue": "log1p(greatest(early_revenue, 0))",
    "log_purchases": "log1p(greatest(early_purchases, 0))",
    # Adding 50 smooths ROAS at very low spend; the factor 4 scales it to match the other features.
    "log_return": "4 * log1p(greatest(early_revenue, 0) / (greatest(early_spend, 0) + 50))",
}

# L2 penalty. It is divided by the number of examples, so it mainly affects small training sets.
PENALTY = 30.0


def build_labelled_launches(
    fact: DataFrame, settings: Settings, early_days: int = 3, horizon_days: int = 60
) -> DataFrame:
    """Return each creative's ``launch_date``, ``early_`` sums and ``won`` label for the horizon."""
    daily_levels = winners.compute_daily_levels(fact, settings.winners).withColumn(
        "launch_date", F.min("date").over(Window.partitionBy("ad_name"))
    )
    is_early = datediff("date", "launch_date") < early_days
    creatives = winners.aggregate_outcomes(
        daily_levels,
        settings.winners,
        F.min("date").alias("launch_date"),
        sum_where(is_early, "spend").cast(MONEY_SUM_TYPE).alias("early_spend"),
        sum_where(is_early, "revenue").cast(MONEY_SUM_TYPE).alias("early_revenue"),
        sum_where(is_early, "purchases").alias("early_purchases"),
    )
    first_win_date = array_min("milestones.achieved_date")
    won = (datediff(first_win_date, "launch_date") < horizon_days).eqNullSafe(True)
    return (
        creatives.filter(col("launch_date").isNotNull())
        .withColumn("won", won)
        .select(
            "ad_name",
            "launch_date",
            "early_spend",
            "early_revenue",
            "early_purchases",
            "won",
        )
    )


def with_features(launches: DataFrame, settings: Settings) -> DataFrame:
    """Add the ``features`` vector, derived only from each row's ad name and early sums."""
    enriched = with_name_attributes(launches, settings, NAME_FEATURES)
    hasher = FeatureHasher(
        inputCols=list(NAME_FEATURES), outputCol="traits", numFeatures=128
    )
    assembler = VectorAssembler(
        inputCols=[*EARLY_FEATURES, "traits"], outputCol="features"
    )
    encoded = assembler.transform(
        hasher.transform(enriched.withColumns(columns(EARLY_FEATURES)))
    )
    return encoded.select(*launches.columns, "features")


def train(examples: DataFrame) -> tuple[PipelineModel, float]:
    """Fit a logistic regression for ``win_probability`` and return it with the training win rate.

    Unless both classes are present, fall back to a model that predicts the same Laplace-smoothed
    rate for every creative.
    """
    num_examples, num_wins = examples.agg(count("*"), count_if("won")).first()
    if num_wins in (0, num_examples):
        smoothed_rate = (num_wins + 1) / (num_examples + 2)
        statement = (
            f"SELECT *, double({smoothed_rate}) AS win_probability FROM __THIS__"
        )
        return PipelineModel([SQLTransformer(statement=statement)]), smoothed_rate
    regression = GeneralizedLinearRegression(
        family="binomial",
        regParam=PENALTY / num_examples,
        tol=1e-2,
        predictionCol="win_probability",
    )
    model = regression.fit(examples.selectExpr("features", "double(won) AS label"))
    return PipelineModel([model]), num_wins / num_examples


def evaluate(predictions: DataFrame, win_rate: float) -> DataFrame:
    """Compute ROC AUC and mean squared error for the model and two baselines."""
    predictors = {
        "model": col("win_probability"),
        "early_revenue": col("early_revenue").cast("double"),
        "training_win_rate": lit(win_rate),
    }
    won, score = col("won"), col("value")
    label_counts = (
        predictions.withColumns(predictors)
        .unpivot("won", list(predictors), "predictor", "value")
        .groupBy("predictor", "value")
        .agg(count_if(won).alias("wins"), count_if(~won).alias("losses"))
    )
    wins, losses = col("wins"), col("losses")
    cumulative = with_running_sums(
        label_counts, ["predictor"], ["value"], {"losses_so_far": losses}
    )
    mann_whitney_u = F.sum(wins * (col("losses_so_far") - losses / 2))
    mse = F.sum(wins * (1 - score) ** 2 + losses * score**2) / F.sum(wins + losses)
    return cumulative.groupBy("predictor").agg(
        F.sum(wins + losses).alias("creatives"),
        F.sum(wins).alias("winners"),
        ratio(mann_whitney_u, F.sum(wins).cast("double") * F.sum(losses)).alias(
            "area_under_roc"
        ),
        when(col("predictor") != "early_revenue", mse).alias("mean_squared_error"),
    )
