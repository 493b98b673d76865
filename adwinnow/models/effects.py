"""Estimate the effects of angle, hook and awareness stage on creative ROAS with ridge regression."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    concat,
    count,
    explode,
    lit,
    split,
    stddev_samp,
)

from adwinnow.functions.measures import exact, ratio, sums_or_zero
from adwinnow.operators.taxonomy import with_name_attributes
from adwinnow.settings import Amount, Settings
from adwinnow.sources.workspace import materialize

DIMENSIONS = ("angle", "hook", "awareness")

# Capped because the solver holds several full-length coefficient vectors in driver memory.
MAX_EFFECTS = 2_000_000

_SCHEMA = (
    "dimension string, value string, name_count long, effect double, baseline double"
)


def observations(
    df: DataFrame,
    settings: Settings,
    dimensions: Sequence[str] = DIMENSIONS,
    min_spend: Amount = 100,
) -> DataFrame:
    """Return ``roas`` and ``traits`` ('dimension=value') for each creative that meets ``min_spend``."""
    creatives = (
        df.filter(col("ad_name").isNotNull())
        .groupBy("ad_name")
        .agg(*sums_or_zero("spend", "revenue"))
        .filter(col("spend") >= exact(min_spend))
    )
    traits = array_compact(
        array(*(concat(lit(f"{name}="), name) for name in dimensions))
    )
    return with_name_attributes(creatives, settings, dimensions).select(
        traits.alias("traits"), ratio("revenue", "spend").alias("roas")
    )


def fit_attribute_effects(
    training_df: DataFrame, min_names: int = 5, penalty: float = 10.0
) -> DataFrame:
    """Fit effects and a baseline that minimize squared errors plus ``penalty`` times squared effects.

    Traits that occur in fewer than ``min_names`` creatives are excluded from the features.
    """
    spark = training_df.sparkSession
    training_df = materialize(training_df)
    trait_counts = (
        training_df.select(explode("traits").alias("trait")).groupBy("trait").count()
    )
    frequent_traits = sorted(
        trait_counts.filter(col("count") >= min_names).take(MAX_EFFECTS + 1)
    )
    if len(frequent_traits) > MAX_EFFECTS:
        raise ValueError(f"over {MAX_EFFECTS} traits to estimate; raise min_names")
    if not frequent_traits:
        return spark.createDataFrame([], _SCHEMA)

    # Rescale regParam: Spark averages the errors and divides the penalty by the label's stddev.
    row_count, label_stddev = training_df.agg(count("*"), stddev_samp("roas")).first()
    traits, name_counts = zip(*frequent_traits)
    encoder = CountVectorizerModel.from_vocabulary(
        traits, inputCol="traits", outputCol="features"
    )
    model = LinearRegression(
        labelCol="roas",
        regParam=penalty * (label_stddev or 0.0) / row_count,
        standardization=False,
        solver="l-bfgs",
        tol=1e-15,
        maxIter=2000,
    ).fit(encoder.transform(training_df))
    weights = model.coefficients.toArray()
    effects = pa.table({"trait": traits, "name_count": name_counts, "effect": weights})
    dimension_and_value = split("trait", "=", 2)
    return spark.createDataFrame(effects).select(
        dimension_and_value[0].alias("dimension"),
        dimension_and_value[1].alias("value"),
        "name_count",
        "effect",
        lit(model.intercept).alias("baseline"),
    )
