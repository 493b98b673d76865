"""Cluster creatives by performance profile with k-means."""

from __future__ import annotations

from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

import numpy as np
from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, stddev_pop

from adwinnow.functions.measures import exact, ratio, sums_or_zero
from adwinnow.settings import Amount

FEATURES = ("ctr", "cpm", "hook_rate", "roas")


@dataclass(frozen=True)
class SegmentationModel:
    """Scaling parameters for ``FEATURES`` and the segment centroids in standardized units."""

    means: Sequence[float]
    deviations: Sequence[float]
    centres: Sequence[Sequence[float]] = ()

    def scaled(self) -> Column:
        """Return a profile's standardized features as an array. Constant features map to 0."""
        features = [
            (col(name) - mean) / stddev if stddev else lit(0.0)
            for name, mean, stddev in zip(FEATURES, self.means, self.deviations)
        ]
        return array(*features)

    def assign(self, profiles: DataFrame) -> DataFrame:
        """Add ``segment``, the index of the nearest centroid, to training or unseen profiles."""
        squared_diffs = "zip_with(point, centre, (x, c) -> (x - c) * (x - c))"
        squared_distance = (
            f"aggregate({squared_diffs}, 0D, (total, square) -> total + square)"
        )
        nearest_index = f"array_min(transform(centres, (centre, n) -> struct({squared_distance}, n))).n"
        scaled_profiles = profiles.withColumns(
            {"point": self.scaled(), "centres": lit(self.centres)}
        )
        return scaled_profiles.selectExpr(
            *profiles.columns, f"bigint({nearest_index}) AS segment"
        )

    def to_row(self, spark: SparkSession) -> DataFrame:
        columns = [
            lit(list(values)).alias(name) for name, values in asdict(self).items()
        ]
        return spark.range(1, numPartitions=1).select(*columns)

    @classmethod
    def from_row(cls, model_df: DataFrame) -> SegmentationModel:
        return cls(**model_df.first().asDict())


def build_performance_profiles(
    df: DataFrame, min_spend: Amount = 100, min_impressions: int = 1000
) -> DataFrame:
    """Compute ``FEATURES`` for each creative that meets the spend and impression thresholds."""
    return (
        df.filter(col("ad_name").isNotNull())
        .groupBy("ad_name")
        .agg(
            *sums_or_zero(
                "spend", "revenue", "clicks", "impressions", "three_second_video_plays"
            )
        )
        .filter(
            (col("spend") >= exact(min_spend)) & (col("impressions") >= min_impressions)
        )
        .select(
            "ad_name",
            ratio("clicks", "impressions").alias("ctr"),
            ratio(col("spend") * 1000, "impressions").alias("cpm"),
            ratio("three_second_video_plays", "impressions").alias("hook_rate"),
            ratio("revenue", "spend").alias("roas"),
        )
    )


def fit_segments(
    profiles: DataFrame, num_segments: int = 5, num_runs: int = 10
) -> SegmentationModel:
    """Standardize the profiles and return the lowest-cost model from ``num_runs`` k-means runs."""
    count, means, stddevs = profiles.agg(
        F.count("*"), array(*map(avg, FEATURES)), array(*map(stddev_pop, FEATURES))
    ).first()
    if not any(stddevs):
        zeros = [0.0] * len(FEATURES)
        return SegmentationModel(means if count else zeros, zeros, [zeros])
    feature_vector = array_to_vector(SegmentationModel(means, stddevs).scaled())
    training_df = profiles.select(feature_vector.alias("features"))

    @inheritable_thread_target(profiles.sparkSession)
    def fit_kmeans(seed: int) -> tuple[float, list[list[float]]]:
        model = KMeans(k=num_segments, seed=seed, maxIter=100, tol=0.02).fit(
            training_df
        )
        return model.summary.trainingCost, sorted(
            map(np.ndarray.tolist, model.clusterCenters())
        )

    with ThreadPoolExecutor(num_runs) as pool:
        _, centroids = min(pool.map(fit_kmeans, range(num_runs)))
    return SegmentationModel(means, stddevs, centroids)
