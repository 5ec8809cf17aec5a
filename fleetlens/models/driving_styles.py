"""Segment trackers into driving styles by clustering their proportions of harsh alarm types."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.folders import materialize
from fleetlens.operators.events import (
    HARSH_COUNT_COLUMNS,
    get_distinct_harsh_alarms,
    harsh_count_aggregates,
)
from fleetlens.session import run_concurrently
from fleetlens.sources.inputs import Inputs, Source

_FEATURE_COLUMNS = ("acceleration_share", "braking_share", "cornering_share")
_KMEANS_SEEDS = (1, 2, 3, 4)


def driving_style_segments(
    spark: SparkSession, source: Source, styles: int = 4, least_alarms: int = 10
) -> DataFrame:
    """Return each tracker's shares of the three harsh alarm types, its ``segment`` and ``distance`` to the centroid."""
    points = materialize(
        get_distinct_harsh_alarms(
            Inputs.of(spark, source).log.filter(F.col("deviceid").isNotNull()),
            "deviceid",
        )
        .groupBy("deviceid")
        .agg(F.count("*").alias("alarms"), *harsh_count_aggregates())
        .filter(F.col("alarms") >= least_alarms)
        .withColumns(
            {
                feature: F.col(count_col) / F.col("alarms")
                for feature, count_col in zip(_FEATURE_COLUMNS, HARSH_COUNT_COLUMNS)
            }
        )
        .drop(*HARSH_COUNT_COLUMNS)
    )
    segment_distances = [
        F.struct(
            _distance_to_centroid(centroid).alias("distance"),
            F.lit(segment).alias("segment"),
        )
        for segment, centroid in enumerate(_fit_centroids(points, styles))
    ]
    assigned = points.withColumn(
        "segment", F.array_min(F.array(*segment_distances))["segment"]
    )
    segment_means = assigned.groupBy("segment").agg(
        *(F.avg(feature).alias(f"mean_{feature}") for feature in _FEATURE_COLUMNS)
    )
    distance = _distance_to_centroid(
        [F.col(f"mean_{feature}") for feature in _FEATURE_COLUMNS]
    )
    # Safe to broadcast: there is only one row per segment.
    return assigned.join(F.broadcast(segment_means), "segment").select(
        *assigned.columns, distance.alias("distance")
    )


def _distance_to_centroid(centroid: list) -> Column:
    return F.sqrt(
        sum(
            (F.col(feature) - value) ** 2
            for feature, value in zip(_FEATURE_COLUMNS, centroid)
        )
    )


def _fit_centroids(points: DataFrame, styles: int) -> list[list[float]]:
    """Return the lowest-cost centroids of several distributed k-means runs on distinct points weighted by device count.

    The number of clusters is capped at the number of distinct points. A single cluster gets a placeholder centroid.
    """
    distinct_points = materialize(
        points.groupBy(*_FEATURE_COLUMNS)
        .agg(F.count("*").alias("devices"))
        .sortWithinPartitions(*_FEATURE_COLUMNS)
    )
    num_clusters = distinct_points.limit(styles).count()
    if num_clusters < 2:
        return [[0.0] * len(_FEATURE_COLUMNS)]
    vectors = VectorAssembler(
        inputCols=list(_FEATURE_COLUMNS), outputCol="features"
    ).transform(distinct_points)
    make_kmeans = partial(
        KMeans, k=num_clusters, initSteps=num_clusters, weightCol="devices", tol=0.0
    )
    fit_tasks = (partial(make_kmeans(seed=seed).fit, vectors) for seed in _KMEANS_SEEDS)
    best_model = min(
        run_concurrently(points.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return sorted(centroid.tolist() for centroid in best_model.clusterCenters())
