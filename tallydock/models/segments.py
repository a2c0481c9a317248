"""Segment loyalty customers by behaviour, using k-means on standardized log event counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallydock.campaign.tables import EVENT_KINDS, is_event_type, deduplicate_events
from tallydock.runtime import map_concurrently, materialize

COUNT_COLUMNS = ("transactions", "viewed", "completed")

Centroids = list[list[float]]


def count_customer_activity(customers: DataFrame, events: DataFrame) -> DataFrame:
    """Count purchases, views and completions per customer."""
    activity_events = deduplicate_events(
        events.filter(is_event_type(*(EVENT_KINDS[name] for name in COUNT_COLUMNS))),
        "customer_id",
        "event_type",
    )
    counts = activity_events.groupBy("customer_id").agg(
        *(
            F.count_if(is_event_type(EVENT_KINDS[name])).alias(name)
            for name in COUNT_COLUMNS
        )
    )
    return (
        customers.select("customer_id")
        .distinct()
        .join(counts, "customer_id", "left")
        .fillna(0, COUNT_COLUMNS)
    )


def _with_scaled_features(counts: DataFrame) -> DataFrame:
    """Add ``point``, an array of ln(1 + count) features scaled to mean 0 and variance 1. Constant features become 0."""
    log_counts = [F.log1p(name) for name in COUNT_COLUMNS]
    stats = counts.agg(
        *(
            F.struct(F.avg(col), F.stddev_pop(col), F.min(col) < F.max(col))
            for col in log_counts
        )
    ).first()
    scaled = [
        (col - mean) / stddev if has_variance else F.lit(0.0)
        for col, (mean, stddev, has_variance) in zip(log_counts, stats)
    ]
    return counts.withColumn("point", F.array(*scaled))


def _find_nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return a struct with the squared ``distance`` and ``segment`` of the centroid nearest to ``point``."""

    def build_distance_struct(segment: int, centroid: Sequence[float]) -> str:
        distance = " + ".join(
            f"pow(point[{dim}] - ({value!r}D), 2)" for dim, value in enumerate(centroid)
        )
        return f"struct({distance} AS distance, {segment} AS segment)"

    return F.expr(
        f"array_min(array({', '.join(build_distance_struct(*pair) for pair in enumerate(centroids))}))"
    )


def _fit_centroids(
    points: DataFrame, num_segments: int, num_restarts: int
) -> Centroids:
    """Fit centroids to distinct, weighted points, ensuring that no cluster is empty."""
    sample_points = [row.point for row in points.take(num_segments + 1)]
    if len(sample_points) <= num_segments:
        return sorted(sample_points) or [[0.0] * len(COUNT_COLUMNS)]

    features = points.withColumn("features", array_to_vector(F.col("point")))
    estimators = [
        KMeans(k=num_segments, seed=seed, weightCol="count", tol=0.01)
        for seed in range(num_restarts)
    ]
    models = map_concurrently(
        points.sparkSession, lambda estimator: estimator.fit(features), estimators
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return fill_empty_clusters(
        points,
        [centroid.tolist() for centroid in best_model.clusterCenters()],
        num_segments,
    )


def fill_empty_clusters(
    points: DataFrame, centroids: Centroids, num_segments: int
) -> Centroids:
    """Reinitialize any empty clusters left by k-means at the points farthest from their nearest centroid."""
    while True:
        assignments = points.select(
            "point", F.inline(F.array(_find_nearest_centroid(centroids)))
        )
        farthest_points = (
            assignments.groupBy("segment")
            .agg(F.max(F.struct("distance", "point")).alias("farthest"))
            .collect()
        )
        if len(farthest_points) == num_segments:
            return centroids
        centroids = [
            *(centroids[row.segment] for row in sorted(farthest_points)),
            max(row.farthest for row in farthest_points).point,
        ]


def segment_customers(
    counts: DataFrame, num_segments: int = 5, num_restarts: int = 3
) -> DataFrame:
    """Add a zero-based ``segment`` and the scaled features (``point``) to the output of ``count_customer_activity``.

    Customers with identical counts are fitted as one weighted point, so duplicates add no cost per iteration.
    """
    scaled = _with_scaled_features(materialize(counts, "activity"))
    centroids = _fit_centroids(
        materialize(scaled.groupBy("point").count(), "points"),
        num_segments,
        num_restarts,
    )
    return scaled.withColumn("segment", _find_nearest_centroid(centroids)["segment"])


def describe_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's size, centroid in the scaled feature space (``centre``) and mean event counts."""
    return segmented.groupBy("segment").agg(
        F.count("*").alias("customer_count"),
        F.array(
            *(F.avg(F.col("point")[dim]) for dim in range(len(COUNT_COLUMNS)))
        ).alias("centre"),
        *(F.avg(name).alias(f"mean_{name}") for name in COUNT_COLUMNS),
    )
