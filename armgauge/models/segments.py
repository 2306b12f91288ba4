"""Segment active members by behaviour, using k-means on log-transformed counts."""

from functools import partial
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from armgauge.session import run_concurrently
from armgauge.sources.scratch import materialize
from armgauge.terms import EVENT_COUNT_COLUMNS, GROUP_COLUMN

COUNT_FEATURES = (*EVENT_COUNT_COLUMNS, "mastered")
NUM_RESTARTS = 3


class Segmentation(NamedTuple):
    """Each active member's `segment`, and each segment's size and centre."""

    members: DataFrame
    centres: DataFrame


def segment_members(totals: DataFrame, num_segments: int = 5) -> Segmentation:
    """Cluster member totals; segments are numbered from the least to the most active."""
    active_members = materialize(
        totals.filter(F.col("events") > 0).select(
            F.col("learner_id").alias("_id"), GROUP_COLUMN, *COUNT_FEATURES
        )
    )
    squared_distances = F.array(
        *(
            sum(
                (F.log1p(name) - coordinate) ** 2
                for name, coordinate in zip(COUNT_FEATURES, centre)
            )
            for centre in _fit_centres(active_members, num_segments)
        )
    ).cast("array<double>")
    nearest_idx = (
        F.array_position(squared_distances, F.array_min(squared_distances)) - 1
    )
    assignments = active_members.withColumn("segment", nearest_idx.cast("int"))
    centres = assignments.groupBy("segment").agg(
        F.count("*").alias("members"),
        *(F.avg(F.log1p(name)).alias(f"log1p_{name}") for name in COUNT_FEATURES),
    )
    return Segmentation(assignments, centres)


def _fit_centres(active_members: DataFrame, num_segments: int) -> list[list[float]]:
    """Return the sorted cluster centres of the lowest-cost k-means restart.

    Members with identical counts are collapsed into one weighted point.
    """
    features = array_to_vector(F.array(*map(F.log1p, COUNT_FEATURES))).alias("features")
    points = materialize(
        active_members.groupBy(*COUNT_FEATURES).count().select(features, "count")
    )
    first_points = points.head(num_segments + 1)
    if len(first_points) <= num_segments:
        return sorted(point.features.toArray().tolist() for point in first_points)
    fit_tasks = (
        partial(
            KMeans(
                k=num_segments, weightCol="count", seed=seed, maxIter=100, tol=5e-3
            ).fit,
            points,
        )
        for seed in range(NUM_RESTARTS)
    )
    models = run_concurrently(active_members.sparkSession, *fit_tasks)
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return sorted(centre.tolist() for centre in best_model.clusterCenters())
