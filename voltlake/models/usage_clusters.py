"""Cluster vehicles into usage profiles by how much, how fast and when they drive."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from voltlake.functions.columns import fraction_where, integer_divide
from voltlake.functions.times import hour_of_day
from voltlake.operators.ranking import with_row_number
from voltlake.operators.readings import filter_attributable_rows
from voltlake.sources.scratch import materialize

log = logging.getLogger(__name__)

FEATURE_COLUMNS = ("moving_share", "fast_share", "night_share")
FAST_MPH = 50
NIGHT_FROM, NIGHT_UNTIL = 20, 6
USABLE_SHARE = 0.95

Centroid = Sequence[float]

# Squared distances up to this value are floating-point error from averaging identical values.
_SQUARED_DISTANCE_EPSILON = 1e-24


def compute_usage_features(silver: DataFrame) -> DataFrame:
    """Compute the fractions of each vehicle's rows recorded moving, at high speed and at night."""
    speed = F.col("speed_mph")
    hour = hour_of_day("event_ts")
    return (
        filter_attributable_rows(silver)
        .groupBy("vehicle_id")
        .agg(
            fraction_where(speed > 0).alias("moving_share"),
            fraction_where(speed > FAST_MPH).alias("fast_share"),
            fraction_where((hour >= NIGHT_FROM) | (hour < NIGHT_UNTIL)).alias(
                "night_share"
            ),
        )
    )


def _squared_distances(centroids: Sequence[Centroid]) -> Column:
    def squared_distance(centroid: Centroid) -> Column:
        diffs = [F.col(name) - value for name, value in zip(FEATURE_COLUMNS, centroid)]
        return sum(diff * diff for diff in diffs)

    return F.array(*map(squared_distance, centroids))


def _nearest_centroid(centroids: Sequence[Centroid]) -> Column:
    distances = _squared_distances(centroids)
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _centroid_agg() -> Column:
    return F.array(*map(F.avg, FEATURE_COLUMNS)).alias("centre")


def _init_centroids(
    vehicles: DataFrame, vehicle_count: int, clusters: int
) -> list[Centroid]:
    """Return centroids of equal-sized groups by moving share; earlier groups take the remainder."""
    group_size, remainder = divmod(vehicle_count, clusters)
    index = F.col("position") - 1
    group = F.when(
        index < remainder * (group_size + 1), integer_divide(index, group_size + 1)
    ).otherwise(integer_divide(index - remainder, max(group_size, 1)))
    ranked = with_row_number(vehicles, ["moving_share", "vehicle_id"], "position")
    return [
        centroid
        for _, centroid in sorted(ranked.groupBy(group).agg(_centroid_agg()).collect())
    ]


def _reseed_empty_clusters(
    vehicles: DataFrame, centroids: list[Centroid], clusters: int
) -> list[Centroid]:
    """Reseed empty clusters with the vehicles furthest from their nearest centroid."""
    while len(centroids) < clusters:
        candidate = F.struct(
            F.array_min(_squared_distances(centroids)), *FEATURE_COLUMNS
        )
        distance, *features = vehicles.agg(F.max(candidate)).first()[0]
        if distance <= _SQUARED_DISTANCE_EPSILON:
            break
        centroids = [*centroids, features]
    return centroids


def cluster_vehicles(
    silver: DataFrame,
    clusters: int = 4,
    settled_share: float = 0.995,
    max_iterations: int = 100,
) -> DataFrame:
    """Return each vehicle's usage features and its k-means ``cluster_id``.

    Centroids are initialized from equal-sized groups by moving share, and iterations can only
    improve on that split. Unlike MLlib, which only offers randomized initialization, this gives the
    same clusters and ids regardless of partitioning. Each iteration is one aggregation over one row
    per vehicle. The algorithm converges when ``settled_share`` of the vehicles are nearest to their
    own cluster's centroid. At ``max_iterations``, ``USABLE_SHARE`` is also accepted; below that,
    the profiles would be misleading, so a ``RuntimeError`` is raised.
    """
    vehicles = materialize(compute_usage_features(silver))
    vehicle_count = vehicles.count()
    if vehicle_count == 0:
        return vehicles.withColumn("cluster_id", F.lit(0))
    centroids = _init_centroids(vehicles, vehicle_count, clusters)
    assignment = F.lit(-1)
    for iteration in range(1, max_iterations + 1):
        nearest = _nearest_centroid(centroids)
        unchanged_count = F.count_if(F.col("cluster") == assignment).alias("stays")
        by_cluster = vehicles.withColumn("cluster", nearest).groupBy("cluster")
        cluster_stats = sorted(
            by_cluster.agg(_centroid_agg(), unchanged_count).collect()
        )
        required_share = (
            settled_share
            if iteration < max_iterations
            else min(settled_share, USABLE_SHARE)
        )
        if (
            sum(cluster["stays"] for cluster in cluster_stats)
            >= required_share * vehicle_count
        ):
            log.info("usage profiles over %s: %s", FEATURE_COLUMNS, centroids)
            return vehicles.withColumn("cluster_id", assignment)
        centroids = _reseed_empty_clusters(
            vehicles, [cluster["centre"] for cluster in cluster_stats], clusters
        )
        # Reset after reseeding, so an assignment with an avoidable empty cluster cannot converge.
        assignment = nearest if len(centroids) == len(cluster_stats) else F.lit(-1)
    raise RuntimeError(
        f"usage profiles had not settled after {max_iterations} iterations"
    )
