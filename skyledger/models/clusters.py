"""Climate types: k-means clustering of each station's observed conditions, run to convergence.

MLlib's k-means initialises from a sample that depends on the partitioning, and may end with an
empty cluster. Here initialisation depends only on the data and empty clusters are reseeded. Each
iteration is a single aggregation, and only the centroids are collected to the driver.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.functions.values import is_finite
from skyledger.schema import STATION_ID
from skyledger.workspace import materialise

FEATURES = (
    "avg_temperature_c",
    "avg_humidity",
    "avg_wind_speed_kmh",
    "sd_temperature_c",
)
# Differences below this, in standardised units, are floating-point noise.
_NOISE_TOLERANCE = 1e-9

Centroids = list[list[float]]


def _build_station_profiles(readings: DataFrame, min_readings: int) -> DataFrame:
    profiles = readings.groupBy(STATION_ID).agg(
        F.count("*").alias("readings"),
        F.avg("temperature_c").alias("avg_temperature_c"),
        F.avg("humidity").alias("avg_humidity"),
        F.avg("wind_speed_kmh").alias("avg_wind_speed_kmh"),
        F.stddev_pop("temperature_c").alias("sd_temperature_c"),
    )
    return materialise(
        profiles.filter(F.col("readings") >= min_readings).drop("readings")
    )


def _standardise_features(profiles: DataFrame) -> DataFrame:
    """Add the features' z-scores as `point`. Constant features and non-finite values score 0."""
    finite_features = [F.when(is_finite(name), F.col(name)) for name in FEATURES]
    moments = profiles.agg(
        *(F.array(F.avg(v), F.stddev_pop(v)) for v in finite_features)
    ).first()
    z_scores = [
        (
            F.coalesce((value - mean) / stddev, F.lit(0.0))
            if stddev and stddev > 1e-12 * max(1.0, abs(mean))
            else F.lit(0.0)
        )
        for value, (mean, stddev) in zip(finite_features, moments)
    ]
    return profiles.withColumn("point", F.array(*z_scores))


def _assign_clusters(points: DataFrame, centroids: Centroids) -> DataFrame:
    """Add the index of the nearest centroid as `cluster`, and the `distance` to it."""

    def distance_to(centroid: Column) -> Column:
        deltas = [
            F.col("point")[axis] - centroid[axis] for axis in range(len(FEATURES))
        ]
        return F.sqrt(sum(delta * delta for delta in deltas))

    distances = F.transform(F.lit(centroids), distance_to)
    min_distance = F.array_min("distances")
    return points.withColumn("distances", distances).withColumns(
        {
            "distance": min_distance,
            "cluster": F.array_position("distances", min_distance).cast("int") - 1,
        }
    )


def _seed_centroids(
    points: DataFrame, centroids: Centroids, num_clusters: int
) -> Centroids:
    """Add centroids farthest-first until there are `num_clusters` or every point is a centroid."""
    while len(centroids) < num_clusters:
        assigned = _assign_clusters(points, centroids or [[0.0] * len(FEATURES)])
        farthest = assigned.orderBy(F.round("distance", 9).desc(), STATION_ID).first()
        if farthest is None or (centroids and farthest.distance <= _NOISE_TOLERANCE):
            break
        centroids = [*centroids, farthest.point]
    return centroids


def cluster_stations_by_climate(
    readings: DataFrame, num_clusters: int = 4, min_readings: int = 30
) -> DataFrame:
    """Return each station's features, cluster, and standardised distance to the cluster centroid.

    Clusters are numbered from 1, ordered by their smallest station ID.
    """
    points = _standardise_features(_build_station_profiles(readings, min_readings))
    mean_point = F.array(
        *(F.avg(F.col("point")[axis]) for axis in range(len(FEATURES)))
    )
    centroids = _seed_centroids(points, [], num_clusters)
    while centroids:
        clusters = (
            _assign_clusters(points, centroids)
            .groupBy("cluster")
            .agg(F.min(STATION_ID), mean_point)
        )
        updated = [
            centroid for _, centroid in sorted(clusters.drop("cluster").collect())
        ]
        has_converged = (
            len(updated) == len(centroids)
            and max(map(math.dist, updated, centroids)) <= _NOISE_TOLERANCE
        )
        centroids = _seed_centroids(points, updated, len(centroids))
        if has_converged:
            break
    return _assign_clusters(points, centroids or [[0.0] * len(FEATURES)]).select(
        STATION_ID, *FEATURES, (F.col("cluster") + 1).alias("cluster_no"), "distance"
    )
