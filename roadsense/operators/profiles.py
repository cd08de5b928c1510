"""Cluster stations by their weekday traffic profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsense.operators.hourly import compute_hour_of_day_profile
from roadsense.primitives.frames import aggregate
from roadsense.sources.scratch import materialize

# K-means can reach a local optimum that merges two clusters and splits another, so keep the best of several runs.
K_MEANS_STARTS = 3

_HOURS = range(24)


def compute_weekday_profiles(hourly: DataFrame) -> DataFrame:
    """Compute each station's ``shape``: the share of its mean weekday volume in each hour.

    Stations are excluded unless they have data for all 24 hours and a positive total volume.
    """
    mean_exprs = ", ".join(
        f"max(IF(hour_of_day = {hour}, mean_volume, NULL))" for hour in _HOURS
    )
    weekdays = compute_hour_of_day_profile(hourly.filter("n >= 0")).filter(
        "NOT weekend"
    )
    station_means = aggregate(weekdays, ["vds_id"], f"array({mean_exprs}) AS means")
    # A missing hour makes the total null.
    totals = station_means.selectExpr(
        "*", "aggregate(means, 0D, (total, mean) -> total + mean) AS total"
    )
    # Round off floating-point noise so stations with exactly proportional volumes get identical profiles.
    return totals.filter("total > 0").selectExpr(
        "vds_id", "transform(means, mean -> round(mean / total, 13)) AS shape"
    )


def cluster_traffic_profiles(
    hourly: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Assign each station a k-means ``cluster`` by weekday profile, with its ``distance`` from the centroid.

    No cluster is left empty as long as there are at least ``num_clusters`` distinct profiles.
    """
    profiles = materialize(compute_weekday_profiles(hourly))
    clustered = (
        profiles.selectExpr("*", "0 AS cluster")
        if profiles.isEmpty()
        else _run_k_means(profiles, num_clusters, seed)
    )
    used_labels = {
        row.cluster for row in clustered.selectExpr("cluster").distinct().collect()
    }
    for unused_label in sorted(set(range(num_clusters)) - used_labels):
        clustered = _fill_empty_cluster(clustered, unused_label)
    return _with_centroid_distance(clustered).selectExpr(
        "vds_id", "array_max(shape) AS peak_share", "cluster", "distance"
    )


def _run_k_means(profiles: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    vectors = profiles.withColumn("features", array_to_vector(profiles["shape"]))
    # The block solver fails when there are fewer distinct profiles than clusters.
    k_means = KMeans(k=num_clusters, solver="row", predictionCol="cluster")
    models = [k_means.setSeed(seed + run).fit(vectors) for run in range(K_MEANS_STARTS)]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(vectors)
        .drop("features")
    )


def _with_centroid_distance(clustered: DataFrame) -> DataFrame:
    centroid_expr = (
        f"array({', '.join(f'avg(shape[{hour}])' for hour in _HOURS)}) AS centre"
    )
    # Safe to broadcast: there is only one row per cluster.
    centroids = F.broadcast(
        aggregate(
            clustered, ["cluster"], centroid_expr, "min(shape) != max(shape) AS mixed"
        )
    )
    squared_distance_expr = " + ".join(
        f"pow(shape[{hour}] - centre[{hour}], 2)" for hour in _HOURS
    )
    return clustered.join(centroids, "cluster").selectExpr(
        "*", f"sqrt({squared_distance_expr}) AS distance"
    )


def _fill_empty_cluster(clustered: DataFrame, unused_label: int) -> DataFrame:
    """Reassign the profile farthest from its centroid to a cluster that k-means left empty.

    Profiles are only taken from clusters that contain more than one distinct profile.
    """
    farthest = (
        _with_centroid_distance(clustered)
        .filter("mixed")
        .selectExpr("max(struct(distance, shape)).shape")
        .first()[0]
    )
    if farthest is None:
        return clustered
    return clustered.withColumn(
        "cluster",
        F.when(F.col("shape") == F.lit(farthest), unused_label).otherwise(
            F.col("cluster")
        ),
    )
