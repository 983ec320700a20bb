"""Cluster routes by their hourly traffic profiles."""

from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count_if,
    get,
    lit,
    sqrt,
    transform,
    var_pop,
    zip_with,
)

from tollbook.functions.clock import hour_of_day
from tollbook.functions.logic import array_literal
from tollbook.workspace import checkpoint_with_aggregates

_HOURS = range(24)
_MAX_INITIALIZATIONS = 8
# Stop trying new initializations once the clusters explain this fraction of the profile variance.
_EXPLAINED_VARIANCE_THRESHOLD = 0.3


class _Clustering(NamedTuple):
    """A k-means result: routes with their `cluster`, centroids of non-empty clusters, and explained variance."""

    routes: DataFrame
    centres: list[list[float]]
    explained: float


def cluster_routes(
    logs: DataFrame, num_clusters: int = 4, min_requests: int = 50
) -> DataFrame:
    """Return the peak hour, k-means cluster and centroid distance of each route with at least `min_requests`.

    A route's profile is its share of requests in each of the 24 UTC hours, so it is independent of volume.
    No cluster is empty. With fewer distinct profiles than `num_clusters`, each profile gets its own cluster.
    """
    variance = sum(var_pop(col("profile")[hour]) for hour in _HOURS)
    profiles, stats = checkpoint_with_aggregates(
        _build_hourly_profiles(logs, min_requests),
        variance=coalesce(variance, lit(0.0)),
    )
    k = profiles.select("profile").distinct().limit(num_clusters).count()

    # Try several seeds: a poor initialization can leave a cluster empty or fit clusters to outliers.
    candidates: list[_Clustering] = []
    for seed in range(_MAX_INITIALIZATIONS):
        clustering = _fit_k_means(profiles, k, seed)
        if len(clustering.centres) == k:
            candidates.append(clustering)
            if (
                k < 2
                or clustering.explained
                >= _EXPLAINED_VARIANCE_THRESHOLD * stats["variance"]
            ):
                break
    if not candidates:
        raise RuntimeError(
            f"k-means left a cluster empty in each of {_MAX_INITIALIZATIONS} starts"
        )
    best = max(candidates, key=lambda clustering: clustering.explained)
    distance = _distance_from(best.centres).alias("distance")
    return best.routes.select(
        "http_route", "requests", "peak_hour", "cluster", distance
    )


def _build_hourly_profiles(logs: DataFrame, min_requests: int) -> DataFrame:
    hourly_counts = array(*(count_if(col("hour_of_day") == hour) for hour in _HOURS))
    counts = col("counts")
    return (
        logs.filter(col("http_route").isNotNull())
        .select("http_route", hour_of_day())
        .groupBy("http_route")
        .agg(F.count("*").alias("requests"), hourly_counts.alias("counts"))
        .filter(col("requests") >= min_requests)
        .select(
            "http_route",
            "requests",
            (array_position(counts, array_max(counts)) - 1)
            .cast("int")
            .alias("peak_hour"),
            transform(counts, lambda count: count / col("requests")).alias("profile"),
        )
    )


def _fit_k_means(profiles: DataFrame, num_clusters: int, seed: int) -> _Clustering:
    routes = profiles.withColumn("cluster", lit(0))
    if num_clusters > 1:
        features = profiles.withColumn("features", array_to_vector(col("profile")))
        model = KMeans(
            k=num_clusters, seed=seed, tol=0.0, maxIter=100, predictionCol="cluster"
        ).fit(features)
        routes = model.transform(features)
    mean_profile = array(*(avg(col("profile")[hour]) for hour in _HOURS))
    clusters = sorted(
        routes.groupBy("cluster")
        .agg(F.count("*").alias("routes"), mean_profile.alias("centre"))
        .collect()
    )
    centroids = [cluster.centre for cluster in clusters]
    sizes = [cluster.routes for cluster in clusters]
    explained_variance = (
        np.cov(centroids, rowvar=False, fweights=sizes, bias=True).trace()
        if len(clusters) > 1
        else 0.0
    )
    return _Clustering(routes, centroids, explained_variance)


def _distance_from(centroids: list[list[float]]) -> Column:
    centroid = get(array_literal(centroids, "array<double>"), col("cluster"))
    squared_diffs = zip_with(
        "profile", centroid, lambda share, mean: (share - mean) * (share - mean)
    )
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
