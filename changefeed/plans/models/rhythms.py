"""Cluster wikis by their hour-of-day activity profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_min,
    array_position,
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    sequence,
    sqrt,
    struct,
    transform,
    zip_with,
)

from changefeed.functions.aggregates import edit_count, sum_columns
from changefeed.functions.times import hour_of_day
from changefeed.sources.scratch import materialize

_MAX_ITERATIONS = 500
_MAX_ATTEMPTS = 20


def build_daily_profiles(events_df: DataFrame, min_events: int = 20) -> DataFrame:
    """Build a ``profile`` of event shares across the 24 UTC hours for each wiki with at least ``min_events`` events."""
    counts_by_hour = map_from_entries(collect_list(struct("hour", "edit_count")))
    shares = transform(
        sequence(lit(0), lit(23)),
        lambda hour: coalesce(col("by_hour")[hour], lit(0)) / col("edit_count"),
    )
    return (
        events_df.groupBy("wiki", hour_of_day("event_ts").alias("hour"))
        .agg(edit_count())
        .groupBy("wiki")
        .agg(*sum_columns("edit_count"), counts_by_hour.alias("by_hour"))
        .filter(col("edit_count") >= min_events)
        .select("wiki", "edit_count", shares.alias("profile"))
    )


def cluster_profiles(profiles_df: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Replace each ``profile`` with a ``cluster_id`` and its Euclidean ``distance`` to the cluster centroid.

    No cluster is empty. There are fewer than ``num_clusters`` only if there are fewer distinct profiles.
    """
    profiles_df = materialize(profiles_df)
    centroids = [
        row.profile
        for row in profiles_df.select("profile")
        .distinct()
        .orderBy("profile")
        .take(num_clusters + 1)
    ]
    if len(centroids) > num_clusters:
        centroids = _fit_centroids(profiles_df, num_clusters)
    distances = transform(
        lit(centroids).cast("array<array<double>>"), _distance_to_centroid
    )
    return (
        profiles_df.withColumn("distances", distances)
        .withColumn(
            "cluster_id",
            (array_position("distances", array_min("distances")) - 1).cast("int"),
        )
        .withColumn("distance", array_min("distances"))
        .drop("profile", "distances")
    )


def _fit_centroids(profiles_df: DataFrame, num_clusters: int) -> list[list[float]]:
    """Run k-means to convergence, retrying with a new seed if any cluster is empty."""
    points_df = (
        profiles_df.groupBy("profile")
        .count()
        .withColumn("features", array_to_vector(col("profile")))
    )
    for seed in range(_MAX_ATTEMPTS):
        model = KMeans(
            k=num_clusters,
            weightCol="count",
            seed=seed,
            tol=1e-12,
            maxIter=_MAX_ITERATIONS,
        ).fit(points_df)
        if model.summary.numIter >= _MAX_ITERATIONS:
            raise RuntimeError(f"k-means didn't settle in {_MAX_ITERATIONS} iterations")
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return sorted(centroid.tolist() for centroid in model.clusterCenters())
    raise RuntimeError(
        f"k-means found no {num_clusters} non-empty clusters in {_MAX_ATTEMPTS} attempts"
    )


def _distance_to_centroid(centre: Column) -> Column:
    squared_diffs = zip_with("profile", centre, lambda share, mean: (share - mean) ** 2)
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))
