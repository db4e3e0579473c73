"""Cluster service groups by their normalized daily load shape."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hfc_analytics.operators.utilization import filter_finite_samples, hourly_peaks
from hfc_analytics.schemas import SERVICE_GROUP_KEYS
from hfc_analytics.session import run_concurrently

_HOURS = range(24)


def _total(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def busy_hour(shape_column: str) -> Column:
    """Return the hour at which a load shape peaks, taking the earliest on ties."""
    return F.array_position(shape_column, F.array_max(shape_column)) - 1


def compute_daily_shapes(up_samples: DataFrame) -> DataFrame:
    """Compute each service group's ``shape``: its 24 mean hourly peaks divided by their mean, which must be positive."""
    peaks = hourly_peaks(
        filter_finite_samples(up_samples, SERVICE_GROUP_KEYS), SERVICE_GROUP_KEYS
    ).withColumn("hour", F.hour("hour_start"))
    hourly_means = F.array(
        *(F.avg(F.when(F.col("hour") == hour, F.col("peak_util"))) for hour in _HOURS)
    )
    daily_profiles = peaks.groupBy(*SERVICE_GROUP_KEYS).agg(hourly_means.alias("means"))
    # A missing hour makes the level null, so the filter below drops the group.
    with_level = daily_profiles.withColumn(
        "level", _total(F.col("means")) / len(_HOURS)
    )
    shape = F.transform("means", lambda mean: mean / F.col("level"))
    return with_level.filter(F.col("level") > 0).select(
        *SERVICE_GROUP_KEYS, shape.alias("shape")
    )


def cluster_shapes(
    shapes: DataFrame, max_clusters: int, restarts: int = 3
) -> DataFrame:
    """Add a ``cluster_id`` from the lowest-cost k-means run, capping k at the number of distinct shapes.

    ``shapes`` is scanned many times.
    """
    k = shapes.select("shape").distinct().limit(max_clusters).count()
    if k < 2:
        return shapes.withColumn("cluster_id", F.lit(0).cast("bigint"))
    points = shapes.withColumn("features", array_to_vector("shape"))
    fit_tasks = (
        partial(KMeans(k=k, initSteps=k + 1, seed=seed).fit, points)
        for seed in range(restarts)
    )
    summaries = [
        model.summary for model in run_concurrently(shapes.sparkSession, *fit_tasks)
    ]
    best = min(summaries, key=lambda summary: summary.trainingCost)
    return best.predictions.select(
        *shapes.columns, F.col("prediction").cast("bigint").alias("cluster_id")
    )


def compute_centroids(clustered: DataFrame) -> DataFrame:
    """Return each cluster's service group count, its centroid (``centre``) and the centroid's busy hour."""
    centroid = F.array(*(F.avg(F.col("shape")[hour]) for hour in _HOURS))
    centroids = clustered.groupBy("cluster_id").agg(
        F.count("*").alias("service_groups"), centroid.alias("centre")
    )
    return centroids.withColumn("busy_hour", busy_hour("centre"))


def describe_members(clustered: DataFrame, centroids: DataFrame) -> DataFrame:
    """Return each service group's cluster, its Euclidean distance to the centroid and its own busy hour."""
    squared_diffs = F.zip_with("shape", "centre", lambda x, y: F.pow(x - y, 2))
    distance = F.sqrt(_total(squared_diffs)).alias("distance")
    # The centroids are safe to broadcast: there is only one row per cluster.
    members = clustered.join(
        F.broadcast(centroids.select("cluster_id", "centre")), "cluster_id"
    )
    return members.select(
        *SERVICE_GROUP_KEYS,
        "cluster_id",
        distance,
        busy_hour("shape").alias("busy_hour")
    )
