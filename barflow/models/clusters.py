"""Cluster tickers by their normalized intraday volume profile."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    avg,
    col,
    create_map,
    lit,
    sqrt,
    struct,
    when,
    zip_with,
)

from barflow.functions.times import interval_start, minute_of_day
from barflow.operators.bars import HALF_HOUR, unique_bars
from barflow.scratch import materialize
from barflow.sources.datasets import read_dataset

CLUSTERS = 4
# Half-hour interval starts for the regular session (09:30 to 16:00), in minutes after midnight.
SESSION_STARTS = range(570, 960, HALF_HOUR)

_MAX_ITERATIONS = 100
_SEED = 1


def compute_volume_shapes(stored: DataFrame) -> DataFrame:
    """Compute each ticker's volume profile (``shape``): its share of session volume per half hour."""
    bars = unique_bars(stored.filter(col("volume") > 0), "volume")
    start = col("start")
    volume = col("volume").cast("double")
    interval_volumes = (
        F.sum(when(start == minute, volume).otherwise(0)) for minute in SESSION_STARTS
    )
    shares = (interval_volume / F.sum(volume) for interval_volume in interval_volumes)
    return (
        bars.withColumn("start", interval_start(minute_of_day(), HALF_HOUR))
        .filter(start.between(SESSION_STARTS[0], SESSION_STARTS[-1]))
        .groupBy("ticker")
        .agg(array(*shares).alias("shape"))
    )


def cluster_shapes(shapes: DataFrame, num_clusters: int = CLUSTERS) -> DataFrame:
    """Return each ticker's k-means ``cluster`` and its ``distance`` from the centroid."""
    shapes = materialize(shapes)
    if shapes.isEmpty():
        return shapes.select(
            "ticker", lit(0).alias("cluster"), lit(0.0).alias("distance")
        )
    features_df = shapes.withColumn("features", array_to_vector("shape"))
    # Spark's block solver fails when there are fewer distinct shapes than clusters.
    k_means = KMeans(
        k=num_clusters,
        solver="row",
        maxIter=_MAX_ITERATIONS,
        seed=_SEED,
        predictionCol="cluster",
    )
    assignments = k_means.fit(features_df).transform(features_df)

    distance, non_empty_clusters = _distance_to_mean(assignments)
    # K-means can leave a cluster empty. Reseed it with the shape farthest from its centroid.
    for empty_cluster in sorted(set(range(num_clusters)) - non_empty_clusters):
        outlier = _worst_fitting_shape(assignments, distance)
        if outlier is None:
            break
        new_cluster = when(col("shape") == lit(outlier), empty_cluster).otherwise(
            col("cluster")
        )
        assignments = assignments.withColumn("cluster", new_cluster)
        distance, _ = _distance_to_mean(assignments)
    return assignments.select("ticker", "cluster", distance.alias("distance"))


def volume_shape_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the stored tickers into four clusters by intraday volume profile."""
    return cluster_shapes(
        compute_volume_shapes(read_dataset(spark, data_dir, "minute_bars"))
    )


def _distance_to_mean(assignments: DataFrame) -> tuple[Column, set[int]]:
    """Return a Euclidean distance-to-centroid expression and the IDs of non-empty clusters."""
    mean_shape = array(*(avg(col("shape")[i]) for i in range(len(SESSION_STARTS))))
    centroids = dict(assignments.groupBy("cluster").agg(mean_shape).collect())
    centroid_map = create_map(
        *(lit(item) for entry in centroids.items() for item in entry)
    )
    diffs = zip_with(
        "shape", centroid_map[col("cluster")], lambda share, mean: share - mean
    )
    return sqrt(aggregate(diffs, lit(0.0), lambda acc, x: acc + x * x)), set(centroids)


def _worst_fitting_shape(
    assignments: DataFrame, distance: Column
) -> list[float] | None:
    """Return the shape farthest from its centroid.

    Only clusters with multiple distinct shapes are considered. Return ``None`` if there are none.
    """
    cluster_stats = assignments.groupBy("cluster").agg(
        (F.min("shape") != F.max("shape")).alias("mixed"),
        F.max(struct(distance, "shape")).alias("worst"),
    )
    return cluster_stats.filter("mixed").agg(F.max("worst")["shape"]).collect()[0][0]
