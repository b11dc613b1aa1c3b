"""Spark session setup and execution helpers."""

import math
import sys
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import cache, wraps

from pyspark import SparkContext, cloudpickle, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import spark_partition_id

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Duplicate keys compress so well that Spark's default thresholds would detect skew too late.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "96MB",
    # A load uses more generated classes than fit in Spark's default 100-entry codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the Python call site of every expression costs more than planning these jobs.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# A shuffle is only worthwhile once a partition exceeds this multiple of the average rows per core.
_MAX_SKEW_RATIO = 1.25


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to spark-submit."""
    builder = SparkSession.builder.appName("barflow")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """Override a session config value and restore it on context exit."""
    previous_value = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous_value)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` until context exit. Cached blocks are recomputed after executor loss."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes. For a plain scan, this is the total file size."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions.

    Passing this to ``repartition`` prevents AQE from coalescing partitions that are small but
    expensive to process.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame) -> DataFrame:
    """Repartition a scan that has far fewer partitions than there are cores.

    Useful before expensive per-row processing. Larger inputs are returned without a shuffle.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores) if 4 * df.rdd.getNumPartitions() <= num_cores else df
    )


def rebalance_after_filter(rows: DataFrame, rows_per_task: int) -> DataFrame:
    """Repartition a filtered scan if the remaining rows are skewed across its partitions.

    The partition count does not reveal this skew, so rows are counted per partition, which reads
    only the filter columns. No shuffle is done if the rows are already balanced across the cores.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    partition_counts_df = (
        rows.select(spark_partition_id().alias("split")).groupBy("split").count()
    )
    total_rows, max_partition_rows = partition_counts_df.agg(
        F.sum("count"), F.max("count")
    ).collect()[0]
    if not total_rows or max_partition_rows <= _MAX_SKEW_RATIO * total_rows / num_cores:
        return rows
    return rows.repartition(
        num_cores * math.ceil(total_rows / (num_cores * rows_per_task))
    )


def run_together(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent Spark actions concurrently so a small write does not idle the cluster.

    Returns their results in order. If an action fails, its error is raised after all have finished.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def built_once(builder: Callable) -> Callable:
    """Memoize an expression builder per SparkContext.

    Building a large expression takes hundreds of JVM calls, and streams need it every micro-batch.
    """
    memoized = cache(lambda sc, *args: builder(*args))
    return wraps(builder)(lambda *args: memoized(SparkContext.getOrCreate(), *args))


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so executors do not need the package installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
