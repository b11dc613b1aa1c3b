"""Single-pass approximate statistics for table sizing and layout, with fixed memory per group."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    percentile_approx,
    to_date,
    xxhash64,
)

from barflow.operators.keyed import all_not_null, find_heavy_hitters
from barflow.schema import KEY_COLUMNS
from barflow.sources.datasets import read_dataset

QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 1000
# A HyperLogLog sketch with 2^14 registers counts distinct values with a standard error of 0.8%.
SKETCH_BITS = 14
HEAVY_HITTER_SHARE = 0.002


def estimate_volume_quantiles(minute_bars: DataFrame) -> DataFrame:
    """Compute the row count and approximate quantiles of positive volumes per ticker."""
    estimates = percentile_approx("volume", list(QUANTILES.values()), QUANTILE_ACCURACY)
    return (
        minute_bars.filter(isnotnull("ticker") & (col("volume") > 0))
        .groupBy("ticker")
        .agg(
            count("*").alias("row_count"),
            *(estimates[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def estimate_distinct_keys_by_arrival(raw_bars: DataFrame) -> DataFrame:
    """Count rows and estimate daily and cumulative distinct raw keys per arrival date.

    The cumulative count merges daily sketches, so its window processes only one small row per day.
    """
    daily_sketches = (
        raw_bars.filter(all_not_null(KEY_COLUMNS))
        .groupBy(to_date("received_at").alias("received_date"))
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg(xxhash64(*KEY_COLUMNS), SKETCH_BITS).alias("sketch"),
        )
    )
    cumulative_sketch = hll_union_agg("sketch").over(Window.orderBy("received_date"))
    return daily_sketches.select(
        "received_date",
        "row_count",
        hll_sketch_estimate("sketch").alias("keys_that_day"),
        hll_sketch_estimate(cumulative_sketch).alias("keys_so_far"),
    )


def approx_volume_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate p50, p90 and p99 minute volumes per ticker."""
    return estimate_volume_quantiles(read_dataset(spark, data_dir, "minute_bars"))


def approx_distinct_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct bar counts in the raw feed, to measure duplication from re-fetches."""
    return estimate_distinct_keys_by_arrival(read_dataset(spark, data_dir, "raw_bars"))


def approx_heavy_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Heavy-hitter tickers in the raw feed that would skew a table distributed by ticker.

    Ticker cardinality is low relative to the row count, so exact counting with map-side
    aggregation is as cheap as a sketch.
    """
    heavy_hitters = find_heavy_hitters(
        read_dataset(spark, data_dir, "raw_bars"), "ticker", HEAVY_HITTER_SHARE
    )
    return heavy_hitters.withColumnRenamed("rows", "estimated_rows")
