"""Detect re-fetched bars that could overwrite stored data with stale or zeroed values."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from barflow.operators.cleaning import clean_records
from barflow.schema import KEY_COLUMNS, MEASURE_COLUMNS, RECORD_ORDER, VALUE_COLUMNS
from barflow.sources.datasets import read_feed

# Wide enough to hold any measure without loss of precision.
_COMMON_MEASURE_TYPE = "decimal(22,3)"


def find_stale_arrivals(records: DataFrame) -> DataFrame:
    """Find bars whose last received version is outdated and differs from the current version.

    A loader that merges in arrival order would leave these bars stale. Each row includes the
    ``current_load``, the ``stale_load`` that arrived last, and its ``stale_received_at`` timestamp.
    """
    values = struct(*VALUE_COLUMNS).alias("values")
    grouped = clean_records(records).groupBy(*KEY_COLUMNS)
    versions = grouped.agg(
        F.max(struct(*RECORD_ORDER, values)).alias("current"),
        F.max(struct("received_at", *RECORD_ORDER, values)).alias("arrived"),
    )
    return versions.filter(col("current.values") != col("arrived.values")).select(
        *KEY_COLUMNS,
        col("current.load_no").alias("current_load"),
        col("arrived.load_no").alias("stale_load"),
        col("arrived.received_at").alias("stale_received_at"),
    )


def find_zeroed_measures(records: DataFrame) -> DataFrame:
    """Find measures that are 0 in a bar's current version but were nonzero in an earlier one.

    Cleaning fills missing values with 0, so an incomplete re-fetch overwrites known values. Each
    row includes the last nonzero value as ``last_value`` and the ``load_no`` it came from.
    """

    def get_last_nonzero(name: str) -> Column:
        version = struct(*RECORD_ORDER, col(name).alias("value"))
        return F.max(when(col(name) != 0, version)).alias(name)

    def build_measure_struct(name: str) -> Column:
        value = col(f"{name}.value").cast(_COMMON_MEASURE_TYPE).alias("last_value")
        return struct(
            lit(name).alias("measure"), value, f"{name}.load_no", f"{name}.row_id"
        )

    current = F.max(struct(*RECORD_ORDER)).alias("current")
    bars = (
        clean_records(records)
        .groupBy(*KEY_COLUMNS)
        .agg(current, *map(get_last_nonzero, MEASURE_COLUMNS))
    )
    measures = bars.select(
        *KEY_COLUMNS,
        "current",
        inline(array(*map(build_measure_struct, MEASURE_COLUMNS))),
    )
    return measures.filter(col("row_id") != col("current.row_id")).drop(
        "current", "row_id"
    )


def stale_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw feed bars for which an outdated version arrived after the current one."""
    return find_stale_arrivals(read_feed(spark, data_dir))


def zeroed_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw feed values that a later, incomplete re-fetch overwrites with 0."""
    return find_zeroed_measures(read_feed(spark, data_dir))
