"""Table write modes, bucketing and partitioning, and the queries that benefit from them."""

import datetime as dt
import logging
import math
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from barflow.operators.bars import sum_aggregates
from barflow.operators.columns import union_with_tag
from barflow.operators.joins import salted_join
from barflow.operators.keyed import find_heavy_hitters
from barflow.plans.intraday import PREVIEW_ROWS
from barflow.plans.store import create_scratch_store
from barflow.schema import BAR_SCHEMA, KEY_COLUMNS
from barflow.scratch import materialize, create_scratch_database
from barflow.session import estimated_bytes, run_together, setting
from barflow.sources import tables
from barflow.sources.datasets import read_dataset, register_dataset

log = logging.getLogger(__name__)

# Tickers with fewer rows are too small to cause a straggler task, regardless of their share.
MIN_HOT_KEY_ROWS = 100_000
# Target bucket size. A bucketed join runs one task per bucket.
BUCKET_BYTES = 128 << 20
MIN_BUCKETS = 8


def estimate_bucket_count(*scans: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> int:
    """Estimate a bucket count from the file sizes of the tables to be joined."""
    max_buckets = int(
        scans[0].sparkSession.conf.get("spark.sql.sources.bucketing.maxBuckets")
    )
    required_buckets = math.ceil(sum(map(estimated_bytes, scans)) / bucket_bytes)
    return min(max(required_buckets, MIN_BUCKETS), max_buckets)


def join_colocated(
    spark: SparkSession, stored: str, staged: str, min_hot_rows: int = MIN_HOT_KEY_ROWS
) -> DataFrame:
    """Join two tables co-bucketed by ticker, returning both sides' close and volume per key.

    Matching buckets are joined without a shuffle. Tickers with more rows than an average bucket
    would cause straggler tasks, so they go through a salted join on the full key instead.
    """

    def find_hot_tickers(table_name: str) -> list[str]:
        bucket_share = 1 / int(tables.describe_table(spark, table_name)["num_buckets"])
        heavy_hitters = find_heavy_hitters(
            tables.read_table(spark, table_name), "ticker", bucket_share
        )
        return [
            row.ticker
            for row in heavy_hitters.filter(col("rows") >= min_hot_rows).collect()
        ]

    def read_join_side(table_name: str, prefix: str) -> DataFrame:
        aliases = {"close_price": f"{prefix}_close", "volume": f"{prefix}_volume"}
        df = tables.read_table(spark, table_name).select(
            *KEY_COLUMNS, *aliases, tables.ROW_INDEX_COLUMN
        )
        return df.toDF(*KEY_COLUMNS, *aliases.values(), "place")

    hot_keys_by_table = run_together(
        spark, partial(find_hot_tickers, stored), partial(find_hot_tickers, staged)
    )
    is_hot = col("ticker").isin(
        sorted({ticker for tickers in hot_keys_by_table for ticker in tickers})
    )
    left = read_join_side(stored, "stored")
    right = read_join_side(staged, "staged")
    columns = [
        *KEY_COLUMNS,
        "stored_close",
        "staged_close",
        "stored_volume",
        "staged_volume",
    ]
    joined = (
        left.filter(~is_hot)
        .join(right.filter(~is_hot).hint("merge"), KEY_COLUMNS)
        .select(columns)
    )
    if any(hot_keys_by_table):
        hot_joined = salted_join(
            left.filter(is_hot), right.filter(is_hot), KEY_COLUMNS, salt="place"
        )
        joined = joined.unionByName(hot_joined)
    # Spark only uses bucketing on a subset of the join keys with this off, so materialize here.
    with setting(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"):
        return materialize(joined)


def filter_time_window(
    bars: DataFrame,
    first_date: dt.date,
    last_date: dt.date,
    from_minute: str,
    until_minute: str,
) -> DataFrame:
    """Filter bars to an inclusive date range and minutes in ``[from_minute, until_minute)``."""
    minute = col("minute")
    in_minute_range = (minute >= from_minute) & (minute < until_minute)
    return bars.filter(col("date").between(first_date, last_date) & in_minute_range)


def write_table_modes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the batch to a bar table copy in each mode; return row count and volume per date."""
    database = create_scratch_database(spark)
    stored = read_dataset(spark, data_dir, "minute_bars")
    batch = read_dataset(spark, data_dir, "staged_bars")

    def write_with_mode(mode: str) -> DataFrame:
        table_name = f"{database}.after_{mode}"
        tables.write_table(stored, table_name)
        tables.create_table(spark, table_name, BAR_SCHEMA)
        try:
            tables.write_table(batch, table_name, mode)
        except tables.TableExistsError as exc:
            log.warning("Write refused: %s", exc)
        return tables.read_table(spark, table_name)

    results = run_together(
        spark, *(partial(write_with_mode, mode) for mode in tables.WRITE_MODES)
    )
    combined = union_with_tag(
        dict(zip(tables.WRITE_MODES, results, strict=True)), "write_mode"
    )
    row_count = count("*").alias("row_count")
    return combined.groupBy("write_mode", "date").agg(
        row_count, *sum_aggregates("volume")
    )


def ticker_colocated_join(
    spark: SparkSession, data_dir: str, buckets: int | None = None
) -> DataFrame:
    """Bucket the stored and staged bars by ticker and join them to compare their values."""
    database = create_scratch_database(spark)
    inputs = {
        name: read_dataset(spark, data_dir, name)
        for name in ("minute_bars", "staged_bars")
    }
    buckets = buckets or estimate_bucket_count(*inputs.values())

    def write_bucketed_table(dataset: str) -> str:
        table_name = f"{database}.{dataset}"
        tables.write_bucketed(
            inputs[dataset], table_name, "ticker", buckets, KEY_COLUMNS
        )
        return table_name

    table_names = run_together(
        spark, *(partial(write_bucketed_table, dataset) for dataset in inputs)
    )
    return join_colocated(spark, *table_names)


def time_range_scan(
    spark: SparkSession,
    data_dir: str,
    first_date: dt.date = dt.date(2024, 2, 12),
    last_date: dt.date = dt.date(2024, 2, 16),
    from_minute: str = "09:30:00",
    until_minute: str = "10:30:00",
) -> DataFrame:
    """Read a time window of the table, pruning partitions by date and sorted pages by minute."""
    stored = create_scratch_store(spark, data_dir).bars.read()
    return filter_time_window(stored, first_date, last_date, from_minute, until_minute)


def preview_table(
    spark: SparkSession, data_dir: str, limit: int | None = PREVIEW_ROWS
) -> DataFrame:
    """Read a few rows of the bar table by name, as a cheap sanity check after a load."""
    table_name = register_dataset(
        spark, data_dir, "minute_bars", create_scratch_database(spark)
    )
    return tables.read_table(spark, table_name, limit)
