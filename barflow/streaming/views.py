"""Materialized views over the raw feed stream: five-minute bars, volume alerts and latest bars."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from barflow.analytics.rollups import PRICE_SUMMARY
from barflow.functions.times import interval_start, minute_of_day, minute_text
from barflow.operators.bars import ohlc_aggregates, sum_aggregates, intraday_window
from barflow.operators.cleaning import clean_records, get_latest_bars
from barflow.operators.keyed import max_row_per_key
from barflow.schema import BAR_SCHEMA, KEY_COLUMNS, RECORD_ORDER, TICKER_DAY_COLUMNS
from barflow.scratch import materialized, create_scratch_database, new_scratch_path
from barflow.session import spread
from barflow.sources.datasets import read_dataset, stream_dataset
from barflow.sources.dated_table import DatedTable, PartitionKeys
from barflow.streaming.deliveries import DeliveryLog
from barflow.streaming.runner import (
    STREAM_BUCKETS,
    estimate_feed_buckets,
    run_foreach_batch,
)

BASELINE_MINUTES = 30
MIN_BASELINE_BARS = 5
SURGE_FACTOR = 5

INTERVAL_BAR_SCHEMA = {
    "ticker": "string",
    "date": "date",
    "start_minute": "string",
    **PRICE_SUMMARY,
    "volume": "decimal(25,1)",
    "bars": "bigint",
}
ALERT_SCHEMA = {
    **{name: BAR_SCHEMA[name] for name in (*KEY_COLUMNS, "volume")},
    "background_bars": "bigint",
    "background_volume": "double",
}
BOARD_SCHEMA = BAR_SCHEMA | {"load_no": "bigint"}


def follow_intervals(
    records: DataFrame,
    table: str,
    checkpoint: str,
    every: str | None = None,
    width: int = 5,
    buckets: int = STREAM_BUCKETS,
) -> DataFrame:
    """Maintain a table of ``width``-minute bars. A corrected minute replaces its old values."""

    def aggregate_bars(bars: DataFrame) -> DataFrame:
        return bars.groupBy(*TICKER_DAY_COLUMNS, "start_minute").agg(
            *ohlc_aggregates(minute_of_day()),
            *sum_aggregates("volume"),
            F.count("*").alias("bars"),
        )

    order = ["start_minute", "ticker"]
    view = DatedTable(
        records.sparkSession,
        table,
        INTERVAL_BAR_SCHEMA,
        order=order,
        new_buckets=buckets,
    )
    group_exprs = {"start_minute": minute_text(interval_start(minute_of_day(), width))}
    return _maintain_view(records, view, group_exprs, aggregate_bars, checkpoint, every)


def follow_alerts(
    records: DataFrame,
    table: str,
    checkpoint: str,
    every: str | None = None,
    buckets: int = STREAM_BUCKETS,
) -> DataFrame:
    """Maintain a table of :func:`volume_surges`. A correction can add, update or retract alerts."""
    view = DatedTable(records.sparkSession, table, ALERT_SCHEMA, new_buckets=buckets)
    return _maintain_view(records, view, {}, volume_surges, checkpoint, every)


def follow_board(
    records: DataFrame,
    table: str,
    checkpoint: str,
    every: str | None = None,
    buckets: int = STREAM_BUCKETS,
) -> DataFrame:
    """Maintain a table with the latest bar for each ticker.

    The state is only one row per ticker, so it is kept in Spark's state store. Each micro-batch
    emits rows for its own tickers, and only their old and new partitions are rewritten.
    """
    view = DatedTable(
        records.sparkSession, table, BOARD_SCHEMA, order=["ticker"], new_buckets=buckets
    )

    def upsert_batch(batch_df: DataFrame) -> None:
        with materialized(batch_df) as updates:
            if new_partitions := view.parts_of(updates):
                tickers = updates.select("ticker")
                existing_bars = view.read(view.in_same_buckets(new_partitions)).join(
                    tickers, "ticker", "semi"
                )
                view.replace_groups(
                    tickers, updates, new_partitions | view.parts_of(existing_bars)
                )

    bars = clean_records(records).select(*BAR_SCHEMA, *RECORD_ORDER)
    latest_bars = max_row_per_key(bars, ["ticker"], ["date", "minute", *RECORD_ORDER])
    with view.writing():
        run_foreach_batch(
            latest_bars, checkpoint, upsert_batch, every, output_mode="update"
        )
    return view.read()


def volume_surges(bars: DataFrame) -> DataFrame:
    """Return bars whose volume exceeds ``SURGE_FACTOR`` times the trailing 30-minute mean.

    Expects one bar per key.
    """
    baseline_window = intraday_window(minute_of_day()).rangeBetween(
        -BASELINE_MINUTES, -1
    )
    count = col("background_bars")
    total = col("background_total")
    surges = (
        bars.select(*KEY_COLUMNS, "volume")
        .filter(col("volume") > 0)
        .withColumn("background_bars", F.count("*").over(baseline_window))
        .withColumn("background_total", F.sum("volume").over(baseline_window))
        .filter(
            (count >= MIN_BASELINE_BARS)
            & (col("volume") * count > SURGE_FACTOR * total)
        )
    )
    mean = total.cast("double") / count
    return surges.select(*KEY_COLUMNS, "volume", count, mean.alias("background_volume"))


def stream_five_minute_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw feed and return the resulting five-minute bars."""
    return _run_on_feed(spark, data_dir, follow_intervals, "five_minute_bars")


def stream_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw feed and return the volume alerts that remain after all corrections."""
    return _run_on_feed(spark, data_dir, follow_alerts, "volume_alerts")


def stream_latest_bar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw feed and return the latest bar for each ticker."""
    return _run_on_feed(spark, data_dir, follow_board, "latest_bars")


def _maintain_view(
    records: DataFrame,
    view: DatedTable,
    group_exprs: Mapping[str, Column],
    transform: Callable[[DataFrame], DataFrame],
    checkpoint: str,
    every: str | None,
) -> DataFrame:
    """Recompute the view's rows for each group of bars affected by a micro-batch."""

    def refresh(
        affected_groups: DataFrame, latest_bars: DataFrame, partitions: PartitionKeys
    ) -> None:
        view.replace_groups(affected_groups, transform(latest_bars), partitions)

    def process_batch(delivery_log: DeliveryLog, batch_df: DataFrame) -> None:
        delivery_log.absorb(
            get_latest_bars(clean_records(spread(batch_df))), group_exprs, refresh
        )

    with view.writing():
        run_foreach_batch(
            records,
            checkpoint,
            partial(process_batch, DeliveryLog(view, RECORD_ORDER)),
            every,
        )
    return view.read()


def _run_on_feed(
    spark: SparkSession, data_dir: str, job: Callable[..., DataFrame], name: str
) -> DataFrame:
    records = stream_dataset(spark, data_dir, "raw_bars")
    table = f"{create_scratch_database(spark)}.{name}"
    buckets = estimate_feed_buckets(read_dataset(spark, data_dir, "raw_bars"))
    return job(records, table, new_scratch_path(spark, "progress"), buckets=buckets)
