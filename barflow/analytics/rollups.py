"""Aggregate minute bars into longer intervals."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, median, row_number, when

from barflow.functions.times import interval_start, minute_of_day, minute_text
from barflow.operators.bars import (
    compute_half_hour_volumes,
    ohlc_aggregates,
    sum_aggregates,
    traded_measure,
    unique_bars,
)
from barflow.schema import BAR_SCHEMA, TICKER_DAY_COLUMNS
from barflow.sources.datasets import read_dataset

RESAMPLE_WIDTHS = (5, 15, 60)
MOVERS_PER_SIDE = 10

PRICE_SUMMARY = {
    name: BAR_SCHEMA[name] for name in ("open_price", "high", "low", "close_price")
}
TOTALS = {
    "volume": "decimal(25,1)",
    "notional": "decimal(30,1)",
    "numberoftrades": "decimal(25,1)",
}
DAILY_BAR = {
    "ticker": "string",
    "date": "date",
    **PRICE_SUMMARY,
    **TOTALS,
    "vwap": "double",
    "bars": "bigint",
}


def aggregate_daily_bars(minute_bars: DataFrame) -> DataFrame:
    """Aggregate to one bar per ticker and date, including VWAP and the minute bar count."""
    vwap = F.sum(traded_measure("notional")).cast("double") / F.sum(
        traded_measure("volume")
    ).cast("double")
    by_ticker_day = unique_bars(minute_bars, *PRICE_SUMMARY, *TOTALS).groupBy(
        *TICKER_DAY_COLUMNS
    )
    return by_ticker_day.agg(
        *ohlc_aggregates(minute_of_day()),
        *sum_aggregates(*TOTALS),
        vwap.alias("vwap"),
        count("*").alias("bars"),
    )


def resample(
    minute_bars: DataFrame, widths: Sequence[int] = RESAMPLE_WIDTHS
) -> DataFrame:
    """Resample bars to each width in minutes, aligned to midnight, in a single table scan."""
    bars = (
        unique_bars(minute_bars, *PRICE_SUMMARY, *TOTALS)
        # Partition by ticker-day first so bars are shuffled once rather than once per width.
        .repartition(*TICKER_DAY_COLUMNS)
        .withColumn("at", minute_of_day())
        .withColumn("width", explode(lit(list(widths))))
    )
    start_minute = interval_start(col("at"), col("width")).alias("start_minute")
    intervals = bars.groupBy("width", *TICKER_DAY_COLUMNS, start_minute).agg(
        *ohlc_aggregates(col("at")), *sum_aggregates(*TOTALS), count("*").alias("bars")
    )
    return intervals.withColumn("start_minute", minute_text(col("start_minute")))


def rank_movers(minute_bars: DataFrame, per_side: int = MOVERS_PER_SIDE) -> DataFrame:
    """Rank each date's top gainers and losers by open-to-close return."""
    by_ticker_day = unique_bars(minute_bars, *PRICE_SUMMARY).groupBy(
        *TICKER_DAY_COLUMNS
    )
    # Widen the decimal scale to avoid double rounding of the quotient.
    price_diff = (col("close_price") - col("open_price")).cast("decimal(20,12)")
    change = col("price_change")
    rank_window = Window.partitionBy("date", "side").orderBy(
        F.abs(change).desc(), "ticker"
    )
    return (
        by_ticker_day.agg(*ohlc_aggregates(minute_of_day()))
        .withColumn(
            "price_change", (price_diff / col("open_price")).cast("decimal(18,6)")
        )
        .filter(change != 0)
        .withColumn("side", when(change > 0, "gainer").otherwise("loser"))
        # Spark pushes this limit below the shuffle, so no task processes all rows for a date.
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= per_side)
        .select(
            "date",
            "side",
            "place",
            "ticker",
            "open_price",
            "close_price",
            "price_change",
        )
    )


def compute_volume_profile(minute_bars: DataFrame) -> DataFrame:
    """Compute total volume, daily median and volume share per ticker and half hour of the day."""
    profile = (
        compute_half_hour_volumes(minute_bars)
        .groupBy("ticker", minute_text(col("start")).alias("start_minute"))
        .agg(
            F.sum("volume").cast(TOTALS["volume"]).alias("volume"),
            count("*").alias("active_days"),
            median("volume").alias("median_volume"),
        )
    )
    total_volume = F.sum("volume").over(Window.partitionBy("ticker")).cast("double")
    return profile.withColumn(
        "volume_share", col("volume").cast("double") / total_volume
    )


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """One open, high, low, close and volume bar per ticker and day."""
    return aggregate_daily_bars(read_dataset(spark, data_dir, "minute_bars"))


def resample_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bars resampled to 5, 15 and 60 minutes."""
    return resample(read_dataset(spark, data_dir, "minute_bars"))


def top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each day's ten biggest gainers and losers."""
    return rank_movers(read_dataset(spark, data_dir, "minute_bars"))


def intraday_volume_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's intraday volume distribution by half hour."""
    return compute_volume_profile(read_dataset(spark, data_dir, "minute_bars"))
