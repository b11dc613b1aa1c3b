"""Forecast half-hour volumes from each ticker's volume level and intraday seasonality.

Log volume is modelled as the sum of three effects: the market's intraday pattern, the ticker's
level, and the ticker's deviation from the market pattern. Patterns are shrunk towards zero, so
thinly traded tickers fall back on the market pattern instead of overfitting to noise.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    create_map,
    exp,
    lit,
    log,
    map_from_entries,
    map_zip_with,
    struct,
    try_element_at,
    zeroifnull,
)

from barflow.functions.times import minute_text
from barflow.models.holdout import is_holdout
from barflow.operators.bars import compute_half_hour_volumes
from barflow.schema import TICKER_DAY_COLUMNS
from barflow.scratch import materialize
from barflow.sources.datasets import read_dataset

# Shrinkage strength: the number of zero-effect pseudo-observations added to each estimate.
PRIOR_OBSERVATIONS = 5


def fit_volume_patterns(volumes: DataFrame) -> DataFrame:
    """Fit each ticker's log ``level`` and ``pattern``, a map from half hour to log effect."""
    ticker_window = Window.partitionBy("ticker")
    count, total = col("count"), col("total")

    def estimate_level(effect: Column) -> Column:
        return F.sum(total - count * effect).over(ticker_window) / F.sum(count).over(
            ticker_window
        )

    interval_stats = volumes.groupBy("ticker", "start").agg(
        F.count("*").alias("count"), F.sum(log("volume")).alias("total")
    )
    residuals = interval_stats.withColumn(
        "excess", total - count * estimate_level(lit(0))
    )
    # Safe to collect: there is one row per half hour of the day.
    effects = residuals.groupBy("start").agg(
        F.sum("excess") / (F.sum(count) + PRIOR_OBSERVATIONS)
    )
    market_pattern = create_map(
        *(lit(value) for row in effects.collect() for value in row)
    )
    market_pattern = market_pattern.cast("map<int,double>")

    market_effect = market_pattern[col("start")]
    deviation = (total - count * (col("level") + market_effect)) / (
        count + PRIOR_OBSERVATIONS
    )
    ticker_deviations = map_from_entries(collect_list(struct("start", deviation)))
    pattern = map_zip_with(
        market_pattern, ticker_deviations, lambda _, x, y: x + zeroifnull(y)
    )
    levels = interval_stats.withColumn("level", estimate_level(market_effect))
    return levels.groupBy("ticker").agg(
        F.max("level").alias("level"), pattern.alias("pattern")
    )


def predict_volumes(intervals: DataFrame, patterns: DataFrame) -> DataFrame:
    """Add a ``forecast`` for each row's ticker and ``start``, dropping unknown tickers."""
    effect = zeroifnull(try_element_at("pattern", col("start")))
    forecast = exp(col("level") + effect).alias("forecast")
    return intervals.join(patterns, "ticker").select(*intervals.columns, forecast)


def backtest_volumes(stored: DataFrame) -> DataFrame:
    """Train on earlier dates and return actual and forecast half-hour volumes for the holdout."""
    volumes = materialize(compute_half_hour_volumes(stored))
    in_holdout = is_holdout(volumes)
    patterns = fit_volume_patterns(volumes.filter(~in_holdout))
    start_minute = minute_text(col("start")).alias("start_minute")
    forecasts = predict_volumes(volumes.filter(in_holdout), patterns)
    return forecasts.select(*TICKER_DAY_COLUMNS, start_minute, "volume", "forecast")


def volume_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return forecast and actual half-hour volumes for the three latest stored dates."""
    return backtest_volumes(read_dataset(spark, data_dir, "minute_bars"))
