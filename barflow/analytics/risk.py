"""Risk metrics: realized volatility, maximum drawdown and market beta."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, isnotnull, lead, sequence, sqrt

from barflow.functions.numbers import to_ticks
from barflow.functions.statistics import pearson, slope
from barflow.functions.times import MINUTES_PER_DAY, minute_of_day
from barflow.operators.bars import (
    get_valid_closes,
    cumulative_day_window,
    log_return,
    intraday_window,
)
from barflow.operators.dates import collect_distinct_dates
from barflow.operators.joins import lookup_join
from barflow.schema import TICKER_DAY_COLUMNS
from barflow.sources.datasets import read_dataset

INDEX_TICKER = "ZZINDEX"
MIN_OBSERVATIONS = 20
# Broadcast index prices up to this row count (about two years of data).
MAX_BROADCAST_PRICES = 750_000


def compute_daily_risk(minute_bars: DataFrame) -> DataFrame:
    """Compute realized volatility and maximum drawdown per ticker-day with at least two closes."""
    price = to_ticks(col("close_price"))
    bar_metrics = get_valid_closes(minute_bars).withColumns(
        {
            "log_return": log_return("close_price"),
            "drawdown": 1 - price / F.max(price).over(cumulative_day_window()),
        }
    )
    daily_metrics = bar_metrics.groupBy(*TICKER_DAY_COLUMNS).agg(
        count("log_return").alias("return_count"),
        sqrt(F.sum(col("log_return") * col("log_return"))).alias("realized_volatility"),
        F.max("drawdown").alias("max_drawdown"),
    )
    return daily_metrics.filter(col("return_count") > 0)


def regress_on_index(
    minute_bars: DataFrame,
    index_ticker: str = INDEX_TICKER,
    max_broadcast_prices: int = MAX_BROADCAST_PRICES,
) -> DataFrame:
    """Compute each non-index ticker's ``beta`` and ``correlation`` against the index.

    Each return between consecutive intraday bars is paired with the index return over the same
    interval, using the latest known index prices. Forward-filling those prices to every minute
    turns the as-of join into an equi-join with evenly distributed keys.
    """
    is_index = col("ticker") == index_ticker
    valid_until = lead("at", default=MINUTES_PER_DAY).over(intraday_window("at"))
    index_prices = (
        get_valid_closes(minute_bars.filter(is_index))
        .withColumn("at", minute_of_day())
        .select(
            "date",
            "at",
            valid_until.alias("until"),
            col("close_price").alias("index_price"),
        )
        .withColumn("at", explode(sequence("at", col("until") - 1)))
        .drop("until")
    )
    max_index_rows = (
        len(collect_distinct_dates(minute_bars.filter(is_index))) * MINUTES_PER_DAY
    )
    index_prices = index_prices.hint(
        "broadcast" if max_index_rows <= max_broadcast_prices else "shuffle_hash"
    )

    bars = get_valid_closes(minute_bars.filter(~is_index)).withColumn(
        "at", minute_of_day()
    )
    returns = lookup_join(bars, index_prices, ["date", "at"], "inner").select(
        "ticker",
        log_return("close_price", "at").alias("own"),
        log_return("index_price", "at").alias("market"),
    )
    regressions = (
        returns.filter(isnotnull("market"))
        .groupBy("ticker")
        .agg(
            count("*").alias("observations"),
            slope("own", "market").alias("beta"),
            pearson("own", "market").alias("correlation"),
        )
    )
    return regressions.filter(col("observations") >= MIN_OBSERVATIONS)


def daily_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Realized volatility and maximum drawdown per ticker and day."""
    return compute_daily_risk(read_dataset(spark, data_dir, "minute_bars"))


def beta_to_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each ticker's beta and correlation against the index fund."""
    return regress_on_index(read_dataset(spark, data_dir, "minute_bars"))
