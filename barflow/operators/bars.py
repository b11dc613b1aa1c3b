"""Time series operations on the stored bar table.

The table has no uniqueness constraint, so every analysis starts with :func:`unique_bars`.
After deduplication, a ticker has at most 1,440 bars per day regardless of the input. This bound
makes windows and arrays over one ticker-day safe throughout the library.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    lag,
    log,
    max_by,
    min_by,
    when,
    zeroifnull,
)

from barflow.functions.numbers import positive_or_null, to_ticks
from barflow.functions.times import interval_start, is_stored_minute, minute_of_day
from barflow.operators.keyed import all_not_null, max_row_per_key
from barflow.schema import KEY_COLUMNS, TICKER_DAY_COLUMNS, VALUE_COLUMNS

HALF_HOUR = 30

# For duplicate keys, keep the row that ranks highest by these columns.
DEDUP_ORDER = ["volume", *(name for name in VALUE_COLUMNS if name != "volume")]


def has_valid_key() -> Column:
    """Check that a stored row has a ticker, a date and a well-formed minute. Never null."""
    return all_not_null(KEY_COLUMNS) & is_stored_minute(col("minute"))


def unique_bars(stored: DataFrame, *columns: str) -> DataFrame:
    """Return one row per valid key, with ``columns`` taken from the highest-ranked row.

    Columns after the last requested one in ``DEDUP_ORDER`` can't affect the result and aren't read.
    """
    order_cols = DEDUP_ORDER[: 1 + max(DEDUP_ORDER.index(name) for name in columns)]
    valid_df = stored.filter(has_valid_key()).select(*KEY_COLUMNS, *order_cols)
    return max_row_per_key(valid_df, KEY_COLUMNS, order_cols).select(
        *KEY_COLUMNS, *columns
    )


def intraday_window(order_col: Column | str = "minute") -> WindowSpec:
    """Return a window partitioned by ticker and date, ordered by time."""
    return Window.partitionBy(*TICKER_DAY_COLUMNS).orderBy(order_col)


def cumulative_day_window(order_col: Column | str = "minute") -> WindowSpec:
    """Return a ticker-day window from the first row through the current row."""
    return intraday_window(order_col).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def get_valid_closes(stored: DataFrame) -> DataFrame:
    """Return the key columns and ``close_price`` of deduplicated bars with a positive close."""
    return unique_bars(stored, "close_price").filter(col("close_price") > 0)


def log_return(price_col: str, order_col: str = "minute") -> Column:
    """Compute the log return from the previous row of the ticker-day; null for the first row."""
    price_ticks = to_ticks(col(price_col))
    return log(price_ticks / lag(price_ticks).over(intraday_window(order_col)))


def ohlc_aggregates(time: Column) -> list[Column]:
    """Build open, high, low and close aggregates, ignoring non-positive prices."""
    return [
        min_by("open_price", when(col("open_price") > 0, time)).alias("open_price"),
        F.max(positive_or_null("high")).alias("high"),
        F.min(positive_or_null("low")).alias("low"),
        max_by("close_price", when(col("close_price") > 0, time)).alias("close_price"),
    ]


def sum_aggregates(*columns: str) -> list[Column]:
    """Build exact sum aggregates for the given measures, treating nulls as 0."""
    return [zeroifnull(F.sum(name)).alias(name) for name in columns]


def traded_measure(column: str) -> Column:
    """Return a measure for use in average prices; null unless volume and notional are positive."""
    return when((col("volume") > 0) & (col("notional") > 0), col(column))


def compute_half_hour_volumes(stored: DataFrame) -> DataFrame:
    """Sum positive ``volume`` by ticker, date and half-hour interval (``start``, in minutes)."""
    bars = unique_bars(stored.filter(col("volume") > 0), "volume")
    return bars.groupBy(*TICKER_DAY_COLUMNS, _half_hour()).agg(
        F.sum("volume").alias("volume")
    )


def half_hour_returns(stored: DataFrame) -> DataFrame:
    """Compute the close-to-close ``log_return`` between adjacent half hours (``start``) of a day."""
    last_close = max_by("close_price", minute_of_day()).alias("close_price")
    # Repartition by ticker-day so that the aggregation and the window share one shuffle.
    bars = get_valid_closes(stored).repartition(*TICKER_DAY_COLUMNS)
    prices = bars.groupBy(*TICKER_DAY_COLUMNS, _half_hour()).agg(last_close)
    is_adjacent = (
        lag("start").over(intraday_window("start")) == col("start") - HALF_HOUR
    )
    return_col = when(is_adjacent, log_return("close_price", "start")).alias(
        "log_return"
    )
    return prices.select(*TICKER_DAY_COLUMNS, "start", return_col).filter(
        isnotnull("log_return")
    )


def _half_hour() -> Column:
    return interval_start(minute_of_day(), HALF_HOUR).alias("start")
