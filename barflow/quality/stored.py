"""Data quality checks on stored bars that are not performed during loading."""

from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_prepend,
    array_remove,
    arrays_zip,
    bool_and,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    inline,
    lag,
    lit,
    size,
    sort_array,
    when,
    zeroifnull,
)

from barflow.functions.times import minute_of_day, minute_text
from barflow.operators.bars import (
    get_valid_closes,
    has_valid_key,
    unique_bars,
    intraday_window,
)
from barflow.operators.columns import compute_once
from barflow.operators.dates import with_sessions
from barflow.operators.keyed import all_not_null
from barflow.schema import BAR_SCHEMA, KEY_COLUMNS, MEASURE_COLUMNS, TICKER_DAY_COLUMNS
from barflow.sources.datasets import read_dataset

NEIGHBOURS_PER_SIDE = 5
MIN_NEIGHBOURS = 4
SPIKE_PERCENT = 10
MIN_GAP_MINUTES = 15
# Minimum bar count for each evidence level. Even if half of all bars opened at their low, the
# odds of a chance match would be about 1 in a million for "strong" and 1 in 128 for "fair".
MIN_BARS_BY_EVIDENCE = {"strong": 20, "fair": 7, "weak": 1}


def get_rule_violations() -> Column:
    """Return an array column with the names of the consistency rules a stored row violates."""
    high, low, average, volume, notional = map(
        col, ("high", "low", "average", "volume", "notional")
    )
    price_outside_range = _any_of(
        (price > 0) & ((price < low) | (price > high))
        for price in (col("open_price"), col("close_price"), average)
    )
    # Allow a rounding tolerance of 1 plus 1% of the notional.
    notional_mismatch = F.abs(average * volume - notional) * 100 > notional + 100
    rules = {
        "null_key": ~all_not_null(KEY_COLUMNS),
        "missing_value": _any_of(zeroifnull(name) == 0 for name in MEASURE_COLUMNS),
        "negative_value": _any_of(col(name) < 0 for name in MEASURE_COLUMNS),
        "high_below_low": (high > 0) & (high < low),
        "price_outside_range": (low > 0) & (high >= low) & price_outside_range,
        "notional_mismatch": (average > 0)
        & (volume > 0)
        & (notional > 0)
        & notional_mismatch,
    }
    violations = (
        when(is_violated, name).otherwise("") for name, is_violated in rules.items()
    )
    return array_remove(array(*violations), "")


def find_spikes(
    stored_df: DataFrame, threshold_percent: int = SPIKE_PERCENT
) -> DataFrame:
    """Find closes more than ``threshold_percent`` from the median of their same-day neighbours.

    The median is used because, unlike the mean, it is robust to a second outlier nearby.
    """
    offsets = [
        offset
        for offset in range(-NEIGHBOURS_PER_SIDE, NEIGHBOURS_PER_SIDE + 1)
        if offset
    ]
    # Closes are positive, so 0 is a safe sentinel for offsets outside the day's window.
    sentinel = lit(0).cast(BAR_SCHEMA["close_price"])
    neighbour_closes = (
        coalesce(lag("close_price", offset).over(intraday_window()), sentinel)
        for offset in offsets
    )
    bars_df = get_valid_closes(stored_df).withColumn("nearby", array(*neighbour_closes))
    ranked_df = compute_once(
        bars_df, "ranked", sort_array(array_remove("nearby", sentinel))
    )
    count = size("ranked")
    lower, upper = (
        get("ranked", (position / 2).cast("int")) for position in (count - 1, count)
    )
    median = col("neighbour_median")
    medians_df = ranked_df.select(
        *KEY_COLUMNS,
        "close_price",
        ((lower + upper) / 2).cast("decimal(11,4)").alias("neighbour_median"),
        count.alias("neighbours"),
    )
    is_spike = F.abs(col("close_price") - median) * 100 > median * threshold_percent
    return medians_df.filter((col("neighbours") >= MIN_NEIGHBOURS) & is_spike)


def find_gaps(
    stored_df: DataFrame, calendar_df: DataFrame, min_minutes: int = MIN_GAP_MINUTES
) -> DataFrame:
    """Find session gaps of at least ``min_minutes`` on ticker-days that have in-session bars."""
    minute = col("at")
    coverage_df = (
        stored_df.filter(has_valid_key())
        .select(*TICKER_DAY_COLUMNS, minute_of_day().alias("at"))
        .transform(with_sessions, calendar_df)
        .filter((minute >= col("open_minute")) & (minute < col("close_minute")))
        .groupBy(*TICKER_DAY_COLUMNS, "open_minute", "close_minute")
        .agg(sort_array(collect_set("at")).alias("covered"))
    )
    # Pad with the minutes just outside the session to detect leading and trailing gaps.
    before = array_prepend("covered", col("open_minute") - 1).alias("before")
    after = array_append("covered", col("close_minute")).alias("after")
    gap_start = col("before") + 1
    gap_end = col("after") - 1
    return (
        coverage_df.select(*TICKER_DAY_COLUMNS, inline(arrays_zip(before, after)))
        .select(
            *TICKER_DAY_COLUMNS,
            minute_text(gap_start).alias("first_minute"),
            minute_text(gap_end).alias("last_minute"),
            (gap_end - gap_start + 1).alias("missing_minutes"),
        )
        .filter(col("missing_minutes") >= min_minutes)
    )


def find_overwritten_opens(stored_df: DataFrame) -> DataFrame:
    """Find ticker-days on which every non-flat bar opens at its low.

    This pattern indicates the faulty update that copied lows into open prices. The check does not
    need the feed, so it also finds days too old to be repaired from it. All matching days are
    returned; days with few bars may be false positives, as indicated by ``evidence``.
    """
    bars_df = unique_bars(stored_df, "high", "low", "open_price")
    low = col("low")
    open_price = col("open_price")
    daily_df = (
        bars_df.filter((low > 0) & ~col("high").eqNullSafe(low) & (open_price > 0))
        .groupBy(*TICKER_DAY_COLUMNS)
        .agg(
            F.count("*").alias("bars"), bool_and(open_price == low).alias("all_at_low")
        )
    )
    levels = (
        when(col("bars") >= min_bars, level)
        for level, min_bars in MIN_BARS_BY_EVIDENCE.items()
    )
    evidence = coalesce(*levels).alias("evidence")
    return daily_df.filter("all_at_low").select(*TICKER_DAY_COLUMNS, "bars", evidence)


def bar_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing or inconsistent values, with one row per stored row and violated rule."""
    stored_df = read_dataset(spark, data_dir, "minute_bars")
    return stored_df.select(*KEY_COLUMNS, explode(get_rule_violations()).alias("rule"))


def price_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outliers in the stored closing prices."""
    return find_spikes(read_dataset(spark, data_dir, "minute_bars"))


def session_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report intervals within trading sessions for which a ticker has no stored bars."""
    calendar_df = read_dataset(spark, data_dir, "trading_days")
    return find_gaps(read_dataset(spark, data_dir, "minute_bars"), calendar_df)


def overwritten_open_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored ticker-days whose open prices were overwritten with their lows."""
    return find_overwritten_opens(read_dataset(spark, data_dir, "minute_bars"))


def _any_of(conditions: Iterable[Column]) -> Column:
    return reduce(or_, conditions)
