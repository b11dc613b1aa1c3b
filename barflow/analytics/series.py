"""Time series indicators with one value per bar.

Some indicators span multiple dates. To avoid sorting a ticker's full history in one task, each day
is processed independently and initialized from a small summary of the preceding days.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    avg,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    first,
    flatten,
    greatest,
    isnotnull,
    lag,
    last,
    lead,
    least,
    lit,
    posexplode,
    row_number,
    sequence,
    size,
    sort_array,
    stddev_pop,
    struct,
    transform,
    try_divide,
    when,
    year,
    zeroifnull,
)

from barflow.functions.numbers import positive_or_null, to_ticks
from barflow.functions.times import minute_of_day, minute_text
from barflow.operators.bars import (
    get_valid_closes,
    cumulative_day_window,
    traded_measure,
    unique_bars,
    intraday_window,
)
from barflow.operators.dates import with_sessions
from barflow.schema import KEY_COLUMNS, TICKER_DAY_COLUMNS
from barflow.sources.datasets import read_dataset

BAND_LENGTH = 20
BAND_DEVIATIONS = 2
EMA_SPANS = (12, 26)
# With a shorter span, the weights for a day's 1,440 bars would exceed the range of a double.
MIN_EMA_SPAN = 5


def compute_cumulative_vwap(minute_bars: DataFrame) -> DataFrame:
    """Compute cumulative intraday volume, notional and volume-weighted average price per bar."""
    running_totals = unique_bars(minute_bars, "volume", "notional").select(
        *KEY_COLUMNS,
        *(
            zeroifnull(F.sum(traded_measure(name)).over(cumulative_day_window())).alias(
                f"{name}_so_far"
            )
            for name in ("volume", "notional")
        ),
    )
    notional, volume = (
        col(f"{name}_so_far").cast("double") for name in ("notional", "volume")
    )
    return running_totals.withColumn("vwap", try_divide(notional, volume))


def forward_fill_minutes(minute_bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return one row per session minute for each ticker-day with bars, forward-filling the close.

    Each bar is exploded over the minutes until the next bar, which avoids joining a minute grid.
    """
    bar_minute = col("at")
    grid_minute = col("grid_minute")
    close = positive_or_null("close_price")
    bars = with_sessions(unique_bars(minute_bars, "close_price", "volume"), calendar)
    fill_ranges = bars.withColumn("at", minute_of_day()).select(
        *TICKER_DAY_COLUMNS,
        "at",
        "volume",
        last(close, ignorenulls=True)
        .over(cumulative_day_window("at"))
        .alias("last_close"),
        F.max(when(close.isNotNull(), bar_minute))
        .over(cumulative_day_window("at"))
        .alias("closed_at"),
        # The first bar's range starts at the session open to cover any leading gap.
        greatest(
            "open_minute",
            when(row_number().over(intraday_window("at")) > 1, bar_minute),
        ).alias("first"),
        (least("close_minute", lead("at").over(intraday_window("at"))) - 1).alias(
            "last"
        ),
    )
    grid = fill_ranges.filter(col("first") <= col("last")).withColumn(
        "grid_minute", explode(sequence("first", "last"))
    )
    return grid.select(
        *TICKER_DAY_COLUMNS,
        minute_text(grid_minute).alias("minute"),
        when(grid_minute >= bar_minute, col("last_close")).alias("close_price"),
        when(grid_minute >= bar_minute, grid_minute - col("closed_at")).alias(
            "age_minutes"
        ),
        zeroifnull(when(grid_minute == bar_minute, col("volume"))).alias("volume"),
    )


def compute_bollinger_bands(
    minute_bars: DataFrame,
    window_size: int = BAND_LENGTH,
    num_stddevs: float = BAND_DEVIATIONS,
) -> DataFrame:
    """Compute the moving average of ``window_size`` closes, with bands at +/- ``num_stddevs``."""
    if window_size < 2:
        raise ValueError("Bands need a length of at least 2")
    lookback = window_size - 1
    daily_closes = _closes_by_day(minute_bars)
    # Every ticker-day has at least one bar, so the previous N closes fall within the previous N days.
    prior_days_window = (
        Window.partitionBy("ticker").orderBy("date").rowsBetween(-lookback, -1)
    )
    daily_tails = daily_closes.select(
        *TICKER_DAY_COLUMNS, _last_n(col("bars.close_price"), lookback).alias("tail")
    )
    prior_tails = daily_tails.select(
        *TICKER_DAY_COLUMNS, collect_list("tail").over(prior_days_window).alias("tails")
    )
    warmup_bars = transform(
        _last_n(flatten("tails"), lookback),
        lambda close: struct(lit(None).alias("minute"), close.alias("close_price")),
    )
    series = daily_closes.join(
        prior_tails.select(*TICKER_DAY_COLUMNS, warmup_bars.alias("lead_in")),
        TICKER_DAY_COLUMNS,
    ).select(
        *TICKER_DAY_COLUMNS, posexplode(concat("lead_in", "bars")).alias("place", "bar")
    )

    rolling_window = intraday_window("place").rowsBetween(-lookback, 0)
    rolling_stats = series.withColumn(
        "ticks", to_ticks(col("bar.close_price"))
    ).withColumns(
        {
            "mean": avg("ticks").over(rolling_window),
            "deviation": stddev_pop("ticks").over(rolling_window),
        }
    )
    mean = when(col("place") >= lookback, col("mean") / 1000)
    band_offset = col("deviation") / 1000 * num_stddevs
    return rolling_stats.filter(isnotnull("bar.minute")).select(
        *TICKER_DAY_COLUMNS,
        "bar.*",
        mean.alias("moving_average"),
        (mean - band_offset).alias("lower_band"),
        (mean + band_offset).alias("upper_band"),
    )


def compute_emas(minute_bars: DataFrame, spans: Sequence[int] = EMA_SPANS) -> DataFrame:
    """Compute exponential moving averages ``ema_SPAN`` of the close, with alpha = 2 / (span + 1).

    With d = 1 - alpha, the EMA at a day's i-th close x(i) is

        d^i * (EMA at the start of the day + sum of alpha * x(j) / d^j over j <= i),

    which is a running sum of positive terms.
    """
    if min(spans) < MIN_EMA_SPAN:
        raise ValueError(f"Spans must be at least {MIN_EMA_SPAN}")
    alphas = {f"ema_{span}": 2 / (span + 1) for span in spans}
    daily_closes = _closes_by_day(minute_bars)
    series = daily_closes.join(
        _compute_opening_emas(daily_closes, alphas), TICKER_DAY_COLUMNS
    ).select(*TICKER_DAY_COLUMNS, *alphas, posexplode("bars").alias("place", "bar"))
    close = col("bar.close_price").cast("double")
    ema_columns = []
    for name, alpha in alphas.items():
        decay = F.pow(1 - alpha, col("place") + 1)
        weighted_sum = F.sum(alpha * close / decay).over(cumulative_day_window("place"))
        ema_columns.append((decay * (col(name) + weighted_sum)).alias(name))
    return series.select(*TICKER_DAY_COLUMNS, "bar.*", *ema_columns)


def running_vwap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored bar with its cumulative intraday volume-weighted average price."""
    return compute_cumulative_vwap(read_dataset(spark, data_dir, "minute_bars"))


def filled_minute_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """A regular minute series, forward-filled over the minutes dropped during loading."""
    calendar = read_dataset(spark, data_dir, "trading_days")
    return forward_fill_minutes(read_dataset(spark, data_dir, "minute_bars"), calendar)


def rolling_price_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored close with its 20-bar moving average and bands of two standard deviations."""
    return compute_bollinger_bands(read_dataset(spark, data_dir, "minute_bars"))


def exponential_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored close with its fast and slow exponential moving averages."""
    return compute_emas(read_dataset(spark, data_dir, "minute_bars"))


def _closes_by_day(minute_bars: DataFrame) -> DataFrame:
    """Collect each ticker-day's closes into a time-ordered ``bars`` array (at most 1,440 elements)."""
    bars = sort_array(collect_list(struct("minute", "close_price")))
    return (
        get_valid_closes(minute_bars)
        .groupBy(*TICKER_DAY_COLUMNS)
        .agg(bars.alias("bars"))
    )


def _last_n(values: Column, count: int) -> Column:
    return F.slice(values, greatest(size(values) - count, lit(0)) + 1, count)


def _compute_opening_emas(
    daily_closes: DataFrame, alphas: dict[str, float]
) -> DataFrame:
    """Compute the value of each EMA before the first bar of each ticker-day.

    A sequence of bars applies the affine step ``decay * ema + gain``, and these steps compose.
    They are composed within each year and then across years, which keeps the collected arrays small.
    """
    prices = col("bars.close_price").cast("array<double>")

    def build_daily_step(alpha: float) -> Column:
        gain = aggregate(prices, lit(0.0), lambda acc, x: alpha * x + (1 - alpha) * acc)
        return _affine_step(F.pow(1 - alpha, size(prices)), gain)

    date_window = Window.partitionBy("ticker").orderBy("date")
    year_to_date_window = Window.partitionBy("ticker", "year").orderBy("date")
    year_window = Window.partitionBy("ticker").orderBy("year")
    prior_years_window = year_window.rangeBetween(Window.unboundedPreceding, -1)
    daily_steps = daily_closes.select(
        *TICKER_DAY_COLUMNS,
        year("date").alias("year"),
        prices[0].alias("first_close"),
        *(build_daily_step(alpha).alias(name) for name, alpha in alphas.items()),
    ).withColumns(
        {
            # Seed with the first close so that the first EMA value equals it.
            "start": first("first_close").over(date_window),
            "ends_year": lead("year").over(date_window) != col("year"),
        }
    )

    def compute_closing_ema(name: str) -> Column:
        prior_year_steps = collect_list(when(col("ends_year"), col(name))).over(
            prior_years_window
        )
        cumulative_step = _compose_affine_steps(
            array_append(prior_year_steps, col(name))
        )
        return cumulative_step["decay"] * col("start") + cumulative_step["gain"]

    return (
        daily_steps.withColumns(
            {
                name: _compose_affine_steps(
                    collect_list(name).over(year_to_date_window)
                )
                for name in alphas
            }
        )
        .withColumns({name: compute_closing_ema(name) for name in alphas})
        .withColumns(
            {name: coalesce(lag(name).over(date_window), "start") for name in alphas}
        )
        .select(*TICKER_DAY_COLUMNS, *alphas)
    )


def _affine_step(decay: Column, gain: Column) -> Column:
    return struct(decay.alias("decay"), gain.alias("gain"))


def _compose_affine_steps(steps: Column) -> Column:
    return aggregate(
        steps,
        _affine_step(lit(1.0), lit(0.0)),
        lambda acc, step: _affine_step(
            acc["decay"] * step["decay"], acc["gain"] * step["decay"] + step["gain"]
        ),
    )
