"""Score a staged batch for anomalies against the stored history before it is merged.

For each ticker and bar feature, the history provides a median and the distances from it to a lower
and an upper quantile. Quantiles are used because the history itself contains bad bars. Tickers with
little history are shrunk towards a global profile, and new tickers fall back to it entirely.

A bar's score is its largest scaled feature deviation, where 1 is the edge of the normal range.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    greatest,
    last,
    lit,
    log,
    nullif,
    percentile_approx,
    struct,
    transform,
    when,
    zeroifnull,
    zip_with,
)

from barflow.functions.numbers import positive_or_null
from barflow.operators.bars import unique_bars
from barflow.operators.dates import aggregate_events_asof
from barflow.operators.joins import lookup_join
from barflow.operators.tickers import get_distinct_ticker_days
from barflow.quality.stored import get_rule_violations
from barflow.schema import KEY_COLUMNS, MEASURE_COLUMNS, TICKER_DAY_COLUMNS
from barflow.scratch import materialize
from barflow.sources.datasets import read_dataset

SUSPICIOUS_SCORE = 4.0

# The features and their minimum scales. Without this floor, even the smallest change would be
# flagged for a ticker with constant history.
MIN_SCALE = {
    "price_level": 0.02,
    "price_range": 0.002,
    "implied_price": 0.005,
    "volume": 1.0,
    "trade_size": 0.5,
}

_PROFILE_QUANTILES = [0.05, 0.5, 0.95]
_PROFILE_FIELDS = ["median", "below", "above"]
_QUANTILE_ACCURACY = 1000
# Weight of the global profile, as an equivalent number of bars of a ticker's own history.
_PRIOR_BARS = 20


def score_batch(
    history: DataFrame, batch: DataFrame, threshold: float = SUSPICIOUS_SCORE
) -> DataFrame:
    """Return one row per batch row, with its anomaly ``score`` and highest-scoring ``feature``.

    A row is ``suspicious`` if it scores above ``threshold`` or has ``broken_rules``. The score is
    null only if no feature can be computed or the history is empty.
    """
    prev_prices = materialize(_previous_day_prices(history, batch))
    past_bars = lookup_join(
        unique_bars(history, *MEASURE_COLUMNS), prev_prices, TICKER_DAY_COLUMNS
    )
    ticker_profiles = materialize(
        _build_ticker_profiles(past_bars.withColumn("features", _features()))
    )
    prior = _global_profile(ticker_profiles)
    profiles = ticker_profiles.withColumn(
        "profile", zip_with("profile", prior, _blend_profiles)
    )

    scores = transform(coalesce("profile", prior), _scaled_deviation)
    with_prev_price = lookup_join(
        batch, prev_prices, TICKER_DAY_COLUMNS, bypass_hot=True
    )
    with_profile = lookup_join(with_prev_price, profiles, ["ticker"], bypass_hot=True)
    scored = with_profile.withColumn("features", _features()).withColumns(
        {"scores": scores, "broken_rules": concat_ws(",", get_rule_violations())}
    )
    score = array_max("scores")
    feature_idx = array_position("scores", score).cast("int") - 1
    return scored.select(
        *KEY_COLUMNS,
        "close_price",
        "volume",
        score.alias("score"),
        get(lit(list(MIN_SCALE)), feature_idx).alias("feature"),
        nullif("broken_rules", lit("")).alias("broken_rules"),
        ((zeroifnull(score) > threshold) | (col("broken_rules") != "")).alias(
            "suspicious"
        ),
    )


def bar_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an anomaly score for each staged row, relative to its ticker's stored bars."""
    batch = read_dataset(spark, data_dir, "staged_bars")
    return score_batch(read_dataset(spark, data_dir, "minute_bars"), batch)


def _previous_day_prices(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Return the previous stored day's median close for each ticker-day in either DataFrame."""
    valid_bars = history.filter(col("close_price") > 0).dropna(
        subset=TICKER_DAY_COLUMNS
    )
    median = percentile_approx(
        col("close_price").cast("double"), 0.5, _QUANTILE_ACCURACY
    )
    medians = valid_bars.groupBy(*TICKER_DAY_COLUMNS).agg(median.alias("median"))
    days = get_distinct_ticker_days(history.unionByName(batch))
    return aggregate_events_asof(
        days, medians, later=False, anchor=last("median", ignorenulls=True)
    )


def _features() -> Column:
    """Build a bar's log-scale feature array. Requires the previous day's price in ``anchor``."""
    measures = {name: positive_or_null(name).cast("double") for name in MEASURE_COLUMNS}
    ratios = {
        "price_level": measures["close_price"] / col("anchor"),
        "price_range": measures["high"] / measures["low"],
        "implied_price": measures["notional"]
        / measures["volume"]
        / measures["average"],
        "volume": measures["volume"],
        "trade_size": measures["volume"] / measures["numberoftrades"],
    }
    return array(*(log(ratios[name]) for name in MIN_SCALE))


def _build_ticker_profiles(bar_features: DataFrame) -> DataFrame:
    """Build a ``profile`` per ticker with each feature's normal range and its count of ``bars``."""

    def summarise(feature: Column) -> Column:
        quantiles = percentile_approx(feature, _PROFILE_QUANTILES, _QUANTILE_ACCURACY)
        return struct(
            count(feature).alias("bars"),
            quantiles[1].alias("median"),
            (quantiles[1] - quantiles[0]).alias("below"),
            (quantiles[2] - quantiles[1]).alias("above"),
        )

    profile = array(*(summarise(col("features")[i]) for i in range(len(MIN_SCALE))))
    return bar_features.groupBy("ticker").agg(profile.alias("profile"))


def _global_profile(profiles: DataFrame) -> Column:
    """Return a literal profile containing the median of each field across all tickers."""

    def aggregate_medians(place: int) -> Column:
        fields = (col("profile")[place][name] for name in _PROFILE_FIELDS)
        return array(
            *(percentile_approx(field, 0.5, _QUANTILE_ACCURACY) for field in fields)
        )

    def to_literal_struct(values: list[float | None]) -> Column:
        fields = (
            lit(value).cast("double").alias(name)
            for name, value in zip(_PROFILE_FIELDS, values)
        )
        return struct(lit(_PRIOR_BARS).cast("bigint").alias("bars"), *fields)

    medians = profiles.agg(*map(aggregate_medians, range(len(MIN_SCALE)))).collect()[0]
    return array(*map(to_literal_struct, medians))


def _blend_profiles(own: Column, prior: Column) -> Column:
    num_bars = own["bars"] + prior["bars"]

    def weighted_mean(name: str) -> Column:
        return (
            own["bars"] * zeroifnull(own[name]) + prior["bars"] * prior[name]
        ) / num_bars

    return struct(
        num_bars.alias("bars"),
        *(weighted_mean(name).alias(name) for name in _PROFILE_FIELDS),
    )


def _scaled_deviation(stats: Column, place: Column) -> Column:
    """Return the scaled absolute deviation from the median for the feature at index ``place``."""
    deviation = col("features")[place] - stats["median"]
    scale = when(deviation < 0, stats["below"]).otherwise(stats["above"])
    return F.abs(deviation) / greatest(scale, lit(list(MIN_SCALE.values()))[place])
