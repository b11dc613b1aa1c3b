"""Impute closing prices that were stored as zero during ingestion.

Prices are min-max scaled to the bar's range (0 at the low, 1 at the high), so one linear model
covers all tickers. It predicts the scaled close from the scaled open and average prices.
"""

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, greatest, least, lit, when, zeroifnull

from barflow.models.holdout import is_holdout
from barflow.operators.bars import unique_bars
from barflow.schema import KEY_COLUMNS, PRICE_COLUMNS
from barflow.scratch import materialize
from barflow.sources.datasets import read_dataset

# Minimal L2 regularization to keep the fit well-defined with constant or collinear features.
_RIDGE = 1e-6


def estimate_closes(stored: DataFrame) -> DataFrame:
    """Return an ``estimate`` for each valid bar whose close is missing or in the holdout set.

    ``role`` is ``missing`` or ``test``. Test rows have a known close and measure model accuracy.
    """
    high, low = col("high"), col("low")
    is_valid = (low > 0) & (high > low) & _in_range("open_price") & _in_range("average")
    prices = (col(name).cast("double") for name in PRICE_COLUMNS)
    bars = materialize(
        unique_bars(stored, *PRICE_COLUMNS)
        .filter(is_valid)
        .select(*KEY_COLUMNS, *prices)
    )

    has_valid_close = _in_range("close_price")
    is_missing = zeroifnull("close_price") == 0
    in_holdout = is_holdout(bars)
    close_position = _fit_close_position(bars.filter(has_valid_close & ~in_holdout))
    estimate = least(high, greatest(low, low + close_position * (high - low)))
    role = when(is_missing, "missing").otherwise("test")
    target_bars = bars.filter(is_missing | (has_valid_close & in_holdout))
    return target_bars.select(
        *KEY_COLUMNS, role.alias("role"), estimate.alias("estimate")
    )


def impute_zeroed_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the stored closes that are zero or fall on the three latest dates."""
    return estimate_closes(read_dataset(spark, data_dir, "minute_bars"))


def _in_range(price_col: str) -> Column:
    return col(price_col).between(col("low"), col("high"))


def _range_position(price_col: str) -> Column:
    return (col(price_col) - col("low")) / (col("high") - col("low"))


def _fit_close_position(train_df: DataFrame) -> Column:
    """Fit the model and return its prediction expression, or 0.5 if there is no training data."""
    if train_df.isEmpty():
        return lit(0.5)
    # An open equal to the low is less informative, because the faulty update set many opens to it.
    open_at_low = (col("open_price") == col("low")).cast("double")
    features = [_range_position("open_price"), _range_position("average"), open_at_low]
    features_df = train_df.select(
        array_to_vector(array(*features)).alias("features"),
        _range_position("close_price").alias("label"),
    )
    model = LinearRegression(solver="normal", regParam=_RIDGE).fit(features_df)
    terms = zip(model.coefficients.toArray().tolist(), features, strict=True)
    return sum((weight * feature for weight, feature in terms), lit(model.intercept))
