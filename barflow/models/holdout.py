"""Time-based train/test split that holds out the latest dates for out-of-sample evaluation."""

from pyspark.sql import Column, DataFrame

from barflow.operators.dates import collect_distinct_dates, is_in_dates

HOLDOUT_DAYS = 3


def is_holdout(df: DataFrame, num_days: int = HOLDOUT_DAYS) -> Column:
    """Return a predicate matching the latest ``num_days`` distinct dates in ``df``."""
    return is_in_dates(sorted(collect_distinct_dates(df), reverse=True)[:num_days])
