"""Extract distinct tickers from a DataFrame. Comparison is case- and whitespace-sensitive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull

from barflow.operators.keyed import all_not_null
from barflow.schema import TICKER_DAY_COLUMNS


def get_distinct_tickers(watchlists: DataFrame) -> DataFrame:
    """Return the distinct non-null tickers across all watchlists."""
    return watchlists.select("ticker").filter(isnotnull("ticker")).distinct()


def get_distinct_ticker_days(df: DataFrame) -> DataFrame:
    """Return the distinct (ticker, date) pairs in which neither value is null."""
    return (
        df.select(*TICKER_DAY_COLUMNS)
        .filter(all_not_null(TICKER_DAY_COLUMNS))
        .distinct()
    )
