"""Validate the manually maintained watchlists. Each invalid entry wastes a request on every run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    explode,
    lit,
    nullif,
    regexp_replace,
    upper,
    when,
)

from barflow.analytics.corporate import resolve_current_tickers
from barflow.operators.joins import lookup_join
from barflow.sources.datasets import read_dataset

_WHITESPACE_PATTERN = r"[\s\p{Z}]+"


def audit_watchlists(
    watchlists: DataFrame, stored: DataFrame, actions: DataFrame
) -> DataFrame:
    """Return one row per watchlist, ticker and ``problem``, with a ``suggestion`` if available.

    ``blank``       the ticker is null, empty or only whitespace
    ``repeated``    the ticker appears more than once in the watchlist
    ``misspelled``  the ticker has whitespace or lowercase letters; suggests the normalized form
    ``renamed``     the ticker was renamed as of the table's latest date; suggests the new symbol
    ``unknown``     the table has no bars for the normalized ticker
    """
    last_dates = (
        stored.dropna(subset="date").groupBy("ticker").agg(F.max("date").alias("date"))
    )
    effective_actions = actions.filter(
        col("effective_date") <= stored.agg(F.max("date")).scalar()
    )
    known_tickers = resolve_current_tickers(last_dates, effective_actions).select(
        "ticker", "current_ticker"
    )

    ticker = col("ticker")
    normalized = col("tidy")
    current = col("current_ticker")
    entries = (
        watchlists.groupBy("list_id", "ticker")
        .count()
        .withColumn(
            "tidy",
            nullif(upper(regexp_replace(ticker, _WHITESPACE_PATTERN, "")), lit("")),
        )
    )
    checks = {
        "blank": normalized.isNull(),
        "repeated": col("count") > 1,
        "misspelled": normalized != ticker,
        "renamed": current != normalized,
        "unknown": normalized.isNotNull() & current.isNull(),
    }
    problems = array_compact(
        array(*(when(condition, name) for name, condition in checks.items()))
    )
    problem = col("problem")
    suggestion = when(problem == "misspelled", normalized).when(
        problem == "renamed", current
    )
    return (
        lookup_join(
            entries, known_tickers.withColumnRenamed("ticker", "tidy"), ["tidy"]
        )
        .withColumn("problem", explode(problems))
        .select("list_id", "ticker", "problem", suggestion.alias("suggestion"))
    )


def watchlist_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report watchlist entries that are blank, duplicated, misspelled, outdated or unknown."""
    dataset_names = ("watchlists", "minute_bars", "corporate_actions")
    return audit_watchlists(
        *(read_dataset(spark, data_dir, name) for name in dataset_names)
    )
