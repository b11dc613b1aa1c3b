"""Request log audits: quota breaches, ticker outages and days to backfill."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count_if,
    explode,
    isnotnull,
    lead,
    lit,
    max_by,
    pmod,
    struct,
    when,
    zeroifnull,
)

from barflow.functions.times import epoch_micros
from barflow.operators.dates import collect_distinct_dates
from barflow.operators.joins import lookup_join
from barflow.operators.keyed import all_not_null
from barflow.operators.responses import get_request_outcomes
from barflow.operators.tickers import get_distinct_tickers, get_distinct_ticker_days
from barflow.schema import TICKER_DAY_COLUMNS
from barflow.sources.datasets import read_dataset
from barflow.sources.price_service import QUOTA_PER_SECOND

_MICROS_PER_SECOND = 1_000_000


def find_requests_over_quota(
    responses: DataFrame, quota: int = QUOTA_PER_SECOND
) -> DataFrame:
    """Find requests that exceeded their account's quota over a sliding one-second window.

    The window ending at a request spans parts of two clock seconds. Each timestamp is therefore
    assigned to both its own second and the next, and counted with running sums within each second.
    Partitioning by account and second keeps a busy account from being processed in a single task.
    """
    join_keys = ["account_id", "fetched_at"]
    keyed_responses = responses.filter(all_not_null(join_keys))
    requests = keyed_responses.select("response_id", *join_keys, "status").distinct()
    micros = epoch_micros(col("fetched_at"))
    offset = pmod(micros, lit(_MICROS_PER_SECOND))
    exploded_counts = (
        requests.groupBy(*join_keys)
        .count()
        .withColumn("lag", explode(lit([0, _MICROS_PER_SECOND])))
        .withColumns({"second": micros - offset + col("lag"), "offset": offset})
    )
    window = Window.partitionBy("account_id", "second")
    in_current_second = col("lag") == 0
    count = col("count")
    previous_second_count = F.sum(when(in_current_second, 0).otherwise(count)).over(
        window
    )
    net_change = F.sum(when(in_current_second, count).otherwise(-count)).over(
        window.orderBy("offset")
    )
    rates = exploded_counts.withColumn(
        "requests_in_second", previous_second_count + net_change
    )
    rate = col("requests_in_second")
    breaches = rates.filter(in_current_second & (rate > quota)).select(*join_keys, rate)
    flagged = lookup_join(requests, breaches, join_keys, "inner")
    return flagged.select(*requests.columns, rate)


def count_attempts_per_day(responses: DataFrame) -> DataFrame:
    """Return ``attempts``, ``last_status`` and whether all ``failed``, per ticker and run date."""
    requests = get_request_outcomes(
        responses, "ticker", "run_date", "load_no", "status"
    )
    return requests.groupBy("ticker", col("run_date").alias("date")).agg(
        F.count("*").alias("attempts"),
        max_by("status", struct("load_no", "response_id")).alias("last_status"),
        bool_and(isnotnull("reason")).alias("failed"),
    )


def find_outages(responses: DataFrame) -> DataFrame:
    """Find periods of consecutive requested dates on which a ticker had no usable response."""
    window = Window.partitionBy("ticker").orderBy("date")
    daily_attempts = count_attempts_per_day(responses).withColumns(
        {
            "good_days_before": count_if(~col("failed")).over(window),
            "is_latest": lead("date").over(window).isNull(),
        }
    )
    outages = daily_attempts.filter("failed").groupBy("ticker", "good_days_before")
    return outages.agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        F.count("*").alias("failed_days"),
        F.sum("attempts").alias("requests"),
        bool_or("is_latest").alias("ongoing"),
    ).drop("good_days_before")


def find_missing_ticker_days(
    watchlists: DataFrame, calendar: DataFrame, stored: DataFrame, responses: DataFrame
) -> DataFrame:
    """Find trading days on which a watchlist ticker has neither a stored row nor a usable response.

    Covers the range from the table's earliest date through the latest run date.
    """
    first_date = stored.agg(F.min("date")).scalar()
    last_date = responses.agg(F.max("run_date")).scalar()
    trading_days = sorted(
        collect_distinct_dates(
            calendar.filter(col("date").between(first_date, last_date))
        )
    )
    trading_day = explode(lit(trading_days).cast("array<date>"))
    expected = get_distinct_tickers(watchlists).withColumn("date", trading_day)
    return (
        expected.join(get_distinct_ticker_days(stored), TICKER_DAY_COLUMNS, "left_anti")
        .join(count_attempts_per_day(responses), TICKER_DAY_COLUMNS, "left")
        .filter(coalesce("failed", lit(True)))
        .select(
            *TICKER_DAY_COLUMNS, zeroifnull("attempts").alias("attempts"), "last_status"
        )
    )


def quota_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report logged requests that exceeded the service's per-second rate limit."""
    return find_requests_over_quota(read_dataset(spark, data_dir, "api_responses"))


def ticker_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report date ranges in which a ticker was requested but no usable data was returned."""
    return find_outages(read_dataset(spark, data_dir, "api_responses"))


def refetch_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the ticker-days to backfill, since the daily load never retries skipped days."""
    dataset_names = ("watchlists", "trading_days", "minute_bars", "api_responses")
    return find_missing_ticker_days(
        *(read_dataset(spark, data_dir, name) for name in dataset_names)
    )
