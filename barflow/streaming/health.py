"""Count request outcomes per account in sliding windows to detect throttling and outages early."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnull, to_date, when

from barflow.operators.dates import collect_distinct_dates
from barflow.operators.responses import get_request_outcomes
from barflow.schema import RESPONSE_SCHEMA
from barflow.scratch import create_scratch_database, new_scratch_path
from barflow.session import cached
from barflow.sources.datasets import stream_dataset
from barflow.sources.dated_table import DatedTable
from barflow.streaming.runner import run_foreach_batch

WINDOW_LENGTH = "60 minutes"
WINDOW_SLIDE = "15 minutes"
TOO_MANY_REQUESTS = 429

_WINDOW_KEY_COLUMNS = ["account_id", "window_start"]
_REQUEST_SCHEMA = {
    name: RESPONSE_SCHEMA[name] for name in ("response_id", "account_id", "fetched_at")
}
_OUTCOMES = ["transport_errors", "throttled", "http_errors", "usable", "bad_bodies"]

REQUEST_LOG_SCHEMA = _REQUEST_SCHEMA | {"outcome": "string", "date": "date"}
WINDOW_COUNTS_SCHEMA = {
    "account_id": "bigint",
    "window_start": "timestamp_ntz",
    **dict.fromkeys(["requests", *_OUTCOMES], "bigint"),
    "date": "date",
}


def follow_health(
    responses: DataFrame, table: str, checkpoint: str, every: str | None = None
) -> DataFrame:
    """Maintain and return a table of request counts per account and window.

    Each request is logged once in ``TABLE_requests``. The windows affected by a micro-batch are
    then recomputed from that log, so duplicates and replays are not double-counted.
    """
    spark = responses.sparkSession
    request_log = DatedTable(
        spark, f"{table}_requests", REQUEST_LOG_SCHEMA, order=["fetched_at"]
    )
    health_table = DatedTable(
        spark, table, WINDOW_COUNTS_SCHEMA, order=["window_start"]
    )

    def process_batch(batch_df: DataFrame) -> None:
        with cached(_classify_requests(batch_df)) as requests:
            request_log.append_unseen(
                requests, ["response_id"], collect_distinct_dates(requests)
            )
            affected_windows = (
                _assign_windows(requests).select(*_WINDOW_KEY_COLUMNS).distinct()
            )
            dates = collect_distinct_dates(affected_windows, to_date("window_start"))
            # Read the next day too, since a window can span midnight.
            log_df = request_log.read(
                dates | {date + dt.timedelta(days=1) for date in dates}
            )
            counts = _count_by_window(log_df).join(
                affected_windows, _WINDOW_KEY_COLUMNS, "left_semi"
            )
            health_table.replace_groups(affected_windows, counts, dates)

    with health_table.writing():
        request_log.open()
        run_foreach_batch(responses, checkpoint, process_batch, every)
    return health_table.read().drop("date")


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all responses and return request outcome counts per account and sliding hour."""
    responses = stream_dataset(spark, data_dir, "api_responses")
    table = f"{create_scratch_database(spark)}.fetch_health"
    return follow_health(responses, table, new_scratch_path(spark, "progress"))


def _classify_requests(responses: DataFrame) -> DataFrame:
    outcome = (
        when(isnull("reason"), "usable")
        .when(col("reason") == "transport_error", "transport_errors")
        .when(col("status") == TOO_MANY_REQUESTS, "throttled")
        .when(col("reason") == "http_error", "http_errors")
        .otherwise("bad_bodies")
    )
    requests = get_request_outcomes(responses, "account_id", "fetched_at", "status")
    date = to_date("fetched_at").alias("date")
    return requests.select(*_REQUEST_SCHEMA, outcome.alias("outcome"), date)


def _assign_windows(requests: DataFrame) -> DataFrame:
    window = F.window("fetched_at", WINDOW_LENGTH, WINDOW_SLIDE)
    return requests.withColumn("window_start", window["start"])


def _count_by_window(requests: DataFrame) -> DataFrame:
    outcome_counts = (
        count_if(col("outcome") == name).alias(name) for name in _OUTCOMES
    )
    counts = (
        _assign_windows(requests)
        .groupBy(*_WINDOW_KEY_COLUMNS)
        .agg(count("*").alias("requests"), *outcome_counts)
    )
    return counts.withColumn("date", to_date("window_start"))
