"""Fetch every watchlist ticker from the price service and archive the responses."""

import datetime as dt
import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnull, lit, pmod, struct, xxhash64

from barflow.operators.keyed import max_row_per_key
from barflow.operators.responses import with_skip_reason
from barflow.operators.tickers import get_distinct_tickers
from barflow.plans.intraday import load_intraday
from barflow.plans.store import create_scratch_store
from barflow.schema import RESPONSE_SCHEMA
from barflow.scratch import materialize, new_scratch_path
from barflow.sources.archive import add_to_archive, read_archive
from barflow.sources.datasets import read_dataset
from barflow.sources.price_service import PriceService, replay_transport

# Responses are archived in chunks that take about this many seconds to fetch at the rate limit.
CHUNK_SECONDS = 600

REPLAY_SERVICE = PriceService(
    "replay://saved",
    token="unused",
    transport=replay_transport,
    requests_per_second=None,
)


def fetch_and_materialize(tickers: DataFrame, service: PriceService) -> DataFrame:
    """Fetch eagerly and materialize the responses, so downstream actions don't resend the requests."""
    return materialize(service.fetch(tickers))


def fetch_to_archive(
    tickers: DataFrame,
    service: PriceService,
    archive: str,
    run_date: dt.date,
    load_no: int,
    account_id: int = 0,
    chunk_seconds: float = CHUNK_SECONDS,
) -> DataFrame:
    """Fetch distinct tickers into an archive as load ``load_no``, and return that load's responses.

    Later loads must use higher numbers. Rerunning a load fetches only the tickers not yet archived
    for it. If the service is rate-limited, responses are archived in chunks, so a crash loses at
    most one chunk of requests.
    """
    spark = tickers.sparkSession

    def read_archived_responses() -> DataFrame:
        return read_archive(spark, archive, [run_date]).filter(
            col("load_no") == load_no
        )

    pending_tickers = tickers.join(read_archived_responses(), "ticker", "left_anti")
    num_chunks = 1
    if service.requests_per_second:
        pending_tickers = materialize(pending_tickers)
        num_chunks = math.ceil(
            pending_tickers.count() / (service.requests_per_second * chunk_seconds)
        )
    run_metadata = {"load_no": load_no, "account_id": account_id, "run_date": run_date}
    metadata_columns = {
        name: lit(value).cast(RESPONSE_SCHEMA[name])
        for name, value in run_metadata.items()
    }
    for chunk in range(num_chunks):
        chunk_tickers = pending_tickers.filter(
            pmod(F.hash("ticker"), lit(num_chunks)) == chunk
        )
        responses = fetch_and_materialize(chunk_tickers, service).withColumns(
            metadata_columns
        )
        add_to_archive(
            responses.withColumn("response_id", xxhash64(*run_metadata, "ticker")),
            archive,
        )
    return read_archived_responses()


def with_recorded_responses(tickers: DataFrame, api_responses: DataFrame) -> DataFrame:
    """Join each ticker to its latest saved response, for ``REPLAY_SERVICE`` to return."""
    responses = api_responses.select(
        "ticker", "load_no", "response_id", "status", "body"
    )
    latest_responses = max_row_per_key(
        responses, ["ticker"], ["load_no", "response_id"]
    )
    recorded = latest_responses.select(
        "ticker", struct("status", "body").alias("recorded")
    )
    return tickers.join(recorded, "ticker", "left")


def fetch_watchlist(
    spark: SparkSession, data_dir: str, service: PriceService = REPLAY_SERVICE
) -> DataFrame:
    """Send one request per watchlist ticker, replaying the saved responses by default."""
    responses = with_skip_reason(
        fetch_and_materialize(_read_replay_inputs(spark, data_dir), service)
    )
    return responses.select(
        "ticker", "status", "body", isnull("reason").alias("usable")
    )


def archive_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the saved responses to a date-partitioned JSON archive and read them back deduplicated."""
    archive = new_scratch_path(spark, "archive")
    add_to_archive(read_dataset(spark, data_dir, "api_responses"), archive)
    return read_archive(spark, archive)


def fetch_and_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fetch all watchlist tickers, archive and load the responses, and return the bar table."""
    store = create_scratch_store(spark, data_dir)
    archive = new_scratch_path(spark, "archive")
    tickers = _read_replay_inputs(spark, data_dir)
    responses = fetch_to_archive(
        tickers, REPLAY_SERVICE, archive, dt.date.today(), load_no=1
    )
    load_intraday(read_dataset(spark, data_dir, "watchlists"), responses, store)
    return store.bars.read()


def _read_replay_inputs(spark: SparkSession, data_dir: str) -> DataFrame:
    tickers = get_distinct_tickers(read_dataset(spark, data_dir, "watchlists"))
    return with_recorded_responses(
        tickers, read_dataset(spark, data_dir, "api_responses")
    )
