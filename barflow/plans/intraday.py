"""The main ETL job: load price service responses for watchlist tickers into the bar table."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import isnotnull

from barflow.operators import cleaning, responses
from barflow.operators.dates import Dates
from barflow.operators.joins import lookup_join
from barflow.operators.tickers import get_distinct_tickers
from barflow.plans.store import BarStore, upsert_current, create_scratch_store
from barflow.schema import RECORD_SCHEMA, RESPONSE_ORDER
from barflow.session import cached, run_together, spread
from barflow.sources.datasets import read_dataset
from barflow.sources.dated_table import DatedTable

log = logging.getLogger(__name__)

PREVIEW_ROWS = 20

REJECTED_ELEMENT_SCHEMA = {
    "response_id": "bigint",
    "load_no": "bigint",
    "run_date": "date",
    "position": "int",
    **RECORD_SCHEMA,
    "reason": "string",
}


def load_intraday(
    watchlists: DataFrame, api_responses: DataFrame, store: BarStore
) -> list[Row]:
    """Load the saved responses for all watchlist tickers and return a few stored rows as a sanity check.

    Failed requests are reported and invalid records are quarantined without failing the load. Bars
    are deduplicated by keeping the latest record. The load is idempotent.
    """
    tickers = get_distinct_tickers(watchlists)
    watchlist_responses = lookup_join(
        spread(api_responses), tickers, ["ticker"], "left_semi", bypass_hot=True
    )
    with store.writing():
        extract_bars(watchlist_responses, store, deliver=store.stage)
        upsert_current(store.bars, store.staged())
        preview = store.bars.read().take(PREVIEW_ROWS)
    log.info("Loaded %s and read %d rows back", store.bars.name, len(preview))
    return preview


def extract_bars(
    api_responses: DataFrame,
    store: BarStore,
    deliver: Callable[[DataFrame], object],
    run_dates: Dates | None = None,
) -> None:
    """Pass the latest bars in the responses to ``deliver``, and record skipped and rejected input.

    Skipped responses go to the :func:`open_skipped_report` table and rejected records to the
    :func:`open_element_quarantine` table, each written only once. Pass the responses'
    ``run_dates`` to avoid computing them from the data.
    """
    report = open_skipped_report(store).open()
    quarantine = open_element_quarantine(store).open()
    projected = api_responses.select(
        "response_id", "load_no", "run_date", "ticker", "status", "body"
    )
    # Duplicate responses are parsed too, then deduplicated in each output, where rows are narrow.
    with cached(
        cleaning.validate_records(responses.unpack_responses(projected))
    ) as validated:
        # Materialize the cache first, or the concurrent jobs would block or duplicate work filling it.
        validated.count()
        bars = cleaning.get_latest_bars(
            cleaning.select_accepted(validated), RESPONSE_ORDER
        )
        rejected = (
            cleaning.select_rejected(validated)
            .select(*REJECTED_ELEMENT_SCHEMA)
            .distinct()
        )
        failures = validated.filter(isnotnull("skip")).select("*", "skip.*")
        skipped = failures.select(*responses.SKIPPED_RESPONSE_SCHEMA).distinct()
        run_together(
            store.spark,
            lambda: deliver(bars),
            lambda: report.append_unseen(skipped, ["response_id"], run_dates),
            lambda: quarantine.append_unseen(
                rejected, ["response_id", "position"], run_dates
            ),
        )
    log.info(
        "Skipped responses are in %s, rejected records in %s",
        report.name,
        quarantine.name,
    )


def open_skipped_report(store: BarStore) -> DatedTable:
    """Return the table of responses that produced no records."""
    name = store.side_table("skipped")
    return DatedTable(
        store.spark,
        name,
        responses.SKIPPED_RESPONSE_SCHEMA,
        "run_date",
        ["response_id"],
    )


def open_element_quarantine(store: BarStore) -> DatedTable:
    """Return the quarantine table for invalid records within responses."""
    name = store.side_table("rejected")
    return DatedTable(
        store.spark, name, REJECTED_ELEMENT_SCHEMA, "run_date", ["response_id"]
    )


def intraday_etl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all saved responses for the watchlist tickers and return the bar table."""
    store = create_scratch_store(spark, data_dir)
    watchlists = read_dataset(spark, data_dir, "watchlists")
    load_intraday(watchlists, read_dataset(spark, data_dir, "api_responses"), store)
    return store.bars.read()
