"""Streaming ingestion of API responses and raw records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from barflow.operators import cleaning
from barflow.plans.intraday import extract_bars, open_skipped_report
from barflow.plans.records import open_quarantine, quarantine_records
from barflow.plans.store import BarStore, upsert_current, create_scratch_store
from barflow.schema import BAR_SCHEMA, DELIVERY_SCHEMA, RESPONSE_ORDER
from barflow.scratch import create_scratch_database, new_scratch_path
from barflow.session import run_together, spread
from barflow.sources.datasets import read_dataset, stream_dataset
from barflow.sources.dated_table import DatedTable, PartitionKeys
from barflow.streaming.deliveries import DeliveryLog
from barflow.streaming.runner import estimate_feed_buckets, run_foreach_batch

# How long a stream waits for a batch job to release its lease on the bar table.
LEASE_WAIT_TIMEOUT_SECONDS = 6 * 3600


def follow_responses(
    responses: DataFrame, store: BarStore, checkpoint: str, every: str | None = None
) -> DataFrame:
    """Upsert a stream of responses into the bar table, and return the table.

    The latest version of each bar is kept, even if deliveries arrive out of order. The table lease
    is acquired per micro-batch, and the stream waits while a batch job holds it.
    """

    def upsert(_: DataFrame, latest_bars: DataFrame, partitions: PartitionKeys) -> None:
        upsert_current(store.bars, latest_bars, partitions)

    def process_batch(batch_df: DataFrame) -> None:
        with store.bars.writing(wait=LEASE_WAIT_TIMEOUT_SECONDS) as table:
            delivery_log = DeliveryLog(table, RESPONSE_ORDER)
            group_exprs = {"minute": col("minute")}
            write_bars = partial(
                delivery_log.absorb, within_day=group_exprs, refresh=upsert
            )
            extract_bars(spread(batch_df), store, write_bars)

    with store.bars.writing(wait=LEASE_WAIT_TIMEOUT_SECONDS):
        open_skipped_report(store).open()
    run_foreach_batch(responses, checkpoint, process_batch, every)
    return store.bars.read()


def follow_records(
    records: DataFrame, table: str, checkpoint: str, every: str | None = None
) -> DataFrame:
    """Append each clean record of a stream to a table exactly once, and return the table.

    Rejected records go to ``TABLE_rejected``. A redelivered record has the same date as the
    original, so deduplication only needs to scan that date's partition.
    """
    spark = records.sparkSession
    clean_table = DatedTable(spark, table, DELIVERY_SCHEMA | BAR_SCHEMA)

    def process_batch(quarantine: DatedTable, batch_df: DataFrame) -> None:
        bars = cleaning.clean_records(spread(batch_df)).distinct()
        run_together(
            spark,
            lambda: clean_table.append_unseen(bars, ["row_id"]),
            lambda: quarantine_records(batch_df, quarantine),
        )

    with clean_table.writing():
        quarantine = open_quarantine(spark, f"{table}_rejected")
        run_foreach_batch(
            records, checkpoint, partial(process_batch, quarantine), every
        )
    return clean_table.read()


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all saved responses into a bar table and return it."""
    responses = stream_dataset(spark, data_dir, "api_responses")
    buckets = estimate_feed_buckets(read_dataset(spark, data_dir, "api_responses"))
    store = create_scratch_store(spark, data_dir, buckets)
    return follow_responses(responses, store, new_scratch_path(spark, "progress"))


def stream_clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the raw feed into an append-only table of clean records and return it."""
    records = stream_dataset(spark, data_dir, "raw_bars")
    table = f"{create_scratch_database(spark)}.clean_records"
    return follow_records(records, table, new_scratch_path(spark, "progress"))
