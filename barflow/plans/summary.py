"""A daily summary table, refreshed incrementally from the bar table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barflow.analytics.rollups import DAILY_BAR, aggregate_daily_bars
from barflow.operators.dates import collect_distinct_dates
from barflow.operators.joins import lookup_join
from barflow.operators.tickers import get_distinct_ticker_days
from barflow.plans.store import BarStore, create_scratch_store
from barflow.schema import TICKER_DAY_COLUMNS
from barflow.scratch import create_scratch_database
from barflow.session import run_together
from barflow.sources.datasets import read_dataset
from barflow.sources.dated_table import DatedTable


def open_summary(spark: SparkSession, table_name: str) -> DatedTable:
    """Open a summary table with one row per ticker and date."""
    return DatedTable(spark, table_name, DAILY_BAR, order=["ticker"]).open()


def refresh_summary(summary: DatedTable, store: BarStore) -> None:
    """After a merge, recompute the summary for the staged batch's ticker-days from their bars.

    Adding the batch to the old aggregates would be wrong: a correction can lower a high or volume.
    """
    affected_keys = get_distinct_ticker_days(store.staged())
    dates = collect_distinct_dates(affected_keys)
    bars = lookup_join(
        store.bars.read(dates),
        affected_keys,
        TICKER_DAY_COLUMNS,
        "left_semi",
        bypass_hot=True,
    )
    with summary.writing():
        summary.replace_groups(affected_keys, aggregate_daily_bars(bars), dates)


def refresh_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the batch and return the daily summary, flagging refreshed rows as ``touched``."""
    summary = open_summary(spark, f"{create_scratch_database(spark)}.daily_bars")

    def create_and_load_store() -> BarStore:
        store = create_scratch_store(spark, data_dir)
        store.load(read_dataset(spark, data_dir, "staged_bars"), batch_id="staged_bars")
        return store

    initial_summary = aggregate_daily_bars(read_dataset(spark, data_dir, "minute_bars"))
    _, store = run_together(
        spark, lambda: summary.append(initial_summary), create_and_load_store
    )
    refresh_summary(summary, store)
    affected_keys = get_distinct_ticker_days(store.staged()).withColumn(
        "touched", lit(True)
    )
    return (
        summary.read()
        .join(affected_keys, TICKER_DAY_COLUMNS, "left")
        .fillna(False, ["touched"])
    )
