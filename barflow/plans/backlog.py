"""Backfill thousands of overlapping raw loads in one job.

Merging them sequentially would leave each bar with the values from its latest load. It is therefore
enough to select the latest record per bar in one aggregation and merge once.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count_distinct, lit

from barflow.operators import cleaning
from barflow.operators.joins import anti_join
from barflow.operators.keyed import max_row_per_key
from barflow.plans.records import open_quarantine, quarantine_records
from barflow.plans.store import BarStore, upsert_current, create_scratch_store
from barflow.schema import BAR_SCHEMA, KEY_COLUMNS
from barflow.scratch import materialize, create_scratch_database
from barflow.session import run_together
from barflow.sources import tables
from barflow.sources.datasets import read_feed
from barflow.sources.dated_table import DatedTable

log = logging.getLogger(__name__)

LOADED_BAR_SCHEMA = BAR_SCHEMA | {"load_no": "bigint"}


def load_backlog(records: DataFrame, store: BarStore) -> None:
    """Upsert the latest record for each bar and quarantine invalid records.

    Files for dates outside the backlog are not rewritten. If interrupted, rerun the job.
    """
    with store.writing():
        quarantine = open_quarantine(store.spark, store.side_table("rejected_records"))
        run_together(
            store.spark,
            lambda: store.stage(
                cleaning.get_latest_bars(cleaning.clean_records(records))
            ),
            lambda: quarantine_records(records, quarantine),
        )
        upsert_current(store.bars, store.staged())


def load_backlog_strict(
    records: DataFrame, target_table: str, rejections_table: str
) -> DataFrame:
    """Ingest only the loads in which every record is valid or empty, and return the target.

    Before the target is modified, ``rejections_table`` is overwritten with one row per rejected
    load and reason. Each stored bar retains its source ``load_no`` and is never overwritten by an
    older load.
    """
    spark = records.sparkSession
    with DatedTable(spark, target_table, LOADED_BAR_SCHEMA).writing() as table:
        rejection_groups = cleaning.rejected_records(records).groupBy(
            "load_no", "reason"
        )
        tables.write_table(
            rejection_groups.agg(count_distinct("row_id").alias("records")),
            rejections_table,
        )
        rejected_loads = tables.read_table(spark, rejections_table)
        if not rejected_loads.isEmpty():
            log.warning(
                "Some loads were refused; %s lists them with their reasons",
                rejections_table,
            )
        accepted_records = anti_join(
            records, rejected_loads, ["load_no"], bypass_hot=True
        )
        bars = cleaning.get_latest_bars(cleaning.clean_records(accepted_records))
        if table.parts():
            _merge_newer(table, materialize(bars.select(*LOADED_BAR_SCHEMA)))
        else:
            table.add_parts(bars)
    return table.read()


def backfill_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the entire raw backlog and return the bar table."""
    store = create_scratch_store(spark, data_dir)
    load_backlog(read_feed(spark, data_dir), store)
    return store.bars.read()


def all_or_nothing_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new bar table from the raw backlog, excluding any load with an invalid record."""
    database = create_scratch_database(spark)
    records = read_feed(spark, data_dir)
    return load_backlog_strict(
        records, f"{database}.minute_bars", f"{database}.refused_loads"
    )


def _merge_newer(table: DatedTable, bars: DataFrame) -> None:
    existing = table.read(table.parts_of(bars)).withColumn("is_new", lit(False))
    combined = existing.unionByName(bars.withColumn("is_new", lit(True)))
    table.rewrite(max_row_per_key(combined, KEY_COLUMNS, ["load_no", "is_new"]))
