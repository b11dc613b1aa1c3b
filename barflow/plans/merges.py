"""Merge a typed batch into the bar table: full upsert, update-only, insert-only or dry run."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from barflow.operators import merge
from barflow.operators.dates import collect_distinct_dates, is_in_dates
from barflow.plans.store import report_conflicts, create_scratch_store
from barflow.scratch import create_scratch_database
from barflow.sources.datasets import read_dataset

# Reproduces a bug in earlier loads, where updates copied the low into the open price.
OPEN_FROM_LOW = {"open_price": "low"}


def split_by_batch_dates(
    target: DataFrame, batch: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the target into rows on the batch's dates and the rest, which can skip the join."""
    in_batch_dates = is_in_dates(collect_distinct_dates(batch) - {None})
    return target.filter(in_batch_dates), target.filter(~in_batch_dates)


def staged_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the batch through the staging table and return the stored bar table."""
    store = create_scratch_store(spark, data_dir)
    store.load(read_dataset(spark, data_dir, "staged_bars"), batch_id="staged_bars")
    return store.bars.read()


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the result of upserting the batch into the bar table, without writing anything."""
    batch, affected, unaffected = _read_merge_inputs(spark, data_dir)
    return merge.upsert(affected, batch).unionByName(unaffected)


def merge_upsert_with_legacy_bug(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert with the legacy open-price bug, to compare with tables written by earlier loads."""
    batch, affected, unaffected = _read_merge_inputs(spark, data_dir)
    match = merge.MergeMatch(affected, batch)
    _report_scratch_conflicts(match.ambiguous())
    return match.merged(take_from=OPEN_FROM_LOW).unionByName(unaffected)


def merge_update_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the batch as corrections, updating matched bars without inserting new ones."""
    batch, affected, unaffected = _read_merge_inputs(spark, data_dir)
    _report_scratch_conflicts(merge.find_ambiguous_rows(affected, batch))
    unchanged = unaffected.withColumn("updated", lit(False))
    return merge.update_matched(affected, batch).unionByName(unchanged)


def merge_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the batch's new bars without updating existing ones."""
    batch, affected, unaffected = _read_merge_inputs(spark, data_dir)
    unchanged = unaffected.withColumn("inserted", lit(False))
    return merge.insert_unmatched(affected, batch).unionByName(unchanged)


def merge_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the action a merge would take for each staged row: insert, update or quarantine."""
    batch, affected, _ = _read_merge_inputs(spark, data_dir)
    return merge.plan_changes(affected, batch)


def _read_merge_inputs(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    batch = read_dataset(spark, data_dir, "staged_bars")
    return batch, *split_by_batch_dates(
        read_dataset(spark, data_dir, "minute_bars"), batch
    )


def _report_scratch_conflicts(ambiguous_rows: DataFrame) -> None:
    report_conflicts(
        ambiguous_rows,
        f"{create_scratch_database(ambiguous_rows.sparkSession)}.conflicts",
    )
