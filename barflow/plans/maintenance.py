"""Repair jobs for a stored bar table. Each rewrites only the affected date partitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, lit, when

from barflow.operators import cleaning
from barflow.operators.bars import DEDUP_ORDER, has_valid_key
from barflow.operators.dates import collect_distinct_dates, is_in_dates
from barflow.operators.joins import lookup_join
from barflow.operators.keyed import max_row_per_key
from barflow.plans.store import BarStore, create_scratch_store
from barflow.schema import BAR_SCHEMA, KEY_COLUMNS
from barflow.scratch import materialize
from barflow.session import run_together
from barflow.sources import tables
from barflow.sources.datasets import read_feed


def remove_duplicates(store: BarStore) -> DataFrame:
    """Deduplicate the target by key and return it with each key's original count in ``copies``.

    The highest-volume row is kept, as it is the most complete record of its minute. Rows with an
    invalid key are quarantined first, so an interruption at any point loses no data.
    """
    with store.bars.writing() as table:
        stored = table.read()
        invalid_rows = stored.filter(~has_valid_key())
        key_counts = (
            stored.filter(has_valid_key())
            .groupBy(*KEY_COLUMNS)
            .agg(count("*").alias("copies"))
        )
        duplicate_keys, invalid_row_dates, _ = run_together(
            store.spark,
            lambda: materialize(key_counts.filter(col("copies") > 1)),
            lambda: collect_distinct_dates(invalid_rows),
            lambda: tables.append_unseen(invalid_rows, store.side_table("keyless")),
        )
        affected_dates = collect_distinct_dates(duplicate_keys) | invalid_row_dates
        if affected_dates:
            deduplicated = max_row_per_key(
                table.read(affected_dates).filter(has_valid_key()),
                KEY_COLUMNS,
                DEDUP_ORDER,
            )
            table.rewrite(deduplicated, may_empty=invalid_row_dates)
    return table.read().join(duplicate_keys, KEY_COLUMNS, "left").fillna(1, ["copies"])


def restore_open_prices(store: BarStore, records: DataFrame) -> DataFrame:
    """Restore opens that a faulty update set to the low; return the table with a ``repaired`` flag.

    An open equal to its low may be correct. It is replaced only if the latest version of the bar in
    the feed has the same low (and is therefore the same revision) but a different, positive open.
    """
    latest_bars = cleaning.get_latest_bars(cleaning.clean_records(records))
    candidates = latest_bars.filter(
        (col("open_price") > 0) & (col("open_price") != col("low"))
    )
    feed_opens = materialize(
        candidates.select(*KEY_COLUMNS, "low", col("open_price").alias("true_open"))
    )
    candidate_dates = collect_distinct_dates(feed_opens)

    needs_repair = isnotnull("true_open") & col("open_price").eqNullSafe(col("low"))
    restored_open = when(needs_repair, col("true_open")).otherwise(col("open_price"))
    with store.bars.writing() as table:
        joined = lookup_join(
            table.read(candidate_dates),
            feed_opens,
            [*KEY_COLUMNS, "low"],
            bypass_hot=True,
        )
        checked = joined.withColumns(
            {"repaired": needs_repair, "open_price": restored_open}
        )
        checked = materialize(checked.select(*BAR_SCHEMA, "repaired"))
        affected_dates = collect_distinct_dates(checked.filter("repaired"))
        if affected_dates:
            table.rewrite(checked.filter(is_in_dates(affected_dates)))
    unchecked = table.read().filter(~is_in_dates(candidate_dates))
    return checked.unionByName(unchecked.withColumn("repaired", lit(False)))


def dedupe_stored_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the bar table with one row per key and return it."""
    return remove_duplicates(create_scratch_store(spark, data_dir))


def repair_open_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore overwritten open prices from the raw feed and return the bar table."""
    records = read_feed(spark, data_dir)
    return restore_open_prices(create_scratch_store(spark, data_dir), records)
