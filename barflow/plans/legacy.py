"""Import the legacy export, which has numeric measures, compact dates and fewer columns."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from barflow.functions.numbers import to_shortest_string
from barflow.functions.times import parse_date
from barflow.operators import cleaning
from barflow.operators.dates import collect_distinct_dates
from barflow.operators.joins import anti_join
from barflow.plans.store import BarStore, create_scratch_store
from barflow.schema import BAR_SCHEMA, KEY_COLUMNS, RECORD_SCHEMA
from barflow.scratch import materialize
from barflow.session import run_together
from barflow.sources import tables
from barflow.sources.datasets import read_dataset

LEGACY_DATE_PATTERN = "yyyyMMdd"


def to_raw_records(export: DataFrame) -> DataFrame:
    """Convert an export to raw string records so it gets the same validation as the feed."""
    string_columns = {
        name: col(name).cast("string")
        for name in RECORD_SCHEMA
        if name in export.columns
    }
    # Only notional is stored with enough precision for its string format to matter.
    string_columns["notional"] = to_shortest_string(col("notional"))
    missing_columns = {
        name: lit(None).cast("string")
        for name in RECORD_SCHEMA
        if name not in export.columns
    }
    return export.withColumns(string_columns | missing_columns)


def import_export(
    export: DataFrame, store: BarStore, date_pattern: str = LEGACY_DATE_PATTERN
) -> None:
    """Insert the exported bars whose keys are not in the table, leaving existing bars unchanged.

    Identical rows are deduplicated and invalid rows are quarantined. The insert is atomic, so a
    rerun after a completed or interrupted import adds only the missing bars.
    """
    validated = cleaning.validate_records(
        to_raw_records(export).distinct(), date_pattern
    )
    bars = cleaning.select_accepted(validated).select(*BAR_SCHEMA).distinct()
    rejected = cleaning.select_rejected(validated)
    dates = collect_distinct_dates(
        export.select("date").distinct(), parse_date(col("date"), date_pattern)
    )
    with store.bars.writing() as table:
        new_bars, _ = run_together(
            store.spark,
            lambda: materialize(
                anti_join(bars, table.read(dates - {None}), KEY_COLUMNS)
            ),
            lambda: tables.append_unseen(
                rejected, store.side_table("rejected_imports")
            ),
        )
        if partitions := table.parts_of(new_bars):
            table.rewrite(table.read(partitions).unionByName(new_bars))


def import_legacy_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert the bars found only in the legacy export and return the bar table."""
    store = create_scratch_store(spark, data_dir)
    import_export(read_dataset(spark, data_dir, "legacy_bars"), store)
    return store.bars.read()
