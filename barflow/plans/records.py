"""Ingestion steps from a feed to the bar table, each of which can be run independently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from barflow.operators import cleaning, responses
from barflow.operators.columns import (
    coerce_numbers,
    union_with_tag,
    rename_to_stored_columns,
)
from barflow.schema import (
    BAR_SCHEMA,
    DELIVERY_SCHEMA,
    KEY_COLUMNS,
    MEASURE_COLUMNS,
    RECORD_SCHEMA,
)
from barflow.scratch import create_scratch_database
from barflow.sources.datasets import read_dataset, read_feed
from barflow.sources.dated_table import DatedTable

REJECTED_RECORD_SCHEMA = (
    DELIVERY_SCHEMA | RECORD_SCHEMA | {"reason": "string", "received_date": "date"}
)


def open_quarantine(spark: SparkSession, table_name: str) -> DatedTable:
    """Open a quarantine table for rejected raw records, partitioned by received date."""
    return DatedTable(
        spark, table_name, REJECTED_RECORD_SCHEMA, "received_date", ["row_id"]
    ).open()


def quarantine_records(records: DataFrame, quarantine: DatedTable) -> None:
    """Store each rejected record once, in full and with its reason, so it can be fixed later."""
    rejected = cleaning.rejected_records(records).distinct()
    rejected_with_date = rejected.withColumn("received_date", to_date("received_at"))
    quarantine.append_unseen(rejected_with_date, ["row_id"])


def skipped_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that produced no bars, with the reason for each."""
    return responses.get_skipped_responses(
        read_dataset(spark, data_dir, "api_responses")
    )


def parse_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse usable responses into records with numeric measures, leaving missing values null."""
    unique_responses = responses.deduplicate_responses(
        read_dataset(spark, data_dir, "api_responses")
    )
    records = coerce_numbers(
        rename_to_stored_columns(responses.explode_records(unique_responses))
    )
    return records.select("response_id", "position", "load_no", *BAR_SCHEMA)


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid raw records, cast and rounded to match the table schema."""
    cleaned = cleaning.clean_records(read_feed(spark, data_dir))
    return cleaned.select("row_id", "load_no", *BAR_SCHEMA)


def rejected_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid raw records and return them with their rejection reasons."""
    quarantine = open_quarantine(
        spark, f"{create_scratch_database(spark)}.rejected_records"
    )
    quarantine_records(read_dataset(spark, data_dir, "raw_bars"), quarantine)
    return quarantine.read().select(
        "row_id", "load_no", *KEY_COLUMNS, "label", "reason"
    )


def union_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the raw feed and the legacy export by column name, without dropping any data."""
    feeds = {
        "raw": read_feed(spark, data_dir),
        "legacy": read_dataset(spark, data_dir, "legacy_bars"),
    }
    typed_feeds = {
        name: coerce_numbers(rename_to_stored_columns(df)) for name, df in feeds.items()
    }
    return union_with_tag(typed_feeds, "feed").select(
        "feed", *DELIVERY_SCHEMA, *KEY_COLUMNS, "label", "venue", *MEASURE_COLUMNS
    )
