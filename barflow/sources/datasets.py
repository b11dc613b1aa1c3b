"""Input datasets, each stored in the data directory as a ``NAME.parquet`` file or directory."""

import re

from pyspark.sql import DataFrame, SparkSession

from barflow.paths import qualify_path
from barflow.schema import (
    BAR_SCHEMA,
    DELIVERY_SCHEMA,
    LEGACY_RECORD_SCHEMA,
    RECORD_SCHEMA,
    RESPONSE_SCHEMA,
    to_ddl,
)
from barflow.session import spread
from barflow.sources.tables import quote_table_name

DATASET_SCHEMAS = {
    "watchlists": {"list_id": "bigint", "ticker": "string"},
    "api_responses": RESPONSE_SCHEMA,
    "raw_bars": DELIVERY_SCHEMA | RECORD_SCHEMA,
    "minute_bars": BAR_SCHEMA,
    "staged_bars": BAR_SCHEMA,
    "legacy_bars": LEGACY_RECORD_SCHEMA,
    "corporate_actions": {
        "action_id": "bigint",
        "kind": "string",
        "ticker": "string",
        "effective_date": "date",
        "new_ticker": "string",
        "shares_after": "int",
        "shares_before": "int",
    },
    "trading_days": {"date": "date", "open_minute": "int", "close_minute": "int"},
}


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a dataset with its declared schema."""
    return spark.read.schema(to_ddl(DATASET_SCHEMAS[name])).parquet(
        f"{_escape_glob(data_dir)}/{name}.parquet"
    )


def read_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw records, repartitioning if needed to parallelize cleaning across all cores."""
    return spread(read_dataset(spark, data_dir, "raw_bars"))


def register_dataset(
    spark: SparkSession, data_dir: str, name: str, database: str
) -> str:
    """Register a dataset as an external table without copying it, and return the table name."""
    table = f"{database}.{name}"
    spark.sql(
        f"CREATE TABLE {quote_table_name(table)} ({to_ddl(DATASET_SCHEMAS[name])}) USING parquet LOCATION {{path}}",
        path=qualify_path(spark, f"{data_dir}/{name}.parquet"),
    )
    return table


def stream_dataset(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read a dataset as a stream: existing files first, then new files as they arrive."""
    reader = spark.readStream.schema(to_ddl(DATASET_SCHEMAS[name]))
    # The file source rejects a path to a single file but accepts a glob that matches one.
    pattern = f"{_escape_glob(data_dir)}/{{{name}.parquet}}"
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(pattern)


def _escape_glob(path: str) -> str:
    """Escape characters that Spark would interpret as glob syntax."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", str(path))
