"""Read, write and manage Parquet tables in the Spark catalog."""

import json
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod, spark_partition_id

from barflow.operators.joins import null_safe_anti_join
from barflow.paths import appending
from barflow.schema import Schema, to_ddl
from barflow.scratch import ScratchDirectory

WRITE_MODES = ("replace", "append", "fail", "truncate")

# Hidden Parquet metadata column that distinguishes duplicate rows consistently across reads.
ROW_INDEX_COLUMN = "_metadata.row_index"


class TableExistsError(RuntimeError):
    """Raised when writing to an existing table in ``fail`` mode."""


def quote_table_name(name: str) -> str:
    """Quote a table name such as ``market.bars`` for safe use in SQL."""
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(quote_table_name(name))


def create_table(
    spark: SparkSession, name: str, schema: Schema, clauses: str = ""
) -> None:
    """Create an empty table if it doesn't exist. An existing table is left unchanged."""
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {quote_table_name(name)} ({to_ddl(schema)}) USING parquet {clauses}"
    )


def truncate_table(spark: SparkSession, name: str) -> None:
    """Delete all rows from a table, keeping its definition."""
    spark.sql(f"TRUNCATE TABLE {quote_table_name(name)}")


def read_table(spark: SparkSession, name: str, limit: int | None = None) -> DataFrame:
    """Read all rows, or ``limit`` arbitrary ones, refreshing to pick up other sessions' writes."""
    spark.catalog.refreshTable(quote_table_name(name))
    df = spark.table(quote_table_name(name))
    return df if limit is None else df.limit(limit)


def check_write_mode(mode: str, name: str, exists: bool) -> None:
    """Raise if the write mode is unknown, or if it is ``fail`` and the table exists."""
    if mode not in WRITE_MODES:
        raise ValueError(
            f"Unknown write mode {mode!r}; choose from {', '.join(WRITE_MODES)}"
        )
    if exists and mode == "fail":
        raise TableExistsError(f"Table {name} exists already; nothing was written")


def write_table(df: DataFrame, name: str, mode: str = "replace") -> None:
    """Write a DataFrame to a table, creating it if needed. For an existing table, ``mode`` is:

    ``replace``   overwrite both the data and the schema
    ``append``    append the rows, matching columns by name
    ``fail``      raise :class:`TableExistsError`
    ``truncate``  overwrite the data and keep the table definition

    Existing rows are deleted only after all new rows are staged in the shared directory. ``df`` can
    therefore read from the target table, and a failure to compute it leaves the table unchanged.
    """
    spark = df.sparkSession
    exists = table_exists(spark, name)
    check_write_mode(mode, name, exists)
    if not exists:
        create_table(spark, name, dict(df.dtypes))
    elif mode == "replace":
        with _with_recovery_copy(df, name) as staged_df:
            staged_df.write.saveAsTable(quote_table_name(name), "parquet", "overwrite")
        return
    elif mode == "truncate" and not read_table(spark, name).isEmpty():
        # Cast first, so that incompatible values fail before the table is truncated.
        cast_df = align_to_table_columns(df, name).to(
            spark.table(quote_table_name(name)).schema
        )
        with _with_recovery_copy(cast_df, name) as staged_df:
            truncate_table(spark, name)
            _append(staged_df, name)
        return
    _append(df, name)


def append_unseen(
    df: DataFrame, name: str, identity: Sequence[str] | None = None
) -> None:
    """Append only the rows that aren't already in the table, making reruns idempotent.

    Rows are matched on the ``identity`` key columns, which default to all columns.
    """
    if table_exists(df.sparkSession, name):
        df = null_safe_anti_join(
            df, read_table(df.sparkSession, name), identity or df.columns
        )
    write_table(df, name, "append")


def write_bucketed(
    df: DataFrame, name: str, key: str, buckets: int, order: Sequence[str]
) -> None:
    """Create a table bucketed by ``key`` into ``buckets`` buckets and sorted by ``order``.

    Range partitioning balances rows across tasks, so a skewed bucket is split among several.
    """
    bucket_id = pmod(F.hash(key), lit(buckets))
    writer = df.repartitionByRange(bucket_id, *order, spark_partition_id()).write
    writer.bucketBy(buckets, key).sortBy(*order).saveAsTable(
        quote_table_name(name), "parquet"
    )


def align_to_table_columns(df: DataFrame, name: str) -> DataFrame:
    """Reorder columns to match the table, since inserts resolve columns by position."""
    columns = df.sparkSession.table(quote_table_name(name)).columns
    if sorted(map(str.lower, columns)) != sorted(map(str.lower, df.columns)):
        raise ValueError(
            f"Table {name} has the columns {columns}, but the rows {df.columns}"
        )
    return df.select(*columns)


def describe_table(spark: SparkSession, name: str) -> dict:
    """Return a table's catalog metadata."""
    return json.loads(
        spark.sql(
            f"DESCRIBE TABLE EXTENDED {quote_table_name(name)} AS JSON"
        ).collect()[0][0]
    )


def get_property(spark: SparkSession, name: str, key: str) -> str:
    """Return a table property, or an empty string if it isn't set."""
    return describe_table(spark, name).get("table_properties", {}).get(key, "")


def set_property(spark: SparkSession, name: str, key: str, value: str) -> None:
    statement = "ALTER TABLE IDENTIFIER({table}) SET TBLPROPERTIES ({key} = {value})"
    spark.sql(statement, table=quote_table_name(name), key=key, value=value)


def _append(df: DataFrame, name: str) -> None:
    with appending(df.sparkSession):
        align_to_table_columns(df, name).write.insertInto(quote_table_name(name))


@contextmanager
def _with_recovery_copy(df: DataFrame, name: str) -> Iterator[DataFrame]:
    """Yield a staged copy of ``df``. If the block fails, keep it and add its path to the error."""
    staging_dir = ScratchDirectory(df.sparkSession)
    path = f"{staging_dir.path}/rows"
    try:
        df.write.parquet(path)
    except Exception:
        staging_dir.remove()
        raise
    try:
        yield df.sparkSession.read.schema(df.schema).parquet(path)
    except Exception as error:
        error.add_note(f"The complete new content of table {name} is kept in {path}")
        raise
    staging_dir.remove()
