"""Landing zone for raw responses, stored as JSON files partitioned by ``run_date``.

Response bodies are stored as unparsed text, so a day can be replayed later with the latest
cleaning rules without consuming more request quota.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from barflow.operators.dates import Dates, collect_distinct_dates, is_in_dates
from barflow.operators.responses import deduplicate_responses
from barflow.paths import APPEND_OPTIONS, exists
from barflow.schema import RESPONSE_SCHEMA, to_ddl

# Spark's default format would truncate timestamps to milliseconds.
_FORMAT_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}
_READ_OPTIONS = _FORMAT_OPTIONS | {"mode": "FAILFAST"}
# Spark puts the partition column last.
_ARCHIVE_DDL = to_ddl(
    dict(sorted(RESPONSE_SCHEMA.items(), key=lambda column: column[0] == "run_date"))
)


def add_to_archive(responses_df: DataFrame, archive_dir: str) -> None:
    """Append responses that are not yet archived. Idempotent across reruns and restarts."""
    spark = responses_df.sparkSession
    typed_columns = (
        col(name).cast(sql_type) for name, sql_type in RESPONSE_SCHEMA.items()
    )
    new_df = deduplicate_responses(responses_df.select(*typed_columns))
    if exists(spark, archive_dir):
        archived_df = read_archive(
            spark, archive_dir, collect_distinct_dates(responses_df, "run_date")
        )
        new_df = new_df.join(archived_df, "response_id", "left_anti")
    writer = new_df.write.options(**_FORMAT_OPTIONS, **APPEND_OPTIONS)
    writer.partitionBy("run_date").json(archive_dir, mode="append")


def read_archive(
    spark: SparkSession, archive_dir: str, run_dates: Dates | None = None
) -> DataFrame:
    """Read archived responses, optionally filtered by run date. A missing archive reads as empty."""
    if not exists(spark, archive_dir):
        null_columns = (
            lit(None).cast(sql_type).alias(name)
            for name, sql_type in RESPONSE_SCHEMA.items()
        )
        return spark.range(0).select(*null_columns)
    df = (
        spark.read.schema(_ARCHIVE_DDL)
        .options(**_READ_OPTIONS)
        .json(archive_dir)
        .select(*RESPONSE_SCHEMA)
    )
    return df if run_dates is None else df.filter(is_in_dates(run_dates, "run_date"))


def stream_archive(
    spark: SparkSession, archive_dir: str, files_per_batch: int = 10_000
) -> DataFrame:
    """Read the archive as a stream of existing and newly added responses."""
    reader = spark.readStream.schema(_ARCHIVE_DDL).options(**_READ_OPTIONS)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        .json(archive_dir)
        .select(*RESPONSE_SCHEMA)
    )
