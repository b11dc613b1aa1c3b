"""A date-partitioned catalog table with partition-level updates.

Each date can be subpartitioned into ticker hash buckets, so a batch with few tickers touches only
their buckets. A *partition key* is either a date (covering all its buckets) or a (date, bucket) pair.

Parquet has no MERGE, so updating a row means rewriting its partition. Overwriting a partition from
a query that reads it would lose data if the job failed midway. A rewrite therefore takes two
steps:

1. Write the new data to the staging table ``NAME_pending``. Spark registers a table only after
   all its files are written, so an existing staging table is always complete.
2. Overwrite the affected partitions from the staging table, then drop it.

A failure in the first step leaves the target table unchanged. The second step is idempotent, and
the next writer completes it if it is interrupted. A lease ensures a single writer at a time.
"""

import datetime as dt
import json
import re
from collections import defaultdict
from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    expr,
    lit,
    pmod,
    regexp_extract,
    spark_partition_id,
)

from barflow.operators.dates import Dates, is_in_dates
from barflow.operators.joins import anti_join, null_safe_anti_join
from barflow.paths import appending
from barflow.schema import BAR_SCHEMA, Schema
from barflow.scratch import ScratchDirectory
from barflow.session import cached, estimated_bytes
from barflow.sources import tables
from barflow.sources.lease import Lease
from barflow.sources.tables import quote_table_name

PartitionKey = dt.date | None | tuple[dt.date | None, int]
PartitionKeys = Collection[PartitionKey]

BATCH_PROPERTY = "barflow.batch"
BUCKET_COLUMN = "ticker_bucket"

# Target file size for rewrites. A small rewrite may write a few smaller files for parallelism.
_TARGET_FILE_BYTES = 64 << 20
_SMALL_FILE_BYTES = 512 << 10
_SMALL_FILES = 8

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_OVERWRITE_MODE = "partitionOverwriteMode"
_BUCKETS_OPTION = "ticker_buckets"


@dataclass(frozen=True)
class DatedTable:
    """A table partitioned by ``date_column``, with the rows in each file sorted by ``order``.

    A new table gets ``new_buckets`` buckets per date. An existing table keeps its bucket count.
    """

    spark: SparkSession = field(repr=False)
    name: str
    schema: Schema = field(default_factory=BAR_SCHEMA.copy)
    date_column: str = "date"
    order: Sequence[str] = ("minute", "ticker")
    new_buckets: int = 1

    @cached_property
    def lease(self) -> Lease:
        return Lease(self.spark, self.name)

    @cached_property
    def buckets(self) -> int:
        """The number of buckets per date in the existing table."""
        return int(
            _get_storage_options(tables.describe_table(self.spark, self.name)).get(
                _BUCKETS_OPTION, 1
            )
        )

    @contextmanager
    def writing(self, wait: float = 0) -> Iterator["DatedTable"]:
        """Open the table and hold its write lease from a job's first read to its last write.

        Raises ``TableBusyError`` if another writer still holds the lease after ``wait`` seconds.
        """
        with self.lease.held(wait):
            yield self.open()

    def open(self) -> "DatedTable":
        """Create the table if it does not exist, or else complete any interrupted rewrite."""
        if not tables.table_exists(self.spark, self.name):
            bucket_schema = {BUCKET_COLUMN: "int"} if self.new_buckets > 1 else {}
            partition_columns = ", ".join(
                f"`{name}`" for name in (self.date_column, *bucket_schema)
            )
            options = (
                f"{_OVERWRITE_MODE} 'dynamic', {_BUCKETS_OPTION} '{self.new_buckets}'"
            )
            layout = f"PARTITIONED BY ({partition_columns}) OPTIONS ({options})"
            tables.create_table(
                self.spark, self.name, {**self.schema, **bucket_schema}, layout
            )
        elif tables.table_exists(self.spark, self._pending):
            with self.lease.held():
                if tables.table_exists(self.spark, self._pending):
                    self._publish_pending()
        return self

    def parts(self) -> set[PartitionKey]:
        """Return the table's partition keys using only catalog metadata."""
        partition_rows = self.spark.sql(
            f"SHOW PARTITIONS {quote_table_name(self.name)}"
        ).collect()
        return {
            _parse_partition_values(re.findall("=([^/]*)", partition))
            for (partition,) in partition_rows
        }

    def dates(self) -> set[dt.date | None]:
        return set(map(_get_partition_date, self.parts()))

    def parts_of(self, df: DataFrame) -> set[PartitionKey]:
        """Collect the partition keys of ``df``. The result size is bounded by dates times buckets."""
        return self._distinct_parts(self._with_bucket(df))

    def in_same_buckets(self, partitions: PartitionKeys) -> set[PartitionKey]:
        """Return existing partitions, across all dates, that share a bucket with ``partitions``."""
        if self.buckets == 1:
            return self.parts()
        buckets = {bucket for _, bucket in partitions}
        return {(date, bucket) for date, bucket in self.parts() if bucket in buckets}

    def holds_any(self, partitions: PartitionKeys) -> bool:
        return bool(self._held(partitions))

    def read(self, partitions: PartitionKeys | None = None) -> DataFrame:
        """Read the whole table, or only ``partitions`` using partition pruning."""
        df = tables.read_table(self.spark, self.name)
        return (
            df if partitions is None else df.filter(self._within(partitions))
        ).select(*self.schema)

    def files_by_date(self) -> dict[dt.date | None, list[str]]:
        """List file names by date without opening the files. Every write generates new names."""
        files = defaultdict(list)
        for path in sorted(self.read().inputFiles()):
            date_str, file_name = path.rpartition(f"/{self.date_column}=")[2].split(
                "/", 1
            )
            files[_parse_partition_values([date_str])].append(file_name)
        return files

    def fragmented(
        self, partitions: PartitionKeys, max_writes: int
    ) -> set[PartitionKey]:
        """Return the subset of ``partitions`` with files from more than ``max_writes`` writes."""
        write_id = regexp_extract("_metadata.file_name", r"\w{8}(-\w{4}){3}-\w{12}", 0)
        df = tables.read_table(self.spark, self.name).filter(self._within(partitions))
        write_counts_df = df.groupBy(*self._partitioning).agg(
            count_distinct(write_id).alias("writes")
        )
        return self._distinct_parts(write_counts_df.filter(col("writes") > max_writes))

    def last_batch(self) -> str:
        """Return the most recent ``batch_id`` recorded by a rewrite."""
        return tables.get_property(self.spark, self.name, BATCH_PROPERTY)

    def append(self, df: DataFrame) -> None:
        """Append rows. This is not atomic: a failure may leave a partial write."""
        with appending(df.sparkSession):
            self._insert(self._in_ranges(df), overwrite=False)

    def add_parts(self, df: DataFrame) -> None:
        """Write rows to partitions that do not exist yet. No data is at risk, so staging is skipped.

        Uses overwrite mode because a failed attempt may have left files in unregistered partitions.
        """
        self._check_layout()
        self._insert(self._in_ranges(df), overwrite=True)

    def append_unseen(
        self, df: DataFrame, identity: Sequence[str], dates: Dates | None = None
    ) -> None:
        """Idempotently append rows whose ``identity`` key is not already stored for their date.

        Pass ``dates`` covering all rows to avoid computing them from ``df``.
        """
        existing_partitions = self.parts()
        if existing_partitions and (dates is None or self.buckets > 1):
            with cached(df):
                self._append_unseen(
                    df, identity, self.parts_of(df), existing_partitions
                )
        else:
            self._append_unseen(df, identity, dates or (), existing_partitions)

    def replace_groups(
        self, group_keys_df: DataFrame, df: DataFrame, partitions: PartitionKeys
    ) -> None:
        """Replace the stored rows that match ``group_keys_df`` with the rows of ``df``.

        Groups with no new rows are deleted. ``partitions`` must cover both the old and new rows.
        """
        if self.holds_any(partitions):
            unmatched_df = anti_join(
                self.read(partitions), group_keys_df, group_keys_df.columns
            )
            self.rewrite(
                unmatched_df.unionByName(df.select(*self.schema)), may_empty=partitions
            )
        else:
            self.add_parts(df)

    def rewrite(
        self, df: DataFrame, may_empty: PartitionKeys = (), batch_id: str = ""
    ) -> None:
        """Overwrite the partitions present in ``df``, which may itself read from this table.

        Partitions in ``may_empty`` that receive no rows are dropped. All others are left unchanged.
        """
        self._check_layout()
        with self.lease.held():
            staging_dir = ScratchDirectory(self.spark)
            df.select(*self.schema).write.saveAsTable(
                quote_table_name(self._pending),
                "parquet",
                path=f"{staging_dir.path}/rows",
                batch_id=batch_id,
                may_empty=json.dumps(list(map(_format_partition_values, may_empty))),
            )
            self._publish_pending()
            staging_dir.remove()

    @property
    def _pending(self) -> str:
        return f"{self.name}_pending"

    @property
    def _partitioning(self) -> list[str]:
        return (
            [self.date_column, BUCKET_COLUMN]
            if self.buckets > 1
            else [self.date_column]
        )

    @property
    def _sort_key(self) -> list[str]:
        return [*self._partitioning, *self.order]

    def _with_bucket(self, df: DataFrame) -> DataFrame:
        if self.buckets == 1:
            return df
        return df.withColumn(BUCKET_COLUMN, pmod(F.hash("ticker"), lit(self.buckets)))

    def _distinct_parts(self, bucketed_df: DataFrame) -> set[PartitionKey]:
        partition_rows = bucketed_df.select(*self._partitioning).distinct().collect()
        return {tuple(row) if self.buckets > 1 else row[0] for row in partition_rows}

    def _held(self, partitions: PartitionKeys) -> set[PartitionKey]:
        return {
            key
            for key in self.parts()
            if key in partitions or _get_partition_date(key) in partitions
        }

    def _within(self, partitions: PartitionKeys) -> Column:
        buckets_by_date = defaultdict(list)
        for date, bucket in (key for key in partitions if isinstance(key, tuple)):
            buckets_by_date[date].append(str(bucket))
        predicate = is_in_dates(
            [key for key in partitions if not isinstance(key, tuple)], self.date_column
        )
        for date, buckets in buckets_by_date.items():
            predicate |= is_in_dates([date], self.date_column) & expr(
                f"{BUCKET_COLUMN} IN ({','.join(buckets)})"
            )
        return predicate

    def _append_unseen(
        self,
        df: DataFrame,
        identity: Sequence[str],
        partitions: PartitionKeys,
        existing_partitions: set[PartitionKey],
    ) -> None:
        if existing_partitions.isdisjoint(partitions):
            self.add_parts(df)
        else:
            # Register new partitions first so the anti join sees files left by a failed attempt.
            self._alter_parts(
                "ADD IF NOT EXISTS", set(partitions) - existing_partitions
            )
            self.append(null_safe_anti_join(df, self.read(partitions), identity))

    def _publish_pending(self) -> None:
        options = _get_storage_options(tables.describe_table(self.spark, self._pending))
        if "may_empty" not in options:
            raise ValueError(
                f"Rewrites of {self.name} need the name {self._pending}; it is taken"
            )
        staged_df = self.spark.table(quote_table_name(self._pending))
        self._insert(self._in_file_sized_ranges(staged_df), overwrite=True)
        if may_empty := set(
            map(_parse_partition_values, json.loads(options["may_empty"]))
        ):
            self._alter_parts(
                "DROP IF EXISTS", self._held(may_empty) - self.parts_of(staged_df)
            )
        if options.get("batch_id"):
            tables.set_property(
                self.spark, self.name, BATCH_PROPERTY, options["batch_id"]
            )
        self.spark.sql(f"DROP TABLE {quote_table_name(self._pending)}")

    def _alter_parts(self, action: str, partitions: PartitionKeys) -> None:
        for partition in partitions:
            literals = (
                "null" if value == _NULL_PARTITION else f"'{value}'"
                for value in _format_partition_values(partition)
            )
            spec = ", ".join(
                f"`{column}` = {literal}"
                for column, literal in zip(self._partitioning, literals)
            )
            self.spark.sql(
                f"ALTER TABLE {quote_table_name(self.name)} {action} PARTITION ({spec})"
            )

    def _in_ranges(self, df: DataFrame) -> DataFrame:
        """Range-partition rows evenly so that a large date is split across many tasks.

        The source partition ID breaks ties between duplicate rows.
        """
        bucketed_df = self._with_bucket(df.select(*self.schema))
        return bucketed_df.repartitionByRange(*self._sort_key, spark_partition_id())

    def _in_file_sized_ranges(self, staged_df: DataFrame) -> DataFrame:
        """Range-partition a Parquet table, using its size to choose the number of output files."""
        size_bytes = estimated_bytes(staged_df)
        num_tasks = 1 + max(
            size_bytes // _TARGET_FILE_BYTES,
            min(size_bytes // _SMALL_FILE_BYTES, _SMALL_FILES - 1),
        )
        indexed_df = self._with_bucket(
            staged_df.withColumn("_place", col(tables.ROW_INDEX_COLUMN))
        )
        return indexed_df.repartitionByRange(num_tasks, *self._sort_key, "_place").drop(
            "_place"
        )

    def _insert(self, partitioned_df: DataFrame, overwrite: bool) -> None:
        self.lease.confirm()
        sorted_df = tables.align_to_table_columns(
            partitioned_df, self.name
        ).sortWithinPartitions(*self._sort_key)
        sorted_df.write.insertInto(quote_table_name(self.name), overwrite)

    def _check_layout(self) -> None:
        """Validate the table's partition columns and dynamic partition overwrite mode.

        Otherwise, overwriting an externally created table could delete all other dates.
        """
        metadata = tables.describe_table(self.spark, self.name)
        if metadata.get("partition_columns") != self._partitioning:
            raise ValueError(
                f"Table {self.name} must be partitioned by just {self._partitioning}"
            )
        if (
            _get_storage_options(metadata).get(_OVERWRITE_MODE.lower(), "").lower()
            != "dynamic"
        ):
            raise ValueError(
                f"Table {self.name} can't be rewritten date by date. Allow it with: ALTER TABLE "
                f"{self.name} SET SERDEPROPERTIES ('{_OVERWRITE_MODE}' = 'dynamic')"
            )


def _get_storage_options(metadata: dict) -> dict[str, str]:
    return {
        key.lower(): value
        for key, value in metadata.get("storage_properties", {}).items()
    }


def _get_partition_date(partition: PartitionKey) -> dt.date | None:
    return partition[0] if isinstance(partition, tuple) else partition


def _format_partition_values(partition: PartitionKey) -> list[str]:
    """Format partition values as they appear in directory names."""
    values = partition if isinstance(partition, tuple) else [partition]
    return [_NULL_PARTITION if value is None else str(value) for value in values]


def _parse_partition_values(texts: Sequence[str]) -> PartitionKey:
    date = None if texts[0] == _NULL_PARTITION else dt.date.fromisoformat(texts[0])
    return (date, int(texts[1])) if len(texts) > 1 else date
