"""The bar table and its batch load process: truncate staging, write the batch, then merge."""

import logging
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from barflow.operators import merge
from barflow.operators.limits import enforce_column_limits
from barflow.schema import BAR_SCHEMA
from barflow.scratch import create_scratch_database
from barflow.session import cached
from barflow.sources import tables
from barflow.sources.datasets import read_dataset
from barflow.sources.dated_table import BATCH_PROPERTY, DatedTable, PartitionKeys

log = logging.getLogger(__name__)


class BarStore:
    """A target table and its staging table. Report and quarantine tables are named after the target.

    Staging records the ID of its current batch, and the target records the ID of the last merged
    batch. This makes an interrupted load safe to retry.

    A new target splits each date into ``buckets`` ticker buckets. One bucket suits daily batches of
    all tickers; more buckets reduce write amplification when streaming a few tickers at a time.
    """

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        staging: str | None = None,
        buckets: int = 1,
    ):
        self.spark = spark
        self.bars = DatedTable(spark, target, new_buckets=buckets)
        self.staging = staging or self.side_table("staging")
        self.conflicts = self.side_table("conflicts")

    def side_table(self, suffix: str) -> str:
        return f"{self.bars.name}_{suffix}"

    def open(self) -> "BarStore":
        """Create the target and staging tables if missing, and complete any interrupted merge."""
        self.bars.open()
        tables.create_table(self.spark, self.staging, BAR_SCHEMA)
        return self

    @contextmanager
    def writing(self, wait: float = 0) -> Iterator["BarStore"]:
        """Open the store and hold an exclusive write lease on all its tables within the context.

        Raises ``TableBusyError`` if another writer still holds the lease after ``wait`` seconds.
        """
        with self.bars.lease.held(wait):
            yield self.open()

    def load(
        self,
        batch: DataFrame,
        batch_id: str,
        take_from: Mapping[str, str] | None = None,
        *,
        check_limits: bool = False,
    ) -> None:
        """Stage and merge a typed batch. If interrupted, retry with the same batch ID.

        With ``check_limits``, any overlong string or malformed minute rejects the entire batch.
        """
        if not batch_id:
            raise ValueError(
                "A batch needs an id, by which a restarted load recognises it"
            )
        if check_limits:
            enforce_column_limits(batch)
        with self.writing():
            self.stage(batch, batch_id)
            self.merge_staged(take_from)

    def stage(self, batch: DataFrame, batch_id: str | None = None) -> None:
        """Overwrite the staging table with a batch, which is retained until the next is staged."""
        with self.bars.lease.held():
            tables.set_property(self.spark, self.staging, BATCH_PROPERTY, "")
            tables.write_table(batch.select(*BAR_SCHEMA), self.staging, "truncate")
            tables.set_property(
                self.spark, self.staging, BATCH_PROPERTY, batch_id or uuid4().hex
            )

    def staged_batch(self) -> str:
        """Return the staged batch ID, or an empty string if no batch is fully staged."""
        return tables.get_property(self.spark, self.staging, BATCH_PROPERTY)

    def staged(self) -> DataFrame:
        """Read the staged batch."""
        if not self.staged_batch():
            raise RuntimeError(
                f"Table {self.staging} holds no complete batch; stage it again"
            )
        return tables.read_table(self.spark, self.staging)

    def merge_staged(self, take_from: Mapping[str, str] | None = None) -> None:
        """Merge the staged batch exactly once, and quarantine its ambiguous rows.

        Rows with a null key column are always inserted, so merging a batch twice would duplicate
        them. This method is idempotent: a repeat call only completes an interrupted merge.
        """
        with self.bars.writing() as table:
            staged = self.staged()
            batch_id = self.staged_batch()
            if table.last_batch() == batch_id:
                log.info("Batch %s is in %s already", batch_id, table.name)
                return
            match = merge.MergeMatch(table.read(table.parts_of(staged)), staged)
            with cached(match.rows):
                report_conflicts(match.ambiguous(), self.conflicts)
                table.rewrite(match.merged(take_from), batch_id=batch_id)


def upsert_current(
    table: DatedTable, bars: DataFrame, partitions: PartitionKeys | None = None
) -> None:
    """Idempotently upsert bars with unique, non-null keys into a table.

    Matching is skipped when all bars belong to new partitions, as in a typical daily load. Pass
    ``partitions`` covering the bars to avoid computing them.
    """
    with table.lease.held():
        if partitions is None:
            partitions = table.parts_of(bars) if table.parts() else ()
        if table.holds_any(partitions):
            table.rewrite(merge.upsert(table.read(partitions), bars, unique=True))
        else:
            table.add_parts(bars)


def report_conflicts(ambiguous_rows: DataFrame, table: str) -> None:
    """Save the ambiguous rows skipped by a merge to a table for manual review."""
    tables.append_unseen(ambiguous_rows, table)
    if conflict_count := tables.read_table(ambiguous_rows.sparkSession, table).count():
        log.warning(
            "%d staged rows that match ambiguously are waiting in %s",
            conflict_count,
            table,
        )


def create_scratch_store(
    spark: SparkSession, data_dir: str, buckets: int = 1
) -> BarStore:
    """Create a store in a scratch database, seeded with ``minute_bars`` from ``data_dir``."""
    store = BarStore(
        spark, f"{create_scratch_database(spark)}.minute_bars", buckets=buckets
    )
    store.bars.open().append(read_dataset(spark, data_dir, "minute_bars"))
    return store
