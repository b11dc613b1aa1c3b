"""Delivery log that lets a stream distinguish late, stale versions of a bar from corrections."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame

from barflow.operators.cleaning import get_latest_bars
from barflow.schema import (
    BAR_SCHEMA,
    DELIVERY_SCHEMA,
    RESPONSE_SCHEMA,
    TICKER_DAY_COLUMNS,
)
from barflow.session import cached, run_together
from barflow.sources.dated_table import DatedTable, PartitionKeys

# A log partition is compacted once more than this many micro-batches have appended to it.
MAX_APPENDS = 8

_ORDER_TYPES = DELIVERY_SCHEMA | RESPONSE_SCHEMA | {"position": "int"}

# Called with the groups affected by a micro-batch, all their latest bars, and their partitions.
RefreshCallback = Callable[[DataFrame, DataFrame, PartitionKeys], object]


class DeliveryLog:
    """A table of the latest delivery of each bar per micro-batch, partitioned like its target.

    The current version of a bar is its latest entry by ``order``, so duplicate entries from a
    replayed micro-batch are harmless.
    """

    def __init__(self, target: DatedTable, order: list[str]):
        self.order = order
        name = f"{target.name}_deliveries"
        schema = BAR_SCHEMA | {key: _ORDER_TYPES[key] for key in order}
        self.table = DatedTable(
            target.spark, name, schema, new_buckets=target.buckets
        ).open()
        if self.table.buckets != target.buckets:
            raise ValueError(
                f"Table {name} has other buckets than {target.name}, so isn't its log"
            )

    def absorb(
        self,
        fresh: DataFrame,
        within_day: Mapping[str, Column],
        refresh: RefreshCallback,
    ) -> None:
        """Log a micro-batch's latest bars and call ``refresh`` to update the affected groups.

        Groups are keyed by ticker, date and the derived columns in ``within_day``.
        """
        group_keys = [*TICKER_DAY_COLUMNS, *within_day]
        with cached(fresh):
            partitions = self.table.parts_of(fresh)
            if not partitions:
                return
            affected_groups = (
                fresh.withColumns(within_day).select(*group_keys).distinct()
            )
            latest_bars = fresh
            if self.table.holds_any(partitions):
                self._compact(self.table.fragmented(partitions, MAX_APPENDS))
                log_df = self.table.read(partitions).withColumns(within_day)
                existing_bars = log_df.join(
                    affected_groups, group_keys, "left_semi"
                ).select(*fresh.columns)
                latest_bars = get_latest_bars(
                    fresh.unionByName(existing_bars), self.order
                )
            run_together(
                self.table.spark,
                lambda: refresh(
                    affected_groups, latest_bars.withColumns(within_day), partitions
                ),
                lambda: self.table.append(fresh),
            )

    def _compact(self, partitions: PartitionKeys) -> None:
        """Rewrite the given partitions to drop superseded entries and merge small files."""
        if partitions:
            self.table.rewrite(get_latest_bars(self.table.read(partitions), self.order))
