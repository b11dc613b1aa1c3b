"""Date-based filters and joins, for batches that touch a few days of a multi-year table."""

import datetime as dt
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, broadcast, col, desc, isnotnull, isnull, lit

# ``None`` represents rows with a null date.
Dates = Collection[dt.date | None]


def collect_distinct_dates(
    rows: DataFrame, date_col: Column | str = "date"
) -> set[dt.date | None]:
    """Collect the distinct dates to the driver. This is safe because dates have low cardinality."""
    return {date for (date,) in rows.select(date_col).distinct().collect()}


def is_in_dates(dates: Dates, date_col: str = "date") -> Column:
    """Return a predicate matching ``dates``. It is never null and supports partition pruning."""
    literals = ", ".join(f"DATE '{date}'" for date in sorted(set(dates) - {None}))
    predicate = isnotnull(date_col) & F.expr(
        f"`{date_col}` IN ({literals})" if literals else "false"
    )
    return predicate | isnull(date_col) if None in dates else predicate


def with_sessions(rows: DataFrame, calendar: DataFrame) -> DataFrame:
    """Filter rows to trading days and add the session's ``open_minute`` and ``close_minute``.

    The calendar has one small row per date, under a megabyte for a century, so it is broadcast.
    """
    return rows.join(broadcast(calendar), "date")


def aggregate_events_asof(
    ticker_days: DataFrame, events: DataFrame, *, later: bool, **aggregates: Column
) -> DataFrame:
    """Aggregate the events before or after each ticker-day with an as-of join.

    Use strictly later events if ``later`` is true, otherwise strictly earlier ones. Events are
    ordered from farthest to nearest, so ``last(x, ignorenulls=True)`` selects the nearest. Both
    inputs must have at most one row per ticker and date. They are unioned and scanned in one window
    pass, so the cost scales with the sum of their sizes rather than the product, and the number of
    dates bounds each ticker's window partition.
    """
    timeline = ticker_days.withColumn("_is_event", lit(False)).unionByName(
        events.withColumn("_is_event", lit(True)), allowMissingColumns=True
    )
    asof_window = (
        Window.partitionBy("ticker")
        .orderBy(desc("date") if later else asc("date"), "_is_event")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    aggregated_df = timeline.withColumns(
        {name: expr.over(asof_window) for name, expr in aggregates.items()}
    )
    return aggregated_df.filter(~col("_is_event")).select(
        *ticker_days.columns, *aggregates
    )
