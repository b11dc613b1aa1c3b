"""Validate typed batches against the text and time column constraints of a SQL bar table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, length

from barflow.schema import MAX_TEXT_LENGTH

_TIME_OF_DAY = r"^(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]\z"


class ColumnLimitError(ValueError):
    """Raised when a batch violates column limits. ``breaches`` holds the row count per limit."""

    def __init__(self, breaches: dict[str, int]):
        super().__init__(
            f"The batch was refused for breaking column limits: {breaches}"
        )
        self.breaches = breaches


def violation_counts() -> list[Column]:
    """Build aggregates that count the rows violating each limit. Nulls are not violations."""
    return [
        count_if(length("ticker") > MAX_TEXT_LENGTH).alias("long_tickers"),
        count_if(length("label") > MAX_TEXT_LENGTH).alias("long_labels"),
        count_if(~col("minute").rlike(_TIME_OF_DAY)).alias("bad_minutes"),
    ]


def enforce_column_limits(batch: DataFrame) -> None:
    """Raise :class:`ColumnLimitError` if any row of a typed batch violates a limit."""
    counts = batch.agg(*violation_counts()).collect()[0].asDict()
    if violations := {limit: count for limit, count in counts.items() if count}:
        raise ColumnLimitError(violations)
