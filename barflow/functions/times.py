"""Date and time expressions. All times are exchange wall-clock time; no time zone is applied."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_format,
    expr,
    floor,
    lit,
    lpad,
    substring,
    substring_index,
    try_to_date,
    when,
    year,
)

MINUTES_PER_DAY = 1440

_ISO_DATE = r"^(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:\z|[ T])"
_FEED_MINUTE = r"^(?:[01]?[0-9]|2[0-3]):[0-5]?[0-9]\z"
_STORED_MINUTE = r"^(?:[01][0-9]|2[0-3]):[0-5][0-9]:00\z"


def parse_date(text: Column, pattern: str | None = None) -> Column:
    """Parse a calendar date, returning null if it is invalid.

    The default format is yyyy-MM-dd, and any trailing time is ignored. With a Spark datetime
    ``pattern``, formatting the parsed date must reproduce the input exactly.
    """
    if pattern is None:
        return when(text.rlike(_ISO_DATE), substring(text, 1, 10).try_cast("date"))
    date = try_to_date(text, pattern)
    return when((year(date) > 0) & (date_format(date, pattern) == text), date)


def parse_minute(text: Column) -> Column:
    """Normalise a time such as ``9:30`` to the storage format ``09:30:00``, or null if invalid."""
    hour = substring_index(text, ":", 1)
    minute = substring_index(text, ":", -1)
    return when(text.rlike(_FEED_MINUTE), _clock(hour, minute))


def is_stored_minute(minute: Column) -> Column:
    """Check whether a string is a time of day in the storage format, ``HH:mm:00``."""
    return minute.rlike(_STORED_MINUTE)


def minute_of_day(minute: Column | str = "minute") -> Column:
    """Convert an ``HH:mm:00`` string to minutes since midnight."""
    hours, minutes = (substring(minute, start, 2).try_cast("int") for start in (1, 4))
    return hours * 60 + minutes


def minute_text(minutes: Column) -> Column:
    """Format minutes since midnight as ``HH:mm:00``."""
    return _clock(floor(minutes / 60).cast("string"), (minutes % 60).cast("string"))


def interval_start(minutes: Column, width: Column | int) -> Column:
    """Round minutes since midnight down to the start of their ``width``-minute interval."""
    return minutes - minutes % width


def epoch_micros(timestamp: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to microseconds since the epoch, unaffected by daylight saving."""
    elapsed = timestamp - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return (elapsed.cast("decimal(18,6)") * 1_000_000).cast("bigint")


def _clock(hour: Column, minute: Column) -> Column:
    return concat(lpad(hour, 2, "0"), lit(":"), lpad(minute, 2, "0"), lit(":00"))
