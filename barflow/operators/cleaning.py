"""Parse and validate raw records to produce typed bars.

:func:`validate_records` classifies every record in a single pass, without a shuffle.
Its ``outcome`` is the first of these that applies:

``bad_date``       the date is present but is not a valid calendar date
``bad_minute``     the minute is present but is not a valid time of day
``empty``          no measure contains a non-zero number, meaning a minute without trades
``null_key``       ticker, date or minute is missing
``text_too_long``  ticker or label exceeds the table's length limit
``out_of_range``   a measure is infinite, or overflows its stored type after rounding
``clean``          the record is a valid bar

In a bar, missing or unparseable measures default to 0 and a missing label defaults to ``0``. Empty
records are dropped. Invalid records are rejected, and keep their original text for quarantine.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    when,
)

from barflow.functions.numbers import is_non_zero, may_overflow, to_decimal
from barflow.functions.times import parse_date, parse_minute
from barflow.operators.columns import compute_once
from barflow.operators.keyed import all_not_null, max_row_per_key
from barflow.schema import (
    BAR_SCHEMA,
    KEY_COLUMNS,
    MAX_TEXT_LENGTH,
    MEASURE_COLUMNS,
    MISSING_LABEL,
    RECORD_SCHEMA,
    RECORD_MEASURE_COLUMNS,
    RECORD_ORDER,
    COLUMN_RENAMES,
)
from barflow.session import built_once

CLEAN = "clean"
EMPTY = "empty"

_STORED_TYPES = {
    name: BAR_SCHEMA[COLUMN_RENAMES.get(name, name)] for name in RECORD_MEASURE_COLUMNS
}


def validate_records(records: DataFrame, date_pattern: str | None = None) -> DataFrame:
    """Parse and classify records that have the columns of ``schema.RECORD_SCHEMA``.

    Return one row per record, with any extra columns unchanged, the bar columns, ``outcome`` and,
    for rejected records, the ``original`` struct. Split the result with :func:`select_accepted`
    and :func:`select_rejected`.
    """
    passthrough_cols = [name for name in records.columns if name not in RECORD_SCHEMA]
    parsed_df = compute_once(
        records.withColumns(_non_zero_measures()), "_typed", _parse_fields(date_pattern)
    )
    return parsed_df.withColumn("outcome", _classify_record()).select(
        *passthrough_cols,
        "ticker",
        "_typed.date",
        "_typed.minute",
        coalesce("label", lit(MISSING_LABEL)).alias("label"),
        *(f"_typed.{name}" for name in MEASURE_COLUMNS),
        "outcome",
        when(is_rejected(), struct(*RECORD_SCHEMA)).alias("original"),
    )


def is_rejected() -> Column:
    """Return a predicate matching validated records that are neither clean nor empty."""
    return ~col("outcome").isin(CLEAN, EMPTY)


def select_accepted(validated_df: DataFrame) -> DataFrame:
    """Return the bars that passed validation, including any passthrough columns."""
    return validated_df.filter(col("outcome") == CLEAN).drop("outcome", "original")


def select_rejected(validated_df: DataFrame) -> DataFrame:
    """Return the rejected records with their original values and a rejection ``reason``."""
    passthrough_cols = [
        name
        for name in validated_df.columns
        if name not in [*BAR_SCHEMA, "outcome", "original"]
    ]
    reason = col("outcome").alias("reason")
    return validated_df.filter(is_rejected()).select(
        *passthrough_cols, "original.*", reason
    )


def clean_records(records: DataFrame) -> DataFrame:
    """Validate records and return the accepted bars, without deduplicating."""
    return select_accepted(validate_records(records))


def rejected_records(records: DataFrame) -> DataFrame:
    """Return the records that fail validation, with a rejection ``reason``.

    A prefilter skips full validation for clearly valid records. This makes a second scan for
    rejects cheaper than caching all validated records.
    """
    return select_rejected(validate_records(records.filter(_may_be_rejected())))


def get_latest_bars(
    cleaned_df: DataFrame, order_cols: list[str] = RECORD_ORDER
) -> DataFrame:
    """Return the latest version of each bar by ``order_cols``, keeping those columns."""
    return max_row_per_key(
        cleaned_df.select(*BAR_SCHEMA, *order_cols), KEY_COLUMNS, order_cols
    )


@built_once
def _non_zero_measures() -> dict[str, Column]:
    return {
        f"_{name}": when(is_non_zero(col(name)), col(name)) for name in _STORED_TYPES
    }


@built_once
def _parse_fields(date_pattern: str | None) -> Column:
    measures = (
        to_decimal(coalesce(f"_{name}", lit("0")), sql_type).alias(
            COLUMN_RENAMES.get(name, name)
        )
        for name, sql_type in _STORED_TYPES.items()
    )
    return struct(
        parse_date(col("date"), date_pattern).alias("date"),
        parse_minute(col("minute")).alias("minute"),
        isnull(coalesce(*_non_zero_measures())).alias("is_empty"),
        *measures,
    )


@built_once
def _classify_record() -> Column:
    return (
        when(isnotnull("date") & isnull("_typed.date"), "bad_date")
        .when(isnotnull("minute") & isnull("_typed.minute"), "bad_minute")
        .when(col("_typed.is_empty"), EMPTY)
        .when(~all_not_null(KEY_COLUMNS), "null_key")
        .when(_has_long_text(), "text_too_long")
        .when(
            ~all_not_null([f"_typed.{name}" for name in MEASURE_COLUMNS]),
            "out_of_range",
        )
        .otherwise(CLEAN)
    )


@built_once
def _may_be_rejected() -> Column:
    return (
        isnull("ticker")
        | parse_date(col("date")).isNull()
        | parse_minute(col("minute")).isNull()
        | _has_long_text()
        | may_overflow(_STORED_TYPES)
    )


def _has_long_text() -> Column:
    return (length("ticker") > MAX_TEXT_LENGTH) | (length("label") > MAX_TEXT_LENGTH)
