"""Parse numeric measures from strings.

Spark's built-in casts are too permissive for a price feed: they accept ``1d``, ``0x1p3``, ``NaN``
and full-width digits. A string is treated as numeric only if it matches the patterns below.
"""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    format_string,
    ltrim,
    octet_length,
    rint,
    substring_index,
    when,
)

_DECIMAL = r"[0-9]*(?:\.[0-9]*)?(?:[eE][+-]?[0-9]+)?"
_INFINITY = r"(?i:inf(?:inity)?)"
# Fast path: nearly all values match this pattern, so it is tried first.
_PLAIN = r"[1-9][0-9]*(?:\.[0-9]*)?"
_NUMBER = rf"^(?:{_PLAIN}| *[+-]?(?:(?=\.?[0-9]){_DECIMAL}|{_INFINITY}) *)\z"
_NON_ZERO = rf"^(?:{_PLAIN}| *[+-]?(?:(?=[0.]*[1-9]){_DECIMAL}|{_INFINITY}) *)\z"

# Anything smaller rounds to zero in every decimal type.
_NEGLIGIBLE = 1e-40
# At or above this magnitude, Java may format a double with more digits than needed to round-trip.
_ZERO_PADDING_THRESHOLD = 1e15

NUMBER_KINDS = ["nulls", "zeros", "negatives", "positives", "infinite", "junk"]


def to_number(text: Column) -> Column:
    """Parse an ASCII decimal number or infinity as a double; return null for any other string."""
    return when(text.rlike(_NUMBER), text.try_cast("double"))


def is_non_zero(text: Column) -> Column:
    """Check whether a string is infinity or a non-zero number, however small. Nulls propagate."""
    return text.rlike(_NON_ZERO)


def to_decimal(text: Column, decimal_type: str) -> Column:
    """Cast a numeric string to decimal, rounding half away from zero; null on infinity or overflow.

    The string is cast directly, since an intermediate double would misround ties such as 0.5005.
    """
    # Short-circuit tiny values: rounding 1e-99999999 as a decimal would stall a task for minutes.
    is_negligible = text.contains("-") & (F.abs(text.try_cast("double")) < _NEGLIGIBLE)
    return when(is_negligible, "0").otherwise(text).try_cast(decimal_type)


def may_overflow(decimal_types: Mapping[str, str]) -> Column:
    """Cheaply check whether any of these string columns could overflow its decimal type.

    Overflow requires an exponent, an infinity, or at least as many integer digits as the type
    allows. False positives are possible, but false negatives are not.
    """
    has_overflow_risk = concat_ws("", *decimal_types).rlike("[eEiI]")
    for name, decimal_type in decimal_types.items():
        precision, scale = map(int, re.findall(r"\d+", decimal_type))
        has_overflow_risk |= (
            octet_length(substring_index(name, ".", 1)) >= precision - scale
        )
    return has_overflow_risk


def classify_number(text: Column) -> Column:
    """Classify a string and return the index of its category in ``NUMBER_KINDS``."""
    kind_index = NUMBER_KINDS.index
    non_zero_kind = (
        when(text.contains("n") | text.contains("N"), kind_index("infinite"))
        .when(ltrim(text).startswith("-"), kind_index("negatives"))
        .otherwise(kind_index("positives"))
    )
    return (
        when(text.isNull(), kind_index("nulls"))
        .when(is_non_zero(text), non_zero_kind)
        .when(text.rlike(_NUMBER), kind_index("zeros"))
        .otherwise(kind_index("junk"))
    )


def to_shortest_string(number: Column) -> Column:
    """Format a double as the shortest decimal string that round-trips to the same value."""
    can_cast_directly = (
        number.isNull() | number.isNaN() | (F.abs(number) < _ZERO_PADDING_THRESHOLD)
    )
    formatted = when(can_cast_directly, number.cast("string"))
    for decimals in (14, 15):
        candidate = format_string(f"%.{decimals}e", number)
        formatted = formatted.when(candidate.try_cast("double") == number, candidate)
    return formatted.otherwise(format_string("%.16e", number))


def positive_or_null(column_name: str) -> Column:
    """Return the column's value if positive, else null, since loads store missing values as 0."""
    return when(col(column_name) > 0, col(column_name))


def to_ticks(price: Column) -> Column:
    """Convert a stored price to ticks (thousandths), so values and sums are exact as doubles."""
    return rint(price.cast("double") * 1000)
