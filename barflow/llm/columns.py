"""Column expressions shared by the corpus operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, regexp_count, struct, xxhash64

# Only ASCII whitespace separates words. Python's ``bytes.split`` uses the same six characters.
SPACES = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]+"


def or_empty(text: Column | str) -> Column:
    return coalesce(text, lit(""))


def to_utf8(text: Column | str) -> Column:
    """Convert text to UTF-8 bytes, treating null as empty."""
    return or_empty(text).cast("binary")


def word_count(text: Column | str) -> Column:
    return regexp_count(or_empty(text), lit(WORD)).cast("long")


def row_order_key(id_col: Column | str, tie_breaker: Column) -> Column:
    """Build a sort key that orders rows by ``id``, nulls last, and breaks ties by ``key``."""
    id_col = col(id_col) if isinstance(id_col, str) else id_col
    return struct(
        id_col.isNull().alias("anonymous"), id_col.alias("id"), tie_breaker.alias("key")
    )


def content_hash(df: DataFrame) -> Column:
    """Hash all columns, regardless of type, for use as a deterministic tie-breaker."""
    quoted_names = ("`" + name.replace("`", "``") + "`" for name in df.columns)
    return xxhash64(*(col(name).cast("string") for name in quoted_names))


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that doesn't collide with an existing column."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name
