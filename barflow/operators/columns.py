"""Transformations that add, rename and cast columns."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, explode, lit, nanvl

from barflow.functions.numbers import to_number
from barflow.schema import MEASURE_COLUMNS, COLUMN_RENAMES


def compute_once(df: DataFrame, name: str, expression: Column) -> DataFrame:
    """Add an expensive column so that downstream filters don't re-evaluate it.

    Catalyst's predicate pushdown inlines projected expressions into filters, which would parse each
    row several times. A generator acts as a barrier, as filters on its output are never pushed down.
    """
    return df.select("*", explode(array(expression)).alias(name))


def rename_to_stored_columns(records: DataFrame) -> DataFrame:
    """Rename feed columns to match the stored schema, ignoring missing columns."""
    return records.withColumnsRenamed(COLUMN_RENAMES)


def coerce_numbers(
    df: DataFrame, columns: Sequence[str] = MEASURE_COLUMNS
) -> DataFrame:
    """Cast ``columns`` to double where present, converting unparseable values and NaN to null."""
    return df.withColumns(
        {
            name: (
                to_number(col(name))
                if sql_type == "string"
                else nanvl(col(name).cast("double"), lit(None))
            )
            for name, sql_type in df.dtypes
            if name in columns
        }
    )


def union_with_tag(dfs: Mapping[str, DataFrame], tag_col: str) -> DataFrame:
    """Union DataFrames by column name, prepending a ``tag_col`` column with each source's name.

    Missing columns are filled with null, and duplicate rows are kept.
    """
    if any(tag_col in df.columns for df in dfs.values()):
        raise ValueError(f"A frame already has a column named {tag_col}")
    tagged_dfs = (df.select(lit(name).alias(tag_col), "*") for name, df in dfs.items())
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), tagged_dfs
    )
