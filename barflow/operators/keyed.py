"""Per-key aggregations that preserve parallelism when keys are skewed."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, struct


def all_not_null(columns: Sequence[str]) -> Column:
    """Return a predicate that is true when all ``columns`` are non-null."""
    return reduce(and_, (isnotnull(name) for name in columns))


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Keep the highest-ranked row per key by ``order_cols``, with nulls ranked lowest.

    The remaining columns break ties, so the result is deterministic. This uses an aggregation
    rather than a window to benefit from map-side partial aggregation: each task shuffles one row
    per key, regardless of the number of duplicates. ``aggregates`` are appended as extra columns.
    """
    ranking_cols = [
        *order_cols,
        *(name for name in df.columns if name not in [*keys, *order_cols]),
    ]
    extra_aggregates = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    grouped = df.groupBy(*keys)
    if len(ranking_cols) == 1:
        # A scalar max uses hash aggregation, whereas a struct max requires a sort.
        max_rows = grouped.agg(
            F.max(ranking_cols[0]).alias(ranking_cols[0]), *extra_aggregates
        )
    else:
        aggregated_df = grouped.agg(
            F.max(struct(*ranking_cols)).alias("_best"), *extra_aggregates
        )
        max_rows = aggregated_df.select("*", "_best.*")
    return max_rows.select(*df.columns, *aggregates)


def find_heavy_hitters(df: DataFrame, key: str, min_share: float) -> DataFrame:
    """Return the keys that account for at least ``min_share`` of the rows with a non-null key.

    The result has at most ``1 / min_share`` keys, each with its count (``rows``) and ``total_rows``.
    """
    counts = df.filter(isnotnull(key)).groupBy(key).agg(count("*").alias("rows"))
    counts_with_total = counts.withColumn("total_rows", df.agg(count(key)).scalar())
    return counts_with_total.filter(col("rows") / col("total_rows") >= min_share)
