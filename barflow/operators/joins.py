"""Joins that preserve parallelism when join keys are skewed.

Skew is handled in two ways. Adaptive query execution (AQE) splits a skewed join partition into
several tasks, but only if both inputs come directly from a shuffle and nothing downstream relies on
the join's partitioning. An aggregation on the same keys, before or after the join, silently
disables this optimization, so :func:`lookup_join` hides the partitioning before and after the join.

AQE also detects skew by compressed size, so it can miss millions of duplicate rows that compress
well. Joins on stored rows therefore detect hot keys by row count and exclude them from the shuffle
entirely.
"""

import math
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from barflow.session import estimated_bytes, get_shuffle_partitions

# A key is hot if it has more rows than an average task. The task count for this threshold is
# clamped to these limits, so MAX_TASKS also bounds the number of hot keys.
MIN_TASKS, MAX_TASKS = 50, 100_000

_TRACKED_PER_TASK = 10
# Maximum number of partitions in a Spark shuffle.
_ALL_PARTITIONS = 1 << 24


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    bypass_hot: bool = False,
) -> DataFrame:
    """Join ``rows`` to a lookup table with at most one row per key.

    With ``bypass_hot``, a join that needs a shuffle first scans ``rows`` for hot keys. Rows with
    those keys skip the shuffle and are broadcast-joined to their few matching lookup rows. Use it
    when ``rows`` is cheap to rescan.
    """
    keys = list(keys)
    key_hash = xxhash64(*keys)
    hot_hashes = (
        list(hot_keys(rows, keys))
        if bypass_hot and not fits_broadcast(lookup_df)
        else []
    )
    if not hot_hashes:
        return _hide_partitioning(rows.join(_hide_partitioning(lookup_df), keys, how))
    dtypes = dict(rows.dtypes)
    hot_lookup_df = lookup_df.filter(
        xxhash64(*(col(key).cast(dtypes[key]) for key in keys)).isin(hot_hashes)
    )
    hot_joined_df = rows.filter(key_hash.isin(hot_hashes)).join(
        broadcast(hot_lookup_df), keys, how
    )
    return lookup_join(
        rows.filter(~key_hash.isin(hot_hashes)), lookup_df, keys, how
    ).unionByName(hot_joined_df)


def anti_join(
    rows: DataFrame,
    other_df: DataFrame,
    keys: Sequence[str],
    *,
    bypass_hot: bool = False,
) -> DataFrame:
    """Return rows with no matching key in ``other_df``. Keys containing a null never match."""
    distinct_keys = other_df.select(*keys).distinct()
    return lookup_join(
        rows, distinct_keys, keys, "left_anti", bypass_hot=bypass_hot
    ).select(*rows.columns)


def null_safe_anti_join(
    rows: DataFrame, other_df: DataFrame, identity: Sequence[str]
) -> DataFrame:
    """Return rows with no match in ``other_df`` on ``identity``, using null-safe equality."""
    key_struct = struct(*identity).alias("_identity")
    unmatched_df = anti_join(
        rows.select("*", key_struct), other_df.select(key_struct), ["_identity"]
    )
    return unmatched_df.drop("_identity")


def salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], salt: str
) -> DataFrame:
    """Inner join with salting to handle hot keys on either or both sides.

    Each side's rows for a hot key are split into buckets by the integer column ``salt``, which is
    then dropped. Each pair of left and right buckets is joined in its own task. Both inputs are
    scanned once beforehand to detect hot keys.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)

    def compute_bucket_count(rows: DataFrame) -> Column:
        hashes_by_count = defaultdict(list)
        for key_hash, share in hot_keys(rows, keys).items():
            hashes_by_count[math.ceil(share * num_partitions)].append(key_hash)
        cases = (
            when(xxhash64(*keys).isin(hashes), count)
            for count, hashes in hashes_by_count.items()
        )
        return coalesce(*cases, lit(1))

    bucket_counts = {
        "_left": compute_bucket_count(left),
        "_right": compute_bucket_count(right),
    }

    def add_salt(rows: DataFrame, bucket_col: str, other_bucket_col: str) -> DataFrame:
        other_buckets = explode(sequence(lit(0), bucket_counts[other_bucket_col] - 1))
        bucket = pmod(salt, bucket_counts[bucket_col]).cast("int")
        salted_df = (
            rows.withColumn(bucket_col, bucket)
            .withColumn(other_bucket_col, other_buckets)
            .drop(salt)
        )
        return salted_df.repartition(num_partitions, *keys, *bucket_counts)

    joined_df = add_salt(left, "_left", "_right").join(
        add_salt(right, "_right", "_left"), [*keys, *bucket_counts]
    )
    return joined_df.drop(*bucket_counts)


def hot_keys(rows: DataFrame, keys: Sequence[str]) -> dict[int, float]:
    """Map each hot key's hash to its share of the rows, using a bounded, one-pass top-k sketch."""
    num_tasks = min(
        max(get_shuffle_partitions(rows.sparkSession), MIN_TASKS), MAX_TASKS
    )
    sketch = expr(
        f"approx_top_k(fingerprint, {num_tasks}, {_TRACKED_PER_TASK * num_tasks})"
    )
    hashes = rows.select(xxhash64(*keys).alias("fingerprint"))
    total, top_k = hashes.agg(F.count("*"), sketch).collect()[0]
    return {
        key_hash: count / total
        for key_hash, count in top_k
        if count > max(1, total / num_tasks)
    }


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether the estimated size of ``rows`` is within Spark's auto-broadcast threshold."""
    return (
        estimated_bytes(rows) <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _hide_partitioning(rows: DataFrame) -> DataFrame:
    # Coalescing to more than the current number of partitions moves no data.
    return rows.coalesce(_ALL_PARTITIONS)
