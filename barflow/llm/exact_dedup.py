"""Exact deduplication that avoids skew by keeping heavy hitters out of the shuffle.

A Misra-Gries summary finds candidate heavy-hitter digests, which are confirmed by an exact count.
The key of the row to keep for each one is broadcast, so its duplicates are resolved map-side. Every
other digest covers at most a small fraction of the rows and is shuffled as usual. Everything runs
in the JVM.

Texts are duplicates if they are identical after collapsing each whitespace run to a single space;
null is treated as empty. Exactly one row per group is kept: the one with the smallest id, nulls
last. If several rows share that id, only one is kept. Empty input produces an empty result.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    count,
    explode,
    isnull,
    monotonically_increasing_id,
    regexp_replace,
    row_number,
    sha2,
)

from barflow.llm.columns import (
    SPACES,
    content_hash,
    or_empty,
    row_order_key,
    unique_column_name,
)
from barflow.scratch import materialize
from barflow.session import get_shuffle_partitions

# Limits on the summary size, which also bounds the broadcast size. The maximum is Spark's limit.
MIN_COUNTERS, MAX_COUNTERS = 1_000, 10_000


def text_digest(text: Column | str) -> Column:
    """Return the SHA-256 hex digest of the whitespace-normalised text."""
    return sha2(regexp_replace(or_empty(text), SPACES, " "), 256)


def find_exact_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    counters: int | None = None,
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for every input row.

    Other columns are ignored. See :func:`find_heavy_hitter_groups` for ``counters``.
    """
    digests = _compute_digests(docs, id_col, text_col)
    heavy_hitters = broadcast(find_heavy_hitter_groups(digests, counters))
    window = Window.partitionBy("digest")
    long_tail = digests.join(heavy_hitters, "digest", "left_anti").withColumns(
        {"winner": F.min("row").over(window), "group_size": count("*").over(window)}
    )
    return long_tail.unionByName(digests.join(heavy_hitters, "digest")).select(
        col("row.id").alias(id_col),
        col("winner.id").alias("keep_id"),
        "group_size",
        (col("row.key") == col("winner.key")).alias("kept"),
        col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    counters: int | None = None,
) -> DataFrame:
    """Deduplicate rows by normalised text, leaving all columns unchanged."""
    digest_col, keep_col, rank_col = (
        unique_column_name(docs, name) for name in ("digest", "winner", "place")
    )
    heavy_hitters = find_heavy_hitter_groups(
        _compute_digests(docs, id_col, text_col), counters
    )
    keep_keys = heavy_hitters.select(
        col("digest").alias(digest_col), col("winner").alias(keep_col)
    )
    candidates = (
        docs.withColumn(digest_col, text_digest(text_col))
        .join(broadcast(keep_keys), digest_col, "left")
        .filter(isnull(keep_col) | col(id_col).eqNullSafe(col(keep_col)["id"]))
    )
    window = Window.partitionBy(digest_col).orderBy(
        asc_nulls_last(id_col), content_hash(docs)
    )
    ranked = candidates.withColumn(rank_col, row_number().over(window))
    return ranked.filter(col(rank_col) == 1).drop(digest_col, keep_col, rank_col)


def find_heavy_hitter_groups(
    digests: DataFrame, counters: int | None = None
) -> DataFrame:
    """Return the size and minimum ``row`` of duplicate groups with over ``1 / counters`` of rows.

    The default is four counters per shuffle partition, so that no remaining group exceeds a quarter
    of an average task. It is clamped between ``MIN_COUNTERS`` and ``MAX_COUNTERS``.
    """
    num_partitions = get_shuffle_partitions(digests.sparkSession)
    counters = counters or min(max(4 * num_partitions, MIN_COUNTERS), MAX_COUNTERS)
    # ``freqItems`` keeps Misra-Gries counters in each task and merges them. It has no false
    # negatives, and the exact count removes its false positives.
    summary = digests.freqItems(["digest"], support=1 / counters)
    candidates = summary.select(explode("digest_freqItems").alias("digest"))
    groups = (
        digests.join(broadcast(candidates), "digest", "left_semi")
        .groupBy("digest")
        .agg(F.min("row").alias("winner"), count("*").alias("group_size"))
    )
    return materialize(
        groups.filter(col("group_size") > max(1, digests.count() // counters))
    )


def _compute_digests(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    row_key = row_order_key(id_col, monotonically_increasing_id())
    return materialize(
        docs.select(row_key.alias("row"), text_digest(text_col).alias("digest"))
    )
