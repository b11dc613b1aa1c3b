"""Exact prefix filtering to generate candidate pairs among documents that share hash buckets.

Documents that share a long passage can land in the same bucket without being duplicates. When all
sets use the same global order, two similar sets must share one of their first few shingles (Xiao et
al., "Efficient Similarity Joins for Near Duplicate Detection", 2008). Sorting the rarest shingles
first keeps shared passages out of these prefixes, so even very large buckets yield few candidates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, inline, least

from barflow.llm.shingles import shingle_hashes
from barflow.llm.tasks import Block, map_texts, lengths_to_offsets, sum_over_partitions
from barflow.scratch import materialize

# Number of hashed counters for shingle frequencies. Collisions only make the filter less selective.
COUNTERS = 1 << 22


def find_cross_group_candidates(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """Return (``node``, ``other``) candidates that include all similar pairs across groups.

    ``docs`` must have the columns ``node``, ``group`` and ``text``, and is scanned twice. Pairs
    within a group are never generated.
    """
    prefixes = materialize(
        docs.select("node", "group", inline(_prefix_shingles(docs, width, percent)))
    )

    def can_be_similar(other_size_col: str, other_rest_col: str) -> Column:
        # Positional filter: overlap is at most the shorter suffix from the first shared shingle.
        max_overlap = least("rest", other_rest_col).cast("long")
        threshold = percent * (col("size").cast("long") + col(other_size_col))
        return (col(other_size_col) <= col("size")) & (
            (100 + percent) * max_overlap >= threshold
        )

    # The smaller set of a pair can be indexed by an even shorter prefix.
    index_prefixes = prefixes.filter(can_be_similar("size", "rest")).toDF(
        "other", "other_group", "shingle", "other_size", "other_rest"
    )
    group_bounds = index_prefixes.groupBy("shingle", "other_group").agg(
        F.min("other_size").alias("least_size"), F.max("other_rest").alias("most_rest")
    )
    # Materialize the bounds so Spark can split skewed join partitions when many duplicates share
    # a shingle.
    probes = prefixes.join(materialize(group_bounds), "shingle").filter(
        (col("group") != col("other_group")) & can_be_similar("least_size", "most_rest")
    )
    pairs = probes.join(index_prefixes, ["shingle", "other_group"])
    return pairs.filter(can_be_similar("other_size", "other_rest")).select(
        least("node", "other").alias("node"), greatest("node", "other").alias("other")
    )


def count_as_byte(counts: np.ndarray) -> np.ndarray:
    """Quantize counts monotonically to uint8: exact when small, then eight steps per doubling."""
    return np.minimum(counts, 8 * np.log2(counts + 1)).clip(max=255).astype(np.uint8)


def _prefix_shingles(docs: DataFrame, width: int, percent: int) -> Column:
    """Return each prefix ``shingle`` with the set ``size`` and inclusive suffix length ``rest``."""

    def count_shingles(blocks: Iterator[Block]) -> np.ndarray:
        counters = np.zeros(COUNTERS, np.int32)
        for texts in blocks:
            shingles = np.concatenate([shingle_hashes(text, width) for text in texts])
            np.add.at(counters, shingles % COUNTERS, np.int32(1))
        return counters

    counts = sum_over_partitions(docs, count_shingles, COUNTERS, condense=count_as_byte)

    def extract_prefixes(texts: Block) -> pa.Array:
        entries = []
        for text in texts:
            shingles = shingle_hashes(text, width)
            frequency = counts[shingles % COUNTERS]
            order = frequency.argsort(kind="stable")
            suffix_lengths = np.arange(len(shingles), 0, -1)
            # A shingle with a count of 1 cannot appear in any other document.
            in_prefix = (100 * suffix_lengths >= percent * len(shingles)) & (
                frequency[order] > 1
            )
            sizes = np.full(in_prefix.sum(), len(shingles), np.int32)
            prefix = shingles[order[in_prefix]].view(np.int64)
            entries.append((prefix, sizes, suffix_lengths[in_prefix].astype(np.int32)))
        columns = [np.concatenate(column) for column in zip(*entries)]
        return pa.ListArray.from_arrays(
            lengths_to_offsets(len(entry[0]) for entry in entries),
            pa.StructArray.from_arrays(columns, ["shingle", "size", "rest"]),
        )

    return map_texts(
        "text", extract_prefixes, "array<struct<shingle: long, size: int, rest: int>>"
    )
