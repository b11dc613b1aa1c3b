"""Filter a forest's leaves down to near-duplicate candidates without shuffling their vectors.

Each point belongs to a dozen or more leaves, so a compact sketch is shuffled instead of its vector:
the signs of its random projections. Each bit of two sketches differs with probability angle / pi
(Charikar, "Similarity Estimation Techniques from Rounding Algorithms", 2002).

Within a leaf, each connected component of similar sketches forms a cell, and isolated points are
dropped. A cell's id is a hash of its members, so its vectors are fetched and compared only once
even if many trees find it.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, isnotnull, isnull

from barflow.llm.forest import random_projections
from barflow.operators.joins import lookup_join
from barflow.scratch import materialize

SKETCH_BITS = 256
# Maximum probability that the sketch filter rejects a true near-duplicate pair.
MISS_PROBABILITY = 1e-9


def sign_sketch(vector_col: str, seed: int = 0) -> Column:
    """Compute the random projection sign sketch of a finite, non-zero vector."""

    def compute_sketches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            signs = random_projections(vectors, SKETCH_BITS, [seed, SKETCH_BITS]) > 0
            yield pa.array(map(bytes, np.packbits(signs, axis=1)), pa.binary())

    return arrow_udf(compute_sketches, "binary").asNondeterministic()(vector_col)


def max_hamming_distance(threshold: float) -> int:
    """Return the maximum Hamming distance allowed between sketches for a cosine threshold."""
    p_flip = math.acos(threshold) / math.pi
    p_tail = 0.0
    for bits in range(SKETCH_BITS, 0, -1):
        p_tail += (
            math.comb(SKETCH_BITS, bits)
            * p_flip**bits
            * (1 - p_flip) ** (SKETCH_BITS - bits)
        )
        if p_tail > MISS_PROBABILITY:
            return bits
    return 0


def find_candidate_cells(
    leaves: DataFrame, threshold: float, max_size: int
) -> DataFrame:
    """Return one row per ``point`` and ``cell`` in which it may have a near duplicate.

    ``leaves`` has columns ``leaf``, ``point`` and ``sketch``, and is scanned multiple times. A leaf
    with more than ``max_size`` points is never loaded into one task; it becomes an unfiltered cell.
    """
    max_distance = max_hamming_distance(threshold)

    def screen_leaf(leaf: pa.Table) -> pa.Table:
        adjacency = _hamming_distances(leaf["sketch"].to_pylist()) <= max_distance
        has_neighbour = adjacency.sum(axis=1) > 1
        points = leaf["point"].to_numpy()[has_neighbour]
        labels = find_component_roots(adjacency[np.ix_(has_neighbour, has_neighbour)])
        cell_ids = np.zeros(len(points), np.uint64)
        for label in np.unique(labels):
            cell_ids[labels == label] = xxhash.xxh3_64_intdigest(
                np.sort(points[labels == label])
            )
        return pa.table({"point": points, "cell": cell_ids.view(np.int64)})

    leaf_sizes = leaves.groupBy("leaf").count()
    oversized_leaves = materialize(leaf_sizes.filter(col("count") > max_size))
    joined = lookup_join(leaves, oversized_leaves, ["leaf"], bypass_hot=True)
    small_leaves = joined.filter(isnull("count")).drop("count").groupBy("leaf")
    screened = small_leaves.applyInArrow(
        screen_leaf, "point long, cell long"
    ).distinct()
    return materialize(
        screened.union(joined.filter(isnotnull("count")).select("point", "leaf"))
    )


def find_component_roots(adjacency: np.ndarray) -> np.ndarray:
    """Label each row of an adjacency matrix with the lowest index in its connected component."""
    labels = np.arange(len(adjacency), dtype=np.int32)
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(
            axis=1, initial=len(labels)
        )
        if (min_labels == labels).all():
            return labels
        labels = min_labels[min_labels]


def _hamming_distances(sketches: list[bytes]) -> np.ndarray:
    """Return the pairwise Hamming distance matrix of the sketches."""
    bits = np.unpackbits(np.frombuffer(b"".join(sketches), np.uint8)).reshape(
        -1, SKETCH_BITS
    )
    signs = 2 * bits.astype(np.float32) - 1
    return (SKETCH_BITS - signs @ signs.T) / 2
