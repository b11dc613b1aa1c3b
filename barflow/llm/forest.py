"""A forest of random-projection spill trees, built in Spark several levels at a time.

Each node splits its unit vectors along a random direction. Vectors within a margin of the split
point spill into both children, so a close pair is rarely separated in one tree and almost never in
all of them. Split points minimise the number of pairs left to compare, which avoids splitting dense
clusters.

Each pass fits a subtree to a bounded sample of every oversized node, then routes all rows through
it. Fitting and routing use only the projections onto that pass's directions, not the full vectors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    col,
    collect_list,
    explode,
    flatten,
    get,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from barflow.operators.joins import lookup_join
from barflow.scratch import materialize

_CUT_QUANTILES = np.linspace(0.05, 0.95, 19)
# A node is split only if at most this fraction of its pairs would remain to be compared.
_FLOAT_LIST_TYPE = 0.8
_FLOATS = pa.list_(pa.float32())


@dataclass(frozen=True)
class ForestConfig:
    """Hyperparameters of the random-projection forest.

    ``spill`` is the margin on either side of a split, in standard deviations of the difference
    between the projections of two vectors at the similarity threshold. Nodes are split down to
    about ``leaf_size`` rows, ``levels`` levels per pass, with splits fitted on about
    ``sample_size`` rows per node.
    """

    trees: int = 8
    spill: float = 0.4
    leaf_size: int = 192
    levels: int = 8
    sample_size: int = 4096
    seed: int = 0

    def leaves(self, points: DataFrame, threshold: float) -> DataFrame:
        """Route points through the forest and return one row per (``point``, ``leaf``) assignment.

        ``points`` has the columns ``point``, ``space`` and ``vector``, and is read once per pass.
        Each space gets its own trees. ``threshold`` is the minimum cosine similarity for a link.
        """
        margin = self.spill * math.sqrt(2 - 2 * threshold)
        roots = transform(
            sequence(lit(0), lit(self.trees - 1)),
            lambda tree: struct(
                tree.alias("tree"), xxhash64("space", tree).alias("node")
            ),
        )
        pending = points.withColumn("nodes", roots)
        leaf_dfs = []
        for pass_index in count():
            routed = materialize(self._descend(pending, margin, pass_index))
            leaf_dfs.append(
                routed.filter("NOT open").select("point", col("node").alias("leaf"))
            )
            if routed.filter("open").isEmpty():
                return reduce(DataFrame.union, leaf_dfs)
            nodes = collect_list(struct("tree", "node")).alias("nodes")
            pending = points.join(
                routed.filter("open").groupBy("point").agg(nodes), "point"
            )

    def _descend(self, pending: DataFrame, margin: float, pass_index: int) -> DataFrame:
        """Route points down a subtree from each of their ``nodes``; flag its last level ``open``."""
        projected = pending.withColumn(
            "heights", self._heights("vector", pass_index)
        ).select("point", xxhash64("vector").alias("draw"), "heights", inline("nodes"))
        rows = materialize(projected.withColumn("heights", get("heights", col("tree"))))
        oversized_nodes = (
            rows.groupBy("node").count().filter(col("count") > self.leaf_size)
        )
        sample = lookup_join(
            rows, materialize(oversized_nodes), ["node"], "inner", bypass_hot=True
        ).filter(pmod(xxhash64("draw", "node"), col("count")) < self.sample_size)
        splits = materialize(_fit_subtrees(sample, margin, self.leaf_size))
        leaf_indices = explode(_route_to_leaves(col("heights"), col("cuts"), margin))
        return (
            lookup_join(rows, splits, ["node"], bypass_hot=True)
            .withColumn("place", leaf_indices)
            .select(
                "point",
                "tree",
                xxhash64("node", "place").alias("node"),
                (col("place") >= 2**self.levels).alias("open"),
            )
        )

    def _heights(self, vector_col: str, pass_index: int) -> Column:
        """Project the normalised vector onto each tree's directions for one pass."""
        trees = self.trees
        levels = self.levels
        seed = self.seed

        def project(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for vectors in batches:
                projections = random_projections(
                    vectors, trees * levels, [seed, pass_index]
                )
                per_tree = pa.FixedSizeListArray.from_arrays(
                    projections.ravel(), levels
                )
                yield pa.FixedSizeListArray.from_arrays(per_tree, trees).cast(
                    pa.list_(_FLOATS)
                )

        return arrow_udf(project, "array<array<float>>").asNondeterministic()(
            vector_col
        )


def random_projections(
    vectors: pa.ListArray, num_directions: int, seed: list[int]
) -> np.ndarray:
    """Project normalised vectors onto random directions determined by their dimension and seed."""
    dims = vectors.value_lengths().to_numpy()
    projections = np.empty((len(vectors), num_directions), np.float32)
    for dim in np.unique(dims):
        axes = np.random.default_rng(seed).normal(size=(dim, num_directions))
        matrix = as_matrix(vectors.filter(dims == dim))
        projections[dims == dim] = (
            matrix @ axes / np.linalg.norm(matrix, axis=1, keepdims=True)
        )
    return projections


def as_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors as float64, scaled by powers of two so squares can't overflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    _, exponents = np.frexp(np.abs(matrix).max(axis=1, keepdims=True))
    return np.ldexp(matrix, -exponents)


def _fit_subtrees(sample: DataFrame, margin: float, leaf_size: int) -> DataFrame:
    """Fit each node's split points (``cuts``) on projections sampled from its ``count`` rows."""

    def fit(node_sample: pa.Table) -> pa.Table:
        projections = node_sample["heights"].combine_chunks().flatten().to_numpy()
        sample_leaf_size = (
            leaf_size * len(node_sample) / node_sample["count"][0].as_py()
        )
        splits = _fit_cuts(
            projections.reshape(len(node_sample), -1), margin, sample_leaf_size
        )
        return pa.table(
            {"node": node_sample["node"][:1], "cuts": pa.array([splits], _FLOATS)}
        )

    grouped = sample.select("node", "count", "heights").groupBy("node")
    return grouped.applyInArrow(fit, "node long, cuts array<float>")


def _fit_cuts(
    projections: np.ndarray, margin: float, leaf_size: float
) -> list[float | None]:
    """Fit a subtree's splits in heap order: the root is 1 and node i has children 2i and 2i + 1."""
    splits = [None] * 2 ** projections.shape[1]
    stack = [(1, projections)]
    while stack:
        node_index, rows = stack.pop()
        if node_index >= len(splits) or len(rows) <= max(leaf_size, 1):
            continue
        values = rows[:, node_index.bit_length() - 1]
        sorted_values = np.sort(values)
        candidates = np.quantile(sorted_values, _CUT_QUANTILES)
        left_counts = sorted_values.searchsorted(candidates + margin, "right")
        right_counts = len(values) - sorted_values.searchsorted(
            candidates - margin, "left"
        )
        pair_counts = left_counts**2 + right_counts**2
        if pair_counts.min() <= _FLOAT_LIST_TYPE * len(values) ** 2:
            split = splits[node_index] = float(candidates[pair_counts.argmin()])
            stack.append((2 * node_index, rows[values <= split + margin]))
            stack.append((2 * node_index + 1, rows[values >= split - margin]))
    return splits


def _route_to_leaves(projections: Column, splits: Column, margin: float) -> Column:
    """Return the heap indices of the subtree leaves that a row is routed to."""

    def descend_level(node_indices: Column, projection: Column) -> Column:
        def select_children(node_index: Column) -> Column:
            split = get(splits, node_index)
            return (
                when(split.isNull(), array(node_index))
                .when(projection < split - margin, array(2 * node_index))
                .when(projection > split + margin, array(2 * node_index + 1))
                .otherwise(array(2 * node_index, 2 * node_index + 1))
            )

        return flatten(transform(node_indices, select_children))

    return aggregate(projections, array(lit(1)), descend_level)
