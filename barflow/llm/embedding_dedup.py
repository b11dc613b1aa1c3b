"""Near-duplicate detection for embeddings using a random-projection forest.

Identical vectors are collapsed into one point. The points in each leaf are prefiltered with compact
sketches, and exact cosine similarity is computed only within the remaining candidate cells. A pair
that shares several cells is counted only in the one with the lowest id. Pairs are never
materialised: each comparison emits a link count and one edge per point, and the edges are merged
into connected components. Large cells, such as dense groups of near-duplicates that the trees can't
split, are compared in tiles distributed across the cluster.

Vectors are compared only if they have the same dimension and the same non-null group. Vectors that
are null, empty or zero, or have a null or non-finite component, never match. Rows with the same id
are treated as separate vectors, and null ids sort last. Empty input produces an empty result.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    forall,
    inline,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from barflow.llm.columns import row_order_key
from barflow.llm.forest import ForestConfig, as_matrix
from barflow.llm.screening import (
    find_candidate_cells,
    find_component_roots,
    sign_sketch,
)
from barflow.operators.graph import connected_components
from barflow.operators.joins import lookup_join
from barflow.scratch import materialize

TILE_SIZE = 384

# Sketches are small, so one task can prefilter a leaf of up to this many tiles at once.
_SCREENED_TILES = 5


def find_near_duplicate_vectors(
    vectors: DataFrame,
    threshold: float = 0.98,
    forest: ForestConfig = ForestConfig(),
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    group_col: str | None = "label",
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Return the id, ``n_links``, ``component_id`` and ``kept`` flag for every input row.

    Two rows are linked if their cosine similarity is at least ``threshold``. ``component_id`` is
    the smallest id in the connected component, and rows with that id are kept. If ``group_col`` is
    None, all rows form one group. Other columns are ignored.
    """
    if not -1 < threshold <= 1:
        raise ValueError("The threshold is a cosine above -1 and at most 1")
    group = col(group_col) if group_col else lit(0)
    is_finite = forall(vector_col, lambda x: F.abs(x) < math.inf)
    is_valid = group.isNotNull() & is_finite & exists(vector_col, lambda x: x != 0)
    content = struct(group.alias("group"), col(vector_col).alias("vector"))
    rows = vectors.select(
        col(id_col).alias("id"), when(is_valid, content).alias("content")
    )

    points = materialize(
        rows.filter("content IS NOT NULL")
        .groupBy("content")
        .agg(F.min("id").alias("id"), count("*").alias("copies"))
        .withColumn("point", monotonically_increasing_id())
        .select(
            "*",
            _content_digest(),
            sign_sketch("content.vector", forest.seed).alias("sketch"),
        )
    ).select(
        "digest",
        "sketch",
        "content.vector",
        "copies",
        "point",
        row_order_key("id", col("point")).alias("node"),
        struct("content.group", size("content.vector").alias("length")).alias("space"),
    )
    # Pack the sketch into the point key to avoid joining it back after routing through the forest.
    leaves = forest.leaves(
        points.withColumn("point", struct("point", "sketch")), threshold
    )
    cells = find_candidate_cells(
        leaves.select("leaf", "point.*"), threshold, _SCREENED_TILES * tile_size
    )
    edges = materialize(
        _compare_tiles(_build_tile_pairs(points, cells, tile_size), threshold)
    )

    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    roots = connected_components(edges, "node", "anchor")
    point_results = (
        points.join(degrees, "node", "left")
        .join(roots, "node", "left")
        .select(
            "digest",
            (zeroifnull("links") + col("copies") - 1).alias("n_links"),
            coalesce("root", "node")["id"].alias("root"),
        )
    )
    component_id = coalesce("root", "id")
    duplicates = materialize(point_results.filter("n_links > 0"))
    return lookup_join(
        rows.select("id", _content_digest()), duplicates, ["digest"], bypass_hot=True
    ).select(
        col("id").alias(id_col),
        zeroifnull("n_links").alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("id")).alias("kept"),
    )


def _content_digest() -> Column:
    """Return a 128-bit hash of ``content``, used as the join key between results and input rows."""
    return array(*(xxhash64(lit(salt), "content") for salt in range(2))).alias("digest")


def _build_tile_pairs(points: DataFrame, cells: DataFrame, tile_size: int) -> DataFrame:
    """Hash each cell's points into tiles and replicate each tile to its tile pairs (``meeting``)."""
    tile_counts = cells.groupBy("cell").agg(ceil(count("*") / tile_size).alias("tiles"))
    sized_cells = lookup_join(
        cells, materialize(tile_counts.filter("tiles > 1")), ["cell"], bypass_hot=True
    )
    membership = struct("cell", coalesce("tiles", lit(1)).alias("tiles"))
    memberships = sized_cells.groupBy("point").agg(
        collect_list(membership).alias("places")
    )
    return (
        points.select("point", "node", "copies", "vector")
        .join(memberships, "point")
        .select("*", col("places.cell").alias("cells"), inline("places"))
        .withColumn("tile", pmod(xxhash64("point"), col("tiles")))
        .withColumn("partner", explode(sequence(lit(0), col("tiles") - 1)))
        .withColumn("meeting", sort_array(array("tile", "partner")))
        .select("cell", "meeting", "tile", "node", "copies", "vector", "cells")
    )


def _compare_tiles(tile_pairs: DataFrame, threshold: float) -> DataFrame:
    """Return each linked ``node``, its ``links`` count and local root (``anchor``) per tile pair."""

    def compare_tile_pair(table: pa.Table) -> pa.Table:
        matrix = as_matrix(table["vector"].combine_chunks())
        dot_products = matrix @ matrix.T
        squared_norms = dot_products.diagonal()
        adjacency = (
            dot_products / np.sqrt(np.outer(squared_norms, squared_norms)) >= threshold
        )
        np.fill_diagonal(adjacency, False)
        has_links = adjacency.any(axis=1)
        table = table.filter(has_links)
        adjacency = adjacency[np.ix_(has_links, has_links)]
        link_counts, roots = np.zeros((2, len(table)), np.int64)
        if len(table):
            nodes = table["node"].combine_chunks()
            sort_keys = [(field.name, "ascending") for field in nodes.type]
            order = pc.sort_indices(nodes, sort_keys).to_numpy()
            table = table.take(order)
            adjacency = adjacency[np.ix_(order, order)]
            link_counts = (adjacency & _owned_pairs_mask(table)) @ table[
                "copies"
            ].to_numpy()
            roots = find_component_roots(adjacency)
        columns = [table["node"], link_counts, table["node"].take(roots)]
        return pa.table(columns, ["node", "links", "anchor"])

    node_type = tile_pairs.schema["node"].dataType
    schema = (
        StructType()
        .add("node", node_type)
        .add("links", "long")
        .add("anchor", node_type)
    )
    return tile_pairs.groupBy("cell", "meeting").applyInArrow(compare_tile_pair, schema)


def _owned_pairs_mask(table: pa.Table) -> np.ndarray:
    """Return a mask of the point pairs that belong to this tile pair and share no lower-id cell."""
    cells = table["cells"].combine_chunks()
    cell_ids = cells.flatten().to_numpy()
    row_indices = cells.value_parent_indices().to_numpy()
    is_lower = cell_ids < table["cell"][0].as_py()
    lower_cell_ids, col_indices = np.unique(cell_ids[is_lower], return_inverse=True)
    membership = np.zeros((len(table), len(lower_cell_ids)), np.float32)
    membership[row_indices[is_lower], col_indices] = 1
    tile_ids, (left, right) = table["tile"].to_numpy(), table["meeting"][0].as_py()
    return (membership @ membership.T == 0) & (
        (tile_ids[:, None] != tile_ids) | (left == right)
    )
