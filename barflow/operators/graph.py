"""Graph algorithms that resolve paths of any length in a logarithmic number of iterations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from barflow.operators.joins import lookup_join
from barflow.scratch import materialize


def connected_components(
    input_edges: DataFrame, src_col: str, dst_col: str
) -> DataFrame:
    """Map each linked ``node`` to its component's minimum node, ``root``. Roots are omitted.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). Neither step adds edges, and each needs only a node's minimum
    neighbour, so the edges of a high-degree node are never collected in a single task.
    """
    directed_edges = input_edges.select(
        greatest(src_col, dst_col).alias("node"), least(src_col, dst_col).alias("root")
    )
    edges = materialize(directed_edges.filter(col("node") != col("root")))
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges


def resolve_chain_ends(edges: DataFrame) -> DataFrame:
    """Return the final ``destination`` of each ``origin`` and the number of ``steps`` to reach it.

    ``edges`` must be acyclic, with one ``destination`` per ``origin``. This uses pointer jumping:
    each iteration self-joins the current chains, doubling their length.
    """
    chains = materialize(edges.withColumns({"steps": lit(1), "open": lit(True)}))
    while not chains.filter("open").isEmpty():
        successors = chains.select(
            col("origin").alias("destination"),
            struct("destination", "steps", "open").alias("onward"),
        )
        chains = materialize(
            lookup_join(chains, successors, ["destination"], bypass_hot=True).select(
                "origin",
                coalesce("onward.destination", "destination").alias("destination"),
                (col("steps") + zeroifnull("onward.steps")).alias("steps"),
                coalesce("onward.open", lit(False)).alias("open"),
            )
        )
    return chains.drop("open")


def _min_root_per_node(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with that endpoint's minimum neighbour, if smaller."""
    min_neighbours = _min_root_per_node(edges).withColumnRenamed("node", "root")
    joined_df = lookup_join(edges, min_neighbours, ["root"], bypass_hot=True)
    return joined_df.select("node", coalesce("least", "root").alias("root"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined_df = lookup_join(
        edges, _min_root_per_node(edges), ["node"], "inner", bypass_hot=True
    )
    return joined_df.select(
        new_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every non-root node appears in exactly one edge."""
    endpoints = edges.select(
        posexplode(array("root", "node")).alias("has_root", "name")
    )
    degrees = endpoints.groupBy("name").agg(
        F.max("has_root").alias("has_root"), count("*").alias("uses")
    )
    return degrees.filter((col("has_root") == 1) & (col("uses") > 1)).isEmpty()
