"""Near-duplicate detection based on Ji et al., "Min-Max Hash for Jaccard Similarity" (2013).

A signature stores both the minimum and the maximum value under each permutation of the shingles.
Each matches between two texts with probability equal to their Jaccard similarity, so a signature
needs half as many permutations as plain MinHash and gives a slightly lower-variance estimate.

1. Texts with identical shingle sets collapse into one node, and signatures are split into LSH bands.
2. Each node's full shingle set is compared with that of one pivot per shared band bucket.
3. A bucket is resolved if its non-pivot nodes are then connected. Nodes in the remaining buckets go
   through an exact prefix filter and are compared only across components.

The components are at least as complete as those from an all-pairs comparison within each bucket,
without generating all pairs for a million duplicates or a million texts that share a passage.

Null texts and texts without words never match. Rows with the same id and text count as one
document; rows that share only an id are separate documents. Null ids sort last. An empty input
produces an empty result.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    first,
    getbit,
    lit,
    min_by,
    pmod,
    shiftright,
    struct,
    xxhash64,
    zeroifnull,
)

from barflow.llm.columns import content_hash, row_order_key, unique_column_name, to_utf8
from barflow.llm.prefix_filter import find_cross_group_candidates
from barflow.llm.shingles import are_similar, combine_hashes, shingle_hashes
from barflow.llm.tasks import Block, map_texts
from barflow.operators.graph import connected_components
from barflow.operators.joins import lookup_join
from barflow.scratch import materialize

_SHINGLE_BATCH_SIZE = 2048
_BITMAP_WORDS = 1 << 20


@dataclass(frozen=True)
class MinMaxHashing:
    """LSH scheme for texts whose ``width``-word shingle sets are at least ``percent`` similar.

    A pair with similarity s shares no bucket with probability ``(1 - s ** band_width) ** bands``,
    where ``bands = 2 * permutations / band_width``. By default this is 3 in a million at s = 0.8.
    """

    width: int = 5
    percent: int = 80
    permutations: int = 80
    band_width: int = 5
    seed: int = 0

    def __post_init__(self):
        if self.width < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word or more, and a similarity of 1 to 100 percent"
            )
        if 2 * self.permutations % self.band_width:
            raise ValueError("The minima and maxima must divide into whole bands")

    def signatures(self, shingle_sets: list[np.ndarray]) -> np.ndarray:
        """Return one signature row per set: its minima under all permutations, then its maxima."""
        rng = np.random.default_rng(self.seed)
        scale, shift = rng.integers(
            1 << 32, size=(2, self.permutations, 1), dtype=np.uint32
        )
        scale |= 1
        maxima = np.zeros((len(shingle_sets), self.permutations), np.uint32)
        minima = ~maxima
        for hashes, row_min, row_max in zip(shingle_sets, minima, maxima):
            for start in range(0, len(hashes), _SHINGLE_BATCH_SIZE):
                permuted = scale * hashes[start : start + _SHINGLE_BATCH_SIZE].astype(
                    np.uint32
                )
                permuted += shift
                np.minimum(row_min, permuted.min(axis=1), out=row_min)
                np.maximum(row_max, permuted.max(axis=1), out=row_max)
        return np.hstack([minima, maxima])

    def sketch(self, text: Column | str) -> Column:
        """Compute a text's ``n_shingles``, 128-bit shingle set ``digest``, and band ``buckets``."""

        def sketch_block(texts: Block) -> pa.Array:
            shingle_sets = [shingle_hashes(text, self.width) for text in texts]
            bands = self.signatures(shingle_sets).reshape(-1, self.band_width)
            bands_per_text = len(bands) // len(texts)
            buckets = combine_hashes(
                [np.arange(len(bands), dtype=np.uint64) % bands_per_text, *bands.T]
            )
            columns = {
                "n_shingles": pa.array(map(len, shingle_sets), pa.int64()),
                "digest": pa.array(
                    map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()
                ),
                "buckets": pa.ListArray.from_arrays(
                    np.arange(len(texts) + 1) * bands_per_text, buckets.view(np.int64)
                ),
            }
            return pa.StructArray.from_arrays(columns.values(), list(columns))

        return map_texts(
            text, sketch_block, "n_shingles long, digest binary, buckets array<long>"
        )


def find_near_duplicates(
    docs: DataFrame,
    hashing: MinMaxHashing = MinMaxHashing(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return each row's id, ``n_shingles``, ``component_id`` and ``kept`` flag.

    ``component_id`` is the smallest id in the connected component. Other input columns are ignored.
    """
    return _with_component_roots(docs, hashing, id_col, text_col).select(
        col("doc.id").alias(id_col),
        "n_shingles",
        col("root.id").alias("component_id"),
        (col("doc") == col("root")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    hashing: MinMaxHashing = MinMaxHashing(),
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each component, with all its columns unchanged."""
    doc_col, row_col, flag_col = (
        unique_column_name(docs, name) for name in ("doc", "row", "flag")
    )
    doc_counts = (
        _with_component_roots(docs, hashing, id_col, text_col)
        .groupBy("doc", "root")
        .count()
    )
    is_duplicate = col("doc") != col("root")
    affected = materialize(doc_counts.filter(is_duplicate | (col("count") > 1)))
    duplicates = affected.filter(is_duplicate).select(col("doc").alias(doc_col))

    doc_key = _doc_key(id_col, text_col)
    flagged = _flag_possible_matches(
        docs, doc_key["key"], affected.select("doc.key"), flag_col
    )
    distinct_docs = (
        flagged.filter(flag_col)
        .drop(flag_col)
        .groupBy(doc_key.alias(doc_col))
        .agg(min_by(struct("*"), content_hash(docs)).alias(row_col))
    )
    deduplicated = distinct_docs.join(duplicates, doc_col, "left_anti").select(
        f"{row_col}.*"
    )
    return flagged.filter(~col(flag_col)).drop(flag_col).union(deduplicated)


def _flag_possible_matches(
    df: DataFrame, key: Column, lookup_keys: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is false only if the row's hash is definitely not in ``lookup_keys``.

    A fixed-size broadcast bitmap (a single-hash Bloom filter) rules out most texts without
    shuffling them. Its false positive rate grows as it fills.
    """

    def locate_bit(key_hash: Column) -> tuple[Column, Column]:
        return pmod(shiftright(key_hash, 6), _BITMAP_WORDS), pmod(key_hash, 64).cast(
            "int"
        )

    word_index, bit_index = locate_bit(lookup_keys[0])
    index_col = unique_column_name(df, "place")
    bit_mask = call_function("shiftleft", lit(1).cast("long"), bit_index)
    bitmap = lookup_keys.groupBy(word_index.alias(index_col)).agg(
        bit_or(bit_mask).alias(flag_col)
    )
    word_index, bit_index = locate_bit(key)
    joined = df.join(broadcast(bitmap), word_index == col(index_col), "left").drop(
        index_col
    )
    return joined.withColumn(flag_col, getbit(zeroifnull(flag_col), bit_index) == 1)


def _doc_key(id_col: str, text_col: str) -> Column:
    return row_order_key(id_col, xxhash64(id_col, text_col))


def _with_component_roots(
    docs: DataFrame, hashing: MinMaxHashing, id_col: str, text_col: str
) -> DataFrame:
    """Return each row's ``doc`` key, ``n_shingles``, and the key of its component ``root``."""
    texts = docs.select(
        _doc_key(id_col, text_col).alias("doc"), to_utf8(text_col).alias("text")
    )
    sketched = docs.select(_doc_key(id_col, text_col), hashing.sketch(text_col))
    sketches = materialize(sketched.toDF("doc", "sketch").select("doc", "sketch.*"))
    nodes = materialize(
        sketches.filter("n_shingles > 0")
        .groupBy("digest")
        .agg(F.min("doc").alias("node"), first("buckets").alias("buckets"))
    )
    roots = _find_components(nodes, texts, hashing)
    digest_roots = nodes.join(roots, "node", "left").select(
        "digest", coalesce("root", "node").alias("root")
    )
    with_roots = lookup_join(
        sketches.drop("buckets"), digest_roots, ["digest"], bypass_hot=True
    )
    return with_roots.select("doc", "n_shingles", coalesce("root", "doc").alias("root"))


def _find_components(
    nodes: DataFrame, texts: DataFrame, hashing: MinMaxHashing
) -> DataFrame:
    candidates = materialize(_find_candidates(nodes, texts))
    members = materialize(_with_pivots(candidates))
    edges = _verify_pairs(
        members.select("node", col("pivot").alias("other")), candidates, hashing
    )
    roots = connected_components(edges, "one", "other")

    unresolved = _find_unresolved_nodes(members, roots).join(candidates, "node")
    unresolved = materialize(unresolved.select("node", "group", "text"))
    if unresolved.isEmpty():
        return roots
    candidate_pairs = find_cross_group_candidates(
        unresolved, hashing.width, hashing.percent
    )
    extra_edges = _verify_pairs(candidate_pairs, candidates, hashing)
    if extra_edges.isEmpty():
        return roots
    return connected_components(extra_edges.union(roots), "one", "other")


def _find_candidates(nodes: DataFrame, texts: DataFrame) -> DataFrame:
    """Return nodes with shared ``buckets``, their text, and total bucket size as ``company``."""
    bands = nodes.select(
        col("node.key").alias("node"), explode("buckets").alias("bucket")
    )
    shared_buckets = materialize(bands.groupBy("bucket").count().filter("count > 1"))
    colliding = materialize(
        lookup_join(bands, shared_buckets, ["bucket"], "inner", bypass_hot=True)
        .groupBy("node")
        .agg(collect_list("bucket").alias("buckets"), F.sum("count").alias("company"))
    )
    keyed = texts.withColumn("node", col("doc.key"))
    prefiltered = _flag_possible_matches(
        keyed, col("node"), colliding.select("node"), "flag"
    ).filter("flag")
    return lookup_join(
        prefiltered.drop("flag"), colliding, ["node"], "inner"
    ).dropDuplicates(["doc"])


def _with_pivots(candidates: DataFrame) -> DataFrame:
    """Pair each ``bucket``'s ``pivot`` with every other ``node`` in that bucket.

    The pivot is the node with the largest total bucket size (``company``), which tends to be the
    original text. It is the pivot of many buckets, so each node is compared with few distinct pivots.
    """
    members = candidates.select("node", "company", explode("buckets").alias("bucket"))
    pivot_node = F.max(struct("company", "node"))["node"]
    pivots = members.groupBy("bucket").agg(pivot_node.alias("pivot"))
    joined = lookup_join(
        members.drop("company"), pivots, ["bucket"], "inner", bypass_hot=True
    )
    return joined.filter(col("node") != col("pivot"))


def _find_unresolved_nodes(members: DataFrame, roots: DataFrame) -> DataFrame:
    """Return each ``node`` in a bucket spanning multiple components, with its own as ``group``."""
    groups = roots.select(col("node.key").alias("node"), col("root.key").alias("group"))
    labeled = lookup_join(members, groups, ["node"]).withColumn(
        "group", coalesce("group", "node")
    )
    bucket_flags = labeled.groupBy("bucket").agg(
        (F.min("group") != F.max("group")).alias("mixed")
    )
    unresolved = lookup_join(
        labeled, bucket_flags.filter("mixed").select("bucket"), ["bucket"], "left_semi"
    )
    return unresolved.select("node", "group").distinct()


def _verify_pairs(
    pairs: DataFrame, candidates: DataFrame, hashing: MinMaxHashing
) -> DataFrame:
    """Return the document keys (``one``, ``other``) of pairs with similar full shingle sets."""
    joined = pairs.distinct()
    for side in ("node", "other"):
        side_docs = candidates.select("node", "doc", "text").toDF(
            side, f"{side}_doc", f"{side}_text"
        )
        joined = lookup_join(joined, side_docs, [side], "inner")
    similar = joined.filter(
        are_similar("node_text", "other_text", hashing.width, hashing.percent)
    )
    return materialize(similar.select("node_doc", "other_doc").toDF("one", "other"))
