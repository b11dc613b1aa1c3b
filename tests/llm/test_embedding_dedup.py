"""Tests for embedding deduplication against the full cosine similarity matrix."""

import math

import numpy as np
import pytest

from barflow.llm import queries
from barflow.llm.embedding_dedup import find_near_duplicate_vectors
from barflow.llm.forest import ForestConfig
from barflow.llm.screening import find_candidate_cells, sign_sketch
from tests.llm.support import (
    reference_connected_components,
    to_multiset,
    read_sample_table,
    with_conflicting_columns,
)

SCHEMA = "vec_id long, embedding array<double>, label int"


def normalize_rows(matrix):
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def make_vectors_at_cosine(vectors, cosines, rng):
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosines * vectors + np.sqrt(1 - cosines**2) * orthogonal


def brute_force_dedup(ids, matrix, labels):
    adjacency = (normalize_rows(matrix) @ normalize_rows(matrix).T >= 0.98) & (
        labels[:, None] == labels
    )
    np.fill_diagonal(adjacency, False)
    roots = reference_connected_components(ids, ids[np.argwhere(adjacency)])
    return {
        (vec_id, degree, roots[vec_id], vec_id == roots[vec_id]): 1
        for vec_id, degree in zip(ids, adjacency.sum(axis=1))
    }


def test_query_matches_brute_force(spark, sample_dir):
    table = read_sample_table(sample_dir, "embeddings")
    matrix = np.stack(table.embedding).astype(float)
    expected = brute_force_dedup(table.vec_id.values, matrix, table.label.values)
    assert to_multiset(queries.near_vectors(spark, sample_dir)) == expected


@pytest.mark.parametrize(
    "tile_size", [100, 50], ids=["screened crowd", "unscreened crowd"]
)
def test_counts_each_edge_once_across_trees_spills_passes_and_tiles(spark, tile_size):
    rng = np.random.default_rng(1)
    base_vectors = normalize_rows(rng.normal(size=(500, 24)))
    neighbors = make_vectors_at_cosine(
        base_vectors[:200], rng.uniform(0.975, 0.99, (200, 1)), rng
    )
    dense_cluster = make_vectors_at_cosine(
        base_vectors[[300] * 300], rng.uniform(0.985, 0.999, (300, 1)), rng
    )
    matrix = rng.permutation(
        np.vstack(
            [
                base_vectors,
                neighbors,
                dense_cluster,
                dense_cluster[:20],
                3 * neighbors[:20],
            ]
        )
    )
    ids = np.arange(len(matrix))
    labels = (rng.random(len(matrix)) < 0.1).astype(int)
    vectors = spark.createDataFrame(
        zip(ids.tolist(), matrix.tolist(), labels.tolist()), SCHEMA
    )
    forest = ForestConfig(trees=5, leaf_size=40, levels=4, sample_size=200)
    result_df = find_near_duplicate_vectors(vectors, forest=forest, tile_size=tile_size)
    assert to_multiset(result_df) == brute_force_dedup(ids, matrix, labels)


def test_forest_has_high_recall_at_threshold_and_bounded_leaf_size(spark):
    rng = np.random.default_rng(2)
    base_vectors = normalize_rows(rng.normal(size=(4000, 64)) + 0.5)
    matrix = np.vstack(
        [base_vectors, make_vectors_at_cosine(base_vectors, np.array(0.98), rng)]
    )
    rows = [(point, 0, vector) for point, vector in enumerate(matrix.tolist())]
    points = spark.createDataFrame(rows, "point long, space int, vector array<double>")
    leaves = ForestConfig().leaves(points, 0.98).toArrow().to_pandas()
    shares_leaf = (
        leaves.assign(pair=leaves.point % 4000).groupby(["pair", "leaf"]).size() == 2
    )
    assert shares_leaf.groupby("pair").any().mean() >= 0.999
    assert leaves.groupby("leaf").size().max() < 2 * ForestConfig().leaf_size


def test_screening_emits_one_cell_per_pair_and_keeps_oversized_leaves_intact(spark):
    rng = np.random.default_rng(3)
    base_vectors = normalize_rows(rng.normal(size=(400, 64)))
    matrix = np.vstack(
        [base_vectors, make_vectors_at_cosine(base_vectors[:300], np.array(0.98), rng)]
    )
    points_by_leaf = {
        -1: range(650),
        -2: range(650),
        -3: range(700),
        -4: [0],
        -5: [0, 1],
    }
    rows = [
        (leaf, point, matrix[point].tolist())
        for leaf, points in points_by_leaf.items()
        for point in points
    ]
    leaves = spark.createDataFrame(rows, "leaf long, point long, vector array<double>")
    sketches = leaves.select("leaf", "point", sign_sketch("vector").alias("sketch"))
    cells = find_candidate_cells(sketches, 0.98, max_size=650).toArrow().to_pandas()
    points_by_cell = cells.groupby("cell").point.agg(sorted)
    assert points_by_cell.pop(-3) == list(range(700))
    assert sorted(points_by_cell) == [[point, point + 400] for point in range(250)]


def test_handles_edge_case_rows(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [1.0, math.inf],
    ]
    rows = [
        (vec_id, vector, 1) for vec_id, vector in enumerate(invalid_vectors * 2, 100)
    ]
    singleton_ids = [row[0] for row in rows] + [1, 2, 3, 4]
    rows += [
        (1, [1.0, 2.0], None),
        (2, [1.0, 2.0], None),
        (3, [1.0, 2.0], 2),
        (4, [1.0], 1),
    ]
    rows += [(5, [1.0, 2.0], 1)] * 2 + [
        (None, [1e300, 2e300], 1),
        (6, [1e-300, 2e-300], 1),
    ]
    # This pair's cosine similarity is exactly at the threshold: 49 / 50.
    rows += [(8, [7.0, 1.0, 0.0], 1), (7, [7.0, 0.0, 1.0], 1)]
    assert to_multiset(
        find_near_duplicate_vectors(
            with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
        )
    ) == {
        **{(vec_id, 0, vec_id, True): 1 for vec_id in singleton_ids},
        (5, 3, 5, True): 2,
        (None, 3, 5, False): 1,
        (6, 3, 5, False): 1,
        (7, 1, 7, True): 1,
        (8, 1, 7, False): 1,
    }


def test_handles_empty_input_and_rejects_invalid_threshold(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    assert not find_near_duplicate_vectors(empty_df, group_col=None).collect()
    with pytest.raises(ValueError, match="cosine"):
        find_near_duplicate_vectors(empty_df, threshold=98)
