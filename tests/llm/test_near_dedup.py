"""Tests for near-duplicate text detection against a brute-force pairwise comparison."""

import random
from collections import defaultdict
from itertools import combinations

import numpy as np
import pytest

from barflow.llm import queries
from barflow.llm.near_dedup import (
    MinMaxHashing,
    drop_near_duplicates,
    find_near_duplicates,
)
from barflow.llm.prefix_filter import find_cross_group_candidates, count_as_byte
from barflow.llm.shingles import shingle_hashes
from tests.llm.support import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    assert_preserves_input_columns,
    make_documents_df,
    reference_connected_components,
    make_text,
    to_multiset,
    read_sample_table,
    with_conflicting_columns,
)


def build_shingle_sets(texts, width):
    words_by_doc = {doc_id: text.encode().lower().split() for doc_id, text in texts}
    return {
        doc_id: {
            b" ".join(words[i : i + width])
            for i in range(max(1, len(words) - width + 1))
        }
        for doc_id, words in words_by_doc.items()
    }


def find_similar_pairs(shingle_sets):
    inverted_index = defaultdict(list)
    for doc_id, shingles in shingle_sets.items():
        for shingle in shingles:
            inverted_index[shingle].append(doc_id)
    candidates = {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }
    return {
        (a, b)
        for a, b in candidates
        if 5 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * len(shingle_sets[a] | shingle_sets[b])
    }


def brute_force_dedup(texts, width):
    shingle_sets = build_shingle_sets(texts, width)
    roots = reference_connected_components(
        shingle_sets, find_similar_pairs(shingle_sets)
    )
    return {
        (doc_id, len(shingle_sets[doc_id]), root, doc_id == root): 1
        for doc_id, root in roots.items()
    }


def apply_random_edits(text, num_edits, seed):
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(3)}"
    return " ".join(words)


def test_query_matches_brute_force(spark, sample_dir):
    expected = brute_force_dedup(
        read_sample_table(sample_dir, "documents")[["doc_id", "text"]].values, 4
    )
    assert to_multiset(queries.near_copies(spark, sample_dir)) == expected


def test_handles_dense_clusters_chains_and_pairs_at_threshold(spark):
    base_text = make_text(150, 1)
    shared_prefix = make_text(60, 2)
    chain_words = make_text(400, 3).split()
    texts = [apply_random_edits(base_text, 2 + i % 5, i) for i in range(150)]
    texts += [f"{shared_prefix} {make_text(1 + i % 30, 100 + i)}" for i in range(150)]
    texts += [apply_random_edits(text, 1, 0) for text in texts[-10:]]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    # Jaccard similarity is exactly 80% for the first pair and 79% for the second.
    texts += [make_text(104, 4), make_text(84, 4), make_text(104, 5), make_text(83, 5)]
    random.Random(0).shuffle(texts)
    rows = list(enumerate(texts))
    assert to_multiset(
        find_near_duplicates(make_documents_df(spark, rows))
    ) == brute_force_dedup(rows, 5)


def test_prefix_filter_keeps_similar_pairs_and_skips_boilerplate_and_same_group_pairs(
    spark,
):
    shared_prefix = make_text(60, 2)
    base_text = make_text(150, 1)
    boilerplate_rows = [
        (i, i, f"{shared_prefix} {make_text(9 + i % 20, 100 + i)}") for i in range(400)
    ]
    same_group_rows = [
        (i, 1000, apply_random_edits(base_text, 1, i)) for i in range(1000, 1400)
    ]
    cross_group_rows = [
        (i, i, apply_random_edits(make_text(60, 7), 1 + i % 3, i))
        for i in range(2000, 2060)
    ]
    docs = spark.createDataFrame(
        boilerplate_rows + same_group_rows + cross_group_rows,
        "node long, group long, text string",
    )
    candidates = set(to_multiset(find_cross_group_candidates(docs, 5, 80).distinct()))
    assert (
        set()
        < find_similar_pairs(
            build_shingle_sets([row[::2] for row in cross_group_rows], 5)
        )
        <= candidates
    )
    assert min(candidates) >= (2000, 0)


def test_count_as_byte_is_monotonic_and_exact_for_small_counts():
    counts = np.concatenate([np.arange(100), np.geomspace(100, 1e15, 500)])
    encoded = count_as_byte(counts).tolist()
    assert (
        encoded == sorted(encoded)
        and encoded[:40] == list(range(40))
        and encoded[-1] == 255
    )


def test_min_max_hashing_is_unbiased_jaccard_estimator():
    words = make_text(12).split()
    shingle_sets = [
        shingle_hashes(" ".join(part).encode(), 1) for part in (words[:9], words[3:])
    ]
    signatures = np.array(
        [MinMaxHashing(seed=seed).signatures(shingle_sets) for seed in range(3000)]
    )
    matches = signatures[:, 0] == signatures[:, 1]
    assert [half.mean() for half in np.hsplit(matches, 2)] == pytest.approx(
        [0.5] * 2, abs=0.005
    )
    # Plain MinHash with twice the permutations would have this variance.
    assert matches.mean(axis=1).var() < 0.5 * 0.5 / 160


def test_handles_edge_case_rows(spark):
    rows = [*EDGE_CASE_ROWS, (7, "THE  same\nrow twice"), (8, "a ROW without an id")]
    docs = with_conflicting_columns(
        make_documents_df(spark, [*rows, (9, LONG_TEXT + " x"), (10, "É"), (11, "é")])
    )
    singletons = [(1, 0), (2, 0), (3, 0), (5, 1), (10, 1), (11, 1)]
    assert to_multiset(find_near_duplicates(docs)) == {
        **{(doc_id, size, doc_id, True): 1 for doc_id, size in singletons},
        (4, 1, 4, True): 3,
        (7, 1, 4, False): 1,
        (8, 1, 8, True): 1,
        (None, 1, 8, False): 1,
        (6, 29_996, 6, True): 1,
        (9, 29_997, 6, False): 1,
    }
    deduplicated_df = drop_near_duplicates(docs)
    assert_preserves_input_columns(deduplicated_df, docs)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == [
        1,
        2,
        3,
        4,
        4,
        5,
        6,
        8,
        10,
        11,
    ]


def test_handles_empty_input(spark):
    assert not find_near_duplicates(make_documents_df(spark, [])).collect()
