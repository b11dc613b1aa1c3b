"""Tests for source mixing against a reference budget allocation and sort-based sampling."""

from itertools import cycle

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from barflow.llm import queries
from barflow.llm.columns import word_count
from barflow.llm.mixing import cyclic_weights, named_weights, plan_mix
from tests.llm.support import (
    assert_preserves_input_columns,
    make_documents_df,
    make_edge_case_documents_df,
    to_multiset,
    read_sample_table,
)
from tests.support import get_final_plan


def reference_budget_allocation(sizes, weights, budget):
    targets = {}
    remaining_budget = budget * sum(sizes.values())
    while unallocated := [source for source in sizes if source not in targets]:
        budget_per_weight = remaining_budget / sum(
            weights[source] for source in unallocated
        )
        over_cap = [
            source
            for source in unallocated
            if budget_per_weight * weights[source] > 2 * sizes[source]
        ]
        if not over_cap:
            return targets | {
                source: budget_per_weight * weights[source] for source in unallocated
            }
        for source in over_cap:
            targets[source] = 2 * sizes[source]
            remaining_budget -= targets[source]
    return targets


def test_query_meets_each_target_within_half_a_document(spark, sample_dir):
    rows = queries.source_mix(spark, sample_dir).toPandas()
    rows = rows.merge(read_sample_table(sample_dir, "documents"), how="outer")
    assert list(rows["size"]) == [len(text.encode().split()) for text in rows.text]
    assert (rows.taken == rows.copies * rows["size"]).all() and set(rows.copies) == {
        0,
        1,
        2,
    }
    sizes = rows.groupby("source")["size"].sum().to_dict()
    targets = reference_budget_allocation(
        sizes, dict(zip(sorted(sizes), cycle([3, 1, 2]))), 1.5
    )
    for source, group in rows.groupby("source"):
        assert set(group.source_size) == {sizes[source]}
        np.testing.assert_allclose(group.target, targets[source])
        assert abs(group.taken.sum() - targets[source]) <= (group["size"].max() + 1) / 2


def test_thresholds_are_nested_and_match_sort_based_cutoffs(spark):
    source_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 3 = 1 THEN string(id % 2) END AS source"
    docs = spark.range(30_000).selectExpr(
        "id AS doc_id", source_expr, "id % 11 AS size"
    )
    budgets = [0.001, 0.4, 1.7]
    plan = plan_mix(docs, col("size"), cyclic_weights(3, 1, 2), budgets)
    previous_copies = 0
    for budget in budgets:
        rows = (
            plan.with_copies(docs, budget)
            .withColumn("draw", plan.draw)
            .toArrow()
            .to_pandas()
        )
        rows = rows.fillna({"source": "null"}).sort_values("draw", ignore_index=True)
        sizes = rows.groupby("source")["size"].sum().to_dict()
        targets = reference_budget_allocation(
            sizes, {"0": 3, "1": 1, "hot": 2, "null": 3}, budget
        )
        for source, group in rows.groupby("source"):
            cutoff_errors = np.append(0, np.tile(group["size"], 2).cumsum()) - round(
                targets[source]
            )
            sampled_size = (group.copies * group["size"]).sum()
            assert (
                abs(sampled_size - round(targets[source]))
                == np.abs(cutoff_errors).min()
            )
            assert group.copies.is_monotonic_decreasing
        assert (rows.copies >= previous_copies).all()
        previous_copies = rows.copies
    assert "Sort" not in get_final_plan(plan.mix(docs, budgets[0]))


def test_handles_edge_case_rows_and_budget_exceeding_all_caps(spark):
    docs = make_edge_case_documents_df(spark)
    plan = plan_mix(
        docs, word_count("text"), named_weights({"books": 0}, default=1), [0, 9]
    )
    copies_df = plan.with_copies(docs, 9)
    mixed_df = plan.mix(docs, 9)
    assert_preserves_input_columns(
        copies_df, docs, replaced=["source_size", "target", "copies"]
    )
    assert to_multiset(copies_df, "source", "source_size", "target", "copies") == {
        (None, 5, 10, 2): 2,
        ("web", 8, 16, 2): 4,
        ("books", 30_010, 0, 0): 3,
    }
    assert_preserves_input_columns(mixed_df, docs)
    eligible_rows = to_multiset(
        docs.where("source IS DISTINCT FROM 'books'"), "doc_id", "text", "copies"
    )
    assert (
        to_multiset(mixed_df, "doc_id", "text", "copies")
        == eligible_rows + eligible_rows
    )
    assert not plan.mix(docs, 0).collect()
    with pytest.raises(ValueError, match="covers the budgets"):
        plan.mix(docs, 1)


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "")]])
def test_mix_is_empty_when_corpus_has_no_words(spark, rows):
    docs = make_documents_df(spark, rows)
    assert not plan_mix(docs, word_count("text"), lit(1), [1]).mix(docs, 1).collect()
