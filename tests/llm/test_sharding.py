"""Tests for sharding by rendezvous hashing: balance, stability and contiguous slots."""

import re
import zlib
from collections import Counter

import pytest
from pyspark.sql.functions import col

from barflow.llm import queries
from barflow.llm.sharding import (
    assign_shards,
    equal_shard_weights,
    shard_for_key,
    write_shards,
)
from barflow.session import setting
from tests.llm.support import (
    assert_preserves_input_columns,
    make_documents_df,
    make_edge_case_documents_df,
    to_multiset,
    read_sample_table,
)
from tests.support import get_final_plan


def assert_contiguous_slots(rows):
    sizes = Counter(row.shard for row in rows)
    expected = [
        (shard, slot) for shard in sorted(sizes) for slot in range(sizes[shard])
    ]
    assert sorted((row.shard, row.slot) for row in rows) == expected


def test_query_assigns_slots_in_key_order_without_python_udfs(spark, sample_dir):
    result_df = queries.shard_assignments(spark, sample_dir)
    assert not re.search("Python|Arrow|Pandas", get_final_plan(result_df))
    rows = result_df.toPandas().merge(
        read_sample_table(sample_dir, "documents"), how="outer"
    )
    assert list(rows["size"]) == [len(text.encode()) + 1 for text in rows.text]
    assert list(rows.text_crc32) == [zlib.crc32(text.encode()) for text in rows.text]
    assert (set(rows.law), set(rows.shard)) == ({"key"}, set(range(16)))
    assert (rows.slot == rows.groupby("shard").doc_id.rank() - 1).all()
    assert set(rows.grown_shard[rows.grown_shard != rows.shard]) == {16}


def test_shard_sizes_match_weights_and_resharding_moves_minimal_keys(spark):
    weights = {0: 1, 3: 2, 7: 5}
    layouts = [weights, weights | {9: 2}, {0: 1, 7: 5}]
    shards = spark.range(40_000).select(
        *(shard_for_key(col("id"), layout) for layout in layouts)
    )
    rows = shards.toDF("before", "grown", "shrunk").toPandas()
    shard_fractions = rows.before.value_counts(normalize=True).to_dict()
    assert shard_fractions == pytest.approx({0: 1 / 8, 3: 2 / 8, 7: 5 / 8}, abs=0.01)
    assert set(rows.grown[rows.grown != rows.before]) == {9}
    assert (rows.grown == 9).mean() == pytest.approx(2 / 10, abs=0.01)
    assert set(rows.before[rows.shrunk != rows.before]) == {3}


def test_duplicate_rows_spread_across_partitions_and_get_unique_slots(spark):
    skewed_df = spark.range(9000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 7, id) AS doc_id"
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        with setting(spark, "spark.sql.shuffle.partitions", "12"):
            sharded_df = assign_shards(skewed_df, equal_shard_weights(2))
    assert_contiguous_slots(sharded_df.collect())
    assert len(sharded_df.inputFiles()) == 12


def test_preserves_columns_of_edge_case_rows(spark, tmp_path):
    docs = make_edge_case_documents_df(spark)
    sharded_df = assign_shards(docs, equal_shard_weights(3))
    assert_preserves_input_columns(sharded_df, docs, replaced=["shard", "slot"])
    assert to_multiset(sharded_df, "doc_id", "text", "place") == to_multiset(
        docs, "doc_id", "text", "place"
    )
    assert_contiguous_slots(sharded_df.collect())

    int_key_df = docs.withColumn("doc_id", col("doc_id").cast("int")).repartition(3)
    write_shards(int_key_df, str(tmp_path / "shards"), equal_shard_weights(3))
    written_df = spark.read.parquet(str(tmp_path / "shards"))
    assert to_multiset(written_df, "text", "shard", "slot") == to_multiset(
        sharded_df, "text", "shard", "slot"
    )


def test_handles_empty_input(spark):
    assert not assign_shards(
        make_documents_df(spark, []), equal_shard_weights(3)
    ).collect()


@pytest.mark.parametrize("weights", [{}, {0: 1, 1: 0}, {0: float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="positive weight"):
        shard_for_key(col("doc_id"), weights)
