"""Tests for each corpus pipeline stage, using the sample documents plus synthetic cases."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and

import corpus_pipeline
from barflow.llm.queries import read_table
from barflow.scratch import materialize
from tests.llm.support import (
    assert_preserves_input_columns,
    make_documents_df,
    read_sample_table,
    with_conflicting_columns,
)


@pytest.fixture(scope="module")
def original(sample_dir):
    rows = read_sample_table(sample_dir, "documents").merge(
        read_sample_table(sample_dir, "labels")
    )
    return (
        rows[(rows.quality == 1) & (rows.n_chars > 3000)].sort_values("doc_id").iloc[0]
    )


@pytest.fixture(scope="module")
def results(spark, sample_dir, original):
    """Return the input, with synthetic duplicate and low-quality rows, and each stage's output."""
    synthetic_rows = [
        (9001, " ".join(f"{word.upper()}!!" for word in original.text.split())),
        (9002, original.text.replace(" ", "\t")),
        (9003, f"{original.text} and a few more words"),
        *[(9004, None)] * 2,
        (None, "", None, "src0"),
    ]
    docs = read_table(spark, sample_dir, "documents")
    docs = with_conflicting_columns(
        docs.unionByName(
            make_documents_df(spark, synthetic_rows), allowMissingColumns=True
        )
    )
    stage_outputs = {"input": docs}
    for name, stage in corpus_pipeline.STAGES:
        stage_outputs[name] = docs = materialize(stage(spark, docs, sample_dir))
    return stage_outputs


def ids_in(rows):
    return Counter(doc_id for (doc_id,) in rows.select("doc_id").collect())


def test_each_filter_drops_expected_rows_and_keeps_clean_documents(
    results, sample_dir, original
):
    input_ids, quality_ids, exact_dedup_ids, near_dedup_ids = map(
        ids_in, list(results.values())[:4]
    )
    assert input_ids > quality_ids > exact_dedup_ids > near_dedup_ids
    assert (
        9001 in input_ids - quality_ids
        and 9002 in quality_ids - exact_dedup_ids
        and 9003 in exact_dedup_ids - near_dedup_ids
    )
    assert original.doc_id in near_dedup_ids and set(near_dedup_ids.values()) == {1}
    labels = read_sample_table(sample_dir, "labels")
    false_positive_rate, recall = (
        labels.doc_id.isin(quality_ids).groupby(labels.quality).mean()
    )
    assert false_positive_rate < 0.05 and recall > 0.99


def test_mix_upsamples_documents_and_all_rows_are_tokenised(results):
    *_, deduplicated_df, mixed_df, tokenised_df = results.values()
    words_before, words_after = (
        sum(len((text or "").split()) for (text,) in df.select("text").collect())
        for df in (deduplicated_df, mixed_df)
    )
    assert words_after / words_before == pytest.approx(1.5, abs=0.03)
    assert (
        ids_in(tokenised_df)
        == ids_in(mixed_df)
        <= ids_in(deduplicated_df) + ids_in(deduplicated_df)
    )
    is_lossless, total_tokens = tokenised_df.agg(
        bool_and("round_trip"), F.sum("n_tokens")
    ).first()
    assert is_lossless and total_tokens > words_after


def test_stages_preserve_input_columns(results):
    docs, *intermediate_dfs, tokenised_df = results.values()
    for df in intermediate_dfs:
        assert_preserves_input_columns(df, docs)
    assert_preserves_input_columns(
        tokenised_df, docs, replaced=["token_ids", "n_tokens", "round_trip"]
    )


def test_handles_empty_corpus(spark, sample_dir, tmp_path):
    for name in ("documents", "labels"):
        read_table(spark, sample_dir, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert not corpus_pipeline.run(spark, str(tmp_path)).collect()
