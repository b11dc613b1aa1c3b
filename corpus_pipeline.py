"""Build a tokenised training mix from raw documents. This module belongs to ``barflow.llm``.

Each stage takes a session, the previous stage's output and the data directory. All but the last
preserve the input schema, including extra columns. See each stage's operator for how it handles
nulls, empty strings and duplicate rows. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, size

from barflow.llm import queries
from barflow.llm.columns import unique_column_name, to_utf8, word_count
from barflow.llm.exact_dedup import drop_exact_duplicates
from barflow.llm.near_dedup import MinMaxHashing, drop_near_duplicates
from barflow.llm.tasks import limit_arrow_batch_size
from barflow.scratch import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the trusted documents in ``sf_dir``."""
    limit_arrow_batch_size(spark)
    model = queries.fit_production_quality_model(
        docs, queries.read_table(spark, sf_dir, "labels")
    )
    return model.keep(docs, threshold=queries.QUALITY_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents by text, ignoring differences in whitespace."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster, linked by 80% five-word shingle similarity."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs, MinMaxHashing(width=5, percent=80))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document zero, one or two times, according to its source's target."""
    return queries.plan_production_mix(docs, word_count("text")).mix(
        docs, queries.MIX_BUDGET
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``token_ids``, ``n_tokens``, and ``round_trip``: whether the ids decode to the text."""
    limit_arrow_batch_size(spark)
    codec_col = unique_column_name(docs, "coded")
    output_columns = {
        "token_ids": col(codec_col)["ids"],
        "n_tokens": size(col(codec_col)["ids"]).cast("long"),
        "round_trip": col(codec_col)["decoded"] == to_utf8("text"),
    }
    round_trip_df = docs.withColumn(
        codec_col, queries.load_production_codec().round_trip("text")
    )
    return round_trip_df.withColumns(output_columns).drop(codec_col)


STAGES = [
    ("quality_classifier", filter_by_quality),
    ("exact_dedup", remove_exact_copies),
    ("minhash_near_dedup", remove_near_copies),
    ("source_mixing", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, saving each result to the shared directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
