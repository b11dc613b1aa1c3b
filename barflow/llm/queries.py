"""Queries that run each corpus operator on a data directory with production settings.

The directory contains ``documents``, ``labels`` and ``embeddings``, each as ``NAME.parquet``. Every
query returns one row per input row. Models are trained on a fixed split of the documents, so rows
flagged ``held_out`` can be used for unbiased evaluation.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, crc32, length, lit, sha2

from barflow.llm.bpe import BytePairCodec
from barflow.llm.columns import to_utf8, word_count
from barflow.llm.embedding_dedup import find_near_duplicate_vectors
from barflow.llm.exact_dedup import find_exact_duplicates
from barflow.llm.language_id import fit_language_identifier
from barflow.llm.language_model import fit_language_model
from barflow.llm.mixing import MixPlan, cyclic_weights, plan_mix
from barflow.llm.near_dedup import MinMaxHashing, find_near_duplicates
from barflow.llm.quality import QualityModel, fit_quality_model
from barflow.llm.sharding import assign_shards, equal_shard_weights, shard_for_key
from barflow.llm.tasks import limit_arrow_batch_size
from barflow.llm.toxicity import fit_toxicity_model
from barflow.scratch import materialize

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
MIX_WEIGHTS = (3, 1, 2)
MIX_BUDGET = 1.5
MIX_PASSES = 2
QUALITY_THRESHOLD = 0.3
SHARDS = 16


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether a document belongs to ``fold``, based on the CRC32 of its id."""
    return (
        (crc32(col("doc_id").cast("string")) % num_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def load_production_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the multilingual BPE codec from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    directory = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return BytePairCodec.from_rank_file(directory / RANK_FILE)


def plan_production_mix(docs: DataFrame, size: Column) -> MixPlan:
    return plan_mix(
        docs, size, cyclic_weights(*MIX_WEIGHTS), [MIX_BUDGET], max_passes=MIX_PASSES
    )


def fit_production_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on the training split, trusting documents labelled good. Negative labels are unused."""
    return fit_quality_model(docs.filter(~in_fold(0, 5)), labels.filter("quality = 1"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each text's log10 probability under a recurrent model and a unigram baseline."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(1, 5)
    scores = fit_language_model(docs.filter(~held_out)).score(docs)
    return scores.select("doc_id", held_out, *scores.columns[1:])


def near_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's links and component within its label, at cosine threshold 0.98."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each text is toxic."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(docs).select("doc_id", held_out, "score", "predicted")


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each text's most likely language among those labelled in the training set."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    labelled = fit_language_identifier(docs.filter(~held_out)).label(
        docs.select("doc_id", "text")
    )
    return labelled.select("doc_id", held_out, "lang_pred", "score")


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each text, returning the token count and digests of both outputs."""
    limit_arrow_batch_size(spark)
    docs = read_table(spark, data_dir, "documents")
    round_trips = docs.select(
        "doc_id", load_production_codec().round_trip("text").alias("coded")
    )
    return round_trips.select("doc_id", "coded.*").select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), ","), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document adds to the production mix, and its source's target."""
    docs = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        docs.select("doc_id", "source", word_count("text").alias("size"))
    )
    doc_copies = plan_production_mix(doc_sizes, col("size")).with_copies(
        doc_sizes, MIX_BUDGET
    )
    num_words = (col("copies") * col("size")).alias("taken")
    return doc_copies.select(
        "doc_id", "size", "source_size", "target", num_words, "source", "copies"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that each text is high quality."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_production_quality_model(docs, read_table(spark, data_dir, "labels"))
    scored = model.score(docs, threshold=QUALITY_THRESHOLD)
    return scored.select("doc_id", in_fold(0, 5), "score", "predicted")


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the canonical one among its exact duplicates, ignoring whitespace."""
    return find_exact_duplicates(read_table(spark, data_dir, "documents"))


def shard_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot, plus its assignment if one more shard were added."""
    records = read_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(to_utf8("text")).cast("long") + 1).alias("size"),
        crc32(to_utf8("text")).alias("text_crc32"),
        lit("key").alias("law"),
    )
    assigned = assign_shards(materialize(records), equal_shard_weights(SHARDS))
    return assigned.withColumn(
        "grown_shard", shard_for_key(col("doc_id"), equal_shard_weights(SHARDS + 1))
    )


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign near-duplicate components at 80% Jaccard similarity of four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, MinMaxHashing(width=4, percent=80))
