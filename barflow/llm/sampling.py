"""Deterministic, size-limited sampling of labelled texts for classifier training."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    length,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from barflow.llm.columns import to_utf8
from barflow.operators.joins import lookup_join
from barflow.scratch import materialize


@dataclass(frozen=True)
class Sample:
    """Untruncated UTF-8 texts and their labels."""

    texts: list[bytes]
    labels: list


def balanced_sample(
    texts: DataFrame, labels: DataFrame, max_rows: int, max_bytes: int, seed: int = 0
) -> Sample:
    """Collect a roughly class-balanced sample, capped at ``max_rows`` and ``max_bytes`` in total.

    ``texts`` has id and text columns, and ``labels`` has id and label columns. Rare labels
    contribute all their rows. Sampling is hash-based, so it is independent of partitioning, and
    only sampled texts are shuffled. Null ids, null labels and labels with no matching document are
    ignored. Rows are deduplicated, and a document with two labels is an example of both. Texts that
    exceed the remaining byte budget are skipped, never truncated.
    """
    texts = texts.toDF("id", "text")
    valid = labels.toDF("id", "label").dropna().distinct()
    valid = materialize(valid.join(texts.select("id").distinct(), "id", "left_semi"))
    with_counts = lookup_join(
        valid, materialize(valid.groupBy("label").count()), ["label"], "inner"
    )
    row_hash = shiftrightunsigned(xxhash64(lit(seed), "id", "label"), 11).cast("double")
    sampled = (
        with_counts.withColumn("turn", row_hash * col("count"))
        .orderBy("turn", "id")
        .limit(max_rows)
    )

    examples = texts.join(broadcast(sampled), "id").withColumn("text", to_utf8("text"))
    keyed = examples.withColumn("key", xxhash64("id", "label", "text"))
    examples = materialize(
        keyed.withColumn("bytes", length("text")).dropDuplicates(["key"])
    )
    selected, remaining_bytes = [], max_bytes
    for key, size in (
        examples.orderBy("turn", "key").select("key", "bytes").take(max_rows)
    ):
        if size <= remaining_bytes:
            selected.append(key)
            remaining_bytes -= size

    keys = texts.sparkSession.createDataFrame(
        pa.table({"key": pa.array(selected, pa.int64())})
    )
    rows = sorted(
        examples.join(broadcast(keys), "key").select("key", "text", "label").collect()
    )
    return Sample([bytes(row.text) for row in rows], [row.label for row in rows])
