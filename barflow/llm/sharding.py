"""Sharding by weighted rendezvous hashing, entirely in the JVM.

Each shard is scored with a hash of the record key and shard id, and the record goes to the shard
with the best score. Scores are independent across shards, so adding a shard moves records only to
that shard, and removing one reassigns only its records.

Keys are hashed as strings, so widening the key type doesn't change assignments. Rows with the same
key, including null, share a shard but get distinct slots. Existing ``shard`` and ``slot`` columns
are replaced, and all others are preserved. Empty input produces empty output.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    asc_nulls_last,
    broadcast,
    col,
    count,
    lit,
    ln,
    monotonically_increasing_id,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
    struct,
    xxhash64,
    zip_with,
)

from barflow.llm.columns import content_hash, unique_column_name
from barflow.scratch import materialize

_DRAW_BITS = 52
# ``monotonically_increasing_id`` stores the row number within a partition in this many low bits.
_ROW_BITS = 33


def equal_shard_weights(num_shards: int) -> dict[int, float]:
    """Return uniform weights for shards 0 to ``num_shards - 1``."""
    return dict.fromkeys(range(num_shards), 1.0)


def shard_for_key(key: Column, weights: Mapping[int, float]) -> Column:
    """Return the shard for a key, distributing keys in proportion to the shard weights."""
    if not weights or not all(0 < weight < math.inf for weight in weights.values()):
        raise ValueError("Give at least one shard, and a positive weight for each")
    key_hash = xxhash64(key.cast("string"))

    def score_shard(shard: Column, weight: Column) -> Column:
        bits = shiftrightunsigned(xxhash64(key_hash, shard), 64 - _DRAW_BITS)
        # Exponentially distributed with the weight as its rate; the lowest score is selected.
        score = -ln((bits + 0.5) / 2**_DRAW_BITS) / weight
        return struct(score.alias("wait"), shard.alias("shard"))

    rates = [float(weight) for weight in weights.values()]
    return array_min(zip_with(lit(list(weights)), lit(rates), score_shard))["shard"]


def assign_shards(
    records: DataFrame, weights: Mapping[int, float], *, key_col: str = "doc_id"
) -> DataFrame:
    """Add ``shard`` and ``slot``, a contiguous zero-based index within the shard in key order.

    Records are range-partitioned evenly so that no task has to hold a whole shard. A slot is the
    row's position within its range plus the shard's row count in earlier ranges.
    """
    partition_col, row_id_col, run_col, offset_col = (
        unique_column_name(records, prefix)
        for prefix in ("origin", "place", "run", "shift")
    )
    sharded = records.drop("slot").withColumn(
        "shard", shard_for_key(col(key_col), weights)
    )
    sort_keys = [col("shard"), asc_nulls_last(key_col), content_hash(sharded)]
    # Salt with the source partition id so that even identical rows can span multiple ranges.
    ranges = sharded.withColumn(partition_col, spark_partition_id()).repartitionByRange(
        *sort_keys, partition_col
    )
    ordered = ranges.drop(partition_col).sortWithinPartitions(*sort_keys)
    indexed = materialize(
        ordered.withColumn(row_id_col, monotonically_increasing_id())
    ).withColumn(
        run_col, struct("shard", shiftright(row_id_col, _ROW_BITS).alias("range"))
    )

    # Safe to broadcast: there are fewer (shard, range) runs than shuffle partitions plus shards.
    runs = indexed.groupBy(run_col).agg(
        F.max(row_id_col).alias("last"), count("*").alias("rows")
    )
    window = Window.partitionBy(f"{run_col}.shard").orderBy("last")
    offsets = runs.select(
        run_col, (F.sum("rows").over(window) - 1 - col("last")).alias(offset_col)
    )
    with_slots = indexed.join(broadcast(offsets), run_col).withColumn(
        "slot", col(row_id_col) + col(offset_col)
    )
    return with_slots.drop(row_id_col, run_col, offset_col)


def write_shards(
    records: DataFrame,
    path: str,
    weights: Mapping[int, float],
    *,
    key_col: str = "doc_id",
) -> None:
    """Write records and their slots as Parquet partitioned by ``shard``. ``path`` must be new."""
    assign_shards(records, weights, key_col=key_col).write.partitionBy("shard").parquet(
        path
    )
