"""Mix sources to target weights using hash-based sampling, without sorting documents.

Each document's id is hashed to a sampling value, its ``draw``. A source meets its target with full
passes over its documents, plus one extra copy of those whose hash is below a threshold. The
threshold comes from a histogram of token counts by the leading hash bits: only the bucket where the
budget runs out is refined by the next bits, until a single hash remains. Each source therefore
misses its target by at most half a document.

Thresholds increase with the budget, so mixes are nested: each is a subset of every larger one.

A null source is treated as a separate source, and a null or negative size counts as 0. Rows with
the same id, or a null id, have the same hash and are sampled together. Sources with no tokens or no
weight are excluded from the mix. An empty input produces an empty result.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    create_map,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    struct,
    try_divide,
    try_element_at,
    when,
    xxhash64,
)

from barflow.llm.columns import unique_column_name
from barflow.operators.joins import lookup_join
from barflow.scratch import materialize

_DRAW_BITS = 60
_BUCKET_BITS = 10


def named_weights(weights: Mapping[str, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name."""
    weight_map = create_map(*(lit(part) for item in weights.items() for part in item))
    return coalesce(try_element_at(weight_map, "source"), lit(default))


def cyclic_weights(*weights: float) -> Column:
    """Assign weights round-robin to sources in code point order, nulls last."""
    source_index = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return get(lit(list(weights)), source_index % len(weights))


@dataclass(frozen=True)
class MixPlan:
    """Sampling ``quotas``, one row per source and budget, and the expressions to apply them."""

    quotas: DataFrame
    budgets: Sequence[float]
    source: Column
    draw: Column

    def with_copies(self, docs: DataFrame, budget: float) -> DataFrame:
        """Add ``source_size``, ``target`` and ``copies``, replacing columns of those names."""
        if budget not in self.budgets:
            raise ValueError(
                f"The plan covers the budgets {list(self.budgets)}, not {budget}"
            )
        key_col = unique_column_name(docs, "key")
        quota_col = unique_column_name(docs, "quota")
        quotas = self.quotas.filter(col("budget") == budget).select(
            col("key").alias(key_col),
            struct("source_size", "target", "passes", "threshold").alias(quota_col),
        )
        quota = col(quota_col)
        new_columns = {
            "source_size": quota["source_size"],
            "target": quota["target"],
            "copies": quota["passes"] + (self.draw < quota["threshold"]).cast("int"),
        }
        joined = lookup_join(
            docs.withColumn(key_col, self.source), quotas, [key_col], bypass_hot=True
        )
        return joined.withColumns(new_columns).drop(key_col, quota_col)

    def mix(self, docs: DataFrame, budget: float) -> DataFrame:
        """Return the mixed corpus, emitting each row unchanged once per sampled copy."""
        row_col = unique_column_name(docs, "row")
        with_counts = self.with_copies(docs.withColumn(row_col, struct("*")), budget)
        return with_counts.select(inline(array_repeat(row_col, col("copies"))))


def plan_mix(
    docs: DataFrame,
    size: Column,
    weight: Column,
    budgets: Sequence[float],
    *,
    max_passes: int = 2,
    id_col: str = "doc_id",
    source_col: str = "source",
    seed: int = 0,
) -> MixPlan:
    """Compute sampling thresholds for budgets given as multiples of the total corpus ``size``.

    ``weight`` is evaluated on one row per source, with columns ``source`` and ``source_size``.
    Targets are capped at ``max_passes`` times the source size, and any excess is redistributed to
    the other sources by weight.
    """
    # Wrapping the source in a struct makes the join key null-safe.
    source = struct(col(source_col).alias("source"))
    id_hash = xxhash64(lit(seed), col(id_col).cast("string"))
    draw = shiftrightunsigned(id_hash, 64 - _DRAW_BITS)
    n_tokens = greatest(size.cast("long"), lit(0))
    doc_sizes = materialize(
        docs.select(source.alias("key"), draw.alias("draw"), n_tokens.alias("size"))
    )

    sources = (
        doc_sizes.groupBy("key")
        .agg(F.sum("size").alias("source_size"))
        .select("*", "key.*")
    )
    weighted = sources.withColumn("weight", greatest(weight.cast("double"), lit(0.0)))
    targets = materialize(_compute_targets(weighted, budgets, max_passes))
    quotas = targets.join(
        _compute_thresholds(doc_sizes, targets), ["key", "budget"], "left"
    )
    return MixPlan(materialize(quotas.fillna({"threshold": 0})), budgets, source, draw)


def _compute_targets(
    sources: DataFrame, budgets: Sequence[float], max_passes: int
) -> DataFrame:
    """Compute each source's ``target`` as full ``passes`` plus a remainder of ``missing`` tokens.

    Uses water-filling: sources saturate in order of capacity per unit weight. Assuming all sources
    before a given one are saturated yields a candidate level (tokens per unit weight) for the rest.
    The true level is the maximum of these candidates.
    """
    capacity = col("source_size") * max_passes
    budget_window = Window.partitionBy("budget")
    ordered_window = budget_window.orderBy(
        try_divide(capacity, "weight").desc_nulls_last(), "key"
    )
    running_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    saturated_tokens = F.sum(capacity).over(budget_window) - F.sum(capacity).over(
        running_window
    )
    remaining_tokens = (
        col("budget") * F.sum("source_size").over(budget_window) - saturated_tokens
    )
    target_tokens = F.round("target").cast("long")
    divisor = greatest("source_size", lit(1))
    return (
        sources.withColumn("budget", explode(lit(sorted(set(map(float, budgets))))))
        .withColumn(
            "level", try_divide(remaining_tokens, F.sum("weight").over(running_window))
        )
        .withColumn("level", greatest(F.max("level").over(budget_window), lit(0.0)))
        .withColumn(
            "target", least(capacity.cast("double"), col("level") * col("weight"))
        )
        .withColumn("missing", target_tokens % divisor)
        .withColumn("passes", ((target_tokens - col("missing")) / divisor).cast("int"))
        .drop("level")
    )


def _compute_thresholds(doc_sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Find the hash threshold whose sample is closest to each target's ``missing`` token count."""
    join_keys = ["key", "prefix"]
    pending = targets.filter("missing > 0").select(
        "key", "budget", "missing", lit(0).cast("long").alias("prefix")
    )
    resolved = []
    for shift in range(_DRAW_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        prefixed = doc_sizes.withColumn(
            "prefix", shiftright("draw", shift + _BUCKET_BITS)
        )
        matched = lookup_join(
            prefixed,
            pending.select(*join_keys).distinct(),
            join_keys,
            "left_semi",
            bypass_hot=True,
        )
        remaining = col("missing") - col("before")
        boundary_buckets = pending.join(
            _build_histogram(matched, shift), join_keys
        ).filter((remaining >= 0) & (remaining < col("tokens")))
        threshold = col("only_draw") + (2 * remaining >= col("tokens")).cast("long")
        refined = materialize(
            boundary_buckets.select(
                "key",
                "budget",
                remaining.alias("missing"),
                col("bucket").alias("prefix"),
                threshold.alias("threshold"),
            )
        )
        resolved.append(
            refined.filter("threshold IS NOT NULL").select("key", "budget", "threshold")
        )
        pending = refined.filter("threshold IS NULL").drop("threshold")
        if pending.isEmpty():
            break
    return reduce(DataFrame.union, resolved)


def _build_histogram(doc_sizes: DataFrame, shift: int) -> DataFrame:
    """Sum the ``tokens`` in and ``before`` each bucket; set ``only_draw`` if it has one hash."""
    buckets = doc_sizes.groupBy(
        "key", "prefix", shiftright("draw", shift).alias("bucket")
    ).agg(
        F.sum("size").alias("tokens"),
        when(F.min("draw") == F.max("draw"), F.min("draw")).alias("only_draw"),
    )
    running_window = Window.partitionBy("key", "prefix").orderBy("bucket")
    return buckets.withColumn(
        "before", F.sum("tokens").over(running_window) - col("tokens")
    )
