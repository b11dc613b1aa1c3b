"""Bar version history and point-in-time snapshots, which a merge does not preserve."""

import datetime as dt
import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from barflow.operators.cleaning import clean_records
from barflow.operators.keyed import max_row_per_key
from barflow.schema import KEY_COLUMNS, RECORD_ORDER, VALUE_COLUMNS
from barflow.scratch import materialize, create_scratch_database
from barflow.sources.datasets import read_feed
from barflow.sources.tables import read_table, write_table

# Maximum number of records per bar that a single task should sort.
LOADS_PER_SPAN = 200_000


def build_bar_versions(
    records: DataFrame, loads_per_span: int = LOADS_PER_SPAN
) -> DataFrame:
    """Build each bar's SCD Type 2 history. Consecutive loads with equal values form one version.

    Each version has a number, the ``from_load`` that started it, the ``to_load`` that started the
    next, and the number of ``loads`` that contained it. Within a load, the last record is used.

    A bar keeps at most one record per load, so the load count bounds its window size. Above
    ``loads_per_span``, loads are split into spans that are processed independently and then merged.
    """
    cleaned = clean_records(records).select(
        *KEY_COLUMNS, *RECORD_ORDER, struct(*VALUE_COLUMNS).alias("values")
    )
    latest_per_load = max_row_per_key(cleaned, [*KEY_COLUMNS, "load_no"], ["row_id"])
    boundaries = _compute_span_boundaries(records, loads_per_span)
    if boundaries:
        splits = [-math.inf, *boundaries, math.inf]
        bucketizer = Bucketizer(splits=splits, inputCol="load_no", outputCol="span")
        versions = _merge_span_versions(
            materialize(
                _build_scoped_versions(bucketizer.transform(latest_per_load), ["span"])
            )
        )
    else:
        versions = _build_scoped_versions(latest_per_load, [])
    return versions.select(
        *KEY_COLUMNS, "values.*", "version", "from_load", "to_load", "loads"
    )


def get_bars_as_of(records: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Return the latest bars received by ``as_of``, flagging those whose current values differ."""
    record = struct(*RECORD_ORDER, struct(*VALUE_COLUMNS).alias("values"))
    received_by_cutoff = col("received_at") <= lit(as_of.isoformat()).cast(
        "timestamp_ntz"
    )
    bars = (
        clean_records(records)
        .groupBy(*KEY_COLUMNS)
        .agg(
            F.max(when(received_by_cutoff, record)).alias("then"),
            F.max(record).alias("now"),
        )
    )
    is_revised = (col("then.values") != col("now.values")).alias("revised_later")
    return bars.filter(isnotnull("then")).select(
        *KEY_COLUMNS, "then.values.*", "then.load_no", is_revised
    )


def bar_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a history table with every version of every bar in the raw feed."""
    table = f"{create_scratch_database(spark)}.bar_history"
    write_table(build_bar_versions(read_feed(spark, data_dir)), table)
    return read_table(spark, table)


def bars_as_of(
    spark: SparkSession, data_dir: str, as_of: dt.datetime = dt.datetime(2024, 2, 28)
) -> DataFrame:
    """Return a point-in-time snapshot of the raw feed's bars, for backtests without look-ahead bias."""
    return get_bars_as_of(read_feed(spark, data_dir), as_of)


def _compute_span_boundaries(records: DataFrame, loads_per_span: int) -> list[float]:
    """Return the load numbers at which new spans begin, or an empty list if all loads fit in one."""
    loads = records.select("load_no").distinct()
    num_spans = math.ceil(loads.count() / loads_per_span)
    if num_spans <= 1:
        return []
    probabilities = [span / num_spans for span in range(1, num_spans)]
    return sorted(set(loads.approxQuantile("load_no", probabilities, 0.1 / num_spans)))


def _build_scoped_versions(
    latest_per_load: DataFrame, scope_columns: list[str]
) -> DataFrame:
    """Build each bar's versions independently within each ``scope_columns`` partition."""
    load_window = Window.partitionBy(*KEY_COLUMNS, *scope_columns).orderBy("load_no")
    unbounded_window = load_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    version_starts = latest_per_load.withColumns(
        {
            "place": row_number().over(load_window),
            "end": count("*").over(unbounded_window) + 1,
            "repeats": _equals_previous_values(load_window),
        }
    ).filter(~col("repeats"))
    return version_starts.select(
        *KEY_COLUMNS,
        *scope_columns,
        "values",
        row_number().over(load_window).alias("version"),
        col("load_no").alias("from_load"),
        lead("load_no").over(load_window).alias("to_load"),
        (coalesce(lead("place").over(load_window), "end") - col("place")).alias(
            "loads"
        ),
    )


def _merge_span_versions(span_versions: DataFrame) -> DataFrame:
    """Renumber versions across spans, merging adjacent versions with equal values at span boundaries.

    Only the first and last version of each span go through the window. Interior versions just have
    an offset added to their version numbers.
    """
    load_window = Window.partitionBy(*KEY_COLUMNS).orderBy("from_load")
    is_first = col("version") == 1
    is_last = isnull("to_load")
    increment = when(
        is_first, (~_equals_previous_values(load_window)).cast("int")
    ).otherwise(col("version") - 1)
    to_load = coalesce("to_load", lead("from_load").over(load_window))
    boundary_versions = (
        span_versions.filter(is_first | is_last)
        .withColumns({"step": increment, "until": to_load})
        .withColumn("overall", F.sum("step").over(load_window).cast("int"))
    )
    merged = boundary_versions.groupBy(
        *KEY_COLUMNS, "values", col("overall").alias("version")
    ).agg(
        F.min("from_load").alias("from_load"),
        max_by("until", "from_load").alias("to_load"),
        F.sum("loads").alias("loads"),
    )
    offsets = boundary_versions.filter(is_first).select(
        *KEY_COLUMNS, "span", (col("overall") - 1).alias("shift")
    )
    interior_versions = span_versions.filter(~is_first & ~is_last).join(
        offsets, [*KEY_COLUMNS, "span"]
    )
    renumbered = interior_versions.withColumn("version", col("version") + col("shift"))
    return merged.unionByName(renumbered.select(*merged.columns))


def _equals_previous_values(window: WindowSpec) -> Column:
    return lag("values").over(window).eqNullSafe(col("values"))
