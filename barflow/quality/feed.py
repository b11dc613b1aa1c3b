"""Feed quality checks: schema drift, value profiling, load audits and reconciliation."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    isnotnull,
    isnull,
    struct,
    to_date,
    when,
)

from barflow.functions import payloads
from barflow.functions.numbers import NUMBER_KINDS, classify_number
from barflow.operators import cleaning
from barflow.operators.keyed import all_not_null
from barflow.operators.responses import deduplicate_responses, with_skip_reason
from barflow.schema import (
    KEY_COLUMNS,
    RECORD_MEASURE_COLUMNS,
    SERVICE_FIELDS,
    TICKER_DAY_COLUMNS,
    VALUE_COLUMNS,
)
from barflow.sources.datasets import read_dataset, read_feed


def count_field_types(responses: DataFrame) -> DataFrame:
    """Count records and responses by run date, field name and JSON type.

    An expected field absent from a record has the type ``missing``. This exposes schema drift that
    loading hides by ignoring new fields and zero-filling missing or retyped ones.
    """
    usable_responses = with_skip_reason(deduplicate_responses(responses)).filter(
        isnull("reason")
    )
    response_keys = ["run_date", "response_id"]
    shape = explode(payloads.extract_record_shapes(col("body"))).alias("shape")
    fields = explode(payloads.infer_field_types(col("shape"), SERVICE_FIELDS))
    return (
        usable_responses.select(*response_keys, shape)
        .groupBy(*response_keys, "shape")
        .count()
        .select(*response_keys, "count", fields.alias("field", "json_type"))
        .groupBy(*response_keys, "field", "json_type")
        .agg(F.sum("count").alias("count"))
        .groupBy("run_date", "field", "json_type")
        .agg(
            col("field").isin(SERVICE_FIELDS).alias("expected"),
            F.sum("count").alias("records"),
            count("*").alias("responses"),
        )
    )


def count_value_kinds(records: DataFrame) -> DataFrame:
    """Count null, numeric (by sign), infinite and invalid values per received date and measure."""
    classified = records.select(
        "row_id",
        to_date("received_at").alias("received_date"),
        *(classify_number(col(name)).alias(name) for name in RECORD_MEASURE_COLUMNS),
    )
    # Combinations of kinds have low cardinality, so aggregate before unpivoting by measure.
    kind_counts = (
        classified.distinct().groupBy("received_date", *RECORD_MEASURE_COLUMNS).count()
    )
    by_measure = kind_counts.unpivot(
        ["received_date", "count"], RECORD_MEASURE_COLUMNS, "measure", "kind"
    )
    return by_measure.groupBy("received_date", "measure").agg(
        *(
            _sum_if(col("kind") == kind, col("count")).alias(name)
            for kind, name in enumerate(NUMBER_KINDS)
        )
    )


def audit_loads(records: DataFrame) -> DataFrame:
    """Break down each load's ``delivered`` row count by outcome.

    Each row counts toward one of ``repeated`` (a duplicate), ``rejected``, ``empty_rows``,
    ``superseded`` (replaced by a later version of its bar) or ``current_rows``.
    """
    validated = cleaning.validate_records(records)
    row_counts = validated.groupBy("row_id", "load_no", "outcome", *KEY_COLUMNS).count()
    is_clean = col("outcome") == cleaning.CLEAN
    metrics = {
        "delivered": F.sum("count"),
        "repeated": F.sum(col("count") - 1),
        "rejected": count_if(cleaning.is_rejected()),
        "empty_rows": count_if(col("outcome") == cleaning.EMPTY),
        "cleaned": count_if(is_clean),
    }
    # Grouping sets aggregate by load and by bar in one pass, so records are validated only once.
    aggregated = row_counts.groupingSets(
        [["load_no"], KEY_COLUMNS], "load_no", *KEY_COLUMNS
    ).agg(
        F.max(when(is_clean, col("load_no"))).alias("newest_load"),
        *(metric.alias(name) for name, metric in metrics.items()),
    )
    is_load_total = isnotnull("load_no")
    loads = aggregated.groupBy(coalesce("load_no", "newest_load").alias("load")).agg(
        *(_sum_if(is_load_total, col(name)).alias(name) for name in metrics),
        count_if(~is_load_total).alias("current_rows"),
    )
    return loads.filter(col("delivered") > 0).select(
        col("load").alias("load_no"),
        "delivered",
        "repeated",
        "rejected",
        "empty_rows",
        (col("cleaned") - col("current_rows")).alias("superseded"),
        "current_rows",
    )


def reconcile(records: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the minutes per ticker-day found only in the feed, only in the table, or in both.

    A minute in both is ``matching`` if every stored row for it equals the feed's latest bar.
    """
    values = struct(*VALUE_COLUMNS)
    feed = cleaning.get_latest_bars(cleaning.clean_records(records)).select(
        *KEY_COLUMNS, values.alias("fed")
    )
    stored_bounds = (
        stored.filter(all_not_null(KEY_COLUMNS))
        .groupBy(*KEY_COLUMNS)
        .agg(F.min(values).alias("least"), F.max(values).alias("greatest"))
    )
    is_match = (col("fed") == col("least")) & (col("fed") == col("greatest"))
    return (
        feed.join(stored_bounds, KEY_COLUMNS, "full")
        .groupBy(*TICKER_DAY_COLUMNS)
        .agg(
            count_if(isnull("least")).alias("feed_only"),
            count_if(isnull("fed")).alias("table_only"),
            count_if(is_match).alias("matching"),
            count_if(~is_match).alias("differing"),
        )
    )


def response_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and JSON types returned by the service on each day."""
    return count_field_types(read_dataset(spark, data_dir, "api_responses"))


def coercion_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw feed to show how many values cleaning would silently coerce to zero."""
    return count_value_kinds(read_feed(spark, data_dir))


def load_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts by outcome for each raw load."""
    return audit_loads(read_feed(spark, data_dir))


def reconcile_feed_with_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the stored table with the raw feed, minute by minute."""
    stored = read_dataset(spark, data_dir, "minute_bars")
    return reconcile(read_feed(spark, data_dir), stored)


def _sum_if(condition: Column, amount: Column) -> Column:
    return F.sum(when(condition, amount).otherwise(0))
