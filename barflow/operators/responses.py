"""Parse saved price service responses into records.

A response is *usable* if its status is below 400 and its body is a non-empty JSON array of
objects. Any other response is skipped and never fails a load.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    isnotnull,
    posexplode,
    posexplode_outer,
    struct,
    when,
)

from barflow.functions import payloads
from barflow.operators.columns import compute_once
from barflow.schema import RESPONSE_SCHEMA, SERVICE_FIELDS
from barflow.session import built_once

FIRST_ERROR_STATUS = 400

SKIPPED_RESPONSE_SCHEMA = {
    **{
        name: RESPONSE_SCHEMA[name]
        for name in ("response_id", "load_no", "ticker", "run_date", "status")
    },
    "reason": "string",
}


def deduplicate_responses(responses: DataFrame) -> DataFrame:
    """Deduplicate by ``response_id``. Rows with the same ID are identical, so any can be kept."""
    return responses.dropDuplicates(["response_id"])


def with_skip_reason(responses: DataFrame) -> DataFrame:
    """Add a ``reason`` column that states why a response is skipped, or is null if it is usable.

    The reasons, in order of precedence, are ``transport_error`` (no status), ``http_error``,
    ``invalid_json``, ``empty`` (``[]``, ``{}`` or ``null``) and ``not_records`` (other JSON).
    """
    # Only the JSON structure matters here, and skipping fields is three times as fast as parsing them.
    parsed = responses.withColumn("_envelope", _parse_minimal_envelope())
    return compute_once(parsed, "reason", _skip_reason()).drop("_envelope")


def get_request_outcomes(responses: DataFrame, *columns: str) -> DataFrame:
    """Return ``response_id``, ``columns`` and ``reason`` once per request, without shuffling bodies."""
    return (
        with_skip_reason(responses).select("response_id", *columns, "reason").distinct()
    )


def get_skipped_responses(responses: DataFrame) -> DataFrame:
    """Return one row per request that produced no records, with its skip reason."""
    return (
        with_skip_reason(responses)
        .filter(isnotnull("reason"))
        .select(*SKIPPED_RESPONSE_SCHEMA)
        .distinct()
    )


def explode_records(responses: DataFrame) -> DataFrame:
    """Explode each usable response into one row per record, with its ``position`` in the body.

    Each record inherits the response's metadata columns, including the ticker. Fields remain
    strings, so a malformed value affects only that field rather than the whole record.
    """
    metadata_columns = [
        name for name in responses.columns if name not in ("status", "body")
    ]
    parsed = responses.withColumn("_envelope", _parse_full_envelope())
    records = parsed.select(
        *metadata_columns, posexplode(_extract_records()).alias("position", "_record")
    )
    return records.withColumns(_extract_record_fields()).drop("_record")


def unpack_responses(responses: DataFrame) -> DataFrame:
    """Return the rows of :func:`explode_records` plus one per skipped response, parsing only once.

    ``skip`` holds ``status`` and ``reason`` for skipped responses only; their record fields are null.
    """
    metadata_columns = [
        name for name in responses.columns if name not in ("status", "body")
    ]
    parsed = responses.withColumn("_envelope", _parse_full_envelope())
    classified = compute_once(parsed, "reason", _skip_reason())
    skip = when(isnotnull("reason"), struct("status", "reason")).alias("skip")
    exploded = posexplode_outer(_extract_records()).alias("position", "_record")
    return (
        classified.select(*metadata_columns, skip, exploded)
        .withColumns(_extract_record_fields())
        .drop("_record")
    )


def _answer() -> Column:
    return when(col("status") < FIRST_ERROR_STATUS, col("body"))


@built_once
def _parse_minimal_envelope() -> Column:
    return payloads.parse_envelope(_answer(), ["date"])


@built_once
def _parse_full_envelope() -> Column:
    return payloads.parse_envelope(
        payloads.quote_long_numbers(_answer()), SERVICE_FIELDS
    )


@built_once
def _skip_reason() -> Column:
    status, body = col("status"), col("body")
    return (
        when(status.isNull(), "transport_error")
        .when(status >= FIRST_ERROR_STATUS, "http_error")
        .when(payloads.has_records(col("_envelope")), None)
        .when(~payloads.is_json(body), "invalid_json")
        .when(payloads.has_no_content(body), "empty")
        .otherwise("not_records")
    )


@built_once
def _extract_records() -> Column:
    envelope = col("_envelope")
    return when(payloads.has_records(envelope), payloads.extract_records(envelope))


@built_once
def _extract_record_fields() -> dict[str, Column]:
    return {field.lower(): col("_record")[field] for field in SERVICE_FIELDS}
