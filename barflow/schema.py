"""Schemas for minute bars and their source feeds.

Each schema is an ordered mapping from column name to Spark SQL type, so schemas can be merged
with ``|``.
"""

from collections.abc import Mapping

Schema = Mapping[str, str]

KEY_COLUMNS = ["ticker", "date", "minute"]
TICKER_DAY_COLUMNS = ["ticker", "date"]
PRICE_COLUMNS = ["high", "low", "open_price", "close_price", "average"]
MEASURE_COLUMNS = [*PRICE_COLUMNS, "volume", "notional", "numberoftrades"]
VALUE_COLUMNS = ["label", *MEASURE_COLUMNS]

MAX_TEXT_LENGTH = 10
MISSING_LABEL = "0"

# Stored bar schema. ``minute`` is a zero-padded HH:mm:00 string, so it sorts chronologically.
BAR_SCHEMA = {
    "ticker": "string",
    "date": "date",
    "minute": "string",
    "label": "string",
    **dict.fromkeys(PRICE_COLUMNS, "decimal(10,3)"),
    "volume": "decimal(15,1)",
    "notional": "decimal(20,1)",
    "numberoftrades": "decimal(15,1)",
}

# Record field names as returned by the price service.
SERVICE_FIELDS = [
    "date",
    "minute",
    "label",
    "high",
    "low",
    "open",
    "close",
    "average",
    "volume",
    "notional",
    "numberOfTrades",
]

# Feed columns that are renamed for storage because their names are SQL reserved words.
COLUMN_RENAMES = {"open": "open_price", "close": "close_price"}

# Raw record schema: the requested ticker plus every service field, all as strings.
RECORD_SCHEMA = dict.fromkeys(
    ["ticker", *(field.lower() for field in SERVICE_FIELDS)], "string"
)
RECORD_MEASURE_COLUMNS = [
    name for name in RECORD_SCHEMA if COLUMN_RENAMES.get(name, name) in MEASURE_COLUMNS
]

DELIVERY_SCHEMA = {
    "row_id": "bigint",
    "load_no": "bigint",
    "received_at": "timestamp_ntz",
}

RESPONSE_SCHEMA = {
    "response_id": "bigint",
    "load_no": "bigint",
    "account_id": "bigint",
    "ticker": "string",
    "run_date": "date",
    "fetched_at": "timestamp_ntz",
    "status": "int",
    "body": "string",
}

LEGACY_RECORD_SCHEMA = dict.fromkeys(
    ["date", "minute", "ticker", "venue"], "string"
) | dict.fromkeys(
    ["volume", "numberoftrades", "notional", "open", "close", "high", "low"], "double"
)

# Ordering columns for deduplication: the version of a bar that sorts highest is the latest.
RECORD_ORDER = ["load_no", "row_id"]
RESPONSE_ORDER = ["load_no", "response_id", "position"]


def to_ddl(schema: Schema) -> str:
    """Format a schema as a DDL string for Spark readers and CREATE TABLE."""
    return ", ".join(f"`{name}` {sql_type}" for name, sql_type in schema.items())
