"""Strict parsing of JSON response bodies from the price service.

Spark's JSON reader stops after the first value, so it would accept ``[{}] and then an error
page``. Each body is therefore wrapped in an envelope that ends with a sentinel, which is parsed as
the second element only if the body is exactly one well-formed value.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    concat,
    create_map,
    forall,
    from_json,
    get,
    lit,
    map_concat,
    map_entries,
    map_filter,
    map_from_arrays,
    regexp_replace,
    size,
    when,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}
_SENTINEL_TEXT = "barflow: end of body"
_SENTINEL_JSON = f'[{{"date":"{_SENTINEL_TEXT}"}}]'
_SPACE = r"[ \t\r\n]*"
_NO_CONTENT = rf"^{_SPACE}(?:\[{_SPACE}\]|\{{{_SPACE}\}}|null){_SPACE}\z"
_STRING = r'"[^"\\]*(?:"|(?:\\.[^"\\]*)++")'
# Each pattern matches from the end of the previous match through the next value of its type.
_NEXT_STRING_VALUE = rf'\G([^"]*(?:{_STRING}{_SPACE}:[^"]*)*+){_STRING}'
_NEXT_NUMBER = rf'\G([^"0-9-]*(?:{_STRING}[^"0-9-]*)*+)[0-9-][0-9.eE+-]*'
# A plain number of up to 15 characters round-trips through a double without losing precision.
_BEFORE_LONG_NUMBER = rf":{_SPACE}+(?=[0-9.-]{{1,15}}+[0-9.eE])"
_JSON_NUMBER = r"-?(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?(?:[eE][+-]?[0-9]++)?"
# A quote right after a letter or digit must be a closing quote, so what follows is not in a string.
_LONG_FIELD_VALUE = (
    rf'(\w"{_SPACE}{_BEFORE_LONG_NUMBER})({_JSON_NUMBER})(?={_SPACE}[,}}])'
)


def quote_long_numbers(body: Column) -> Column:
    """Quote the numbers that would lose precision in Spark's JSON reader.

    The reader parses unquoted numbers as doubles. Only well-formed numeric field values are
    quoted, so a malformed body stays malformed.
    """
    quoted = regexp_replace(body, _LONG_FIELD_VALUE, '$1"$2"')
    return when(body.rlike(_BEFORE_LONG_NUMBER), quoted).otherwise(body)


def parse_envelope(body: Column, fields: Sequence[str]) -> Column:
    """Parse a body as an array of records with string ``fields``, which must include ``date``.

    Field names are case-sensitive; other fields are ignored. Unpack with :func:`extract_records`.
    """
    record_schema = ", ".join(f"`{field}` string" for field in fields)
    return _parse_with_sentinel(body, f"array<struct<{record_schema}>>")


def extract_records(envelope: Column) -> Column:
    """Return the records from an envelope for which :func:`has_records` is true."""
    return get(envelope["items"], 0)


def has_records(envelope: Column) -> Column:
    """Check whether the body was a non-empty JSON array containing only objects. Never null."""
    records = extract_records(envelope)
    has_sentinel = get(get(envelope["items"], 1), 0)["date"] == _SENTINEL_TEXT
    all_objects = (size(records) > 0) & forall(
        records, lambda record: record.isNotNull()
    )
    return coalesce(
        _is_valid_envelope(envelope) & has_sentinel & all_objects, lit(False)
    )


def is_json(body: Column) -> Column:
    """Check whether a body is exactly one well-formed JSON value. Never null."""
    envelope = _parse_with_sentinel(body, "string")
    return coalesce(
        _is_valid_envelope(envelope) & (get(envelope["items"], 1) == _SENTINEL_JSON),
        lit(False),
    )


def has_no_content(body: Column) -> Column:
    """Check whether a body is an empty array, an empty object or JSON null."""
    return body.rlike(_NO_CONTENT)


def extract_record_shapes(body: Column) -> Column:
    """Return a valid body's records as JSON strings, with string values emptied and numbers zeroed.

    Only field names and types remain, so most records have the same shape.
    """
    without_strings = regexp_replace(body, _NEXT_STRING_VALUE, '$1""')
    return from_json(
        regexp_replace(without_strings, _NEXT_NUMBER, "$1 0"), "array<string>"
    )


def infer_field_types(shape: Column, expected_fields: Sequence[str]) -> Column:
    """Map each top-level field of a record shape, and each expected field, to its JSON type.

    Expected fields that are absent get the type ``missing``. Duplicate keys take the type of their
    last value.
    """
    entries = map_entries(from_json(shape, "map<string,string>"))
    defaults = map_from_arrays(
        lit(list(expected_fields)), lit(["missing"] * len(expected_fields))
    )

    def upsert_field_type(types: Column, field: Column) -> Column:
        other_types = map_filter(types, lambda name, _: name != field["key"])
        return map_concat(
            other_types, create_map(field["key"], _json_type(field["value"]))
        )

    return aggregate(entries, defaults, upsert_field_type)


def _json_type(value: Column) -> Column:
    return (
        when(value.isNull(), "null")
        .when(value == "", "string")
        .when(value == "0", "number")
        .when(value.startswith("["), "array")
        .when(value.startswith("{"), "object")
        .otherwise("boolean")
    )


def _parse_with_sentinel(body: Column, item_type: str) -> Column:
    envelope_json = concat(lit('{"items":['), body, lit(f",{_SENTINEL_JSON}]}}"))
    return from_json(
        envelope_json, f"items array<{item_type}>, corrupt string", _STRICT_JSON_OPTIONS
    )


def _is_valid_envelope(envelope: Column) -> Column:
    return envelope["corrupt"].isNull() & (size(envelope["items"]) == 2)
