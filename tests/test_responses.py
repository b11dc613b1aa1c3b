"""Tests for parsing API response bodies. The malformed bodies are synthetic."""

import json
import math
import random
from collections import Counter
from decimal import Decimal

import pytest

from barflow.operators import responses
from barflow.operators.cleaning import clean_records
from barflow.operators.columns import coerce_numbers
from barflow.quality.feed import count_field_types
from barflow.schema import SERVICE_FIELDS
from tests.awkward import BAD_BODIES
from tests.support import make_df, make_response

VALID_BODY = (
    r'[{"date":"2024-02-26", "label":"a\"b\\", "high":-1.5e3, "x:1" :{"a":1,"a":"2"},'
    r'"low":null,"low":"7"},{"label":"é","tags":["1",2],"halted":true}]'
)
JSON_TYPES = {
    str: "string",
    int: "number",
    float: "number",
    bool: "boolean",
    type(None): "null",
    list: "array",
    dict: "object",
}


def expected_reason(body):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(body, parse_constant=reject_constant)
    except (TypeError, ValueError):
        return "invalid_json"
    if value in ([], {}, None):
        return "empty"
    is_record_list = isinstance(value, list) and all(
        isinstance(item, dict) for item in value
    )
    return None if is_record_list else "not_records"


@pytest.fixture(scope="module")
def bodies():
    rng = random.Random(3)
    samples = [VALID_BODY, *BAD_BODIES, '[{"high":NaN}]', '[{"a":1,}]', "[{}]]}", "0"]
    for _ in range(4000):
        offset = rng.randint(0, len(VALID_BODY))
        patch = "".join(rng.choices("[]{}\",:\\ \n\t01e.-x'", k=rng.randint(0, 2)))
        samples.append(
            VALID_BODY[:offset]
            + patch
            + VALID_BODY[offset + rng.choice([0, 1, 2, 999]) :]
        )
    return samples


@pytest.fixture(scope="module")
def saved(spark, bodies):
    return make_df(
        spark,
        [make_response(n, body) for n, body in enumerate(bodies)],
        "api_responses",
    )


def test_skip_reasons_match_strict_json_parser(saved, bodies):
    reasons = dict(responses.with_skip_reason(saved).select("body", "reason").collect())
    assert reasons == {body: expected_reason(body) for body in bodies}


def test_explodes_all_valid_responses_and_no_others(saved, bodies):
    expected = {
        (response_id, position): element.get("label")
        for response_id, body in enumerate(bodies)
        if expected_reason(body) is None
        for position, element in enumerate(json.loads(body))
    }
    records = responses.explode_records(saved).collect()
    assert {(row.response_id, row.position): row.label for row in records} == expected


def test_field_type_counts_use_last_value_of_duplicate_keys(saved, bodies):
    expected = Counter()
    for body in (body for body in bodies if expected_reason(body) is None):
        for element in json.loads(body):
            types = {name: JSON_TYPES[type(value)] for name, value in element.items()}
            expected.update((dict.fromkeys(SERVICE_FIELDS, "missing") | types).items())
    type_counts = count_field_types(saved).collect()
    assert {(row.field, row.json_type): row.records for row in type_counts} == expected


def test_field_type_counts_handle_large_bodies(spark):
    body = [{"label": '"' * 50_000, "open": None}] + [{"open": None}] * 20_000
    counts_df = count_field_types(
        make_df(spark, [make_response(1, body)], "api_responses")
    )
    present_df = counts_df.filter("json_type <> 'missing'").select(
        "field", "json_type", "records"
    )
    assert sorted(present_df.collect()) == [
        ("label", "string", 1),
        ("open", "null", 20_001),
    ]


def test_error_status_takes_precedence_over_body(spark):
    rows = [
        make_response(n, [{}], status=status)
        for n, status in enumerate([None, 399, 400, 503])
    ]
    skipped_df = responses.get_skipped_responses(
        make_df(spark, rows + rows, "api_responses")
    )
    assert sorted(skipped_df.select("response_id", "reason").collect()) == [
        (0, "transport_error"),
        (2, "http_error"),
        (3, "http_error"),
    ]


def test_invalid_value_nulls_only_its_field(spark):
    body = '[{"high":{},"low":-1e999,"average":" 2.5 ","Volume":7,"notional":true,"label":" "}]'
    records_df = responses.explode_records(
        make_df(spark, [make_response(1, body)], "api_responses")
    )
    (row,) = coerce_numbers(records_df).collect()
    assert (row.ticker, row.label, row.low, row.average) == ("AAA", " ", -math.inf, 2.5)
    assert row.high is row.volume is row.notional is None


def test_unpack_responses_returns_records_and_skip_reasons(saved, bodies):
    unpacked_df = responses.unpack_responses(saved)
    reasons = dict(
        unpacked_df.select("response_id", "skip.reason").distinct().collect()
    )
    assert reasons == {
        response_id: expected_reason(body) for response_id, body in enumerate(bodies)
    }
    records_df = unpacked_df.filter("skip IS NULL").drop("skip")
    assert Counter(records_df.collect()) == Counter(
        responses.explode_records(saved).collect()
    )


def test_preserves_precision_of_quoted_and_unquoted_numbers(spark):
    cases = [
        ("notional", "1234567890123456.7", "1234567890123456.7"),
        ("high", "1.00049999999999999999", "1.000"),
        ("high", "-100049999999999999999E-20", "-1.000"),
        ("volume", "1e-400", "0"),
        ("low", "0.5005", "0.501"),
    ]
    template = (
        '[{"date":"2024-02-26", "label":":1e5,\\"", "%s" : %s , "minute":"9:30"}]'
    )
    rows = [
        make_response(response_id, template % (field, literal))
        for response_id, (field, digits, _) in enumerate(cases)
        for literal in (digits, f'"{digits}"')
    ]
    bars = clean_records(
        responses.explode_records(make_df(spark, rows, "api_responses"))
    ).collect()
    actual = [
        (row.response_id, row.label, row[cases[row.response_id][0]]) for row in bars
    ]
    expected = [
        (response_id, ':1e5,"', Decimal(case[2]))
        for response_id, case in enumerate(cases)
    ]
    assert sorted(actual) == sorted(expected * 2)
