"""Tests for the rules that clean raw records into bars. The invalid values are synthetic."""

import datetime as dt
import decimal
import itertools
import random

import pytest
from pyspark.sql.functions import col

from barflow.functions.numbers import (
    NUMBER_KINDS,
    classify_number,
    to_shortest_string,
    to_number,
)
from barflow.functions.times import parse_date
from barflow.operators import cleaning
from barflow.operators.columns import union_with_tag, rename_to_stored_columns
from tests.support import to_multiset, make_bar, make_df, make_record

NULL_PRICES = dict.fromkeys(["high", "low", "open", "close", "average"])

OUTCOME_CASES = [
    ({}, "clean"),
    ({"date": "2024-02-29T00:00:00"}, "clean"),
    ({"date": "2023-02-29"}, "bad_date"),
    ({"date": "0000-01-01"}, "bad_date"),
    ({"date": "2024-02-26\n"}, "bad_date"),
    ({"date": "bad", "minute": "bad", "value": "0"}, "bad_date"),
    ({"minute": "24:00"}, "bad_minute"),
    ({"minute": "09:30:00", "value": "0"}, "bad_minute"),
    ({"minute": "０9:30"}, "bad_minute"),
    ({"value": "n/a", "ticker": None, "date": None, "label": "x" * 11}, "empty"),
    ({"value": "0e99"}, "empty"),
    ({"value": "1e-99999999"}, "clean"),
    ({"minute": None, "label": "x" * 11}, "null_key"),
    ({"ticker": "x" * 10 + " ", "high": "inf"}, "text_too_long"),
    ({"label": "\U0001d400" * 10}, "clean"),
    ({"high": "9999999.9994"}, "clean"),
    ({"high": "-9999999.9995"}, "out_of_range"),
    ({"volume": "99999999999999.95"}, "out_of_range"),
    ({"notional": "9999999999999999999.94"}, "clean"),
    ({"notional": "9999999999999999999.95"}, "out_of_range"),
    ({"low": "1E99999999999"}, "out_of_range"),
    ({"value": "0", "average": " -INF "}, "out_of_range"),
]


def parse_reference_decimal(text):
    """Parse text with Python's Decimal, allowing only space padding. Return None if invalid."""
    try:
        return None if "\t" in text else decimal.Decimal(text)
    except decimal.InvalidOperation:
        return None


def test_first_matching_rule_determines_outcome(spark):
    rows = [
        make_record(row_id, **fields)
        for row_id, (fields, _) in enumerate(OUTCOME_CASES)
    ]
    raw_df = make_df(spark, rows, "raw_bars")
    expected = {row_id: outcome for row_id, (_, outcome) in enumerate(OUTCOME_CASES)}
    assert (
        dict(cleaning.validate_records(raw_df).select("row_id", "outcome").collect())
        == expected
    )
    reasons = {
        row_id: reason
        for row_id, reason in expected.items()
        if reason not in ("clean", "empty")
    }
    assert (
        dict(cleaning.rejected_records(raw_df).select("row_id", "reason").collect())
        == reasons
    )


def test_values_are_filled_then_filtered_then_rounded(spark):
    rows = [
        make_record(minute="09:30", average="190.1235", notional="228148.25"),
        make_record(minute="09:31", value="0", **NULL_PRICES),
        make_record(
            minute="9:32",
            label=None,
            high="n/a",
            open="NaN",
            average=None,
            volume="1e2",
        ),
        make_record(minute="09:33", value=None, high="n/a", low=""),
        make_record(minute="09:34", value=None, high="0.0004"),
        make_record(minute="09:35", value=None, high="0.5005", low="-0.5005"),
    ]
    assert to_multiset(
        cleaning.clean_records(make_df(spark, rows, "raw_bars"))
    ) == to_multiset(
        [
            make_bar(minute="09:30:00", average="190.124", notional="228148.3"),
            make_bar(
                minute="09:32:00",
                label="0",
                high=0,
                open_price=0,
                average=0,
                volume=100,
            ),
            make_bar(minute="09:34:00", value=0),
            make_bar(minute="09:35:00", value=0, high="0.501", low="-0.501"),
        ]
    )


def test_rejected_records_preserve_raw_values(spark):
    row = make_record(minute="9:5", label=None, high=" 1e21 ", low="n/a")
    (rejected,) = cleaning.rejected_records(make_df(spark, [row], "raw_bars")).collect()
    assert rejected.asDict() == row | {"reason": "out_of_range"}


def test_number_parsing_matches_python_decimal_for_short_strings(spark):
    tokens = ["0", "5", "45", ".", "-", "+", "e", " ", "\t", "inf", "d"]
    texts = sorted(
        {"".join(p) for n in range(5) for p in itertools.product(tokens, repeat=n)}
    )
    raw_df = make_df(
        spark,
        [make_record(n, value="0", high=t) for n, t in enumerate(texts)],
        "raw_bars",
    )
    high = col("high")
    parsed_df = raw_df.withColumns(
        {"number": to_number(high), "kind": classify_number(high)}
    )
    for row in cleaning.validate_records(parsed_df).collect():
        text = texts[row.row_id]
        value = parse_reference_decimal(text)
        actual = (NUMBER_KINDS[row.kind], row.outcome)
        assert row.number == (None if value is None else float(value)), text
        if not value:
            assert actual == ("junk" if value is None else "zeros", "empty"), text
        elif value.is_infinite():
            assert actual == ("infinite", "out_of_range"), text
        else:
            in_range = abs(value) < 10**7
            sign = "positives" if value > 0 else "negatives"
            assert actual == (sign, "clean" if in_range else "out_of_range"), text
            if in_range:
                assert row.high == value.quantize(
                    decimal.Decimal("0.001"), "ROUND_HALF_UP"
                ), text


def test_formats_doubles_as_shortest_round_trip_strings(spark):
    rng = random.Random(1)
    numbers = [0.5005, 2.675, 2.82879384806159e17]
    for digits, exponent in itertools.product(range(1, 18), range(20)):
        numbers.append(float(f"{rng.random():.{digits}f}e{exponent}"))
    df = spark.createDataFrame([(number,) for number in numbers], "number double")
    for number, text in df.select(
        "number", to_shortest_string(col("number"))
    ).collect():
        assert decimal.Decimal(text) == decimal.Decimal(repr(number))


def test_parse_date_requires_exact_format_match(spark):
    texts = [
        "20240229",
        "20230229",
        "2024229",
        "20240229 ",
        "+020240229",
        "00000101",
        "2024-02-29",
    ]
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    parsed = [
        date for (date,) in df.select(parse_date(col("text"), "yyyyMMdd")).collect()
    ]
    assert parsed == [dt.date(2024, 2, 29)] + [None] * 6


def test_union_with_tag_aligns_columns_by_name(spark):
    first_df = spark.sql("SELECT * FROM VALUES (1, 'x'), (1, 'x') AS t(open, label)")
    second_df = spark.sql("SELECT 'V1' AS venue, 2 AS open")
    union_df = rename_to_stored_columns(
        union_with_tag({"AAA": first_df, "BBB": second_df}, "ticker")
    )
    assert union_df.columns == ["ticker", "open_price", "label", "venue"]
    assert union_df.collect() == [("AAA", 1, "x", None)] * 2 + [("BBB", 2, None, "V1")]
    with pytest.raises(ValueError, match="already has"):
        union_with_tag({"AAA": union_df}, "ticker")
