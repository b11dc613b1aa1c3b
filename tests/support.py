"""Test data builders and assertion helpers."""

import datetime as dt
import json
from collections import Counter
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from barflow.equivalents import load_equivalent_sql
from barflow.schema import BAR_SCHEMA, MEASURE_COLUMNS, RECORD_MEASURE_COLUMNS, to_ddl
from barflow.sources.datasets import DATASET_SCHEMAS

DAY = dt.date(2024, 2, 26)
NEXT_DAY = dt.date(2024, 2, 27)
EVENING = dt.datetime(2024, 2, 26, 18, 0)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(10,3)": pa.decimal128(10, 3),
    "decimal(15,1)": pa.decimal128(15, 1),
    "decimal(20,1)": pa.decimal128(20, 1),
}


def clock(minutes):
    return f"{minutes // 60:02}:{minutes % 60:02}:00"


def make_bar(
    ticker="AAA", date=DAY, minute="09:30:00", value=1, label="bar", **measures
):
    """Build a stored bar row whose measures default to ``value``."""
    measure_values = dict.fromkeys(MEASURE_COLUMNS, value) | measures
    decimal_values = {
        name: None if n is None else Decimal(str(n))
        for name, n in measure_values.items()
    }
    return {
        "ticker": ticker,
        "date": date,
        "minute": minute,
        "label": label,
        **decimal_values,
    }


def make_record(row_id=1, load_no=1, value="1", **fields):
    """Build a raw record whose measures default to ``value``."""
    return {
        "row_id": row_id,
        "load_no": load_no,
        "received_at": EVENING,
        "ticker": "AAA",
        "date": DAY.isoformat(),
        "minute": "09:30",
        "label": "bar",
        **dict.fromkeys(RECORD_MEASURE_COLUMNS, value),
        **fields,
    }


def make_element(minute="09:30", value=1, date=DAY, **fields):
    """Build a record in the price API's response format."""
    measures = dict.fromkeys([*RECORD_MEASURE_COLUMNS[:-1], "numberOfTrades"], value)
    return {"date": str(date), "minute": minute, "label": "bar", **measures, **fields}


def make_response(response_id=1, body=None, **fields):
    """Build a stored API response, serializing ``body`` to JSON if it is a list."""
    return {
        "response_id": response_id,
        "load_no": 1,
        "account_id": 1,
        "ticker": "AAA",
        "run_date": DAY,
        "fetched_at": EVENING,
        "status": 200,
        "body": json.dumps(body) if isinstance(body, list) else body,
        **fields,
    }


def make_arrow_table(rows, schema):
    types = {name: _ARROW_TYPES[sql_type] for name, sql_type in schema.items()}
    return pa.Table.from_pylist(list(rows), pa.schema(types))


def make_df(spark, rows, dataset="minute_bars"):
    schema = DATASET_SCHEMAS[dataset]
    return spark.createDataFrame(make_arrow_table(rows, schema), to_ddl(schema))


def write_datasets(data_dir, rows_by_name):
    for name, schema in DATASET_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(rows_by_name.get(name, []), schema),
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def run_sql(data_dir, sql):
    """Run a DuckDB query over the datasets in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in DATASET_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def run_reference_sql(data_dir, name):
    return run_sql(data_dir, load_equivalent_sql(name))


def assert_same_table(actual, expected):
    """Assert equal columns, types and rows, ignoring row order and floating-point rounding."""
    assert actual.column_names == expected.column_names, actual.column_names
    assert actual.schema.types == expected.schema.types, actual.schema
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    float_cols = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]
    exact_cols = [name for name in actual.column_names if name not in float_cols]
    sort_keys = [(name, "ascending") for name in exact_cols + float_cols]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for actual_row, expected_row in zip(
        actual.select(exact_cols).to_pylist(), expected.select(exact_cols).to_pylist()
    ):
        assert actual_row == expected_row, (actual_row, expected_row)
    for name in float_cols:
        assert (
            actual[name].is_null().equals(expected[name].is_null())
        ), f"nulls in {name}"
        np.testing.assert_allclose(
            actual[name], expected[name], rtol=1e-9, atol=1e-11, err_msg=name
        )


def to_multiset(rows, columns=BAR_SCHEMA):
    """Convert a list of rows or a DataFrame to a multiset of tuples."""
    rows = rows if isinstance(rows, list) else rows.collect()
    return Counter(tuple(row[name] for name in columns) for row in rows)


def get_physical_plan(df):
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def get_final_plan(df):
    """Execute the query and return its final physical plan after adaptive query execution."""
    df.collect()
    return get_physical_plan(df)


@contextmanager
def stopped_at(target, method_name, *, after=False, when=lambda *args, **kwargs: True):
    """Inject a failure just before or after a method call and expect the block to raise it."""
    original = getattr(target, method_name)

    def inject_failure(*args, **kwargs):
        if not when(*args, **kwargs):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with mock.patch.object(target, method_name, inject_failure):
        with pytest.raises(Exception, match="stopped by the test"):
            yield
