"""Tests for the CLI commands, using the test Spark session and a stubbed price service."""

import json
from functools import partial

import pytest

from barflow import cli
from barflow.sources.price_service import PriceService
from barflow.sources.tables import read_table
from tests.support import (
    to_multiset,
    make_bar,
    make_element,
    make_record,
    write_datasets,
)

SERVICE_ARGS = "--service-url https://prices.example"


@pytest.fixture(autouse=True)
def offline(spark, monkeypatch):
    body = json.dumps([make_element(value=4)])

    def stub_transport(request):
        return (200, body) if request.ticker == "AAA" else (404, None)

    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)
    monkeypatch.setattr(
        cli, "PriceService", partial(PriceService, transport=stub_transport)
    )
    # Dummy token for testing.
    monkeypatch.setenv(cli.TOKEN_VARIABLE, "made-up-token")


def barflow(command):
    cli.main(command.split())


def test_run_command_requires_token(monkeypatch):
    monkeypatch.delenv(cli.TOKEN_VARIABLE)
    with pytest.raises(SystemExit, match=cli.TOKEN_VARIABLE):
        barflow(f"run --table bars --archive saved --tickers AAA {SERVICE_ARGS}")


def test_table_commands_operate_on_same_table(spark, database, tmp_path):
    datasets = {
        "staged_bars": [make_bar(), make_bar(), make_bar(None)],
        "raw_bars": [make_record(1, open="2"), make_record(2, ticker="FED")],
        "legacy_bars": [
            {"ticker": "OLD", "date": "20240226", "minute": "9:30", "low": 1.0}
        ],
    }
    table_option = f"--table {database}.bars"
    options = f"{table_option} --data {write_datasets(tmp_path, datasets)}"
    for command in (
        f"merge {options} --batch-id 1",
        f"dedupe {table_option}",
        f"repair-opens {options}",
    ):
        barflow(command)
    assert to_multiset(read_table(spark, f"{database}.bars")) == to_multiset(
        [make_bar(open_price=2)]
    )
    for command in (
        f"backfill {options}",
        f"import-legacy {options}",
        f"preview {table_option}",
    ):
        barflow(command)
    stored_rows = read_table(spark, f"{database}.bars").collect()
    assert sorted(row.ticker for row in stored_rows) == ["AAA", "FED", "OLD"]


def test_query_writes_result_and_fails_if_output_exists(spark, tmp_path):
    data_dir = write_datasets(
        tmp_path, {"minute_bars": [make_bar(), make_bar(minute="09:31:00")]}
    )
    command = f"query daily_bars --data {data_dir} --output {tmp_path}/result"
    barflow(command)
    assert spark.read.parquet(f"{tmp_path}/result").select("bars").collect() == [(2,)]
    with pytest.raises(Exception, match="already exists"):
        barflow(command)
