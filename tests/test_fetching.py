"""Tests for API requests, rate limiting and the response archive. No network access is used."""

import io
import json
import urllib.error
from functools import partial
from unittest import mock

import pytest
from pyspark.sql.functions import explode, lit

from barflow.plans import fetching
from barflow.plans.fetching import fetch_and_materialize, fetch_to_archive
from barflow.quality.fetches import find_requests_over_quota
from barflow.schema import RESPONSE_SCHEMA
from barflow.sources.archive import add_to_archive, read_archive
from barflow.sources.price_service import PriceService, Request, http_transport
from tests.support import DAY, NEXT_DAY, to_multiset, make_df, make_response, stopped_at

# Dummy URL and token for testing.
URL = "https://prices.example/v1/"
TOKEN = "made up/token"


def tickers(spark, symbols):
    return spark.range(1).select(explode(lit(symbols)).alias("ticker"))


def test_request_includes_ticker_range_and_token(spark):
    def echo_transport(request):
        return 200, json.dumps([request.url, request.params, request.headers])

    (response,) = fetch_and_materialize(
        tickers(spark, ["A/B "]), PriceService(URL, TOKEN, echo_transport)
    ).collect()
    assert json.loads(response.body) == [
        "https://prices.example/v1/intraday_prices/A%2FB%20",
        {"range": "1d", "token": TOKEN},
        {"Accept": "application/json"},
    ]


def test_failures_are_archived_and_not_refetched(spark, tmp_path):
    call_log_path = tmp_path / "calls"
    archive_path = str(tmp_path / "archive")

    def failing_transport(request):
        with call_log_path.open("a") as log:
            log.write(f"{request.ticker}\n")
        if request.ticker == "DOWN":
            raise OSError(f"no route to {request.url} with {request.params}")
        return (429, "slow down") if request.ticker == "BUSY" else (200, "[{}]")

    service = PriceService(URL, TOKEN, failing_transport, requests_per_second=None)
    fetch_to_archive(
        tickers(spark, ["DOWN", "BUSY"]), service, archive_path, DAY, load_no=7
    )
    responses_df = fetch_to_archive(
        tickers(spark, ["DOWN", "BUSY", "FINE"]), service, archive_path, DAY, 7
    )
    assert sorted(responses_df.select("ticker", "status", "body").collect()) == [
        ("BUSY", 429, "slow down"),
        ("DOWN", None, None),
        ("FINE", 200, "[{}]"),
    ]
    assert TOKEN not in f"{responses_df.collect()} {service}"
    assert sorted(call_log_path.read_text().split()) == ["BUSY", "DOWN", "FINE"]


def test_interrupted_fetch_resumes_after_last_archived_chunk(spark, tmp_path):
    call_log_path = tmp_path / "calls"
    archive_path = str(tmp_path / "archive")

    def logging_transport(request):
        with call_log_path.open("a") as log:
            log.write(f"{request.ticker}\n")
        return 200, "[]"

    symbols = [f"T{i}" for i in range(10)]
    service = PriceService(URL, TOKEN, logging_transport, requests_per_second=500)
    fetch = partial(
        fetch_to_archive, tickers(spark, symbols), service, archive_path, DAY, load_no=1
    )
    with stopped_at(fetching, "add_to_archive", after=True):
        fetch(chunk_seconds=0.01)
    assert 0 < read_archive(spark, archive_path).count() < len(symbols)
    assert fetch().count() == len(symbols)
    assert sorted(call_log_path.read_text().split()) == symbols


def test_rate_limit_is_enforced_across_workers(spark, tmp_path):
    service = PriceService(
        URL, TOKEN, lambda request: (200, "[]"), requests_per_second=9
    )
    tickers_df = tickers(spark, [f"T{i}" for i in range(24)])
    responses_df = fetch_to_archive(
        tickers_df, service, str(tmp_path / "archive"), DAY, load_no=1
    )
    assert responses_df.count() == 24
    assert find_requests_over_quota(responses_df, quota=9).isEmpty()


@pytest.mark.parametrize(
    ("quota", "cores", "expected"),
    [
        (5, 1000, (5, 1)),
        (5, 1, (1, 0.2)),
        (5, 2, (2, 0.5)),
        (0.5, 8, (1, 2)),
        (None, 8, (8, 0)),
    ],
)
def test_pacing(quota, cores, expected):
    assert PriceService(URL, TOKEN, requests_per_second=quota).pacing(cores) == expected


def test_http_transport_returns_responses_and_redacts_token():
    request = Request(
        "AAA", f"{URL}AAA", {"Accept": "application/json"}, {"token": TOKEN}, {}
    )
    with mock.patch("urllib.request.urlopen") as urlopen:
        urlopen.return_value.__enter__.return_value = mock.Mock(
            status=200, read=lambda: b"[{}]"
        )
        assert http_transport(request) == (200, "[{}]")
        sent_request = urlopen.call_args.args[0]
        assert sent_request.full_url == f"{URL}AAA?token=made+up%2Ftoken"
        assert (sent_request.get_method(), sent_request.get_header("Accept")) == (
            "GET",
            "application/json",
        )

        error_body = io.BytesIO(f"Denied: {sent_request.full_url}".encode())
        urlopen.side_effect = urllib.error.HTTPError(
            sent_request.full_url, 403, "Forbidden", {}, error_body
        )
        assert http_transport(request) == (403, f"Denied: {URL}AAA?token=***")
    assert TOKEN not in repr(request)


def test_archive_appends_only_new_responses(spark, tmp_path):
    rows = [
        make_response(1, None),
        make_response(2, ""),
        make_response(3, "null", run_date=NEXT_DAY, status=None),
    ]
    archive_path = tmp_path / "archive"
    for batch in (rows[:1], rows + rows, rows):
        add_to_archive(make_df(spark, batch, "api_responses"), str(archive_path))
    assert to_multiset(
        read_archive(spark, str(archive_path)), RESPONSE_SCHEMA
    ) == to_multiset(rows, RESPONSE_SCHEMA)
    assert to_multiset(
        read_archive(spark, str(archive_path), [NEXT_DAY]), RESPONSE_SCHEMA
    ) == to_multiset(rows[2:], RESPONSE_SCHEMA)
    partitions = {file.parent.name for file in archive_path.rglob("*.json")}
    assert partitions == {f"run_date={DAY}", f"run_date={NEXT_DAY}"}
