"""Fetch one day of bars per ticker on the executors, within the price service's rate limit."""

import datetime as dt
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass, field
from urllib.parse import quote, quote_plus, urlencode
from zoneinfo import ZoneInfo

import pyarrow as pa
from pyspark.sql import DataFrame

from barflow.session import register_pickle_by_value

register_pickle_by_value(__name__)

QUOTA_PER_SECOND = 5
FETCH_RESULT_DDL = "ticker string, fetched_at timestamp_ntz, status int, body string"

_FETCH_RESULT_ARROW_SCHEMA = pa.schema(
    {
        "ticker": pa.string(),
        "fetched_at": pa.timestamp("us"),
        "status": pa.int32(),
        "body": pa.string(),
    }
)
_RESPONSES_PER_BATCH = 128
_TIMEOUT_SECONDS = 30
_NOT_FOUND = 404


@dataclass(frozen=True)
class Request:
    """One GET request. ``context`` holds the other columns of the ticker's input row."""

    ticker: str
    url: str
    headers: Mapping[str, str]
    params: Mapping[str, str] = field(repr=False)
    context: Mapping[str, object] = field(repr=False)


# Returns the HTTP status and the body. An exception counts as a transport error.
Transport = Callable[[Request], tuple[int, str | None]]


def http_transport(request: Request) -> tuple[int, str | None]:
    """Send an HTTP request and return the response status and body."""
    url = f"{request.url}?{urlencode(request.params)}"
    try:
        http_request = urllib.request.Request(url, headers=dict(request.headers))
        with urllib.request.urlopen(http_request, timeout=_TIMEOUT_SECONDS) as response:
            return response.status, response.read().decode(errors="replace")
    except urllib.error.HTTPError as error:
        # Redact the token, since error pages often echo the request URL.
        body = error.read().decode(errors="replace")
        token = request.params["token"]
        for token_variant in {token, quote_plus(token)} - {""}:
            body = body.replace(token_variant, "***")
        return error.code, body


def replay_transport(request: Request) -> tuple[int, str | None]:
    """Return the status and body from the ``recorded`` struct column, without a network call."""
    recorded = request.context["recorded"]
    if recorded is None:
        return _NOT_FOUND, None
    if recorded["status"] is None:
        raise ConnectionError(
            f"The recorded request for {request.ticker} got no answer"
        )
    return recorded["status"], recorded["body"]


@dataclass(frozen=True)
class PriceService:
    """Client for the price service. ``requests_per_second=None`` disables rate limiting."""

    base_url: str
    token: str = field(repr=False)
    transport: Transport = http_transport
    requests_per_second: float | None = QUOTA_PER_SECOND
    exchange_zone: str = "America/New_York"

    def __post_init__(self):
        if self.requests_per_second is not None and self.requests_per_second <= 0:
            raise ValueError(
                "requests_per_second must be positive, or None for no quota"
            )

    def fetch(self, tickers: DataFrame, max_workers: int | None = None) -> DataFrame:
        """Request each row's ``ticker`` once and return ``ticker, fetched_at, status, body``.

        Transport errors produce a null status and body. Requests are not retried. The result is
        lazy and every action resends the requests, so write it to storage before using it.
        """
        sc = tickers.sparkSession.sparkContext
        speculation_enabled = (
            sc.getConf().get("spark.speculation", "false").lower() == "true"
        )
        if speculation_enabled and self.requests_per_second is not None:
            raise ValueError(
                "Turn spark.speculation off: duplicate tasks would break the quota"
            )
        num_workers, delay_seconds = self.pacing(max_workers or sc.defaultParallelism)
        return tickers.repartition(num_workers).mapInArrow(
            lambda batches: self._answer_all(batches, delay_seconds), FETCH_RESULT_DDL
        )

    def pacing(self, max_workers: int) -> tuple[int, float]:
        """Return the number of fetch tasks and each task's delay in seconds before every request.

        Each task gets an integer share of the requests allowed per second, so the rate limit holds
        in every one-second window even if all tasks send simultaneously.
        """
        rate_limit = self.requests_per_second
        if rate_limit is None:
            return max_workers, 0.0
        if rate_limit < 1:
            return 1, 1 / rate_limit
        num_workers = min(max_workers, int(rate_limit))
        return num_workers, 1 / (rate_limit // num_workers)

    def _answer_all(
        self, batches: Iterator[pa.RecordBatch], delay_seconds: float
    ) -> Iterator[pa.RecordBatch]:
        # Delay the first request too, so that a retried task doesn't start with a burst.
        last_sent = time.monotonic()
        for batch in batches:
            for start in range(0, batch.num_rows, _RESPONSES_PER_BATCH):
                responses = []
                for row in batch.slice(start, _RESPONSES_PER_BATCH).to_pylist():
                    time.sleep(max(0.0, last_sent + delay_seconds - time.monotonic()))
                    fetched_at = dt.datetime.now(ZoneInfo(self.exchange_zone)).replace(
                        tzinfo=None
                    )
                    last_sent = time.monotonic()
                    responses.append(self._answer(row) | {"fetched_at": fetched_at})
                yield pa.RecordBatch.from_pylist(responses, _FETCH_RESULT_ARROW_SCHEMA)

    def _answer(self, row: dict) -> dict:
        ticker = row.pop("ticker")
        request = Request(
            ticker=ticker,
            url=f"{self.base_url.rstrip('/')}/intraday_prices/{quote(ticker, safe='')}",
            headers={"Accept": "application/json"},
            params={"range": "1d", "token": self.token},
            context=row,
        )
        try:
            status, body = self.transport(request)
        except Exception:
            # Discard the error message on purpose: it may contain the URL, including the token.
            status, body = None, None
        return {"ticker": ticker, "status": status, "body": body}
