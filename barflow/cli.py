"""The command line: each job as one command that a scheduler can start."""

import argparse
import datetime as dt
import logging
import os
from collections.abc import Callable, Sequence
from zoneinfo import ZoneInfo

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, desc, explode, lit

from barflow.operators.tickers import get_distinct_tickers
from barflow.plans.backlog import load_backlog
from barflow.plans.daily_runs import (
    MAX_RETRIES,
    RETRY_DELAY_SECONDS,
    load_days,
    run_with_retries,
)
from barflow.plans.fetching import fetch_to_archive
from barflow.plans.intraday import PREVIEW_ROWS, load_intraday, open_skipped_report
from barflow.plans.legacy import import_export
from barflow.plans.maintenance import remove_duplicates, restore_open_prices
from barflow.plans.store import BarStore
from barflow.plans.warehouse_load import WarehouseStore
from barflow.queries import QUERIES, QUERIES_BY_TOPIC
from barflow.session import build_session
from barflow.sources.archive import read_archive, stream_archive
from barflow.sources.datasets import read_dataset, read_feed
from barflow.sources.price_service import QUOTA_PER_SECOND, PriceService
from barflow.sources.tables import read_table
from barflow.sources.warehouse import Warehouse
from barflow.streaming.loads import follow_responses
from barflow.streaming.runner import STREAM_BUCKETS

log = logging.getLogger(__name__)

# Secrets come from the environment, where process listings and shell histories don't show them.
TOKEN_VARIABLE = "BARFLOW_TOKEN"
JDBC_URL_VARIABLE = "BARFLOW_JDBC_URL"

Arguments = argparse.Namespace


def run(spark: SparkSession, args: Arguments) -> None:
    """Fetch today's bars, archive the answers, and merge the bars into the table."""
    token = _read_secret(TOKEN_VARIABLE)
    service = PriceService(args.service_url, token, requests_per_second=args.quota)
    warehouse = args.warehouse_table and Warehouse(
        spark, _read_secret(JDBC_URL_VARIABLE)
    )
    if args.tickers:
        watchlists = spark.range(1).select(explode(lit(args.tickers)).alias("ticker"))
    else:
        watchlists = read_dataset(spark, args.data, "watchlists")
    now = dt.datetime.now(ZoneInfo(service.exchange_zone))
    load_no = int(now.timestamp()) if args.load_no is None else args.load_no
    store = BarStore(spark, args.table, buckets=args.buckets)

    def attempt() -> None:
        tickers = get_distinct_tickers(watchlists)
        fetched = fetch_to_archive(tickers, service, args.archive, now.date(), load_no)
        with store.writing():
            load_intraday(watchlists, fetched, store)
            if warehouse:
                mirror = WarehouseStore(
                    warehouse, args.warehouse_table, layout=args.layout
                )
                mirror.load(store.staged())

    run_with_retries(attempt, MAX_RETRIES, args.retry_delay)
    skipped = (
        open_skipped_report(store).read([now.date()]).filter(col("load_no") == load_no)
    )
    for reason, tickers in skipped.groupBy("reason").count().collect():
        log.warning("Load %d skipped %d tickers: %s", load_no, tickers, reason)
    read_table(spark, args.table, PREVIEW_ROWS).show(PREVIEW_ROWS)


def replay(spark: SparkSession, args: Arguments) -> None:
    """Load archived days one by one, skipping those that are loaded and unchanged."""
    saved = read_archive(spark, args.archive)
    store = BarStore(spark, args.table)
    ledger = load_days(saved, store, args.dates, retry_delay=args.retry_delay)
    ledger.orderBy(desc("run_date")).show()


def follow(spark: SparkSession, args: Arguments) -> None:
    """Merge the responses that have been archived since the last time."""
    store = BarStore(spark, args.table, buckets=args.buckets)
    follow_responses(
        stream_archive(spark, args.archive), store, args.checkpoint, args.every
    )


def merge(spark: SparkSession, args: Arguments) -> None:
    """Merge the typed batch staged_bars into the table."""
    batch = read_dataset(spark, args.data, "staged_bars")
    BarStore(spark, args.table).load(
        batch, args.batch_id, check_limits=args.check_limits
    )


def backfill(spark: SparkSession, args: Arguments) -> None:
    """Merge the backlog raw_bars into the table."""
    load_backlog(read_feed(spark, args.data), BarStore(spark, args.table))


def import_legacy(spark: SparkSession, args: Arguments) -> None:
    """Add the bars of legacy_bars that the table lacks."""
    import_export(
        read_dataset(spark, args.data, "legacy_bars"), BarStore(spark, args.table)
    )


def dedupe(spark: SparkSession, args: Arguments) -> None:
    """Leave one row per key in the table."""
    remove_duplicates(BarStore(spark, args.table))


def repair_opens(spark: SparkSession, args: Arguments) -> None:
    """Restore the table's overwritten open prices from raw_bars."""
    restore_open_prices(BarStore(spark, args.table), read_feed(spark, args.data))


def preview(spark: SparkSession, args: Arguments) -> None:
    """Show a few rows of a table."""
    read_table(spark, args.table, args.limit).show(args.limit)


def query(spark: SparkSession, args: Arguments) -> None:
    """Run a query over a data folder, and show or save its result."""
    result = QUERIES[args.name](spark, args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show()


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("barflow").setLevel(logging.INFO)
    # Tables have to outlive the process, except for the scratch tables of a query.
    catalog = {} if args.job is query else {"spark.sql.catalogImplementation": "hive"}
    args.job(build_session(args.master, catalog | dict(args.conf)), args)


def _read_secret(variable: str) -> str:
    if not os.environ.get(variable):
        raise SystemExit(f"Set the environment variable {variable}")
    return os.environ[variable]


def _key_and_value(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _format_query_list() -> str:
    lines = []
    for topic, queries in QUERIES_BY_TOPIC.items():
        lines.append(f"\n{topic}:")
        lines.extend(
            f"  {each.__name__:27}{each.__doc__.splitlines()[0]}" for each in queries
        )
    return "\n".join(lines)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="barflow", description="Load and analyse minute bars."
    )
    parser.add_argument(
        "--master", help="Spark master; by default the one set up for Spark"
    )
    parser.add_argument(
        "--conf",
        type=_key_and_value,
        action="append",
        default=[],
        metavar="KEY=VALUE",
        help="a Spark setting; may be repeated",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    shared = {
        "--table": {"required": True, "help": "the bar table in Spark's catalog"},
        "--data": {
            "required": True,
            "help": "folder with the datasets, each as NAME.parquet",
        },
        "--archive": {"required": True, "help": "folder of archived responses"},
        "--retry-delay": {
            "type": float,
            "default": RETRY_DELAY_SECONDS,
            "metavar": "SECONDS",
        },
    }

    def command(job: Callable, *options: str, **looks) -> argparse.ArgumentParser:
        name = job.__name__.replace("_", "-")
        added = commands.add_parser(
            name, help=job.__doc__, description=job.__doc__, **looks
        )
        added.set_defaults(job=job)
        for option in options:
            added.add_argument(option, **shared[option])
        return added

    running = command(run, "--table", "--archive", "--retry-delay")
    running.add_argument(
        "--service-url", required=True, help=f"needs ${TOKEN_VARIABLE}"
    )
    listing = running.add_mutually_exclusive_group(required=True)
    listing.add_argument("--tickers", nargs="+")
    listing.add_argument("--data", help="folder with watchlists.parquet")
    running.add_argument(
        "--quota", type=float, default=QUOTA_PER_SECOND, help="requests a second"
    )
    running.add_argument(
        "--load-no", type=int, help="higher for later runs; by default Unix time"
    )
    running.add_argument(
        "--warehouse-table", help=f"also merge into this at ${JDBC_URL_VARIABLE}"
    )
    running.add_argument(
        "--layout", default="", help="clauses for new warehouse tables"
    )

    replaying = command(replay, "--table", "--archive", "--retry-delay")
    replaying.add_argument(
        "--dates", nargs="+", type=dt.date.fromisoformat, help="by default all"
    )

    following = command(follow, "--table", "--archive")
    following.add_argument(
        "--checkpoint", required=True, help="folder for the stream's progress"
    )
    following.add_argument(
        "--every", help="keep running, at an interval such as '1 minute'"
    )

    for making, default in ((running, 1), (following, STREAM_BUCKETS)):
        making.add_argument(
            "--buckets", type=int, default=default, help="per date of a new table"
        )

    merging = command(merge, "--table", "--data")
    merging.add_argument(
        "--batch-id", required=True, help="give the same id when restarting"
    )
    merging.add_argument(
        "--check-limits",
        action="store_true",
        help="refuse over-long text and malformed minutes",
    )

    command(backfill, "--table", "--data")
    command(import_legacy, "--table", "--data")
    command(dedupe, "--table")
    command(repair_opens, "--table", "--data")
    command(preview, "--table").add_argument("--limit", type=int, default=PREVIEW_ROWS)

    plain_text = argparse.RawDescriptionHelpFormatter
    querying = command(
        query, "--data", epilog=_format_query_list(), formatter_class=plain_text
    )
    querying.add_argument("name", choices=QUERIES, metavar="NAME")
    querying.add_argument("--output", help="a new folder for the result, as Parquet")
    return parser
