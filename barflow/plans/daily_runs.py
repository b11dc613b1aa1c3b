"""Load one day per run, with retries and a ledger that tracks each run's progress.

A run is identified by its date and by the count and checksum of that date's responses.
Late-arriving responses therefore produce a new run, and the day is reloaded.

Each run writes two ledger entries. ``staged`` holds its counts and is written before the target is
modified, because inserts can't be told from updates afterwards. ``merged`` marks the run complete.
A restarted run reads the ledger and resumes where it left off.
"""

import datetime as dt
import hashlib
import json
import logging
import time
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_xor, col, from_json, inline, lit, xxhash64

from barflow.operators.cleaning import clean_records, get_latest_bars
from barflow.operators.dates import Dates, collect_distinct_dates, is_in_dates
from barflow.operators.joins import anti_join
from barflow.operators.responses import explode_records
from barflow.plans.intraday import extract_bars, open_skipped_report
from barflow.plans.store import BarStore, upsert_current, create_scratch_store
from barflow.schema import KEY_COLUMNS, RESPONSE_ORDER, to_ddl
from barflow.session import run_together, rebalance_after_filter
from barflow.sources import tables
from barflow.sources.datasets import read_dataset

log = logging.getLogger(__name__)

MAX_RETRIES = 3
RETRY_DELAY_SECONDS = 60.0

# A response body holds up to a day of bars, so a few thousand take seconds to parse.
_RESPONSES_PER_TASK = 4000

_COUNT_COLUMNS = ["skipped", "staged", "inserted", "table_rows"]
_LEDGER_SCHEMA = {
    "run_date": "date",
    "responses": "bigint",
    "checksum": "bigint",
    "step": "string",
    **dict.fromkeys(_COUNT_COLUMNS, "bigint"),
    # The dates of the staged bars.
    "dates": "array<date>",
    # Row counts for the dates this run had to scan, keyed by a digest of each date's file names.
    "counted": "map<string,bigint>",
}

# Called with the run date once the batch is staged. Raising aborts the run before the merge.
QualityGate = Callable[[dt.date], None]


class _Run(NamedTuple):
    run_date: dt.date
    responses: int = 0
    checksum: int = 0


def load_day(
    api_responses: DataFrame,
    store: BarStore,
    run_date: dt.date,
    gate: QualityGate | None = None,
) -> None:
    """Load the responses for one run date, unless the ledger shows the same set is already loaded."""
    (run,) = _plan_runs(api_responses, [run_date])
    _execute_run(api_responses, store, run, gate)


def load_days(
    api_responses: DataFrame,
    store: BarStore,
    run_dates: Dates | None = None,
    gate: QualityGate | None = None,
    retry_delay: float = RETRY_DELAY_SECONDS,
) -> DataFrame:
    """Load each run date (all by default) in order, as in :func:`load_day`, and return the ledger."""
    _ensure_ledger_table(store)
    completed = {
        _run_from_entry(entry)
        for entry in _read_ledger_entries(store).filter("step = 'merged'").collect()
    }
    for run in _plan_runs(api_responses, run_dates):
        if run not in completed:
            run_with_retries(
                partial(_execute_run, api_responses, store, run, gate),
                MAX_RETRIES,
                retry_delay,
            )
    return read_ledger(store)


def run_with_retries(
    action: Callable[[], None], max_retries: int, retry_delay: float
) -> None:
    """Run an action, retrying up to ``max_retries`` times. Raise the last error if all attempts fail."""
    for attempt in range(1, max_retries + 1):
        try:
            return action()
        except Exception as exc:
            log.warning(
                "Attempt %d failed, trying again in %g s: %s", attempt, retry_delay, exc
            )
            time.sleep(retry_delay)
    return action()


def read_ledger(store: BarStore) -> DataFrame:
    """Return one row per run. ``table_rows`` is null until the run completes."""
    runs = (
        _read_ledger_entries(store)
        .groupBy(*_Run._fields)
        .agg(*(F.max(name).alias(name) for name in _COUNT_COLUMNS))
    )
    updated = (col("staged") - col("inserted")).alias("updated")
    return runs.select(
        "run_date", "responses", "skipped", "staged", "inserted", updated, "table_rows"
    )


def daily_runs_with_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every run date and return the ledger, failing the first run after staging to test recovery."""
    failed_dates = []

    def fail_once(run_date: dt.date) -> None:
        if not failed_dates:
            failed_dates.append(run_date)
            raise RuntimeError(
                f"Restart drill: the run of {run_date} was stopped after staging"
            )

    api_responses = read_dataset(spark, data_dir, "api_responses")
    return load_days(
        api_responses,
        create_scratch_store(spark, data_dir),
        gate=fail_once,
        retry_delay=0,
    )


def _plan_runs(api_responses: DataFrame, run_dates: Dates | None) -> list[_Run]:
    """Return the runs needed to load the saved responses, in date order."""
    selected = (
        api_responses
        if run_dates is None
        else api_responses.filter(is_in_dates(run_dates, "run_date"))
    )
    requests_by_date = (
        selected.select("run_date", "response_id").distinct().groupBy("run_date")
    )
    run_stats = requests_by_date.agg(
        F.count("*"), bit_xor(xxhash64("response_id"))
    ).collect()
    runs = {date: _Run(date) for date in run_dates or ()} | {
        row[0]: _Run(*row) for row in run_stats
    }
    return sorted(runs.values())


def _execute_run(
    api_responses: DataFrame, store: BarStore, run: _Run, gate: QualityGate | None
) -> None:
    with store.writing():
        _ensure_ledger_table(store)
        # Safe to collect: the ledger has only two small entries per run.
        ledger = _read_ledger_entries(store).collect()
        completed_steps = {
            entry.step for entry in ledger if _run_from_entry(entry) == run
        }
        if "merged" in completed_steps:
            log.info("The run of %s is complete already", run.run_date)
            return

        _stage_run(api_responses, store, run, ledger)
        staged = store.staged()
        counts_by_date = dict(staged.groupBy("date").count().collect())
        if "staged" not in completed_steps:
            _append_ledger_entry(
                store,
                run,
                "staged",
                **_compute_batch_counts(store, run.run_date, counts_by_date),
            )
        if gate:
            gate(run.run_date)
        upsert_current(store.bars, staged, counts_by_date.keys())
        _append_ledger_entry(
            store,
            run,
            "merged",
            dates=list(counts_by_date),
            **_compute_table_counts(store, ledger),
        )


def _stage_run(
    api_responses: DataFrame, store: BarStore, run: _Run, ledger: list[Row]
) -> None:
    """Stage a run's bars, unless they are already staged.

    A day loaded out of order must not overwrite corrections from later run dates. Where those runs
    contain the same bars, the latest record is staged.
    """
    batch_id = (
        f"run of {run.run_date} with {run.responses} responses, checksum {run.checksum}"
    )
    later_runs = [
        entry for entry in ledger if entry.run_date > run.run_date and entry.dates
    ]

    def stage_latest_bars(bars: DataFrame) -> None:
        dates = collect_distinct_dates(bars) if later_runs else set()
        if overlapping_run_dates := {
            entry.run_date for entry in later_runs if dates.intersection(entry.dates)
        }:
            records = explode_records(
                _select_responses(api_responses, overlapping_run_dates)
            )
            later_bars = get_latest_bars(clean_records(records), RESPONSE_ORDER)
            combined = bars.unionByName(later_bars.join(bars, KEY_COLUMNS, "left_semi"))
            bars = get_latest_bars(combined, RESPONSE_ORDER)
        store.stage(bars, batch_id)

    if store.staged_batch() != batch_id:
        extract_bars(
            _select_responses(api_responses, [run.run_date]),
            store,
            stage_latest_bars,
            [run.run_date],
        )


def _select_responses(api_responses: DataFrame, run_dates: Dates) -> DataFrame:
    """Filter by run date and rebalance across all cores, since a day's responses are stored together."""
    return rebalance_after_filter(
        api_responses.filter(is_in_dates(run_dates, "run_date")), _RESPONSES_PER_TASK
    )


def _compute_batch_counts(
    store: BarStore, run_date: dt.date, counts_by_date: dict[dt.date, int]
) -> dict[str, int]:
    staged_count = sum(counts_by_date.values())
    dates = counts_by_date.keys()

    def count_new_keys() -> int:
        if not store.bars.holds_any(dates):
            return staged_count
        return anti_join(store.staged(), store.bars.read(dates), KEY_COLUMNS).count()

    skipped_count, inserted_count = run_together(
        store.spark,
        lambda: open_skipped_report(store).read([run_date]).count(),
        count_new_keys,
    )
    return {
        "skipped": skipped_count,
        "staged": staged_count,
        "inserted": inserted_count,
    }


def _compute_table_counts(store: BarStore, ledger: list[Row]) -> dict:
    """Count the target's rows, scanning only the dates whose files no earlier run has counted."""
    cached_counts = {
        digest: count
        for entry in ledger
        for digest, count in (entry.counted or {}).items()
    }
    digests = {
        date: hashlib.blake2b(
            repr((date, file_names)).encode(), digest_size=16
        ).hexdigest()
        for date, file_names in store.bars.files_by_date().items()
    }
    changed_dates = [
        date for date, digest in digests.items() if digest not in cached_counts
    ]
    counts_by_date = dict(
        store.bars.read(changed_dates).groupBy("date").count().collect()
    )
    new_counts = {digests[date]: counts_by_date.get(date, 0) for date in changed_dates}
    return {
        "counted": new_counts,
        "table_rows": sum(map((cached_counts | new_counts).get, digests.values())),
    }


def _run_from_entry(entry: Row) -> _Run:
    return _Run(*(entry[name] for name in _Run._fields))


def _ensure_ledger_table(store: BarStore) -> None:
    tables.create_table(store.spark, store.side_table("runs"), _LEDGER_SCHEMA)


def _read_ledger_entries(store: BarStore) -> DataFrame:
    return tables.read_table(store.spark, store.side_table("runs"))


def _append_ledger_entry(
    store: BarStore, run: _Run, step: str, **metrics: object
) -> None:
    entry_json = json.dumps({**run._asdict(), "step": step, **metrics}, default=str)
    entry = from_json(lit(entry_json), to_ddl(_LEDGER_SCHEMA), {"mode": "FAILFAST"})
    entry_df = store.spark.range(1, numPartitions=1).select(inline(array(entry)))
    tables.write_table(entry_df, store.side_table("runs"), "append")
