"""Tests for batch loads: quarantined records, failure recovery and idempotency."""

import datetime as dt
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from barflow.operators.limits import ColumnLimitError
from barflow.plans import daily_runs, intraday
from barflow.plans.backlog import load_backlog, load_backlog_strict
from barflow.plans.legacy import import_export
from barflow.plans.store import BarStore
from barflow.sources import tables
from barflow.sources.dated_table import DatedTable
from tests.support import (
    DAY,
    NEXT_DAY,
    to_multiset,
    make_bar,
    make_element,
    make_df,
    make_record,
    make_response,
    stopped_at,
)

QUIET_DAY = dt.date(2024, 2, 28)

STORED_BARS = [
    make_bar("AAA"),
    make_bar("AAA", value=2),
    make_bar("BBB"),
    make_bar(None),
    make_bar("OLD", dt.date(2020, 1, 2)),
]
BATCH_BARS = [
    make_bar("AAA", value=5),
    make_bar("BBB", value=6),
    make_bar("BBB", value=6),
    make_bar(None),
    make_bar(date=None),
]
EXPECTED_MERGED_BARS = [BATCH_BARS[0], BATCH_BARS[0], *STORED_BARS[2:], *BATCH_BARS[3:]]

RESPONSES = [
    make_response(
        1,
        [make_element(value=3), make_element("09:31", 4), make_element("25:00")],
        load_no=2,
    ),
    make_response(2, [make_element(value=9)], load_no=1),
    make_response(3, [make_element(value=0)], load_no=3),
    make_response(4, [make_element(value=9)], ticker="BBB", status=500),
    make_response(
        5,
        [make_element("09:31", 7), make_element(date=NEXT_DAY)],
        load_no=4,
        run_date=NEXT_DAY,
    ),
    make_response(6, "[]", run_date=QUIET_DAY),
]
EXPECTED_LOADED_BARS = [
    *[make_bar(value=3)] * 2,
    *STORED_BARS[2:],
    make_bar(minute="09:31:00", value=7),
    make_bar(date=NEXT_DAY),
]
EXPECTED_LEDGER = [
    (DAY, 4, 1, 2, 1, 1, 6),
    (NEXT_DAY, 1, 0, 2, 1, 1, 7),
    (QUIET_DAY, 1, 1, 0, 0, 0, 7),
]


@pytest.fixture
def store(spark, store):
    store.bars.append(make_df(spark, STORED_BARS))
    return store


@pytest.fixture
def saved(spark):
    return make_df(spark, RESPONSES + RESPONSES[:4], "api_responses")


def is_target(table, *args, **kwargs):
    return table.name.endswith(".bars")


MERGE_FAILURE_POINTS = {
    "after_filling_staging": lambda: stopped_at(tables, "write_table", after=True),
    "before_merging": lambda: stopped_at(DatedTable, "rewrite"),
    "before_overwriting": lambda: stopped_at(DatedTable, "_insert", when=is_target),
    "after_overwriting": lambda: stopped_at(
        DatedTable, "_insert", after=True, when=is_target
    ),
    "after_merging": lambda: stopped_at(DatedTable, "rewrite", after=True),
}


@pytest.mark.parametrize("stop", MERGE_FAILURE_POINTS)
def test_interrupted_merge_recovers_without_duplicating_rows(spark, store, stop):
    with MERGE_FAILURE_POINTS[stop]():
        store.load(make_df(spark, BATCH_BARS), "monday")
    restarted_store = BarStore(spark, store.bars.name)
    restarted_store.load(make_df(spark, BATCH_BARS), "monday")
    assert to_multiset(restarted_store.bars.read()) == to_multiset(EXPECTED_MERGED_BARS)
    assert to_multiset(restarted_store.staged()) == to_multiset(BATCH_BARS)
    assert to_multiset(tables.read_table(spark, store.conflicts)) == to_multiset(
        BATCH_BARS[1:3]
    )


def test_partially_staged_batch_is_not_merged(spark, store):
    store.stage(make_df(spark, BATCH_BARS))
    with MERGE_FAILURE_POINTS["after_filling_staging"]():
        store.stage(make_df(spark, BATCH_BARS[:1]))
    with pytest.raises(RuntimeError, match="no complete batch"):
        store.merge_staged()


def test_intraday_load_is_idempotent_and_reports_failures_once(spark, store, saved):
    watchlists_df = make_df(
        spark, [{"list_id": 1, "ticker": t} for t in ("AAA", "BBB")], "watchlists"
    )
    unlisted_df = make_df(
        spark, [make_response(9, [make_element()], ticker="aaa")], "api_responses"
    )
    for _ in range(2):
        preview_df = intraday.load_intraday(
            watchlists_df, saved.union(unlisted_df), store
        )
        assert (
            to_multiset(preview_df)
            == to_multiset(store.bars.read())
            == to_multiset(EXPECTED_LOADED_BARS)
        )
        skipped_df = (
            intraday.open_skipped_report(store).read().select("response_id", "reason")
        )
        assert sorted(skipped_df.collect()) == [(4, "http_error"), (6, "empty")]
        rejected_df = (
            intraday.open_element_quarantine(store)
            .read()
            .select("position", "minute", "reason")
        )
        assert rejected_df.collect() == [(2, "25:00", "bad_minute")]


def test_table_is_unchanged_when_all_requests_fail(spark, store, saved):
    watchlists_df = make_df(spark, [{"list_id": 1, "ticker": "BBB"}], "watchlists")
    files_before = set(store.bars.read().inputFiles())
    intraday.load_intraday(watchlists_df, saved, store)
    assert set(store.bars.read().inputFiles()) == files_before


@pytest.mark.parametrize(
    "stop", ["after_filling_staging", "after_overwriting", "after_merging"]
)
def test_daily_runs_preserve_ledger_counts_after_interruption(store, saved, stop):
    with MERGE_FAILURE_POINTS[stop]():
        daily_runs.load_day(saved, store, DAY)
    assert sorted(daily_runs.load_days(saved, store).collect()) == EXPECTED_LEDGER
    assert to_multiset(store.bars.read()) == to_multiset(EXPECTED_LOADED_BARS)
    assert store.staged().isEmpty()
    with mock.patch.object(BarStore, "stage") as mock_stage:
        assert sorted(daily_runs.load_days(saved, store).collect()) == EXPECTED_LEDGER
    mock_stage.assert_not_called()


def test_daily_run_fails_after_three_retries(store, saved):
    failing_check = mock.Mock(side_effect=RuntimeError("still down"))
    with pytest.raises(RuntimeError, match="still down"):
        daily_runs.load_days(saved, store, gate=failing_check, retry_delay=0)
    assert failing_check.call_args_list == [mock.call(DAY)] * 4
    assert daily_runs.read_ledger(store).collect() == [(*EXPECTED_LEDGER[0][:-1], None)]
    assert to_multiset(store.bars.read()) == to_multiset(STORED_BARS)


def test_interrupted_backfill_can_be_rerun(spark, store):
    rows = [
        make_record(1, 2, "3"),
        make_record(2, 1, "9"),
        make_record(3, 3, "0"),
        *[make_record(4, 4, "inf")] * 2,
    ]
    raw_df = make_df(spark, rows, "raw_bars")
    unaffected_files = {
        file for file in store.bars.read().inputFiles() if "2020-01-02" in file
    }
    with MERGE_FAILURE_POINTS["before_overwriting"]():
        load_backlog(raw_df, store)
    load_backlog(raw_df, store)
    assert to_multiset(store.bars.read()) == to_multiset(
        [make_bar(value=3)] * 2 + STORED_BARS[2:]
    )
    assert unaffected_files and unaffected_files < set(store.bars.read().inputFiles())
    quarantine_df = tables.read_table(spark, store.side_table("rejected_records"))
    assert quarantine_df.select("row_id", "high", "reason").collect() == [
        (4, "inf", "out_of_range")
    ]


def test_strict_backfill_rejects_entire_load_with_invalid_record(spark, database):
    rows = [
        make_record(1, 1, "3"),
        make_record(2, 1, "junk"),
        make_record(3, 2, "9"),
        make_record(4, 2, date="never"),
    ]
    table_names = f"{database}.strict", f"{database}.refused"
    for _ in range(2):
        loaded_df = load_backlog_strict(
            make_df(spark, rows + rows, "raw_bars"), *table_names
        )
        assert loaded_df.select("high", "load_no").collect() == [(3, 1)]
        assert tables.read_table(spark, table_names[1]).collect() == [
            (2, "bad_date", 1)
        ]


def test_legacy_import_is_idempotent(spark, store):
    key = {"date": "20240226", "minute": "9:30"}
    rows = [
        key | {"ticker": ticker, "high": 2.675}
        for ticker in ("AAA", "NEW", "NEW", None)
    ]
    for _ in range(2):
        import_export(make_df(spark, rows, "legacy_bars"), store)
        assert to_multiset(store.bars.read()) == to_multiset(
            [*STORED_BARS, make_bar("NEW", value=0, label="0", high=2.675)]
        )
        quarantine_df = tables.read_table(spark, store.side_table("rejected_imports"))
        assert quarantine_df.select("date", "reason").collect() == [
            ("20240226", "null_key")
        ]


def test_merge_requires_batch_id(spark, store):
    with pytest.raises(ValueError, match="needs an id"):
        store.load(make_df(spark, BATCH_BARS), "")
    assert to_multiset(store.bars.read()) == to_multiset(STORED_BARS)


def test_column_limits_reject_entire_batch_only_when_enabled(spark, store):
    valid_bars = [
        make_bar("é" * 10, label=None),
        make_bar("NEW", minute="23:59:59"),
        make_bar("NEW", minute=None),
    ]
    invalid_bars = [
        make_bar("ELEVEN LONG", label=" " * 11),
        make_bar(minute="24:00:00"),
        make_bar(minute="9:30:00"),
    ]
    with pytest.raises(ColumnLimitError) as exc_info:
        store.load(
            make_df(spark, valid_bars + invalid_bars), "first", check_limits=True
        )
    assert exc_info.value.breaches == {
        "long_tickers": 1,
        "long_labels": 1,
        "bad_minutes": 2,
    }
    assert not store.staged_batch()
    store.load(make_df(spark, valid_bars), "second", check_limits=True)
    store.load(make_df(spark, invalid_bars), "third")
    assert to_multiset(store.bars.read()) == to_multiset(
        STORED_BARS + valid_bars + invalid_bars
    )


def test_day_is_reprocessed_for_late_arriving_responses(spark, store, saved):
    daily_runs.load_days(saved, store, [DAY, NEXT_DAY])
    late_response = make_response(
        7, [make_element(value=8), make_element("10:00")], load_no=5
    )
    late_df = make_df(spark, [late_response], "api_responses")
    ledger_df = daily_runs.load_days(saved.union(late_df), store, [DAY, NEXT_DAY])
    # The 09:31 bar retains the correction from the next day's run.
    assert to_multiset(store.bars.read()) == to_multiset(
        [make_bar(value=8)] * 2
        + EXPECTED_LOADED_BARS[2:]
        + [make_bar(minute="10:00:00")]
    )
    assert sorted(ledger_df.collect()) == [
        EXPECTED_LEDGER[0],
        (DAY, 5, 1, 3, 1, 2, 8),
        EXPECTED_LEDGER[1],
    ]


def test_daily_run_counts_rows_without_scanning_unaffected_partitions(
    spark, store, saved
):
    daily_runs.load_day(saved, store, QUIET_DAY)
    (unaffected_file,) = (
        file for file in store.bars.read().inputFiles() if "2020-01-02" in file
    )
    # Deliberately corrupt the file so that any attempt to read it fails.
    Path(urlparse(unaffected_file).path).write_bytes(b"not a Parquet file")
    store.bars.append(
        make_df(spark, [make_bar(date=None), make_bar(date=dt.date(2021, 1, 4))])
    )
    daily_runs.load_day(saved, store, DAY)
    assert sorted(
        row.table_rows for row in daily_runs.read_ledger(store).collect()
    ) == [5, 8]


def test_older_strict_load_does_not_overwrite_newer_rows(spark, database):
    table_names = f"{database}.strict", f"{database}.refused"
    first_batch = [make_record(1, 9, "9"), make_record(2, 1, "1", ticker="BBB")]
    second_batch = [
        make_record(3, 2, "2", ticker=ticker) for ticker in ("AAA", "BBB", "CCC")
    ]
    for rows in (first_batch, second_batch):
        loaded_df = load_backlog_strict(make_df(spark, rows, "raw_bars"), *table_names)
    actual = sorted(loaded_df.select("ticker", "high", "load_no").collect())
    assert actual == [("AAA", 9, 9), ("BBB", 2, 2), ("CCC", 2, 2)]


def test_legacy_import_recovers_from_partial_write_without_data_loss(spark, store):
    key = {"ticker": "NEW", "date": "20240226", "minute": "9:30"}
    legacy_df = make_df(
        spark, [key | {"high": 1.0}, key | {"high": 2.0}], "legacy_bars"
    )
    imported_bars = [make_bar("NEW", value=0, label="0", high=high) for high in (1, 2)]
    with MERGE_FAILURE_POINTS["before_overwriting"]():
        import_export(legacy_df, store)
    store.bars.append(make_df(spark, imported_bars[:1]))
    import_export(legacy_df, store)
    assert to_multiset(store.bars.read()) == to_multiset(STORED_BARS + imported_bars)
