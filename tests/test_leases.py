"""Tests for single-writer leases. Two instances for the same table simulate two processes."""

import os
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest

from barflow.plans.backlog import load_backlog
from barflow.plans.legacy import import_export
from barflow.plans.maintenance import remove_duplicates
from barflow.plans.store import BarStore
from barflow.sources.dated_table import DatedTable
from barflow.sources.lease import LEASE_SECONDS, Lease, TableBusyError
from tests.support import to_multiset, make_bar, make_df, make_record


def test_concurrent_writer_is_rejected_without_side_effects(spark, store):
    concurrent_store = BarStore(spark, store.bars.name.upper())
    original_publish = DatedTable._publish_pending
    write_attempts = [
        concurrent_store.open,
        lambda: concurrent_store.load(make_df(spark, [make_bar("BBB")]), "second"),
        lambda: load_backlog(
            make_df(spark, [make_record()], "raw_bars"), concurrent_store
        ),
        lambda: import_export(make_df(spark, [], "legacy_bars"), concurrent_store),
        lambda: remove_duplicates(concurrent_store),
    ]

    def publish_after_write_attempts(table):
        for attempt in write_attempts:
            with pytest.raises(TableBusyError, match="is being written by"):
                attempt()
        assert store.bars.read().isEmpty() and store.staged_batch() == "first"
        original_publish(table)

    with mock.patch.object(
        DatedTable, "_publish_pending", publish_after_write_attempts
    ):
        store.load(make_df(spark, [make_bar("AAA")]), "first")
    write_attempts[1]()
    assert to_multiset(store.bars.read()) == to_multiset(
        [make_bar("AAA"), make_bar("BBB")]
    )


def test_lease_can_be_acquired_after_expiry(spark, database, store):
    location = urlparse(spark.catalog.getDatabase(database).locationUri).path
    lease_file = Path(location, "_leases", "bars", "killed-application")
    lease_file.parent.mkdir(parents=True)
    lease_file.touch()
    with pytest.raises(TableBusyError, match="killed-application"), store.writing():
        pass
    os.utime(lease_file, (time.time() - LEASE_SECONDS - 1,) * 2)
    with store.writing():
        assert len(list(lease_file.parent.glob("[!.]*"))) == 2
    assert list(lease_file.parent.iterdir()) == [lease_file]


def test_active_writer_renews_lease_while_another_waits(spark, database):
    first_lease, second_lease = (
        Lease(spark, f"{database}.bars", seconds=3) for _ in range(2)
    )

    def acquire_second_lease():
        with second_lease.held(wait=60):
            return time.monotonic()

    with ThreadPoolExecutor() as pool:
        with first_lease.held():
            future = pool.submit(acquire_second_lease)
            time.sleep(4)
            first_lease.confirm()
            released_at = time.monotonic()
        assert future.result() > released_at


def test_write_fails_after_lease_expires(spark, store):
    bars_df = make_df(spark, [make_bar()])
    with store.writing(), mock.patch(
        "time.time", return_value=time.time() + LEASE_SECONDS
    ):
        with pytest.raises(TableBusyError, match="ran out"):
            store.bars.append(bars_df)
    assert store.bars.read().isEmpty()
