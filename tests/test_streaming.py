"""Tests for streaming jobs with out-of-order micro-batches, duplicates, a crash and restarts."""

import random
import re

import pyarrow.parquet as pq
import pytest

from barflow.plans.intraday import open_skipped_report
from barflow.plans.store import BarStore, create_scratch_store
from barflow.sources.datasets import DATASET_SCHEMAS, stream_dataset
from barflow.sources.dated_table import DatedTable
from barflow.sources.tables import read_table
from barflow.streaming import deliveries
from barflow.streaming.health import follow_health
from barflow.streaming.loads import follow_records, follow_responses
from barflow.streaming.views import follow_alerts, follow_board, follow_intervals
from tests.support import (
    make_arrow_table,
    assert_same_table,
    make_element,
    make_record,
    make_response,
    run_reference_sql,
    stopped_at,
)


class LandingDirectory:
    """A streaming source directory that receives files one at a time."""

    def __init__(self, spark, base_dir, dataset):
        self.files = base_dir / f"{dataset}.parquet"
        self.files.mkdir()
        self.checkpoint = str(base_dir / "progress")
        self.stream = stream_dataset(spark, str(base_dir), dataset, files_per_batch=1)

    def deliver(self, batch):
        pq.write_table(batch, self.files / f"{len(list(self.files.iterdir()))}.parquet")


@pytest.fixture
def in_instalments(spark, tmp_path, awkward_dir):
    def run_in_batches(dataset, job, target):
        rows = pq.read_table(f"{awkward_dir}/{dataset}.parquet")
        shuffled_indices = random.Random(5).sample(range(len(rows)), len(rows))
        landing = LandingDirectory(spark, tmp_path, dataset)

        def is_target(table, *args, **kwargs):
            return table.name == (
                target if isinstance(target, str) else target.bars.name
            )

        landing.deliver(rows.take(shuffled_indices[0::3]))
        job(landing.stream, target, landing.checkpoint)
        landing.deliver(rows.take(shuffled_indices[1::3]))
        with stopped_at(DatedTable, "_insert", after=True, when=is_target):
            job(landing.stream, target, landing.checkpoint)
        landing.deliver(rows.take(shuffled_indices[2::3] + shuffled_indices[0::6]))
        files = set(job(landing.stream, target, landing.checkpoint).inputFiles())

        result_df = job(landing.stream, target, landing.checkpoint)
        assert set(result_df.inputFiles()) == files
        return result_df.toArrow()

    return run_in_batches


@pytest.mark.parametrize(
    ("name", "dataset", "job"),
    [
        ("stream_five_minute_bars", "raw_bars", follow_intervals),
        ("stream_volume_alerts", "raw_bars", follow_alerts),
        ("stream_latest_bar", "raw_bars", follow_board),
        ("stream_fetch_health", "api_responses", follow_health),
    ],
)
def test_streaming_views_match_batch_results(
    in_instalments, database, awkward_dir, name, dataset, job
):
    result = in_instalments(dataset, job, f"{database}.view")
    assert_same_table(result, run_reference_sql(awkward_dir, name))


def test_records_are_stored_or_quarantined_exactly_once(
    spark, in_instalments, database, awkward_dir
):
    result = in_instalments("raw_bars", follow_records, f"{database}.records")
    assert_same_table(result, run_reference_sql(awkward_dir, "stream_clean_bars"))
    rejected = run_reference_sql(awkward_dir, "rejected_bars")
    quarantine_df = read_table(spark, f"{database}.records_rejected").select(
        rejected.column_names
    )
    assert_same_table(quarantine_df.toArrow(), rejected)


def test_late_responses_do_not_overwrite_newer_data(spark, in_instalments, awkward_dir):
    store = create_scratch_store(spark, awkward_dir)
    result = in_instalments("api_responses", follow_responses, store)
    assert_same_table(result, run_reference_sql(awkward_dir, "incremental_load"))
    skipped = open_skipped_report(store).read().toArrow()
    assert_same_table(skipped, run_reference_sql(awkward_dir, "skipped_responses"))


def test_correction_permanently_retracts_alert(spark, tmp_path, database, monkeypatch):
    monkeypatch.setattr(deliveries, "MAX_APPENDS", 1)
    landing = LandingDirectory(spark, tmp_path, "raw_bars")
    table = f"{database}.alerts"

    def ingest_and_get_alert_volumes(rows):
        landing.deliver(make_arrow_table(rows, DATASET_SCHEMAS["raw_bars"]))
        alerts_df = follow_alerts(landing.stream, table, landing.checkpoint)
        return [float(row.volume) for row in alerts_df.collect()]

    baseline = [make_record(i, minute=f"10:{i}") for i in range(5)]
    assert ingest_and_get_alert_volumes(
        [*baseline, make_record(5, 1, "5.1", minute="10:30")]
    ) == [5.1]
    assert ingest_and_get_alert_volumes([make_record(6, 3, "5", minute="10:30")]) == []

    assert read_table(spark, f"{table}_deliveries").count() == 7
    assert (
        ingest_and_get_alert_volumes([make_record(7, 2, "900", minute="10:30")]) == []
    )
    # Automatic compaction has removed the superseded record from the delivery log.
    log_rows = read_table(spark, f"{table}_deliveries").collect()
    assert sorted(row.row_id for row in log_rows) == [0, 1, 2, 3, 4, 6, 7]


@pytest.mark.parametrize(
    "job", [follow_intervals, follow_alerts, follow_board, follow_responses]
)
def test_single_ticker_batch_modifies_only_its_bucket(spark, tmp_path, database, job):
    table = f"{database}.kept"
    tickers = [f"T{i}" for i in range(12)]
    dataset = "api_responses" if job is follow_responses else "raw_bars"
    landing = LandingDirectory(spark, tmp_path, dataset)

    def ingest_and_list_files(load_no, tickers):
        volumes = {f"10:{i}": 1 if i < 6 else 10 * load_no for i in range(7)}
        if job is follow_responses:
            body = [make_element(minute, volume) for minute, volume in volumes.items()]
            rows = [make_response(body=body, ticker=ticker) for ticker in tickers]
        else:
            day_rows = [
                make_record(value=str(volume), minute=minute)
                for minute, volume in volumes.items()
            ]
            rows = [row | {"ticker": ticker} for ticker in tickers for row in day_rows]
        for row_id, row in enumerate(rows, 1000 * load_no):
            row.update(row_id=row_id, response_id=row_id, load_no=load_no)
        landing.deliver(make_arrow_table(rows, DATASET_SCHEMAS[dataset]))
        if job is follow_responses:
            job(landing.stream, BarStore(spark, table, buckets=4), landing.checkpoint)
        else:
            job(landing.stream, table, landing.checkpoint, buckets=4)
        table_names = [table] if job is follow_board else [table, f"{table}_deliveries"]
        return {
            file
            for name in table_names
            for file in read_table(spark, name).inputFiles()
        }

    def get_bucket_ids(files):
        return {re.search(r"ticker_bucket=(\d+)", file)[1] for file in files}

    files_before = ingest_and_list_files(1, tickers)
    files_after = ingest_and_list_files(2, tickers[:1])
    assert (
        len(get_bucket_ids(files_before)),
        len(get_bucket_ids(files_before ^ files_after)),
    ) == (4, 1)
