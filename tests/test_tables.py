"""Tests for catalog tables: write modes, file layout and crash-safe rewrites."""

import datetime as dt
from contextlib import ExitStack
from functools import partial
from unittest import mock
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import raise_error

from barflow import scratch
from barflow.paths import APPEND_OPTIONS, appending
from barflow.plans.layout import preview_table
from barflow.plans.store import upsert_current
from barflow.schema import BAR_SCHEMA, KEY_COLUMNS
from barflow.session import setting
from barflow.sources import tables
from barflow.sources.datasets import read_dataset
from barflow.sources.dated_table import DatedTable
from tests.support import (
    DAY,
    NEXT_DAY,
    to_multiset,
    make_bar,
    clock,
    make_df,
    stopped_at,
    write_datasets,
)

OLD = [
    make_bar(value=1),
    make_bar(date=NEXT_DAY, value=2),
    make_bar(date=None, value=3),
]
NEW = [make_bar(value=4)]

# Hadoop stages a committed task's output here until the job commits.
COMMITTED_TASK_DIR = "_temporary/0/task_202402260000_0001_m_000000"


@pytest.fixture
def dated(spark, database):
    table = DatedTable(spark, f"{database}.dated").open()
    table.append(make_df(spark, OLD))
    return table


@pytest.mark.parametrize(
    ("mode", "expected"), [("replace", NEW), ("append", OLD + NEW), ("truncate", NEW)]
)
def test_write_modes_match_columns_by_name(spark, database, mode, expected):
    name = f"{database}.select"
    tables.write_table(make_df(spark, OLD), name, mode)
    tables.create_table(spark, name, {"other": "int"})
    tables.write_table(make_df(spark, NEW).select(*reversed(BAR_SCHEMA)), name, mode)
    assert to_multiset(tables.read_table(spark, name)) == to_multiset(expected)
    assert (tables.read_table(spark, name).columns == list(BAR_SCHEMA)) == (
        mode != "replace"
    )


def test_rejected_writes_leave_table_unchanged(spark, database):
    name = f"{database}.bars"
    tables.write_table(make_df(spark, OLD), name, "fail")
    with pytest.raises(tables.TableExistsError):
        tables.write_table(make_df(spark, NEW), name, "fail")
    with pytest.raises(ValueError, match="Unknown write mode"):
        tables.write_table(make_df(spark, NEW), name, "upsert")
    with pytest.raises(ValueError, match="has the columns"):
        tables.write_table(make_df(spark, NEW).drop("low"), name, "truncate")
    assert to_multiset(tables.read_table(spark, name)) == to_multiset(OLD)


@pytest.mark.parametrize("mode", ["replace", "truncate"])
def test_overwrite_stages_new_rows_before_deleting_old_rows(spark, database, mode):
    name = f"{database}.bars"
    tables.write_table(make_df(spark, OLD), name)
    failing_df = make_df(spark, NEW).withColumn(
        "label", raise_error("broken row").cast("string")
    )
    with pytest.raises(Exception, match="broken row"):
        tables.write_table(failing_df, name, mode)
    assert to_multiset(tables.read_table(spark, name)) == to_multiset(OLD)
    tables.write_table(tables.read_table(spark, name).filter("high > 1"), name, mode)
    assert to_multiset(tables.read_table(spark, name)) == to_multiset(OLD[1:])


def test_failed_swap_preserves_staged_rows_and_reports_path(spark, database):
    name = f"{database}.bars"
    tables.write_table(make_df(spark, OLD), name)
    with mock.patch.object(tables, "_append", side_effect=OSError), pytest.raises(
        OSError
    ) as exc_info:
        tables.write_table(tables.read_table(spark, name), name, "truncate")
    assert to_multiset(
        spark.read.parquet(exc_info.value.__notes__[0].split()[-1])
    ) == to_multiset(OLD)


def test_appends_restore_session_config(spark, dated):
    (key,) = APPEND_OPTIONS
    assert spark.conf.get(key, None) is None
    first_append = appending(spark)
    second_append = appending(spark)
    with ExitStack() as stack:
        with first_append:
            stack.enter_context(second_append)
        assert spark.conf.get(key) == APPEND_OPTIONS[key]
    assert spark.conf.get(key, None) is None


def test_bucketed_table_supports_read_and_delete_by_bucket_or_date(spark, database):
    rows = [
        make_bar(ticker, date)
        for ticker in ("AAA", "BBB", "CCC", None)
        for date in (DAY, None)
    ]
    DatedTable(spark, f"{database}.split", new_buckets=64).open().append(
        make_df(spark, rows[:-1])
    )
    table = DatedTable(spark, f"{database}.split")
    table.append_unseen(make_df(spark, rows), KEY_COLUMNS, [DAY, None])
    assert (table.buckets, len(table.parts()), table.dates()) == (64, 8, {DAY, None})
    first_row_partitions = table.parts_of(make_df(spark, rows[:1]))
    assert to_multiset(table.read([*first_row_partitions, None])) == to_multiset(
        rows[:1] + rows[1::2]
    )
    table.rewrite(make_df(spark, rows[1:2]), may_empty=[*first_row_partitions, None])
    assert to_multiset(table.read()) == to_multiset(rows[1:2] + rows[2::2])


def test_table_properties_accept_special_characters(spark, dated):
    tables.set_property(spark, dated.name, "note", "it's {1} \\ `x`")
    assert tables.get_property(spark, dated.name, "note") == "it's {1} \\ `x`"
    assert tables.get_property(spark, dated.name, "unset") == ""


@pytest.mark.parametrize(
    ("limit", "expected"), [(None, 30), (0, 0), (20, 20), (99, 30)]
)
def test_preview_limit(spark, tmp_path, limit, expected):
    rows = [make_bar(minute=clock(i // 2)) for i in range(30)]
    preview_df = preview_table(
        spark, write_datasets(tmp_path, {"minute_bars": rows}), limit
    )
    assert preview_df.dtypes == list(BAR_SCHEMA.items())
    assert to_multiset(preview_df).total() == expected
    assert to_multiset(preview_df) <= to_multiset(rows)


def test_data_dir_may_contain_glob_characters(spark, tmp_path):
    folder = tmp_path / "data [v1]"
    folder.mkdir()
    data_dir = write_datasets(folder, {"minute_bars": OLD})
    assert to_multiset(read_dataset(spark, data_dir, "minute_bars")) == to_multiset(OLD)


def test_files_hold_sorted_ranges_with_duplicates_split_across_files(spark, store):
    rows = [
        make_bar(minute=clock(i * 37 % 1440 if i % 2 else 600)) for i in range(1000)
    ]
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        store.bars.append(make_df(spark, rows).repartition(8))
    files = [
        pq.ParquetFile(urlparse(file).path) for file in store.bars.read().inputFiles()
    ]
    minutes_per_file = sorted(file.read()["minute"].to_pylist() for file in files)
    assert all(
        minutes == sorted(minutes) and len(minutes) < 400
        for minutes in minutes_per_file
    )
    ranges = sorted((minutes[0], minutes[-1]) for minutes in minutes_per_file)
    assert all(earlier[1] <= later[0] for earlier, later in zip(ranges, ranges[1:]))


def test_rewrite_modifies_only_affected_date_partitions(spark, dated):
    unaffected_files = {
        file for file in dated.read().inputFiles() if str(NEXT_DAY) in file
    }
    dated.rewrite(make_df(spark, NEW), may_empty=[DAY, None])
    assert to_multiset(dated.read()) == to_multiset([*NEW, OLD[1]])
    assert dated.dates() == {DAY, NEXT_DAY}
    assert unaffected_files and unaffected_files < set(dated.read().inputFiles())


def test_rewrite_failing_during_computation_leaves_table_unchanged(spark, dated):
    with pytest.raises(Exception, match="broken row"):
        dated.rewrite(
            dated.read().withColumn("label", raise_error("broken row").cast("string"))
        )
    assert to_multiset(dated.open().read()) == to_multiset(OLD)
    dated.rewrite(make_df(spark, NEW))
    assert to_multiset(dated.read()) == to_multiset(NEW + OLD[1:])


def test_open_recovers_partition_lost_in_interrupted_overwrite(spark, dated):
    with stopped_at(DatedTable, "_insert"):
        dated.rewrite(
            dated.read([DAY]).unionByName(make_df(spark, NEW)), may_empty=[None]
        )
    spark.sql(f"ALTER TABLE {dated.name} DROP PARTITION (date = '{DAY}')")
    assert to_multiset(DatedTable(spark, dated.name).open().read()) == to_multiset(
        OLD[:2] + NEW
    )


def write_orphaned_files(spark, table, subdir, df):
    """Simulate the orphaned files left by an application killed while writing ``df``."""
    location = tables.describe_table(spark, table)["location"]
    df.write.parquet(f"{location}/{subdir}")


@pytest.mark.parametrize("folder", ["", f"{COMMITTED_TASK_DIR}/"])
@pytest.mark.parametrize("stored", [[], OLD[:1]])
@pytest.mark.parametrize(
    "write", [upsert_current, partial(DatedTable.append_unseen, identity=KEY_COLUMNS)]
)
def test_orphaned_files_do_not_duplicate_rows(spark, store, folder, stored, write):
    store.bars.append(make_df(spark, stored))
    orphaned_df = make_df(spark, OLD[1:2]).drop("date")
    write_orphaned_files(
        spark, store.bars.name, f"{folder}date={NEXT_DAY}", orphaned_df
    )
    write(store.bars.open(), make_df(spark, OLD[:2]))
    assert to_multiset(store.bars.read()) == to_multiset(OLD[:2])


def test_orphaned_files_are_excluded_from_unpartitioned_table(spark, store):
    write_orphaned_files(spark, store.staging, COMMITTED_TASK_DIR, make_df(spark, OLD))
    tables.append_unseen(make_df(spark, OLD), store.staging)
    assert to_multiset(tables.read_table(spark, store.staging)) == to_multiset(OLD)


def test_rewrite_supports_edge_case_dates(spark, store):
    dates = [dt.date.min, dt.date(1582, 10, 10), dt.date.max]
    for value in (1, 2):
        rows = [make_bar(date=date, value=value) for date in dates]
        upsert_current(
            store.bars, make_df(spark, [*rows, make_bar(f"T{value}", dates[1])])
        )
    assert to_multiset(store.bars.read()) == to_multiset(
        [*rows, make_bar("T1", dates[1]), make_bar("T2", dates[1])]
    )


def test_unrelated_table_is_not_treated_as_pending_rewrite(spark, dated):
    tables.write_table(make_df(spark, NEW), f"{dated.name}_pending")
    with pytest.raises(ValueError, match="is taken"):
        dated.open()
    assert to_multiset(dated.read()) == to_multiset(OLD)


def test_rewriting_externally_created_table_requires_partitioning_and_opt_in(
    spark, database
):
    unpartitioned = DatedTable(spark, f"{database}.flat")
    partitioned = DatedTable(spark, f"{database}.foreign")
    make_df(spark, OLD).write.saveAsTable(unpartitioned.name)
    make_df(spark, OLD).write.partitionBy("date").saveAsTable(partitioned.name)
    with pytest.raises(ValueError, match="must be partitioned"):
        unpartitioned.open().rewrite(make_df(spark, NEW))
    with pytest.raises(ValueError, match="Allow it with") as exc_info:
        partitioned.open().rewrite(make_df(spark, NEW))
    spark.sql(str(exc_info.value).split("Allow it with: ")[1])
    partitioned.rewrite(make_df(spark, NEW))
    assert to_multiset(partitioned.read()) == to_multiset(NEW + OLD[1:])


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_shared_dir(master):
    session = mock.Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(session)
    session.conf.get.return_value = "hdfs:///shared"
    assert scratch.get_shared_dir(session) == "hdfs:///shared"
