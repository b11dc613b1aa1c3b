"""Tests for table repairs, daily summary refreshes and bar revision history."""

import pytest

from barflow.analytics.rollups import aggregate_daily_bars
from barflow.plans.history import build_bar_versions
from barflow.plans.maintenance import remove_duplicates, restore_open_prices
from barflow.plans.summary import open_summary, refresh_summary
from barflow.sources.datasets import read_dataset
from barflow.sources.dated_table import DatedTable
from barflow.sources.tables import read_table
from tests.support import (
    NEXT_DAY,
    assert_same_table,
    to_multiset,
    make_bar,
    make_df,
    make_record,
    run_reference_sql,
    stopped_at,
)


@pytest.mark.parametrize("method", ["rewrite", "_insert", "_alter_parts"])
def test_interrupted_deduplication_recovers_without_data_loss(spark, store, method):
    expected_bars = [make_bar(value=1, volume=9), make_bar(date=NEXT_DAY)]
    invalid_key_bars = [
        make_bar(date=None),
        make_bar(date=None),
        make_bar(minute="9:30"),
    ]
    store.bars.append(
        make_df(
            spark,
            [
                *expected_bars,
                *invalid_key_bars,
                make_bar(value=5),
                make_bar(value=7, volume=None),
            ],
        )
    )
    with stopped_at(DatedTable, method):
        remove_duplicates(store)
    assert (
        to_multiset(remove_duplicates(store))
        == to_multiset(store.bars.read())
        == to_multiset(expected_bars)
    )
    assert to_multiset(read_table(spark, store.side_table("keyless"))) == to_multiset(
        invalid_key_bars
    )

    files_before = set(store.bars.read().inputFiles())
    assert [row.copies for row in remove_duplicates(store).collect()] == [1, 1]
    assert set(store.bars.read().inputFiles()) == files_before


def test_repaired_open_prices_are_stored(spark, store):
    unaffected_bars = [
        make_bar("REVISED", value=2),
        make_bar("SOUND", open_price=3),
        make_bar(date=NEXT_DAY),
    ]
    store.bars.append(make_df(spark, [make_bar(), *unaffected_bars]))
    rows = [
        make_record(n, ticker=t, open="1.5")
        for n, t in enumerate(["AAA", "REVISED", "SOUND"])
    ]
    for expected_repairs in (1, 0):
        result = restore_open_prices(store, make_df(spark, rows, "raw_bars"))
        assert result.filter("repaired").count() == expected_repairs
        assert (
            to_multiset(result)
            == to_multiset(store.bars.read())
            == to_multiset([make_bar(open_price=1.5), *unaffected_bars])
        )


def test_summary_refresh_recomputes_only_affected_ticker_days(spark, database, store):
    store.bars.append(make_df(spark, [make_bar(value=9), make_bar("BBB")]))
    summary = open_summary(spark, f"{database}.daily")
    # Seed BBB with a sentinel value that a recomputation would overwrite.
    summary.append(
        aggregate_daily_bars(
            make_df(spark, [make_bar(value=9), make_bar("BBB", value=77)])
        )
    )
    store.load(
        make_df(spark, [make_bar(value=2), make_bar("CCC", NEXT_DAY)]), "tuesday"
    )
    for _ in range(2):
        refresh_summary(summary, store)
        highs_df = summary.read().select("ticker", "high")
        assert sorted(highs_df.collect()) == [("AAA", 2), ("BBB", 77), ("CCC", 1)]


@pytest.mark.parametrize("loads_per_span", [1, 4, 16])
def test_revision_history_is_independent_of_load_batching(
    spark, awkward_dir, loads_per_span
):
    versions_df = build_bar_versions(
        read_dataset(spark, awkward_dir, "raw_bars"), loads_per_span
    )
    assert_same_table(
        versions_df.toArrow(), run_reference_sql(awkward_dir, "bar_revision_history")
    )
