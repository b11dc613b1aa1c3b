"""Tests for audits and reports on small inputs with hand-computed expected results."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from barflow.analytics.corporate import adjust_for_splits, resolve_current_tickers
from barflow.analytics.rollups import rank_movers, resample, aggregate_daily_bars
from barflow.operators.merge import plan_changes
from barflow.plans.history import build_bar_versions, get_bars_as_of
from barflow.plans.maintenance import repair_open_prices
from barflow.quality.fetches import find_outages
from barflow.quality.lists import audit_watchlists
from barflow.quality.overwrites import find_stale_arrivals, find_zeroed_measures
from barflow.quality.stored import (
    find_gaps,
    find_overwritten_opens,
    find_spikes,
    overwritten_open_days,
)
from tests.support import (
    DAY,
    EVENING,
    NEXT_DAY,
    make_bar,
    clock,
    make_element,
    make_df,
    make_record,
    make_response,
)

LATER = EVENING + dt.timedelta(microseconds=1)


def assert_rows(df, columns, expected):
    assert Counter(map(tuple, df.select(*columns.split()).collect())) == Counter(
        expected
    )


def day(offset):
    return DAY + dt.timedelta(days=offset)


def make_corporate_action(action_id, ticker, date, **fields):
    kind = "rename" if "new_ticker" in fields else "split"
    return {
        "action_id": action_id,
        "kind": kind,
        "ticker": ticker,
        "effective_date": date,
        **fields,
    }


def test_overwritten_opens_are_reported_regardless_of_bar_count(spark):
    def make_open_at_low_bars(ticker, count):
        return [make_bar(ticker, minute=clock(600 + i), high=2) for i in range(count)]

    rows = [
        row
        for count in (1, 6, 7, 19, 20)
        for row in make_open_at_low_bars(f"N{count}", count)
    ]
    rows += [
        *make_open_at_low_bars("SOUND", 30),
        make_bar("SOUND", high=2, open_price=1.001),
    ]
    rows.append(make_bar("NO_HIGH", high=None))
    # Flat bars and bars with a missing open are not evidence for or against an overwrite.
    rows += [make_bar("FLAT"), make_bar("N1"), make_bar("N6", high=2, open_price=0)]
    assert_rows(
        find_overwritten_opens(make_df(spark, rows)),
        "ticker bars evidence",
        [
            ("NO_HIGH", 1, "weak"),
            ("N1", 1, "weak"),
            ("N6", 6, "weak"),
            ("N7", 7, "fair"),
            ("N19", 19, "fair"),
            ("N20", 20, "strong"),
        ],
    )


def test_overwritten_open_report_includes_all_repaired_days(spark, sample_dir):
    repaired_df = (
        repair_open_prices(spark, sample_dir)
        .filter("repaired")
        .select("ticker", "date")
    )
    reported_df = overwritten_open_days(spark, sample_dir).select("ticker", "date")
    assert set() < set(repaired_df.collect()) <= set(reported_df.collect())


def test_arrival_is_stale_only_if_received_last_with_older_load_and_different_values(
    spark,
):
    rows = [
        make_record(1, 5, "5", ticker=ticker)
        for ticker in ("LATE", "SAME", "TIED", "EMPTY", "NEWER")
    ]
    rows += [
        make_record(2, 3, "3", ticker="LATE", received_at=LATER),
        make_record(3, 3, "5.0001", ticker="SAME", received_at=LATER),
        make_record(4, 3, "3", ticker="TIED"),
        make_record(5, 3, "0", ticker="EMPTY", received_at=LATER),
        make_record(6, 7, "7", ticker="NEWER", received_at=LATER),
    ]
    stale_df = find_stale_arrivals(make_df(spark, rows, "raw_bars"))
    assert_rows(
        stale_df,
        "ticker current_load stale_load stale_received_at",
        [("LATE", 5, 3, LATER)],
    )


def test_zeroed_measure_is_reported_with_last_known_value(spark):
    rows = [
        make_record(1, 1, high="4", low="2", volume="10", average=None),
        make_record(2, 2, high="5", low=None, volume=None, average=None),
        make_record(3, 3, high="n/a", low="3", volume="0.04", average=None),
        make_record(4, 4, value="0"),
    ]
    zeroed_df = find_zeroed_measures(make_df(spark, rows + rows, "raw_bars"))
    assert_rows(
        zeroed_df, "measure last_value load_no", [("high", 5, 2), ("volume", 10, 1)]
    )


def test_watchlist_audit_reports_problems_and_suggestions(spark):
    tickers = ["AAA", "AAA", None, "  ", " aaa", "OLD", "old", "SOON", "GONE"]
    entries = [{"list_id": 1, "ticker": ticker} for ticker in tickers] + [
        {"list_id": 2, "ticker": "AAA"}
    ]
    bars = [make_bar("AAA", NEXT_DAY), make_bar("OLD"), make_bar("SOON")]
    actions = [make_corporate_action(1, "OLD", NEXT_DAY, new_ticker="NEW")]
    actions.append(make_corporate_action(2, "SOON", day(2), new_ticker="LATER"))
    audit_df = audit_watchlists(
        make_df(spark, entries, "watchlists"),
        make_df(spark, bars),
        make_df(spark, actions, "corporate_actions"),
    )
    assert_rows(
        audit_df,
        "list_id ticker problem suggestion",
        [
            (1, "AAA", "repeated", None),
            (1, None, "blank", None),
            (1, "  ", "blank", None),
            (1, " aaa", "misspelled", "AAA"),
            (1, "OLD", "renamed", "NEW"),
            (1, "old", "misspelled", "OLD"),
            (1, "old", "renamed", "NEW"),
            (1, "GONE", "unknown", None),
        ],
    )


def test_change_feed_classifies_each_merge_action(spark):
    target = [
        make_bar(ticker, high=None)
        for ticker in ("SAME", "NULLED", "TWICE", "FOUGHT", None)
    ]
    target.append(make_bar("TWICE", high=None, volume=2))
    source = [
        make_bar(ticker, high=None)
        for ticker in ("SAME", "FOUGHT", "FOUGHT", "NEW", "NEW", None)
    ]
    source += [make_bar("NULLED", label=None), make_bar("TWICE", high=None)]
    assert_rows(
        plan_changes(make_df(spark, target), make_df(spark, source)),
        "ticker target_rows action changed_columns",
        [
            ("SAME", 1, "unchanged", None),
            ("NULLED", 1, "update", "label,high"),
            ("TWICE", 2, "update", "volume"),
            *[("FOUGHT", 1, "conflict", None), ("NEW", 0, "insert", None)] * 2,
            (None, 0, "insert", None),
        ],
    )


def test_as_of_timestamp_is_inclusive(spark):
    rows = [
        make_record(1, 2, "2", ticker=ticker)
        for ticker in ("REVISED", "REPEATED", "OUTDATED", "BACK")
    ]
    updates = [
        ("REVISED", 3, "3"),
        ("REPEATED", 3, "2"),
        ("OUTDATED", 1, "1"),
        ("UNSEEN", 1, "1"),
    ]
    updates += [("BACK", 3, "3"), ("BACK", 4, "2")]
    rows += [
        make_record(9, load, value, ticker=ticker, received_at=LATER)
        for ticker, load, value in updates
    ]
    assert_rows(
        get_bars_as_of(make_df(spark, rows, "raw_bars"), EVENING),
        "ticker high load_no revised_later",
        [
            (ticker, 2, 2, ticker == "REVISED")
            for ticker in ("REVISED", "REPEATED", "OUTDATED", "BACK")
        ],
    )


def test_reverted_value_creates_new_version(spark):
    deliveries = [
        (1, 1, "5"),
        (2, 3, "9"),
        (3, 3, "5"),
        (4, 4, "6"),
        (5, 6, "0"),
        (6, 8, "5"),
    ]
    versions_df = build_bar_versions(
        make_df(spark, [make_record(*args) for args in deliveries], "raw_bars")
    )
    expected = [(1, 5, 1, 4, 2), (2, 6, 4, 8, 1), (3, 5, 8, None, 1)]
    assert_rows(versions_df, "version high from_load to_load loads", expected)


def test_gap_requires_at_least_fifteen_missing_session_minutes(spark):
    session = {"date": DAY, "open_minute": 570, "close_minute": 640}
    calendar_df = make_df(spark, [session], "trading_days")
    rows = [make_bar(minute=clock(minute)) for minute in (569, 585, 600, 600, 616, 640)]
    rows += [
        make_bar(minute="10:30"),
        make_bar(date=NEXT_DAY),
        make_bar("EARLY", minute=clock(569)),
    ]
    assert_rows(
        find_gaps(make_df(spark, rows), calendar_df),
        "ticker first_minute last_minute missing_minutes",
        [
            ("AAA", "09:30:00", "09:44:00", 15),
            ("AAA", "10:01:00", "10:15:00", 15),
            ("AAA", "10:17:00", "10:39:00", 23),
        ],
    )


def test_outage_spans_days_without_requests_and_ends_on_first_success(spark):
    valid_body, empty_body = [make_element()], "[]"
    responses = [
        (0, empty_body),
        (0, empty_body),
        (3, empty_body),
        (4, empty_body),
        (4, valid_body),
        (5, empty_body),
    ]
    rows = [
        make_response(n, body, run_date=day(offset))
        for n, (offset, body) in enumerate(responses)
    ]
    rows += [rows[0], make_response(9, valid_body, ticker="FINE")]
    assert_rows(
        find_outages(make_df(spark, rows, "api_responses")),
        "ticker first_date last_date failed_days requests ongoing",
        [("AAA", day(0), day(3), 2, 3, False), ("AAA", day(5), day(5), 1, 1, True)],
    )


def test_movers_rank_by_open_to_close_change_and_break_ties_by_ticker(spark):
    prices = {
        "A": (3, 4),
        "B": (6, 8),
        "C": (9, 12),
        "D": (3, 1),
        "FLAT": (5, 5),
        "NONE": (0, 5),
    }
    rows = [
        make_bar(ticker, open_price=first, close_price=last)
        for ticker, (first, last) in prices.items()
    ]
    rows += [
        make_bar("D", minute="09:00:00", value=0),
        make_bar("D", minute="16:00:00", value=-1),
    ]
    assert_rows(
        rank_movers(make_df(spark, rows), per_side=2),
        "side place ticker price_change",
        [
            ("gainer", 1, "A", Decimal("0.333333")),
            ("gainer", 2, "B", Decimal("0.333333")),
            ("loser", 1, "D", Decimal("-0.666667")),
        ],
    )


def test_rollups_deduplicate_by_key_and_ignore_non_positive_prices(spark):
    rows = [
        make_bar(minute="09:34:00", value=4, volume=10, notional=40),
        make_bar(minute="09:34:00", value=99, volume=9),
        make_bar(minute="09:35:00", value=2, volume=30, notional=60),
        make_bar(minute="09:39:00", value=0, volume=5),
        make_bar(minute="9:40", value=99),
    ]
    columns = "open_price high low close_price volume bars"
    bars_df = make_df(spark, rows)
    assert_rows(
        aggregate_daily_bars(bars_df), f"{columns} vwap", [(4, 4, 2, 2, 45, 3, 2.5)]
    )
    expected_intervals = [
        ("09:30:00", 4, 4, 4, 4, 10, 1),
        ("09:35:00", 2, 2, 2, 2, 35, 2),
    ]
    assert_rows(resample(bars_df, [5]), f"start_minute {columns}", expected_intervals)


def test_spike_requires_over_ten_percent_deviation_and_enough_neighbours(spark):
    closes = {
        "AT": [10, 10, 11, 10, 10],
        "OVER": [10, 10, 11.001, 10, 10],
        "FEW": [10, 10, 99, 10],
    }
    rows = [
        make_bar(t, DAY, clock(i), close_price=c)
        for t in closes
        for i, c in enumerate(closes[t])
    ]
    spikes_df = find_spikes(make_df(spark, rows))
    assert_rows(
        spikes_df,
        "ticker minute neighbour_median neighbours",
        [("OVER", "00:02:00", 10, 4)],
    )


def test_corporate_actions_apply_to_bars_before_effective_date(spark):
    actions = [
        make_corporate_action(1, "AAA", day(1), shares_after=9, shares_before=1),
        make_corporate_action(2, "AAA", day(1), shares_after=2, shares_before=1),
        make_corporate_action(3, "AAA", day(2), shares_after=3, shares_before=2),
        make_corporate_action(4, "AAA", day(2), new_ticker="BBB"),
        make_corporate_action(5, "BBB", day(3), new_ticker="CCC"),
    ]
    inputs = (
        make_df(spark, [make_bar(date=day(offset), value=6) for offset in range(3)]),
        make_df(spark, actions, "corporate_actions"),
    )
    expected_adjusted = [(day(0), 3, 2, 18), (day(1), 1.5, 4, 9), (day(2), 1, 6, 6)]
    assert_rows(
        adjust_for_splits(*inputs), "date factor close_price volume", expected_adjusted
    )
    expected_tickers = [(day(0), "CCC", 2), (day(1), "CCC", 2), (day(2), "AAA", 0)]
    assert_rows(
        resolve_current_tickers(*inputs),
        "date current_ticker renames",
        expected_tickers,
    )
