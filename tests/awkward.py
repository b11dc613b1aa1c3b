"""Small edge-case datasets with far more data quality problems than real data.

All of the data is synthetic, including the corrupted numbers, dates and response bodies.
"""

import datetime as dt
import json
import random

from barflow.schema import BAR_SCHEMA, MEASURE_COLUMNS, RECORD_MEASURE_COLUMNS
from tests.support import make_bar, clock, make_element, make_record, make_response

INDEX_TICKER = "ZZINDEX"
CORRELATED_TICKERS = ["AAA", "AAA ", "aaa", "ÄÖ", "Ａ", "\U0001d400" * 10]
TICKERS = [INDEX_TICKER, *CORRELATED_TICKERS, "LONE", "FLAT", "O'K", ""]
DATES = [
    dt.date(2021, 6, 1),
    dt.date(2023, 12, 29),
    dt.date(2024, 1, 2),
    dt.date(2024, 2, 12),
    dt.date(2024, 2, 16),
    dt.date(2024, 2, 29),
    dt.date(2024, 3, 10),
]
SESSIONS = [(570, 960), (0, 1440), (570, 780), (600, 600)]
FEED_DATES = [*DATES[-3:], dt.date(2024, 3, 11)]
NUMERIC_STRINGS = [
    *(
        "0",
        "-0",
        "0.0",
        "0e7",
        ".5",
        "5.",
        "+7",
        " 8 ",
        "-1",
        "0.0004",
        "0.5005",
        "-0.5005",
    ),
    *(
        "23720600e-4",
        "1E2",
        "9999999.9994",
        "1d",
        "0x1p3",
        "\t1",
        "1\n",
        "１２",
        "1,204.50",
        "1.2.3",
    ),
    *("", " ", ".", "-", "e5", "1e", "NaN", "n/a", "infinite", None),
]
OUT_OF_RANGE_NUMBERS = ["inf", " -Infinity ", "+INF", "1e21", "99999999999999999999"]
FEED_MINUTES = [
    None,
    "24:00",
    "9:60",
    "0930",
    "09:30:00",
    "9:5",
    "0:0",
    "23:59",
    " 9:30",
    "9:30\n",
]
BAD_DATES = [
    None,
    "2024-02-30",
    "2024-2-29",
    "2024-02-29x",
    "2024-02-29T",
    "2024-02-29 \n",
    "",
]
EXTRA_FIELDS = [
    {},
    {},
    {"Volume": 7},
    {"low": 0.5005},
    {"venue": {"close": 1}, "tags": ['"']},
]
BAD_BODIES = [
    *(
        None,
        "",
        " ",
        "[]",
        " [ ]\n",
        "{}",
        "null",
        "1",
        '"text"',
        "[null]",
        "[{},1]",
        "[[{}]]",
    ),
    *('{"error":"x"}', '[{"date":', "[{}] trailing", "[{}],[{}]", "[{'a':1}]"),
    "<html>é\r\n</html>",
]


def make_edge_case_datasets(seed=7):
    rng = random.Random(seed)
    stored_rows = _make_stored_rows(rng)
    return {
        "watchlists": [
            {"list_id": list_id, "ticker": ticker}
            for list_id in range(4)
            for ticker in [
                INDEX_TICKER,
                *rng.choices([*TICKERS, None, "NEW", " "], k=7),
            ]
        ],
        "minute_bars": stored_rows,
        "staged_bars": _make_staged_rows(rng, stored_rows),
        "raw_bars": _make_raw_records(rng, stored_rows),
        "api_responses": _make_responses(rng),
        "legacy_bars": _make_legacy_rows(rng),
        "corporate_actions": _make_corporate_actions(rng),
        "trading_days": [
            {"date": date, "open_minute": open_minute, "close_minute": close_minute}
            for date, (open_minute, close_minute) in zip(DATES[1:], SESSIONS)
        ],
    }


def _make_stored_rows(rng):
    rows = []
    for date in DATES:
        market_prices = {
            minute: rng.uniform(90, 110) for minute in [0, *range(561, 970, 9), 1439]
        }
        for ticker in rng.sample(TICKERS, len(TICKERS) - 1):
            open_overwritten = rng.random() < 0.2
            for minute in rng.sample(
                sorted(market_prices), rng.choice([1, 3, 40, 45, 48])
            ):
                price = market_prices[minute] + rng.uniform(-1, 1)
                price = {"LONE": rng.uniform(50, 150), "FLAT": 33.333}.get(
                    ticker, price
                )
                low = round(price - 1, 3)
                volume = rng.randint(1, 900)
                prices = {"high": round(price + 1, 3), "low": low}
                prices["open_price"] = (
                    low if open_overwritten else round(price + rng.uniform(-1, 1), 3)
                )
                notional = round(price * volume)
                activity = {"volume": volume, "notional": notional, "numberoftrades": 3}
                rows.append(
                    make_bar(
                        ticker,
                        date,
                        clock(minute),
                        round(price, 3),
                        **prices,
                        **activity,
                    )
                )
    rows += [_corrupt_row(rng, row) for row in rng.choices(rows, k=500)]
    max_values = {"volume": "9" * 14, "notional": "9" * 19, "numberoftrades": "9" * 14}
    rows += [
        make_bar("HUGE", DATES[3], clock(minute), "9999999.999", **max_values)
        for minute in (600, 601)
    ]
    rows.append(make_bar("HUGE", DATES[3], clock(599), "0.001", **max_values))
    return rows + [make_bar("AAA", DATES[4], "10:00:00", 100)] * 1000


def _corrupt_row(rng, row):
    row = dict(row)
    for name in rng.sample(list(BAR_SCHEMA), rng.randint(0, 3)):
        if name in MEASURE_COLUMNS:
            row[name] = rng.choice(
                [None, 0, -1, 5000] if row["ticker"] != "FLAT" else [None, 0]
            )
        elif name == "minute":
            row[name] = rng.choice(
                [None, "9:30", "24:00:00", "09:30:30", "", "09:30:00 ", "late"]
            )
        else:
            row[name] = rng.choice([None, "", "é", "bar "]) if name == "label" else None
    return row


def _make_staged_rows(rng, stored_rows):
    recent_rows = [row for row in stored_rows if row["date"] in (None, *DATES[-3:])]
    rows = [_corrupt_row(rng, row) for row in rng.sample(recent_rows, 500)]
    return rows + [row | {"date": FEED_DATES[-1]} for row in rng.choices(rows, k=80)]


def _make_dirty_fields(rng):
    fields = {
        "date": str(rng.choice(FEED_DATES)),
        "minute": f"{rng.choice([9, 10])}:{rng.randint(0, 20)}",
        "value": rng.choice(["1", "1", "2", "0", None]),
    }
    if rng.random() < 0.05:
        fields["volume"] = "40"
    for name in rng.sample(RECORD_MEASURE_COLUMNS, rng.choice([0, 0, 0, 1, 8])):
        fields[name] = rng.choice(NUMERIC_STRINGS)
    return fields


def _random_fault(rng):
    return rng.choice(
        [
            {"date": rng.choice(BAD_DATES)},
            {"minute": rng.choice(FEED_MINUTES)},
            {"label": rng.choice([None, "", "x" * 10, "x" * 10 + " ", "取引停止"])},
            {rng.choice(RECORD_MEASURE_COLUMNS): rng.choice(OUT_OF_RANGE_NUMBERS)},
            {"high": "9999999.9995"},
        ]
    )


def _make_raw_records(rng, stored_rows):
    rows = []
    for row_id in range(3000):
        load_no = rng.randint(1, 30) * 7
        fields = _make_dirty_fields(rng) | {
            "ticker": rng.choice([INDEX_TICKER, INDEX_TICKER, *CORRELATED_TICKERS])
        }
        if load_no % 3 == 0 and rng.random() < 0.3:
            faults = [
                _random_fault(rng),
                _random_fault(rng),
                {"ticker": rng.choice([None, "X" * 11])},
            ]
            fields |= rng.choice(faults)
        arrival_offset = dt.timedelta(
            days=rng.randint(-2, 2), microseconds=rng.randint(-1, 1)
        )
        rows.append(
            make_record(
                row_id,
                load_no,
                received_at=dt.datetime(2024, 2, 28) + arrival_offset,
                **fields,
            )
        )
    for row in rng.sample(
        [row for row in stored_rows[:1500] if None not in row.values()], 300
    ):
        raw_measures = dict(
            zip(RECORD_MEASURE_COLUMNS, (str(row[name]) for name in MEASURE_COLUMNS))
        )
        raw_measures["open"] = rng.choice(
            [raw_measures["open"], raw_measures["high"], "0"]
        )
        key = {
            "ticker": row["ticker"],
            "date": str(row["date"]),
            "minute": row["minute"][:5],
        }
        rows.append(make_record(len(rows), 1000, **key, **raw_measures))
    return rows + rng.choices(rows, k=200) + [rows[0]] * 1000


def _make_responses(rng):
    # Timestamps around midnight and in the hour skipped by daylight saving time.
    base_timestamps = [
        dt.datetime(2024, 2, 29, 23, 59, 59),
        dt.datetime(2024, 3, 10, 2, 59, 59),
    ]
    rows = []
    for response_id in range(160):
        elements = [
            make_element(
                **_make_dirty_fields(rng)
                | (_random_fault(rng) if rng.random() < 0.1 else {})
            )
            | rng.choice(EXTRA_FIELDS)
            for _ in range(rng.randint(1, 12))
        ]
        elements += rng.choice(
            [[], [], [{}], [{"minute": 930, "high": True, "a:1": -1.5e-7}]]
        )
        body = json.dumps(
            elements, indent=rng.choice([None, 1]), ensure_ascii=rng.random() < 0.5
        )
        delay = dt.timedelta(
            seconds=rng.randint(0, 8) / 4, microseconds=rng.randint(0, 1)
        )
        rows.append(
            make_response(
                response_id,
                (
                    BAD_BODIES[response_id // 3]
                    if response_id < 3 * len(BAD_BODIES)
                    else body
                ),
                load_no=rng.randint(1, 9),
                account_id=rng.randint(1, 2),
                ticker=rng.choice([*TICKERS, "X" * 11, "UNLISTED"]),
                run_date=rng.choice(FEED_DATES[:3]),
                fetched_at=rng.choice(base_timestamps) + delay,
                status=rng.choice([200] * 9 + [204, 399, 400, 429, None]),
            )
        )
    return rows + rng.choices(rows, k=20)


def _make_legacy_rows(rng):
    numbers = [
        None,
        float("nan"),
        0.0,
        -0.0,
        0.5005,
        1.0,
        1.0,
        1.0,
        2.675,
        1e-9,
        1e7,
        float("inf"),
    ]
    dates = ["20240216", "20240216", "20240217", "20240217"]
    dates += ["20240230", "2024-02-16", "240216", None]
    rows = []
    for _ in range(600):
        row = dict.fromkeys(
            RECORD_MEASURE_COLUMNS, rng.choice([1.0, 1.0, 0.0, float("nan")])
        )
        row |= {
            rng.choice(RECORD_MEASURE_COLUMNS): rng.choice(numbers),
            "venue": rng.choice(["V1", None]),
        }
        minute = rng.choice(["10:00", "10:0", "9:30", rng.choice(FEED_MINUTES)])
        rows.append(row | {"date": rng.choice(dates), "minute": minute})
        rows[-1]["ticker"] = rng.choice([*CORRELATED_TICKERS, None])
    return rows


def _make_corporate_actions(rng):
    tickers = [*TICKERS, "NEW", "NEWER"]
    dates = [
        None,
        *DATES,
        *(DATES[2] + dt.timedelta(days=days) for days in range(0, 200, 9)),
    ]
    return [
        {
            "action_id": action_id,
            "kind": rng.choice(["split", "rename", "rename", "Split"]),
            "ticker": rng.choice(tickers),
            "effective_date": rng.choice(dates),
            "new_ticker": rng.choice([*tickers, None]),
            "shares_after": rng.choice([1, 2, 3, 3, 0, None]),
            "shares_before": rng.choice([1, 1, 2, 10, -1, None]),
        }
        for action_id in range(500)
    ]
