"""Tests that compare sketch-based approximations with exact results."""

import math

from barflow.analytics.sizing import (
    QUANTILES,
    approx_distinct_bars,
    approx_volume_quantiles,
)
from tests.support import run_sql


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir):
    sql = """SELECT ticker, list(volume ORDER BY volume) AS volumes FROM minute_bars
        WHERE ticker IS NOT NULL AND volume > 0 GROUP BY ticker"""
    volumes_by_ticker = {
        row["ticker"]: row["volumes"] for row in run_sql(data_dir, sql).to_pylist()
    }
    estimates = approx_volume_quantiles(spark, data_dir).collect()
    assert sorted(row.ticker for row in estimates) == sorted(volumes_by_ticker)
    for row in estimates:
        volumes = volumes_by_ticker[row.ticker]
        assert row.row_count == len(volumes)
        for name, probability in QUANTILES.items():
            min_rank = max(1, math.floor((probability - 0.005) * len(volumes)))
            assert (
                row[name]
                in volumes[
                    min_rank - 1 : math.ceil((probability + 0.005) * len(volumes))
                ]
            )


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    sql = """SELECT received_at::DATE AS day, list([ticker, date, minute]) AS keys FROM raw_bars
        WHERE ticker || date || minute IS NOT NULL GROUP BY day ORDER BY day"""
    estimates = sorted(approx_distinct_bars(spark, data_dir).collect())
    cumulative_keys = set()
    for row, exact in zip(estimates, run_sql(data_dir, sql).to_pylist(), strict=True):
        daily_keys = set(map(tuple, exact["keys"]))
        cumulative_keys |= daily_keys
        assert (row.received_date, row.row_count) == (exact["day"], len(exact["keys"]))
        assert abs(row.keys_that_day - len(daily_keys)) <= max(
            2, 0.05 * len(daily_keys)
        )
        assert abs(row.keys_so_far - len(cumulative_keys)) <= max(
            2, 0.05 * len(cumulative_keys)
        )
