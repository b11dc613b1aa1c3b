"""Tests that evaluate the models against brute-force references or on holdout data."""

import datetime as dt
import random
from unittest import mock

import numpy as np
import pytest
from pyspark.ml.clustering import KMeansModel
from pyspark.sql.functions import col, expr, lit, when

from barflow.models import (
    anomalies,
    clusters,
    factors,
    forecast,
    imputation,
    volatility,
)
from barflow.schema import KEY_COLUMNS, MEASURE_COLUMNS
from barflow.sources.datasets import read_dataset
from tests.support import (
    DAY,
    assert_same_table,
    to_multiset,
    make_bar,
    clock,
    make_df,
    run_reference_sql,
    write_datasets,
)


@pytest.fixture
def bars(data_dir):
    bars_pdf = run_reference_sql(data_dir, "unique_bars").to_pandas()
    return bars_pdf.astype(dict.fromkeys(MEASURE_COLUMNS, float)).sort_values(
        KEY_COLUMNS
    )


def root_mean_square(values):
    return np.sqrt(np.mean(np.square(values)))


def sum_half_hour_volumes(bars):
    traded_bars = bars[bars.volume > 0].assign(
        start_minute=lambda x: (x.clock // 30 * 30).map(clock)
    )
    return traded_bars.groupby(
        ["ticker", "date", "start_minute"], as_index=False
    ).volume.sum()


def test_forecasts_cover_holdout_days_and_beat_ticker_mean_baseline(
    spark, data_dir, sample_dir, bars
):
    volumes = sum_half_hour_volumes(bars)
    is_holdout = volumes.date >= sorted(set(volumes.date))[-3]
    baseline = np.log(volumes[~is_holdout].volume).groupby(volumes.ticker).mean()
    expected = volumes[is_holdout & volumes.ticker.isin(baseline.index)]

    result = (
        forecast.volume_forecast(spark, data_dir).toPandas().astype({"volume": float})
    )
    result = result.sort_values(["ticker", "date", "start_minute"])
    assert result.iloc[:, :3].values.tolist() == expected.iloc[:, :3].values.tolist()
    np.testing.assert_allclose(result.volume, expected.volume)
    assert result.forecast.between(0, np.inf, inclusive="neither").all()
    model_rmse = root_mean_square(np.log(result.forecast / result.volume))
    baseline_rmse = root_mean_square(
        result.ticker.map(baseline) - np.log(result.volume)
    )
    # Volumes in the edge-case dataset are noise, so the model need only stay near the baseline there.
    assert model_rmse < (0.95 if data_dir == sample_dir else 1.1) * baseline_rmse


def test_imputed_closes_are_in_range_and_beat_midpoint_baseline(
    spark, data_dir, sample_dir, bars
):
    def is_in_range(price):
        return price.between(bars.low, bars.high)

    is_valid = (
        (bars.low > 0)
        & (bars.high > bars.low)
        & is_in_range(bars.open_price)
        & is_in_range(bars.average)
    )
    is_holdout = is_in_range(bars.close_price) & (
        bars.date >= sorted(set(bars.date[is_valid]))[-3]
    )
    is_missing = bars.close_price.fillna(0) == 0
    expected = bars.assign(role=np.where(is_missing, "missing", "test"))[
        is_valid & (is_holdout | is_missing)
    ]

    result = imputation.impute_zeroed_closes(spark, data_dir).toPandas()
    joined = expected.merge(result, on=[*KEY_COLUMNS, "role"], validate="1:1")
    assert len(joined) == len(expected) == len(result)
    assert joined.estimate.between(joined.low, joined.high).all()
    if data_dir == sample_dir:
        holdout = joined[joined.role == "test"]
        errors = [
            root_mean_square(
                (prediction - holdout.close_price) / (holdout.high - holdout.low)
            )
            for prediction in (holdout.estimate, (holdout.high + holdout.low) / 2)
        ]
        assert errors[0] < 0.9 * errors[1]


@pytest.mark.parametrize(
    ("model", "column", "altered", "output"),
    [
        (
            forecast.backtest_volumes,
            "volume",
            "volume * 3",
            ["start_minute", "forecast"],
        ),
        (
            imputation.estimate_closes,
            "close_price",
            "if(close_price BETWEEN low AND high, high, close_price)",
            ["minute", "estimate"],
        ),
    ],
)
def test_holdout_values_do_not_leak_into_predictions(
    spark, sample_dir, model, column, altered, output
):
    bars_df = spark.createDataFrame(run_reference_sql(sample_dir, "unique_bars"))
    holdout_start = sorted(
        {row.date for row in bars_df.select("date").distinct().collect()}
    )[-3]
    perturbed_col = when(col("date") >= holdout_start, expr(altered)).otherwise(
        col(column)
    )
    before, after = (
        model(df).select("ticker", "date", *output).toArrow()
        for df in (bars_df, bars_df.withColumn(column, perturbed_col))
    )
    assert_same_table(after, before)


def test_clusters_are_compact_and_assign_tickers_to_nearest_centroid(
    spark, data_dir, bars
):
    session_volumes = sum_half_hour_volumes(bars[bars.clock.between(570, 959)])
    shapes = session_volumes.pivot_table(
        "volume", "ticker", "start_minute", "sum", fill_value=0
    )
    shapes = shapes.div(shapes.sum(axis=1), axis=0)

    result = (
        clusters.volume_shape_clusters(spark, data_dir).toPandas().sort_values("ticker")
    )
    assert list(result.ticker) == list(shapes.index)
    assert set(result.cluster) == {0, 1, 2, 3}
    centroids = shapes.groupby(result.cluster.values).mean().values
    distances = np.linalg.norm(shapes.values[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(result)), result.cluster]
    np.testing.assert_allclose(result.distance, assigned_distances, atol=1e-12)
    assert np.mean(assigned_distances == distances.min(axis=1)) >= 0.95
    assert np.sum(assigned_distances**2) <= 0.7 * np.sum(
        (shapes - shapes.mean()).values ** 2
    )


@pytest.mark.parametrize("shapes", [1, 3, 4])
def test_cluster_count_matches_distinct_shape_count(spark, shapes):
    rows = [make_bar(f"COMMON{i}") for i in range(200)]
    rows += [
        make_bar(f"RARE{bucket}", minute=clock(570 + 30 * bucket))
        for bucket in range(1, shapes)
    ]
    result = clusters.cluster_shapes(
        clusters.compute_volume_shapes(make_df(spark, rows))
    ).collect()
    assert len({row.cluster for row in result}) == shapes
    assert {row.distance for row in result} == {0}


def test_fewer_tickers_than_clusters_yields_singleton_clusters(spark):
    rows = [
        make_bar(ticker, minute=clock(minute))
        for ticker in "AB"
        for minute in range(570, 960, 30)
    ]
    rows.append(make_bar("B", minute=clock(571)))
    result = clusters.cluster_shapes(
        clusters.compute_volume_shapes(make_df(spark, rows))
    ).collect()
    assert sorted((row.cluster, row.distance) for row in result) == [(0, 0), (1, 0)]


def test_empty_kmeans_clusters_are_filled(spark):
    rows = [
        make_bar(f"T{bucket}", minute=clock(570 + 30 * bucket)) for bucket in range(6)
    ]

    def assign_single_cluster(model, features_df):
        return features_df.withColumn("cluster", lit(0))

    with mock.patch.object(KMeansModel, "transform", assign_single_cluster):
        result = clusters.cluster_shapes(
            clusters.compute_volume_shapes(make_df(spark, rows))
        ).collect()
    assert sorted(row.cluster for row in result) == [0, 0, 0, 1, 2, 3]


def garch_losses(returns, alpha, beta):
    mean_square = np.mean(returns**2)
    variance = np.full_like(alpha, mean_square)
    total_loss = 0
    for log_return in returns:
        total_loss = (
            total_loss + np.log(variance / mean_square) + log_return**2 / variance
        )
        variance = (
            mean_square * (1 - alpha - beta) + alpha * log_return**2 + beta * variance
        )
    return total_loss / len(returns)


def test_garch_fits_match_reference_recursion(spark, data_dir, bars):
    priced_bars = bars[bars.close_price > 0]
    log_returns = (
        np.log(priced_bars.close_price)
        .groupby([priced_bars.ticker, priced_bars.date])
        .diff()
        .dropna()
    )
    returns_by_ticker = {
        ticker: series.values
        for ticker, series in log_returns.groupby(priced_bars.ticker)
    }
    eligible_tickers = [
        ticker
        for ticker, series in returns_by_ticker.items()
        if len(series) >= 100 and series.any()
    ]
    param_grid = [
        (alpha / 20, beta / 20) for alpha in range(20) for beta in range(20 - alpha)
    ]

    fits = volatility.fit_volatility_models(spark, data_dir).collect()
    assert eligible_tickers and sorted(fit.ticker for fit in fits) == eligible_tickers
    for fit in fits:
        returns = returns_by_ticker[fit.ticker]
        fitted_loss, *grid_losses = garch_losses(
            returns, *np.array([(fit.alpha, fit.beta), *param_grid]).T
        )
        assert (fit.alpha, fit.beta) in param_grid
        assert fit.return_count == len(returns)
        assert fit.mean_square == pytest.approx(np.mean(returns**2))
        assert fit.loss == pytest.approx(fitted_loss, abs=1e-9) == min(grid_losses)


def assert_factors_match_a_dense_decomposition(spark, data_dir):
    returns = run_reference_sql(data_dir, "half_hour_returns").to_pandas()
    matrix = returns.pivot(
        index="ticker", columns=["date", "half_hour"], values="log_return"
    )
    matrix = matrix[
        (matrix.count(axis=1) >= 20) & (matrix.abs().sum(axis=1) > 0)
    ].fillna(0)
    left_vectors, singular_values, _ = np.linalg.svd(
        matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
    )

    bars_df = read_dataset(spark, data_dir, "minute_bars")
    result = factors.extract_factors(bars_df).toPandas()
    loadings = result.pivot(index="ticker", columns="factor", values="loading")
    assert (list(loadings.index), list(loadings.columns)) == (
        list(matrix.index),
        [1, 2, 3],
    )
    np.testing.assert_allclose(
        result.strength, singular_values[result.factor - 1], rtol=1e-9
    )
    np.testing.assert_allclose(
        np.abs(loadings.values.T @ left_vectors[:, :3]), np.eye(3), atol=1e-6
    )
    return matrix.shape


def test_factors_match_dense_svd(spark, data_dir):
    assert_factors_match_a_dense_decomposition(spark, data_dir)


def test_factor_extraction_uses_tall_skinny_blocks_for_long_history(
    spark, tmp_path, monkeypatch
):
    rng = np.random.default_rng(6)
    returns = rng.normal(size=(60, 3)) @ rng.normal(size=(3, 1200)) + rng.normal(
        size=(60, 1200)
    )
    prices = (100 * np.exp(returns.cumsum(axis=1) / 500)).round(3)
    rows = [
        make_bar(
            f"T{ticker}",
            DAY - dt.timedelta(period // 40),
            clock(period % 40 * 30),
            close_price=price,
        )
        for (ticker, period), price in np.ndenumerate(prices)
        if rng.random() < 0.7
    ]
    data_dir = write_datasets(tmp_path, {"minute_bars": rows})
    monkeypatch.setattr(factors, "BROADCAST_BYTES", 200_000)
    with mock.patch.object(
        factors, "_gram_times", wraps=factors._gram_times
    ) as gram_times_spy:
        assert assert_factors_match_a_dense_decomposition(spark, data_dir) == (60, 1170)
    assert {call.args[2].shape for call in gram_times_spy.call_args_list} == {
        (1170, 16)
    }


def test_rank_one_matrix_has_one_factor(spark):
    rows = [
        make_bar(ticker, DAY, clock(30 * bucket), 1 + bucket % 3)
        for ticker in "ABCD"
        for bucket in range(30)
    ]
    result = factors.extract_factors(make_df(spark, rows)).toPandas()
    assert list(result.factor) == [1] * 4
    np.testing.assert_allclose(result[["strength", "loading"]].abs(), [[2, 0.5]] * 4)


def make_valid_bar(rng, ticker, date, minute_of_day, price=50, size=300):
    price = price * rng.uniform(0.995, 1.005)
    volume = round(size * rng.lognormvariate(0, 0.5))
    prices = {"high": round(price * 1.001, 3), "low": round(price * 0.999, 3)}
    activity = {
        "notional": round(price * volume, 1),
        "numberoftrades": volume // 50 + 1,
    }
    return make_bar(
        ticker,
        date,
        clock(minute_of_day),
        round(price, 3),
        volume=volume,
        **prices,
        **activity,
    )


def test_only_injected_anomalies_are_flagged(spark):
    rng = random.Random(4)
    profiles = {"SMALL": (50, 300), "LARGE": (900, 300_000), "OTHER": (20, 500)}
    history = [
        make_valid_bar(rng, ticker, DAY - dt.timedelta(days=days_ago), minute, *profile)
        for ticker, profile in profiles.items()
        for days_ago in (1, 2, 3)
        for minute in range(570, 770)
    ]
    valid_bars = [
        make_valid_bar(rng, t, DAY, minute, *profiles[t])
        for t in profiles
        for minute in range(570, 670)
    ]
    valid_bars.append(make_valid_bar(rng, "NEW", DAY, 570))
    anomalies_by_feature = {
        "price_level": make_valid_bar(rng, "SMALL", DAY, 700, price=500),
        "volume": make_valid_bar(rng, "SMALL", DAY, 701, size=300_000),
        "price_range": make_valid_bar(rng, "SMALL", DAY, 702) | {"high": 55},
        "trade_size": make_valid_bar(rng, "LARGE", DAY, 703, *profiles["LARGE"])
        | {"numberoftrades": 1},
        "implied_price": make_valid_bar(rng, "SMALL", DAY, 704) | {"notional": 7},
        None: make_bar("SMALL", minute=clock(705), value=0),
    }
    batch = [*valid_bars, *anomalies_by_feature.values()]
    scored = anomalies.score_batch(
        make_df(spark, history), make_df(spark, batch)
    ).collect()
    flagged = {row.minute: row.feature for row in scored if row.suspicious}
    assert flagged == {
        row["minute"]: feature for feature, row in anomalies_by_feature.items()
    }


def test_anomaly_detection_classifies_every_staged_row(spark, data_dir):
    scored = anomalies.bar_anomaly_scores(spark, data_dir).collect()
    assert to_multiset(scored, KEY_COLUMNS) == to_multiset(
        read_dataset(spark, data_dir, "staged_bars"), KEY_COLUMNS
    )
    assert {row.suspicious for row in scored} == {True, False}
    assert all(row.score is None or 0 <= row.score < np.inf for row in scored)
