"""All queries by name. Each takes a session and a data folder, and returns a DataFrame."""

from barflow.analytics import comovement, corporate, risk, rollups, series, sizing
from barflow.models import (
    anomalies,
    clusters,
    factors,
    forecast,
    imputation,
    volatility,
)
from barflow.plans import (
    backlog,
    daily_runs,
    fetching,
    history,
    intraday,
    layout,
    legacy,
    maintenance,
    merges,
    records,
    summary,
)
from barflow.quality import feed, fetches, lists, overwrites, stored
from barflow.streaming import health, loads, views

QUERIES_BY_TOPIC = {
    "Fetching and cleaning": [
        fetching.fetch_watchlist,
        fetching.archive_responses,
        records.skipped_responses,
        records.parse_responses,
        records.clean_bars,
        records.rejected_bars,
        records.union_feeds,
    ],
    "Loading": [
        intraday.intraday_etl,
        fetching.fetch_and_load,
        daily_runs.daily_runs_with_retries,
        backlog.backfill_loads,
        backlog.all_or_nothing_loads,
        legacy.import_legacy_bars,
    ],
    "Tables": [
        layout.write_table_modes,
        layout.ticker_colocated_join,
        layout.time_range_scan,
        layout.preview_table,
        maintenance.dedupe_stored_bars,
        maintenance.repair_open_prices,
        summary.refresh_daily_bars,
        history.bar_revision_history,
        history.bars_as_of,
    ],
    "Streaming": [
        loads.incremental_load,
        loads.stream_clean_bars,
        views.stream_five_minute_bars,
        views.stream_volume_alerts,
        views.stream_latest_bar,
        health.stream_fetch_health,
    ],
    "Quality": [
        lists.watchlist_audit,
        fetches.quota_breaches,
        fetches.ticker_outages,
        fetches.refetch_worklist,
        feed.response_schema_drift,
        feed.coercion_profile,
        feed.load_audit,
        feed.reconcile_feed_with_table,
        overwrites.stale_arrivals,
        overwrites.zeroed_measures,
        stored.bar_consistency_check,
        stored.price_spikes,
        stored.session_gaps,
        stored.overwritten_open_days,
    ],
    "Analytics": [
        rollups.daily_bars,
        rollups.resample_bars,
        rollups.top_movers,
        rollups.intraday_volume_profile,
        series.running_vwap,
        series.filled_minute_grid,
        series.rolling_price_bands,
        series.exponential_averages,
        risk.daily_risk,
        risk.beta_to_index,
        comovement.watchlist_correlations,
        comovement.comovement_groups,
        corporate.split_adjusted_bars,
        corporate.resolve_ticker_renames,
        sizing.approx_volume_quantiles,
        sizing.approx_distinct_bars,
        sizing.approx_heavy_tickers,
    ],
    "Models": [
        forecast.volume_forecast,
        clusters.volume_shape_clusters,
        imputation.impute_zeroed_closes,
        volatility.fit_volatility_models,
        factors.return_factors,
        anomalies.bar_anomaly_scores,
    ],
}

QUERIES = {
    query.__name__: query for queries in QUERIES_BY_TOPIC.values() for query in queries
}
