WITH RECURSIVE links AS MATERIALIZED (
    SELECT unnest([ticker_a, ticker_b]) AS here, unnest([ticker_b, ticker_a]) AS there
    FROM ({{watchlist_correlations}})
    WHERE correlation >= 0.5
), reachable AS (
    SELECT ticker, ticker AS reached FROM watchlists WHERE ticker IS NOT NULL
    UNION
    SELECT ticker, there FROM reachable JOIN links ON here = reached
)
SELECT ticker, min(reached) AS group_ticker, count(*) AS group_size FROM reachable GROUP BY ticker
