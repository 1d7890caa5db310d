-- uses: market_stream
-- Leaves out cache_value, which holds the run's stamps.
SELECT 'intelligence:' || coalesce(symbol, 'market') || ':latest' AS cache_key, 3600 AS ttl_seconds,
       symbol, window_start, avg_price, trade_count, volatility, sentiment_score, macro_snapshot
FROM market_stream
QUALIFY row_number() OVER (PARTITION BY cache_key ORDER BY window_start DESC, symbol NULLS LAST) = 1
