-- uses: market_stream
WITH stored AS (
    SELECT symbol, window_start, avg_price, volatility, sentiment_score, sample_headline, macro_snapshot
    FROM market_stream
), candidates AS (
    SELECT 'latest' AS endpoint, 1 AS places, * FROM stored WHERE symbol = 'BTCUSDT'
    UNION ALL
    SELECT 'history', 100, * FROM stored WHERE symbol = 'BTCUSDT'
    UNION ALL
    SELECT 'alerts', 100, * FROM stored WHERE volatility >= 0.015 OR abs(sentiment_score) >= 2
    UNION ALL
    SELECT 'macro', 1, NULL, window_start, NULL, NULL, NULL, NULL, macro_snapshot
    FROM stored
    WHERE macro_snapshot IS NOT NULL
)
SELECT endpoint,
       (row_number() OVER (PARTITION BY endpoint ORDER BY window_start DESC, symbol NULLS LAST))::INT AS place,
       * EXCLUDE (endpoint, places)
FROM candidates
QUALIFY place <= places
