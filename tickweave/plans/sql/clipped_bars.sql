-- uses: clean_trades
WITH RECURSIVE passes AS (
    SELECT symbol, time_bucket(INTERVAL 5 MINUTE, event_time) AS window_start,
           count(*) AS trade_count, 0 AS rounds, list(price) AS prices
    FROM clean_trades
    GROUP BY 1, 2
    UNION ALL
    SELECT symbol, window_start, trade_count, rounds + 1, kept
    FROM (
        SELECT *, list_filter(prices, lambda price: abs(price - mean) <= 3 * deviation) AS kept
        FROM (SELECT *, list_avg(prices) AS mean, list_stddev_samp(prices) AS deviation FROM passes)
        WHERE list_min(prices) < list_max(prices)
    )
    WHERE len(kept) < len(prices)
)
SELECT symbol, window_start, trade_count, trade_count - len(prices) AS removed_count, rounds,
       list_avg(prices) AS avg_price, list_stddev_samp(prices) / avg_price AS volatility
FROM passes
QUALIFY rounds = max(rounds) OVER (PARTITION BY symbol, window_start)
