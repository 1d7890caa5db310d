SELECT symbol, window_start, window_start + INTERVAL 5 MINUTE AS window_end,
       count(*) AS trade_count, avg(price) AS avg_price, stddev_samp(price) / avg(price) AS volatility
FROM (
    SELECT symbol, price, date_trunc('minute', event_time) - to_minutes(unnest(range(5))) AS window_start
    FROM trades
    WHERE symbol IS NOT NULL AND event_time IS NOT NULL AND isfinite(price) AND price > 0
)
GROUP BY symbol, window_start
HAVING trade_count >= 2 AND volatility >= 0.015
