SELECT *, CASE WHEN avg_price > 0 THEN price_stddev / avg_price ELSE 0 END AS volatility
FROM (
    SELECT date_trunc('minute', event_time) AS window_start,
           date_trunc('minute', event_time) + INTERVAL 1 MINUTE AS window_end,
           symbol,
           avg(price) FILTER (isfinite(price)) AS avg_price,
           min(price) FILTER (isfinite(price)) AS min_price,
           max(price) FILTER (isfinite(price)) AS max_price,
           sum(quantity) FILTER (isfinite(quantity)) AS total_quantity,
           count(*) AS trade_count,
           stddev_samp(price) FILTER (isfinite(price)) AS price_stddev
    FROM trades
    WHERE event_time IS NOT NULL
    GROUP BY 1, 2, 3
)
