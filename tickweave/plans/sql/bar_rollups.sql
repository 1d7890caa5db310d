WITH widths(width, span) AS (VALUES ('5m', INTERVAL 5 MINUTE), ('1h', INTERVAL 1 HOUR), ('1d', INTERVAL 24 HOUR))
SELECT width, time_bucket(span, event_time) AS window_start, time_bucket(span, event_time) + span AS window_end,
       symbol,
       avg(price) FILTER (isfinite(price)) AS avg_price,
       min(price) FILTER (isfinite(price)) AS min_price,
       max(price) FILTER (isfinite(price)) AS max_price,
       sum(quantity) FILTER (isfinite(quantity)) AS total_quantity,
       count(*) AS trade_count,
       if(avg_price > 0, stddev_samp(price) FILTER (isfinite(price)) / avg_price, 0) AS volatility
FROM trades, widths
WHERE event_time IS NOT NULL
GROUP BY 1, 2, 3, 4
