WITH paused AS (
    SELECT *,
           event_time > lag(event_time) OVER (PARTITION BY symbol ORDER BY event_time) + INTERVAL 5 MINUTE AS pause
    FROM trades
    WHERE symbol IS NOT NULL AND event_time IS NOT NULL
)
SELECT symbol, min(event_time) AS first_trade, max(event_time) AS last_trade, count(*) AS trade_count,
       sum(quantity) FILTER (isfinite(quantity)) AS total_quantity
FROM (SELECT *, count(*) FILTER (pause) OVER (PARTITION BY symbol ORDER BY event_time) AS stretch FROM paused)
GROUP BY symbol, stretch
