-- uses: minute_candles, market_alerts
SELECT cause, horizon_minutes, count(*) AS candle_count, avg(forward) AS mean_return,
       avg(abs(forward)) AS mean_abs_return, avg((forward > 0)::INT) AS up_share
FROM (
    SELECT coalesce(cause, 'none') AS cause, horizon_minutes, ln(later.close_price / c.close_price) AS forward
    FROM (SELECT *, unnest([1, 5, 15]) AS horizon_minutes FROM minute_candles) c
    JOIN minute_candles later
      ON later.symbol = c.symbol AND later.window_start = c.window_start + to_minutes(horizon_minutes)
    LEFT JOIN market_alerts a ON a.symbol = c.symbol AND a.window_start = c.window_start
)
GROUP BY 1, 2
