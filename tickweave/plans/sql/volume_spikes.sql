-- uses: minute_candles
SELECT c.symbol, c.window_start, c.turnover,
       avg(h.turnover) AS baseline, count(*) AS history_count, c.turnover / baseline AS ratio
FROM minute_candles c
JOIN minute_candles h
  ON h.symbol = c.symbol AND h.window_start < c.window_start
 AND h.window_start >= c.window_start - INTERVAL 60 MINUTE
GROUP BY 1, 2, 3
HAVING history_count >= 5 AND c.turnover >= 5 * baseline
