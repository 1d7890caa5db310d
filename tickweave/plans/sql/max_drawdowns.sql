-- uses: minute_candles
WITH deepest AS (
    SELECT symbol, 1 - close_price / peak_price AS max_drawdown, peak_price,
           window_start AS trough_time, close_price AS trough_price
    FROM (
        SELECT *, max(close_price) OVER (PARTITION BY symbol ORDER BY window_start) AS peak_price
        FROM minute_candles
    )
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY max_drawdown DESC, window_start) = 1
)
SELECT deepest.*,
       min(window_start) FILTER (close_price = peak_price) AS peak_time,
       min(window_start) FILTER (window_start > trough_time AND close_price >= peak_price) AS recovery_time
FROM deepest
JOIN minute_candles USING (symbol)
GROUP BY ALL
