-- uses: minute_candles
-- Leaves out probability, which is learned.
SELECT c.symbol, c.window_start, later.close_price > c.close_price AS label
FROM minute_candles c
JOIN minute_candles later ON later.symbol = c.symbol AND later.window_start = c.window_start + INTERVAL 5 MINUTE
WHERE c.window_start >= TIMESTAMPTZ '2026-04-02 00:00:00+00'
