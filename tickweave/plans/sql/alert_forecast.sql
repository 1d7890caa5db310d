-- uses: trade_bars
-- Leaves out probability, which is learned.
SELECT symbol, window_start, EXISTS (
    SELECT 1
    FROM trade_bars later
    WHERE later.symbol = b.symbol AND later.volatility >= 0.015
      AND later.window_start BETWEEN b.window_end AND b.window_start + INTERVAL 5 MINUTE
) AS label
FROM trade_bars b
WHERE symbol IS NOT NULL AND window_start >= TIMESTAMPTZ '2026-04-02 00:00:00+00'
