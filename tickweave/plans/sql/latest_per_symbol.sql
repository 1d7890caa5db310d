-- uses: market_intelligence
SELECT * FROM market_intelligence QUALIFY window_start = max(window_start) OVER (PARTITION BY symbol)
