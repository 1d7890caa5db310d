-- uses: market_alerts
SELECT row_number() OVER (ORDER BY window_start DESC, symbol NULLS LAST)::INT AS place, * EXCLUDE (trade_count)
FROM market_alerts
QUALIFY place <= 100
