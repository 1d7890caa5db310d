-- uses: market_alerts
SELECT portfolio_id, window_start::DATE AS day, count(*) AS alert_count, count(DISTINCT symbol) AS symbol_count,
       min(window_start) AS first_alert, max(volatility) AS peak_volatility
FROM (
    SELECT DISTINCT portfolio_id, symbol, window_start, volatility
    FROM holdings
    JOIN market_alerts USING (symbol)
    WHERE opened_at <= window_start AND (closed_at IS NULL OR closed_at > window_start)
)
GROUP BY 1, 2
