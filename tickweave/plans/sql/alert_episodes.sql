-- uses: market_alerts
SELECT symbol, min(window_start) AS episode_start, max(window_start) + INTERVAL 1 MINUTE AS episode_end,
       count(*) AS alert_count, sum(trade_count)::BIGINT AS trade_count, max(volatility) AS peak_volatility,
       if(count(DISTINCT cause) = 1, min(cause), 'both') AS cause
FROM (
    SELECT *, window_start - to_minutes(row_number() OVER (PARTITION BY symbol ORDER BY window_start)) AS run
    FROM market_alerts
    WHERE symbol IS NOT NULL
)
GROUP BY symbol, run
